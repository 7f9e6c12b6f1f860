"""Language profiles on made-up languages and odd texts."""

import random

from rxlens.llm.language_id import identify_languages, learn_profiles


def test_held_out_texts_get_their_language_and_odd_ones_none(spark):
    rng = random.Random(9)
    # Syllables invented for the test stand for two languages that share letters.
    syllables = {"aa": ["ban", "tor", "eli", "mo"], "bb": ["nab", "rot", "ile", "om", "ß"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n)).title()
    rows = [(i, text(lang, 30), lang) for i in range(80) for lang in syllables] + [(500, None, "aa"), (501, "x", None)]
    profiles = learn_profiles(spark.createDataFrame(rows, "doc_id int, text string, lang string"), texts_per_language=50)
    asked = [(i, text(lang, rng.choice([3, 20, 900])), lang, 0.5) for i in range(60) for lang in syllables]
    odd = [(i, t, "und", None) for i, t in enumerate([None, "", " \n", "12 .,! \0 34"])]
    docs = spark.createDataFrame(asked + odd, "doc_id int, text string, expected string, score double")
    got = identify_languages(docs, profiles)
    assert got.columns == ["doc_id", "text", "expected", "lang_pred", "score"]
    got = got.collect()
    assert sum(r.lang_pred == r.expected for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got) and all(r.lang_pred == "und" for r in got if r.expected == "und")


def test_copies_teach_no_more_than_one_text(spark):
    rng = random.Random(3)
    # Words made up for the test; a third of the rows are copies of one text.
    rows = [("".join(rng.choices("abcdefg", k=40)), "aa") for _ in range(200)]
    learn = lambda rows, most: learn_profiles(spark.createDataFrame(rows, "text string, lang string"), most)["aa"].tolist()
    for most in (60, 4000):
        assert learn(rows + [("zyx " * 50, "aa")] * 100, most) == learn(rows + [("zyx " * 50, "aa")], most)


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    assert learn_profiles(docs) == {}
    assert identify_languages(docs, {}).first().lang_pred == "und"
    assert identify_languages(docs.where("false"), {}).count() == 0
