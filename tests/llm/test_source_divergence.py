"""The audit of sources against counts of all terms in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from rxlens.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def audit(rows, least, top=10):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(A_TO_Z))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
        groups[lang or ""].add(source or "")
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // size for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(whole)
        f = lambda a, b: (a - b) * (a - b) // (a + b)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)]
    return out


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(4)


def test_audit_equals_plain_counts(spark):
    rng = random.Random(3)
    stems = ["an", "Andere", "straße", "STRASSE", "internationalisation", "internationalised", "naïve", "漢字かな", "É", "x" * 70, "x" * 65]
    rows = []
    for i in range(400):
        words = [rng.choice(stems)[: rng.choice([3, 5, 9, 17, 99])] for _ in range(rng.randrange(30))]
        rows.append((rng.choice([" ", "-", "1", "\n"]).join(words), rng.choice(["de", "en", None]), f"s{int(rng.random() ** 2 * 4)}"))
    rows += [(None, "de", "s9"), ("", "fr", None), ("12 34", "fr", "s1"), ("only here", "fr", "s2"), ("a " * 5000, "en", "s0")] + [rows[0]] * 3
    for least in (1, 10, 40):
        got = [tuple(r) for r in sd.source_divergence(frame(spark, rows), least=least).collect()]
        assert sorted(got) == sorted(audit(rows, least))


def test_prefixes_of_few_documents_are_dropped_level_by_level(spark, monkeypatch):
    passes = []
    levels = sd._prefixes
    monkeypatch.setattr(sd, "_prefixes", lambda length, *known: passes.append(length) or levels(length, *known))
    rows = [(f"common {'seldomly' + chr(97 + i) * 40}", "en", "s") for i in range(12)]
    found = {(r.term, r["count"]) for r in sd.frequent_terms(frame(spark, rows), least=10).collect()}
    # "seldomly" is a frequent prefix at first, but no term that starts with it is frequent.
    assert found == {("common", 12)} and passes == [8, 16]


def test_shares_stay_exact_beyond_64_bits():
    counts, size = [0, 7, 10**12, 8 * 10**14], 9 * 10**14
    assert sd.share(np.array(counts), np.array(size)).tolist() == [1 + 10**9 * (c + 2) // size for c in counts]


def test_empty_table(spark):
    assert sd.source_divergence(frame(spark, [("a", "b", "c")]).limit(0)).count() == 0
