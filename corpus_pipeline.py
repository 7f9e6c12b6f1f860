"""A training corpus from raw documents: identify, deduplicate, mix and pack.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before it kept, and all but the last return the
columns of ``documents``. ``run`` writes each step's result as a Parquet table
under the session's shared checkpoint folder and reads it back for the next, so
a lost executor never costs more than the step at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.language_id import UNDETERMINED, identify_languages, learn_profiles
from rxlens.llm.near_duplicates import without_near_duplicates
from rxlens.llm.repeated_passages import without_repeated_passages
from rxlens.llm.sequence_packing import packed_in_order
from rxlens.llm.source_mixing import mixed_documents, plan_mix, rotating_schedule
from rxlens.llm.tokens import read_tokenizer
from rxlens.plans.broadcast import settle


def in_a_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are in some language: those without a letter go, and a missing label is filled in if others tell how."""
    profiles = learn_profiles(docs)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = identify_languages(docs.where(F.col("text").rlike(r"\p{L}")).select("text", rest.alias("rest")), profiles)
    lang = F.coalesce("rest.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return found.select(*[F.col(c) if c == "text" else (lang if c == "lang" else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows stay once."""
    return without_near_duplicates(docs)


def without_copied_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less the passages that stand in earlier ones; those with nothing left go."""
    return without_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words").select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, taken as often as their source's weight asks, to within a hundredth.

    The languages of a source share its weight equally, so rare ones are read
    again rather than drowned, as far as the ceiling on repeats allows.
    """
    part = F.to_json(F.struct("lang", "source"))
    parts = docs.select(F.col("source").alias("of"), part.alias("part")).distinct().groupBy("of").agg(F.collect_list("part").alias("parts"))
    schedule = rotating_schedule(docs).join(parts, F.col("source").eqNullSafe(F.col("of")))
    schedule = schedule.select(F.explode("parts").alias("source"), "progress", (F.col("weight") / F.size("parts")).alias("weight"))
    return mixed_documents(docs, settle(plan_mix(docs.withColumn("source", part), schedule, slack=0.01)))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in packed sequences, numbered in the order of the rows, and what each sequence holds."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed_in_order(docs, tokenizer, end_id=2)


STAGES = [
    ("language identification", in_a_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_copied_passages),
    ("source mixing", mixed_by_source),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, folder))
    return docs
