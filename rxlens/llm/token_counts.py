"""Token totals by source, language and tokenizer version, kept up to date by signed batches.

A corpus that changes daily is not counted again. Each batch of changes is
counted alone: inserted texts add to the totals, deleted ones subtract, and a
revised text does both. Totals are additive, so they are the sum of all
committed batches. A store only ever grows: every attempt to commit a batch
writes files of its own and is then recorded, and readers take one recorded
attempt of each batch. A batch that is sent again, or whose job was lost
half-way, therefore counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.llm.tokens import TextEncoder
from rxlens.llm.words import slices
from rxlens.sources.store import path_exists

KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
_RECORDS = "batch string, attempt string"


def signed_counts(changes: DataFrame, tokenizers: dict[str, bytes]) -> DataFrame:
    """What ``changes`` add to the totals: source, lang, tokenizer, documents, tokens.

    ``changes`` has source, lang, text and ``sign``: 1 for a text that joins the
    corpus and -1 for one that leaves it; a revised text is one row of each. A
    null sign changes nothing, a null text has no tokens, and null sources and
    languages are groups of their own. ``tokenizers`` maps each version's name
    to the contents of its file.
    """
    rows = changes.where("sign is not null").select(
        *[F.col(c).cast("string").alias(c) for c in ("source", "lang", "text")], F.col("sign").cast("bigint").alias("sign")
    )
    counted = rows.mapInArrow(_count(tokenizers), _TOTALS)
    return counted.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _count(tokenizers: dict[str, bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = {name: TextEncoder(contents) for name, contents in tokenizers.items()}
        for batch in slices(batches):
            texts, sign = batch.column("text").to_pylist(), batch.column("sign")
            for name, encode in encoders.items():
                tokens = pa.array([len(encode(t or "")) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("source"), batch.column("lang"), pa.array([name] * len(texts)), sign, pa.compute.multiply(sign, tokens)],
                    names=[*KEYS, "documents", "tokens"],
                )

    return run


def commit_batch(counts: DataFrame, store: str, batch: str) -> bool:
    """Add the counts of a batch to a store, unless it has been committed before; whether it was added."""
    spark = counts.sparkSession
    if not _records(spark, store).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    counts.write.parquet(f"{store}/counts/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], _RECORDS).coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens. Groups that have emptied are left out."""
    if not path_exists(spark, f"{store}/commits"):
        return spark.createDataFrame([], _TOTALS)
    counts = spark.read.schema(f"{_TOTALS}, attempt string").option("basePath", f"{store}/counts").parquet(f"{store}/counts")
    chosen = _records(spark, store).groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
    totals = counts.join(chosen, "attempt", "left_semi").groupBy(*KEYS)
    totals = totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 or tokens <> 0")


def _records(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/commits"
    return spark.read.schema(_RECORDS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _RECORDS)
