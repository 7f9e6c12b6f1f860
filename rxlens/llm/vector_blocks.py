"""Query vectors against all vectors, in blocks that bound the memory of every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that meet in one task.
SHARD_ROWS = 8192
QUERY_ROWS = 1024


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows without an id or a vector, and vectors with a null or non-finite
    component, take no part. An id on several rows counts once, with the vector
    that sorts first.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(f"`{id_column}`").cast("bigint").alias("id"), vector.alias("vector"), odd.alias("odd"))
    return rows.where("id is not null and not odd").groupBy("id").agg(F.min("vector").alias("vector"))


def best_of_all(vectors: DataFrame, queries: DataFrame, k: int, search: Callable[[pa.Table, pa.Table], pa.Table], score: str, order: Column) -> DataFrame:
    """The ``k`` first results of each query over all shards: query_id, rank, vec_id, score.

    Both inputs have ``id`` and ``vector`` columns and may have more. Each shard
    of vectors meets each block of queries in a task of its own, where
    ``search`` returns at most ``k`` rows a query (query_id, vec_id, score).
    ``order`` ranks scores; ties go to the smaller id.
    """
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    at = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("*", at(shards).alias("shard"), every(blocks).alias("block")).groupBy("shard", "block")
    right = queries.select("*", at(blocks).alias("block"), every(shards).alias("shard")).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(search, f"query_id bigint, vec_id bigint, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def matrix(tables: list[pa.Table]) -> list[np.ndarray]:
    """The vectors of each table as rows of equal width; shorter vectors are filled with zeros."""
    lists = [t.column("vector").combine_chunks() for t in tables]
    lengths = [x.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64) for x in lists]
    width = max((int(n.max()) for n in lengths if len(n)), default=0)
    out = []
    for values, length in zip(lists, lengths):
        rows = np.zeros((len(length), width), dtype=values.type.value_type.to_pandas_dtype())
        rows[np.arange(width) < length[:, None]] = values.flatten().to_numpy(zero_copy_only=False)
        out.append(rows)
    return out


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` lowest scores in order, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))][:k]
    return np.lexsort((ids, scores))


def results(parts: list[tuple], kind: pa.DataType) -> pa.Table:
    """A table from (query id, vector ids, scores) of each query."""
    ids = [np.full(len(v), q, dtype=np.int64) for q, v, _ in parts]
    columns = (ids, [v for _, v, _ in parts], [s for *_, s in parts])
    types = (pa.int64(), pa.int64(), kind)
    arrays = [pa.array(np.concatenate(c) if c else [], type=t) for c, t in zip(columns, types)]
    return pa.Table.from_arrays(arrays, names=["query_id", "vec_id", "score"])
