"""Approximate nearest neighbours with a permutation index.

A fixed set of pivots is drawn from the vectors. Every vector is represented by
its nearest pivots in order. Each shard posts its vectors under these pivots in
inverted files; a query reads the files of its own nearest pivots, adds up how
well the orders agree (Spearman's footrule, absent pivots counting as last), and
ranks the closest share of the shard again by true Euclidean distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.vector_blocks import best_of_all, first_rows, matrix, results

# Most pivots; they are the only sample taken, and every vector is indexed.
PIVOTS = 256
# Nearest pivots that represent a vector.
NEAREST = 64
# Share of each shard that is ranked again by distance.
RERANKED = 0.2


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, reranked: float = RERANKED) -> DataFrame:
    """Each query's ``k`` nearest vectors found: query_id, rank (from 1), vec_id, score (the distance).

    ``vectors`` and ``queries`` have a unique ``id`` and a ``vector`` of doubles;
    a vector with a query's own id is no candidate for it. Ties go to the
    smaller id, also between equal vectors at the edge of the reranked share.
    Zero vectors take no part. A higher ``reranked`` share finds more of the
    true neighbours; at 1 the result is exact.
    """
    filled = lambda rows: rows.where(F.exists("vector", lambda x: x != 0))
    vectors, queries = filled(vectors), filled(queries)
    # Only ids are sorted, so the task that merges them never holds more than a few bytes a row.
    chosen = vectors.select("id").orderBy(F.xxhash64("id"), "id").limit(PIVOTS)
    drawn = vectors.join(F.broadcast(chosen), "id", "left_semi").select("vector").toArrow()
    pivots = np.unique(matrix([drawn])[0], axis=0)

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        rows, questions, marks = matrix([shard, asked, pa.table({"vector": pa.array(list(pivots), pa.list_(pa.float64()))})])
        ids = shard.column("id").to_numpy()
        if not len(ids):
            return results([], pa.float64())
        length = min(NEAREST, len(marks))
        order, place = inverted_files(nearest_pivots(rows, marks, length), len(marks))
        budget = min(len(ids), max(10 * k, int(np.ceil(reranked * len(ids)))))
        found = []
        for query, own, near in zip(questions, asked.column("id").to_numpy(), nearest_pivots(questions, marks, length)):
            agreement = np.zeros(len(ids), dtype=np.int64)
            for at, pivot in enumerate(near):
                agreement[order[pivot]] += length - np.maximum(at, place[pivot])
            chosen = first_rows(-agreement, ids, budget)
            chosen = chosen[ids[chosen] != own]
            distance = np.sqrt(((rows[chosen] - query) ** 2).sum(axis=1))
            best = first_rows(distance, ids[chosen], k)
            found.append((own, ids[chosen[best]], distance[best]))
        return results(found, pa.float64())

    return best_of_all(vectors, queries, k, search, "double", F.asc("score"))


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each row's nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * rows @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :length]


def inverted_files(permutations: np.ndarray, pivots: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each pivot, the vectors it is near to and its place in their orders."""
    flat = permutations.ravel()
    by_pivot = np.argsort(flat, kind="stable")
    ends = np.searchsorted(flat[by_pivot], np.arange(1, pivots))
    vector, place = np.divmod(by_pivot, permutations.shape[1])
    return np.split(vector, ends), np.split(place, ends)
