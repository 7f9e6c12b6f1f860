"""Exact top-k search by inner product with MaxScore.

The terms are the components of integer vectors. Each shard holds one list of
postings per term. A term can lift a score by no more than its query weight
times the span of its values in the shard, so a query's terms are split by these
bounds: vectors that differ from the least possible score only in terms whose
bounds together stay below the score to beat cannot enter the result. The other,
essential terms are traversed in full; the rest are probed, highest bound first,
only for vectors that can still compete. The shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlens.llm.vector_blocks import best_of_all, first_rows, matrix, results

# Vectors of a shard that are scored in full to find the first score to beat.
SEED_ROWS = 512
# Queries whose first scores and bounds are found together.
TOGETHER = 256
# Non-essential terms probed between two looks at which vectors can still compete.
PROBE_TERMS = 4


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    ``vectors`` and ``queries`` have a unique ``id`` and a ``vector`` of
    integers; a vector with a query's own id is no candidate for it. Ties go to
    the smaller id. A query with fewer candidates gets them all; an empty table
    gives an empty result. Missing trailing components count as zero.
    """

    def search(shard: pa.Table, asked: pa.Table) -> pa.Table:
        rows, questions = matrix([shard, asked])
        ids = shard.column("id").to_numpy()
        highest = int(np.abs(rows).max(initial=0)) * int(np.abs(questions).max(initial=0)) * rows.shape[1]
        if highest < 1 << 52:  # doubles are exact up to here, and faster
            rows, questions = rows.astype(np.float64), questions.astype(np.float64)
        postings, found = np.ascontiguousarray(rows.T), []
        owners = asked.column("id").to_numpy()
        for at in range(0, len(owners) if len(ids) else 0, TOGETHER):
            places = slice(at, at + TOGETHER)
            for own, (near, scores) in zip(owners[places], max_score(postings, questions[places], k + 1)):
                other = ids[near] != own
                near, scores = near[other], scores[other]
                best = first_rows(-scores, ids[near], k)
                found.append((own, ids[near[best]], scores[best].astype(np.int64)))
        return results(found, pa.int64())

    return best_of_all(vectors, queries, k, search, "bigint", F.desc("score"))


def max_score(postings: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, places and scores of vectors that include its ``k`` highest and all ties with them.

    ``postings`` has a row for each term.
    """
    low, high = postings.min(axis=1), postings.max(axis=1)
    seeds = queries @ postings[:, :SEED_ROWS]
    enough = seeds.shape[1] >= k
    beat = np.partition(seeds, -k, axis=1)[:, -k] if enough else None
    least = np.minimum(queries * low, queries * high)
    lift = np.maximum(queries * low, queries * high) - least
    terms = np.argsort(lift, axis=1, kind="stable")
    reach = least.sum(axis=1)[:, None] + np.cumsum(np.take_along_axis(lift, terms, axis=1), axis=1)
    splits = (reach < beat[:, None]).sum(axis=1) if enough else np.zeros(len(queries), dtype=np.int64)

    for i, split in enumerate(splits):
        essential, rest = terms[i, split:], terms[i, :split][::-1]
        scores = queries[i, essential] @ postings[essential]
        if not enough:
            yield np.arange(len(scores)), scores
            continue
        scores, left = scores + least[i, rest].sum(), lift[i, rest].sum()
        places = np.flatnonzero(scores + left >= beat[i])
        scores = scores[places]
        for at in range(0, len(rest), PROBE_TERMS):
            probed = rest[at : at + PROBE_TERMS]
            scores = scores + queries[i, probed] @ postings[np.ix_(probed, places)] - least[i, probed].sum()
            left -= lift[i, probed].sum()
            alive = scores + left >= beat[i]
            places, scores = places[alive], scores[alive]
        yield places, scores
