"""How alike the profiles of trusts are, for two blocks of trusts that meet in a task.

A profile is sparse, but some chemicals are used nearly everywhere. Those are
multiplied as matrices; for the rest, only trusts that share one are looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Trusts whose similarities to the other block are held at once.
_TRUSTS_AT_ONCE = 256
# Chemicals multiplied as matrices: those that at least one in so many trusts uses, up to a number.
_COMMON_ONE_IN, _MOST_COMMON = 100, 2_000
# Products of items held at once.
_PRODUCTS_AT_ONCE = 4_000_000
# Similarities count in millionths.
_SCALE = 1_000_000


def most_alike(rows: pa.Table, n: int) -> pa.Table:
    """The ``n`` trusts of the other block most like each trust here, ties by code; of the same block if there is one only.

    ``rows`` holds ``items`` above 0 per ``trust`` and ``chemical``, the ``block``
    of the trust, and in ``one`` and ``other`` the blocks that meet.
    """
    one, other = rows["one"][0].as_py(), rows["other"][0].as_py()
    coded = rows["chemical"].combine_chunks().dictionary_encode()
    rows, chemicals = rows.append_column("place", coded.indices), len(coded.dictionary)
    a = _profiles(rows.filter(pc.equal(rows["block"], one)))
    b = a if one == other else _profiles(rows.filter(pc.equal(rows["block"], other)))
    found = []
    if len(a[0]) and len(b[0]):
        best_of_b = np.zeros((len(b[0]), 0), dtype=np.int64)
        for first, alike in _similarities(a, b, chemicals):
            here = np.arange(first, first + len(alike))
            if one == other:
                alike[np.arange(len(alike)), here] = 0
            else:
                best_of_b = _best(np.hstack((best_of_b, _ranked(alike.T, here, len(a[0])))), n)
            found.append(_named(a[0].take(pa.array(here)), b[0], _best(_ranked(alike, np.arange(len(b[0])), len(b[0])), n)))
        if one != other:
            found.append(_named(b[0], a[0], best_of_b))
    schema = pa.schema({"trust": pa.string(), "peer": pa.string(), "similarity": pa.float64()})
    return pa.Table.from_batches(found, schema)


def _profiles(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Trusts by code, the length of their profiles, and trust, chemical and items of each entry, by trust."""
    coded = rows["trust"].combine_chunks().dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    places = np.empty(len(order), dtype=np.int64)
    places[order.to_numpy()] = np.arange(len(order))
    trusts, items = places[coded.indices.to_numpy()], rows["items"].to_numpy().astype(float)
    by_trust = np.argsort(trusts, kind="stable")
    lengths = np.sqrt(np.bincount(trusts, items * items, len(order)))
    return coded.dictionary.take(order), lengths, trusts[by_trust], rows["place"].to_numpy()[by_trust], items[by_trust]


def _similarities(a: tuple, b: tuple, chemicals: int):
    """Cosines in millionths between some trusts of ``a`` after others and all of ``b``, with the place of the first."""
    names, lengths, trusts, used, items = a
    _, b_lengths, b_trusts, b_used, b_items = b
    users = np.bincount(b_used, minlength=chemicals)
    common = np.argsort(-users, kind="stable")[:_MOST_COMMON]
    common = common[users[common] * _COMMON_ONE_IN >= len(b_lengths)]
    column = np.full(chemicals, -1)
    column[common] = np.arange(len(common))
    matrix = np.zeros((len(common), len(b_lengths)))
    dense = column[b_used] >= 0
    matrix[column[b_used[dense]], b_trusts[dense]] = b_items[dense]
    by_chemical = np.argsort(b_used, kind="stable")
    b_trusts, b_items, starts = b_trusts[by_chemical], b_items[by_chemical], np.cumsum(users) - users
    for first in range(0, len(names), _TRUSTS_AT_ONCE):
        last = min(first + _TRUSTS_AT_ONCE, len(names))
        entries = slice(*np.searchsorted(trusts, (first, last)))
        row, chemical, weight = trusts[entries] - first, used[entries], items[entries]
        dense = column[chemical] >= 0
        mine = np.zeros((last - first, len(common)))
        mine[row[dense], column[chemical[dense]]] = weight[dense]
        dots = mine @ matrix
        rare = np.flatnonzero(~dense & (users[chemical] > 0))
        for some in np.array_split(rare, 1 + users[chemical[rare]].sum() // _PRODUCTS_AT_ONCE):
            shared = users[chemical[some]]
            entry = np.repeat(some, shared)
            at = np.arange(len(entry)) + np.repeat(starts[chemical[some]] - np.cumsum(shared) + shared, shared)
            np.add.at(dots.reshape(-1), row[entry] * len(b_lengths) + b_trusts[at], weight[entry] * b_items[at])
        yield first, np.floor(dots / (lengths[first:last, None] * b_lengths) * _SCALE + 0.5).astype(np.int64)


def _ranked(alike: np.ndarray, peers: np.ndarray, size: int) -> np.ndarray:
    """Similarity and place of each peer in one number, larger for the better peer; 0 for those with nothing in common."""
    return np.where(alike > 0, alike * size + (size - 1 - peers), 0)


def _best(ranked: np.ndarray, n: int) -> np.ndarray:
    return ranked if ranked.shape[1] <= n else np.partition(ranked, ranked.shape[1] - n, axis=1)[:, ranked.shape[1] - n :]


def _named(trusts: pa.Array, peers: pa.Array, best: np.ndarray) -> pa.RecordBatch:
    """A row per trust and peer, taken from the numbers that ``_ranked`` made."""
    trust, place = np.nonzero(best)
    alike, peer = np.divmod(best[trust, place], len(peers))
    columns = [trusts.take(pa.array(trust)), peers.take(pa.array(len(peers) - 1 - peer)), pa.array(alike / _SCALE)]
    return pa.record_batch(columns, names=["trust", "peer", "similarity"])
