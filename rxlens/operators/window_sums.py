"""What many requests ask of one share of the lines: best products, hospitals that occur, or a product's hospitals.

The dispensing lines reach a task grouped by product or by hospital name, and
with them every request. Lines are added up once for each set of organisations,
month by month, so that a request reads its totals off two months however long
its window is. Only answers leave the task, and no line is copied for a request.

Whether a filter is on depends on the whole detail of a request, of which a share
sees a part. A share that has a chosen value knows that the filter is on. One
that has none answers as if it were off, and says so in ``narrowed`` (2 for the
category filter, 1 for the chapters) and ``named``. If another share did find a
chosen value, that answer is void, and rightly so: the share has nothing to show.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_EPOCH = dt.date(1970, 1, 1)
# Rows that leave a task at once: small batches would each wait for the one before.
_BATCH_ROWS = 50_000
_MONEY = pa.decimal128(38, 5)
_FILTERS = {"cd_categories": "cd_category", "chapters": "bnf_chapter", "bnf_names": "bnf_name"}


def best_products(lines: pa.Table, groups: pa.Table) -> pa.Table:
    """Each request's ``top_n`` products among those of ``lines``, with their items and cost; one null if it has none."""
    found, names = [], []
    if lines.num_rows:
        _, names = _codes(lines["bnf_name"])
        values = [pc.fill_null(lines["items"], 0).to_numpy(), _units(lines["actual_cost"])]
        for request, state, places, (items, cost) in _answers(lines, groups, "bnf_name", values):
            places, starts = np.unique(places, return_index=True)
            sums = [np.add.reduceat(v, starts) if len(starts) else v for v in (items, cost)]
            best = _largest(sums[1 if request["sort_by"] == "Cost" else 0], request["top_n"])
            found.append((request["request_id"], state, places[best], sums[0][best], sums[1][best]))
    rows = [(key, *state, name, *sums) for key, state, *best in found for name, *sums in (zip(*best) if len(best[0]) else [(None, None, None)])]
    keys, narrowed, named, places, items, cost = zip(*rows) if rows else [()] * 6
    return pa.table({
        "request_id": pa.array(keys, _key_type(groups)), "narrowed": pa.array(narrowed, pa.int32()), "named": pa.array(named, pa.int32()),
        "bnf_name": pa.array([None if i is None else names[i] for i in places], pa.string()), "items": pa.array(items, pa.int64()),
        "actual_cost": _money(np.array([c or 0 for c in cost], dtype=object)),
    })


def hospitals_counted(lines: pa.Table, groups: pa.Table) -> pa.Table:
    """How many hospital names of ``lines`` have a row for each request."""
    found = [(r["request_id"], *state, len(np.unique(places))) for r, state, places, _ in _answers(lines, groups, "hospital", [])]
    keys, *numbers = zip(*found) if found else [()] * 4
    numbers = {name: pa.array(n, kind) for name, n, kind in zip(("narrowed", "named", "hospitals"), numbers, (pa.int32(), pa.int32(), pa.int64()))}
    return pa.table({"request_id": pa.array(keys, _key_type(groups)), **numbers})


def hospitals_seen(lines: pa.Table, groups: pa.Table) -> pa.Table:
    """Each request with every hospital name of ``lines`` that has a row for it."""
    key, names = _key_type(groups), pa.array(_codes(lines["hospital"])[1] if lines.num_rows else [], pa.string())
    schema = pa.schema({"request_id": key, "narrowed": pa.int32(), "named": pa.int32(), "hospital": pa.string()})
    batches = []
    for request, state, places, _ in _answers(lines, groups, "hospital", []):
        places = np.unique(places)
        same = [pa.repeat(pa.scalar(v, kind), len(places)) for v, kind in zip((request["request_id"], *state), schema.types)]
        batches.append(pa.record_batch([*same, names.take(pa.array(places))], schema=schema))
    return pa.Table.from_batches(batches, schema).combine_chunks()


def product_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of every request for each product it ranks, largest first.

    Lines come with a null ``asked``; the other rows hold the classes of a scope
    group and the ranked products that requests of that group ask for. Answers
    leave the task as they are found, so many large ones need little memory.
    """
    waiting, rows = [], 0
    for answer in _product_answers(pa.Table.from_batches(batches)):
        waiting.append(answer)
        rows += answer.num_rows
        if rows >= _BATCH_ROWS:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, rows = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def _product_answers(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """One batch per request and ranked product that has rows here (see ``product_rows``)."""
    is_line = pc.is_null(table["asked"])
    lines, groups = table.filter(is_line).drop_columns(["asked", "classes"]), table.filter(pc.invert(is_line))
    if not lines.num_rows or not groups.num_rows:
        return
    texts = {c: _codes(lines[c]) for c in ("bnf_name", "display", "cd_category", "bnf_chapter", "hospital")}
    # Nulls come last in every order of names, so their place is after all others.
    keys = {c: np.where(codes < 0, len(values), codes) for c, (codes, values) in texts.items()}
    order = np.lexsort([keys[c] for c in ("hospital", "bnf_chapter", "cd_category", "display", "bnf_name")])
    keys = {c: codes[order] for c, codes in keys.items()}
    shown = {c: pa.array([*texts[c][1], None], pa.string()) for c in ("display", "cd_category", "bnf_chapter")}
    places = {c: {v: i for i, v in enumerate(texts[c][1])} for c in texts}
    months, classes = lines["month"].cast(pa.int32()).to_numpy()[order], lines["class"].to_numpy()[order]
    measures = []
    for column, values in (("actual_cost", _units(lines["actual_cost"])), ("items", pc.fill_null(lines["items"], 0).to_numpy())):
        measures.append((values[order], lines[column].is_valid().to_numpy()[order]))
    for wanted, asked in zip(groups["classes"], groups["asked"]):
        in_group = np.isin(classes, wanted.values.to_numpy())
        for pick in asked.as_py():
            name = places["bnf_name"].get(pick["bnf_name"])
            if name is None:
                continue
            start, end = np.searchsorted(keys["bnf_name"], (name, name + 1))
            first, last = ((pick[day] - _EPOCH).days for day in ("window_start", "window_end"))
            keep = in_group[start:end] & (months[start:end] >= first) & (months[start:end] <= last)
            for chosen in ("cd_categories", "chapters"):
                if pick[chosen] is not None:
                    column = _FILTERS[chosen]
                    keep &= _chosen(pick[chosen], places[column])[keys[column][start:end]]
            rows = start + np.flatnonzero(keep)
            if not len(rows):
                continue
            new = np.zeros(len(rows), dtype=bool)
            new[0] = True
            for column in ("display", "cd_category", "bnf_chapter", "hospital"):
                new[1:] |= np.diff(keys[column][rows]) != 0
            starts = np.flatnonzero(new)
            sums = [(np.add.reduceat(v[rows], starts), np.logical_or.reduceat(known[rows], starts)) for v, known in measures]
            by, other = sums if pick["sort_by"] == "Cost" else sums[::-1]
            at = rows[starts]
            # Rows are in order of category and chapter already, and equal ones keep their order.
            best = np.lexsort([*_descending(*other), keys["display"][at], *_descending(*by)])
            texts_out = [shown[c].take(pa.array(keys[c][at][best])) for c in ("display", "cd_category", "bnf_chapter")]
            (cost, cost_known), (items, items_known) = sums
            yield pa.record_batch({
                "request_id": pa.repeat(pa.scalar(pick["request_id"], _key_type(groups)), len(best)),
                "product_rank": pa.repeat(pa.scalar(pick["product_rank"], pa.int32()), len(best)),
                "bnf_name": pa.repeat(pa.scalar(pick["bnf_name"], pa.string()), len(best)),
                "row_rank": pa.array(np.arange(1, len(best) + 1, dtype=np.int32)),
                **dict(zip(("hospital", "cd_category", "bnf_chapter"), texts_out)),
                "actual_cost": pc.if_else(pa.array(cost_known[best]), _money(cost[best]), pa.scalar(None, _MONEY)),
                "items": pa.array(items[best], pa.int64(), mask=~items_known[best]),
            })


def _key_type(groups: pa.Table) -> pa.DataType:
    return groups.schema.field("asked").type.value_type.field("request_id").type if groups.num_columns else pa.null()


def _codes(column: pa.ChunkedArray) -> tuple[np.ndarray, list]:
    """Places of the values among the distinct ones in binary order; a null has place -1."""
    coded = column.combine_chunks().dictionary_encode()
    values = coded.dictionary.to_pylist()
    order = sorted(range(len(values)), key=values.__getitem__)
    places = np.empty(len(values) + 1, dtype=np.int64)
    places[order], places[-1] = np.arange(len(values)), -1
    return places[pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False)], [values[i] for i in order]


def _units(column: pa.ChunkedArray) -> np.ndarray:
    """Decimals as whole numbers of their last place: 64-bit ones if no sum of them can overflow, else Python's."""
    column = column.combine_chunks()
    words = np.frombuffer(column.buffers()[1], dtype=np.int64).reshape(-1, 2)[column.offset : column.offset + len(column)]
    words = np.where(column.is_null().to_numpy(zero_copy_only=False)[:, None], 0, words)
    low, high = words[:, 0].copy(), words[:, 1]
    if np.array_equal(high, low >> 63) and np.abs(low.astype(float)).sum() < 2**62:
        return low
    return high.astype(object) * 2**64 + low.view(np.uint64).astype(object)


def _money(units: np.ndarray) -> pa.Array:
    """The decimals that ``_units`` took apart."""
    if units.dtype == object:
        words = np.frombuffer(b"".join(int(u).to_bytes(16, "little", signed=True) for u in units), dtype=np.int64)
    else:
        words = np.stack((units, units >> 63), axis=1)
    return pa.Array.from_buffers(_MONEY, len(units), [None, pa.py_buffer(np.ascontiguousarray(words))])


def _descending(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys, the weightier one last: larger values first, unknown ones at the end."""
    if values.dtype == object:
        values = np.unique(values, return_inverse=True)[1]
    return -values, ~known


def _chosen(choices: list, places: dict) -> np.ndarray:
    """Which places are among the choices. The last one stands for null, which nobody can choose."""
    passes = np.zeros(len(places) + 1, dtype=bool)
    passes[[places[c] for c in choices if c in places]] = True
    return passes


def _distinct(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``size``, in order, and the place of each value among them."""
    if len(values) * 8 < size:
        return np.unique(values, return_inverse=True)
    used = np.zeros(size, dtype=bool)
    used[values] = True
    return np.flatnonzero(used), (np.cumsum(used) - 1)[values]


def _up_to_month(cells: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Sums of the values per month and kind of row, each month with all before it; the first line is 0."""
    sums = np.zeros((shape[0] + 1) * shape[1], dtype=values.dtype)
    np.add.at(sums, cells + shape[1], values)
    sums = sums.reshape(-1, shape[1])
    return np.cumsum(sums, axis=0, out=sums)


def _answers(lines: pa.Table, groups: pa.Table, by: str, values: list[np.ndarray]) -> Iterator[tuple[dict, tuple[int, int], np.ndarray, list]]:
    """Every request with a row here, the filters that are on, and, per kind of row that passes them, its place in ``by`` and its sums.

    Rows of one kind differ only in month, organisation and measures. Places
    ascend; rows without a value of ``by`` decide about filters, but are left out.
    """
    if not lines.num_rows:
        return
    coded = {c: _codes(lines[c]) for c in {by, *_FILTERS.values()}}
    key = coded[by][0] + 1
    for column in _FILTERS.values():
        key = key * (len(coded[column][1]) + 1) + coded[column][0] + 1
    _, one, kinds = np.unique(key, return_index=True, return_inverse=True)
    choices = {c: {v: i for i, v in enumerate(values)} for c, (_, values) in coded.items()}
    months, month = np.unique(lines["month"].cast(pa.int32()).to_numpy(), return_inverse=True)
    classes = lines["class"].to_numpy()
    by_class = np.argsort(classes, kind="stable")
    known, starts = np.unique(classes[by_class], return_index=True)
    ends = np.append(starts[1:], len(classes))
    for wanted, asked in zip(groups["classes"], groups["asked"]):
        at = np.flatnonzero(np.isin(known, wanted.values.to_numpy()))
        if not len(at):
            continue
        rows = np.concatenate([by_class[starts[i] : ends[i]] for i in at])
        here, kind = _distinct(kinds[rows], len(one))
        cells, shape = month[rows] * len(here) + kind, (len(months), len(here))
        seen = _up_to_month(cells, np.ones(len(rows), dtype=np.int32), shape)
        sums = [_up_to_month(cells, v[rows], shape) for v in values]
        codes = {c: coded[c][0][one[here]] for c in coded}
        for request in asked.as_py():
            first = np.searchsorted(months, (request["window_start"] - _EPOCH).days)
            last = np.searchsorted(months, (request["window_end"] - _EPOCH).days, side="right")
            if first >= last:
                continue
            inside = keep = seen[last] > seen[first]
            if not inside.any():
                continue
            on = dict.fromkeys(_FILTERS, 0)
            for chosen, column in _FILTERS.items():
                if request[chosen]:
                    passes = _chosen(request[chosen], choices[column])[codes[column]]
                    if (passes & (inside if chosen == "bnf_names" else keep)).any():
                        keep, on[chosen] = keep & passes, 1
            kept = np.flatnonzero(keep & (codes[by] >= 0))
            yield request, (2 * on["cd_categories"] + on["chapters"], on["bnf_names"]), codes[by][kept], [s[last][kept] - s[first][kept] for s in sums]


def _largest(totals: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` largest totals, of equal ones the first."""
    if n <= 0 or len(totals) <= n:
        return np.arange(len(totals) if n > 0 else 0)
    least = np.partition(totals, len(totals) - n)[len(totals) - n]
    above = np.flatnonzero(totals > least)
    return np.concatenate((above, np.flatnonzero(totals == least)[: n - len(above)]))
