"""Present products and trusts, and what is compared by them, against plain Python over the same lines."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from rxlens import jobs
from rxlens.workspace import Workspace
from tests.edge_tables import write_edge_tables

D = dt.date


@pytest.fixture(scope="module", params=["odd", "edge"])
def folder(request, spark, data_root, tmp_path_factory):
    if request.param == "edge":
        return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))
    return os.path.join(data_root, request.param)


def end_of(links, code):
    """The end of a chain of links; None for a cycle."""
    seen = {code}
    while code in links:
        code = links[code]
        if code in seen:
            return None
        seen.add(code)
    return code


def strip(text):
    return re.sub(r"^\s+|\s+$", "", text)


def raw_lines(spark, folder):
    """Month, present product and row of every line."""
    ws, links = Workspace(spark, folder), {}
    for r in ws.sources.bnf_map.collect():
        current = strip(r.current_bnf_code)
        links[r.former_bnf_code] = max(links.get(r.former_bnf_code, current), current)
    for r in jobs.raw_since_cutoff(spark, folder).collect():
        final = end_of(links, r.bnf_code) if r.bnf_code in links else None
        yield r.month, final or strip(r.bnf_code), r


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def alike(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6))


def same_rows(got, expected):
    assert set(got) == set(expected)
    assert all(alike(x, y) for key in got for x, y in zip(got[key], expected[key]))


def test_product_history(spark, folder):
    groups, names = defaultdict(list), defaultdict(list)
    for month, product, r in raw_lines(spark, folder):
        groups[month, product].append(r)
        names[product] += [r.bnf_name] if r.bnf_name is not None else []
    listed = {r.presentation_code: r.presentation for r in Workspace(spark, folder).sources.bnf.orderBy("presentation").collect()}
    expected = {
        (month, product): (
            listed.get(product) or max(names[product], key=str.encode, default=None), total(r.total_quantity for r in rows),
            total(r.total_items for r in rows), total(r.total_actual_cost for r in rows), len({r.bnf_code for r in rows}),
        )
        for (month, product), rows in groups.items()
    }
    got = jobs.product_history(spark, folder).collect()
    same_rows({tuple(r)[:2]: tuple(r)[2:] for r in got}, expected)
    assert len(got) == len(expected)


def test_cost_change_adds_up(spark, folder):
    history = jobs.product_history(spark, folder).collect()
    last = max(r.month for r in history)
    age = lambda month: (last.year - month.year) * 12 + last.month - month.month
    years = [[r for r in history if age(r.month) // 12 == year] for year in (0, 1)]
    got = {r.bnf_code: r for r in jobs.cost_change_drivers(spark, folder).collect()}
    assert set(got) == {r.bnf_code for year in years for r in year}
    after, before = (sum(r.actual_cost or 0 for r in year) for year in years)
    assert sum(r.cost_change for r in got.values()) == after - before
    for r in got.values():
        seen = tuple(any(h.bnf_code == r.bnf_code for h in year) for year in years)
        assert r.status == {(True, True): "continued", (True, False): "new", (False, True): "gone"}[seen]
        if r.quantity_before > 0 and r.quantity_after > 0:
            price = float(r.cost_before) / r.quantity_before
            assert alike(r.volume_effect, (r.quantity_after - r.quantity_before) * price)
            assert alike(r.volume_effect + r.price_effect, float(r.cost_change))
        else:
            assert r.volume_effect is None and r.price_effect is None


def test_present_day_fact_and_standing(spark, folder):
    opened = {r.ods_code for r in jobs.open_org_names(spark, folder).collect()}
    codes = {r.ods_code for r in jobs.organisation_status(spark, folder).collect()}
    links = {r.predecessor: r.successor for r in jobs.successor_map(spark, folder).collect()}

    def trust(hospital):
        owners = [c for c in codes if hospital is not None and hospital.startswith(c)]
        owner = max(owners, key=len, default=hospital)
        return (end_of(links, owner) or owner) if owner in links and owner not in opened else owner

    groups = defaultdict(list)
    for month, product, r in raw_lines(spark, folder):
        groups[month, trust(r.hospital_trust_code), product].append(r)
    expected = {
        key: (len(rows), total(r.total_quantity for r in rows), total(r.total_items for r in rows), total(r.total_actual_cost for r in rows))
        for key, rows in groups.items()
    }
    got = jobs.present_day_fact(spark, folder).collect()
    same_rows({tuple(r)[:3]: tuple(r)[3:] for r in got}, expected)

    kept = {k: v for k, v in expected.items() if k[1] in opened and v[2] is not None and v[3] is not None}
    items, cost = Counter(), Counter()
    for (month, _, product), (_, _, n, c) in kept.items():
        items[month, product] += n
        cost[month, product] += c
    standing = defaultdict(lambda: [0, 0.0])
    for (month, code, product), (_, _, n, c) in kept.items():
        if items[month, product] > 0:
            standing[month, code][0] += c
            standing[month, code][1] += n * float(cost[month, product]) / items[month, product]
    found = {(r.month, r.trust_code): r for r in jobs.trust_cost_standing(spark, folder).collect()}
    same_rows({k: (r.actual_cost, r.expected_cost) for k, r in found.items()}, standing)
    for (month, _), r in found.items():
        if r.cost_ratio is None:
            assert r.expected_cost <= 0 and r.percentile is None
            continue
        others = [o.cost_ratio for (m, _), o in found.items() if m == month and o is not r and o.cost_ratio is not None]
        assert alike(r.percentile, 100 * sum(o < r.cost_ratio for o in others) / len(others) if others else 0.0)


def test_trust_peers(spark, folder):
    ws = Workspace(spark, folder)
    scopes = defaultdict(list)
    for r in ws.trust_scopes.collect():
        scopes[r.trust].append(r.ods_code)
    use, sums = defaultdict(Counter), defaultdict(lambda: [0, 0])
    fact = [r for r in ws.fact().collect() if r.hospital is not None]
    for code, scope in scopes.items():
        for r in fact:
            if r.hospital.startswith(tuple(scope)):
                use[code][r.bnf_code[:9]] += r["items"] or 0
                sums[code][0] += r.actual_cost or 0
                sums[code][1] += r["items"] or 0
    use = {t: {c: n for c, n in u.items() if n > 0} for t, u in use.items()}
    length = {t: math.sqrt(sum(n * n for n in u.values())) for t, u in use.items()}
    per_item = lambda t: float(sums[t][0]) / sums[t][1]
    got = defaultdict(dict)
    for r in jobs.trust_peers(spark, folder).collect():
        got[r.ods_code][r.peer_rank] = r
    for t in use:
        cosine = {o: round(sum(n * use[o].get(c, 0) for c, n in use[t].items()) / length[t] / length[o], 6) for o in use if o != t and length[t] and length[o]}
        best = sorted((-s, o) for o, s in cosine.items() if s > 0)[:10]
        assert [(r.similarity, r.peer_code) for _, r in sorted(got.pop(t, {}).items()) if alike(r.cost_per_item, per_item(t)) and alike(r.peer_cost_per_item, per_item(r.peer_code))] == [(-s, o) for s, o in best]
    assert not got


def test_trust_peers_are_the_same_in_any_number_of_blocks(spark, folder, monkeypatch):
    whole = {tuple(r) for r in jobs.trust_peers(spark, folder).collect()}
    monkeypatch.setattr("rxlens.operators.comparison.BLOCK_TRUSTS", 4)
    assert {tuple(r) for r in jobs.trust_peers(spark, folder).collect()} == whole


def test_every_level_equals_its_own_trend(spark, folder):
    got = defaultdict(set)
    for r in jobs.monthly_totals_every_level(spark, folder).collect():
        got[r.level, r.value].add(tuple(r)[2:])
    assert got["all", "all"] == {tuple(r) for r in jobs.monthly_totals(spark, folder).collect()}
    per_trust = defaultdict(set)
    for r in jobs.monthly_totals_per_trust(spark, folder).collect():
        per_trust["trust", r.ods_code].add(tuple(r)[1:])
    assert {k: v for k, v in got.items() if k[0] == "trust"} == per_trust
    from rxlens.operators.selection import Selection

    for level in ("region", "icb"):
        value = min(v for k, v in got if k == level)
        trend = jobs.selection_report(spark, folder, Selection(**{f"{level}s": (value,)}))["trend"]
        assert {tuple(r)[1:] for r in trend.collect()} == got[level, value]


def test_distinct_counts_of_any_period(spark, folder):
    months = defaultdict(lambda: (set(), set()))
    for r in jobs.prescribing_fact(spark, folder).collect():
        for values, value in zip(months[r.month], (r.bnf_name, r.hospital)):
            values |= {value} - {None}
    got = jobs.approx_distinct_any_period(spark, folder).collect()
    assert len(got) == len(months) * (len(months) + 1) // 2
    for r in got:
        spans = [months[m] for m in months if r.first_month <= m <= r.last_month]
        for place, estimate in enumerate((r.products, r.hospitals)):
            exact = len(set().union(*[s[place] for s in spans]))
            assert abs(estimate - exact) <= 0.05 * exact


def test_savings_from_generics(spark, tmp_path):
    from tests.edge_tables import _rx

    generic, brand = "0407020Q0AAABAB", "0407020Q0BBACAB"
    rows = [
        _rx(202001, generic, "MORPH", "RAA", 10, 1, "20.00"), _rx(202001, generic, "MORPH", "RBB", 10, 1, "40.00"),
        _rx(202001, brand, "BRAND M", "RAA12", 10, 1, "50.00"), _rx(202001, brand, "BRAND M", "RBB", 10, 1, "10.00"),
        _rx(202001, brand, "BRAND M", "RBB", None, 1, "99.00"), _rx(201909, brand, "BRAND M", "RBB", 5, 1, "99.00"),
        _rx(202001, "0103050P0BBAAAA", "NO GENERIC SOLD", "RBB", 10, 1, "10.00"),
    ]
    folder = write_edge_tables(spark, str(tmp_path / "in"), raw_rows=rows)
    got = {r.hospital: tuple(r)[1:] for r in jobs.generic_switch_savings(spark, folder).collect()}
    # Alpha Annex pays 5 a unit and Beta 1 (its row without a quantity is summed into the same fact row), the generic costs 3.
    assert got["Alpha Annex"] == (generic, 10.0, 50, 3.0, 20.0)
    assert got["Beta"] == (generic, 10.0, 109, 3.0, 79.0)
    assert len(got) == 2
