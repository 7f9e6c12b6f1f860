"""Forecasts of trusts' costs, against plain Python, hand-worked rows and last year's cost repeated."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from rxlens import jobs
from rxlens.operators.trends import spend_forecast

MONTHLY = "ods_code string, month date, items bigint, actual_cost decimal(38,5)"


def month(n):
    """The ``n``-th month from January 2020 on."""
    return dt.date(2020 + n // 12, n % 12 + 1, 1)


def rows_of(table):
    rows = table.collect()
    got = {(r.ods_code, r.month): r for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_beats_repeating_last_year(spark, data_root, name):
    folder = os.path.join(data_root, name)
    cost = defaultdict(float)
    for r in jobs.monthly_totals_per_trust(spark, folder).collect():
        cost[r.ods_code, r.month] = float(r.actual_cost or 0)
    got = rows_of(jobs.spend_forecast(spark, folder))
    last = jobs.date_bounds(spark, folder).first().max_month
    number = last.year * 12 + last.month - 1
    months = [dt.date(n // 12, n % 12 + 1, 1) for n in range(number - 11, number + 13)]
    assert set(got) == {(trust, m) for trust, _ in cost for m in months}
    tests = [r for r in got.values() if r.is_test]
    assert {r.month for r in tests} == set(months[:12])
    assert all(float(r.actual_cost) == cost[r.ods_code, r.month] for r in tests)
    assert all(r.actual_cost is None for r in got.values() if not r.is_test)
    error = sum(abs(r.forecast - float(r.actual_cost)) for r in tests)
    assert error < sum(abs(cost[r.ods_code, r.month.replace(year=r.month.year - 1)] - float(r.actual_cost)) for r in tests)


def test_seasons_and_levels(spark):
    # Every December costs three times as much as another month; B costs twice what A does and opens late.
    season = lambda n: 3 if n % 12 == 11 else 1
    rows = [("A", month(n), 1, Decimal(100 * season(n))) for n in range(48)]
    rows += [("B", month(n), 1, Decimal(200 * season(n))) for n in range(24, 48)]
    got = rows_of(spend_forecast(spark.createDataFrame(rows, MONTHLY), month(47)))
    assert len(got) == 48
    assert all(got["A", month(n)].forecast == pytest.approx(100 * season(n), rel=0.2) for n in range(36, 60))
    assert all(got["B", month(n)].forecast == pytest.approx(200 * season(n), rel=0.2) for n in range(36, 60))


def test_the_test_year_is_not_looked_at(spark):
    rows = [("A", month(n), 1, Decimal(n)) for n in range(48)]
    other = [(*r[:3], Decimal(9999)) if r[1] >= month(36) else r for r in rows]
    first, second = (rows_of(spend_forecast(spark.createDataFrame(x, MONTHLY), month(47))) for x in (rows, other))
    tests = [("A", month(n)) for n in range(36, 48)]
    assert [first[k].forecast for k in tests] == [second[k].forecast for k in tests]
    assert sum(first[k].forecast for k in tests) == pytest.approx(12 * sum(range(12, 36)) / 24)


def test_odd_histories(spark):
    rows = [("NEW", month(47), 1, Decimal(60)), ("NULL", month(10), 1, None), ("BACK", month(30), 1, Decimal(-500))]
    got = rows_of(spend_forecast(spark.createDataFrame(rows, MONTHLY), month(47)))
    assert len(got) == 72 and all(r.forecast == r.forecast and abs(r.forecast) < 1e6 for r in got.values())
    assert {r.forecast for r in got.values() if r.ods_code == "NULL"} == {0.0}
    assert {r.forecast for r in got.values() if r.ods_code == "NEW" and r.is_test} == {0.0}
    assert spend_forecast(spark.createDataFrame([], MONTHLY), None).count() == 0
