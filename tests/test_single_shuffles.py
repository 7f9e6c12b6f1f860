"""Steps over the whole fact shuffle its rows once."""

import datetime as dt
from decimal import Decimal

from rxlens.operators import quality
from rxlens.operators.fact import fact_by_month
from rxlens.operators.month_changes import month_changes
from rxlens.sources import schemas

LINES = (
    "month date, bnf_name string, bnf_code string, _raw_category string, bnf_chapter string, hospital string, "
    "total_quantity double, total_items bigint, total_actual_cost decimal(18,5)"
)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_the_fact_is_ranged_and_summed_in_one_shuffle(spark):
    rows = [(dt.date(2024, 1 + i % 3, 1), f"p{i % 4}", f"c{i % 4}", None, "x", "h", 1.0, 1, Decimal(1)) for i in range(24)]
    fact = fact_by_month(spark.createDataFrame(rows, LINES))
    assert shuffles(fact) == 1
    assert sorted(r["items"] for r in fact.collect()) == [2] * 12


def test_lines_of_a_product_travel_together_to_the_fact(spark):
    lines = [(dt.date(2024, 1 + i % 9, 1), f"product {i * 7919 % 500}", f"code {i * 7919 % 500}", None, "x", f"h{i % 11}", 1.0, 1, Decimal(1)) for i in range(5000)]
    plan = fact_by_month(spark.createDataFrame(lines, LINES))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [bnf_code#" in plan.split("Exchange rangepartitioning")[1]


def test_months_are_compared_in_one_shuffle_of_the_rows(spark):
    month, other = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    default = "No Controlled Drug Status"
    line = lambda month, category, quantity: (month, "p", "c", category, "x", "h", quantity, 1, Decimal(1))
    # A missing category and the text shown for it give two rows that differ in quantity alone.
    lines = spark.createDataFrame([line(m, c, q) for m in (month, other) for c, q in ((None, 1.0), (default, 2.0))], LINES)
    stored = [(month, 2.0), (month, 1.0 + 1e-12), (other, 1.0), (other, 1.0)]
    stored = spark.createDataFrame([(m, "p", "c", default, "x", "h", q, 1, Decimal(1)) for m, q in stored], schemas.PRESCRIBING)
    changes = month_changes(stored.select(*schemas.FACT_COLUMNS), lines)
    # The second shuffle carries one row a month and task.
    assert shuffles(changes) == 2
    assert {r["month"]: (r["action"], r["stored_items"], r["current_items"]) for r in changes.collect()} == {
        month: ("unchanged", 2, 2), other: ("changed", 2, 2)
    }


def test_tasks_that_look_for_repeated_lines_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_LINES", 10, raising=False)
    rows = [(202401, f"c{i % 99}", None, "h", 1.5, i % 99, None) for i in range(100)]
    found = quality.duplicate_raw_rows(spark.createDataFrame(rows, schemas.RAW_RX))
    assert shuffles(found) == 1 and found.rdd.getNumPartitions() == 11
    assert [(r["bnf_code"], r["copies"]) for r in found.collect()] == [("c0", 2)]
