"""Plan shapes that matter at scale: no nested loops over the lines, no Python, pushed filters."""

from __future__ import annotations

import contextlib
import io
import os

from rxlens import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scope_semi_join_is_a_hash_join(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(jobs.monthly_totals(spark, d))
    assert "NestedLoopJoin" not in text
    assert "CartesianProduct" not in text
    assert "HashJoin" in text


def test_no_python_in_the_hot_path(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for name in ["product_detail", "request_top_products", "monthly_totals_per_trust", "build_prescribing_fact"]:
        text = plan_text(getattr(jobs, name)(spark, d))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_window_reaches_the_scan_as_a_period_filter(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = plan_text(jobs.product_detail(spark, d))
    assert "PushedFilters: [IsNotNull(period), GreaterThanOrEqual(period,2019" in text or "GreaterThanOrEqual(period,202" in text


def test_scope_without_broadcast_gives_the_same_rows(spark, data_root):
    from rxlens.operators import scope as scope_ops
    from rxlens.plans.broadcast import bounded_broadcast
    from rxlens.workspace import Workspace
    from tests.oracle import as_multiset

    ws = Workspace(spark, os.path.join(data_root, "sf0.001"))
    matched = scope_ops.hospitals_in_scope(ws.raw_hospitals, ws.scope_all)
    lines = ws.lines()
    within = as_multiset([tuple(r) for r in scope_ops.in_scope(lines, bounded_broadcast(matched)).collect()])
    # over the bound no hint is added; with Spark's own size-based broadcast off too, the join shuffles
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        over_bound = scope_ops.in_scope(lines, bounded_broadcast(matched, max_rows=0))
        assert "BroadcastHashJoin LeftSemi" not in plan_text(over_bound)
        assert as_multiset([tuple(r) for r in over_bound.collect()]) == within
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_dictionaries_over_the_file_size_limit_do_not_shuffle_the_lines(spark, data_root):
    from rxlens.workspace import Workspace

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(Workspace(spark, os.path.join(data_root, "sf0.001")).lines())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("BroadcastHashJoin") and "SortMergeJoin" not in text
