"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rxlens import jobs


def test_distinct_counts_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    fact = jobs.prescribing_fact(spark, d)
    exact = {
        r["month"]: (r["p"], r["h"])
        for r in fact.groupBy("month").agg(F.count_distinct("bnf_name").alias("p"), F.count_distinct("hospital").alias("h")).collect()
    }
    for r in jobs.approx_distinct_products_per_month(spark, d).collect():
        p, h = exact[r["month"]]
        assert abs(r["products"] - p) <= 0.05 * p
        assert abs(r["hospitals"] - h) <= 0.05 * h


def test_heavy_products(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    fact = jobs.prescribing_fact(spark, d)
    total = fact.agg(F.sum("items")).first()[0]
    exact = {r["bnf_name"]: r["f"] for r in fact.groupBy("bnf_name").agg(F.sum("items").alias("f")).collect() if r["bnf_name"]}
    got = {r["bnf_name"]: r["est_items"] for r in jobs.approx_top_products(spark, d).collect()}
    for name, f in exact.items():
        if f >= 0.01 * total:
            assert name in got
    for name, est in got.items():
        assert exact[name] >= 0.005 * total
        assert abs(est - exact[name]) <= 0.005 * total


def test_trust_count_estimate(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    exact = {r["request_id"]: r["trust_count"] for r in jobs.request_report_summary(spark, d).collect()}
    for r in jobs.approx_trust_count(spark, d).collect():
        n = exact[r["request_id"]]
        if n <= 1:
            assert r["est_trust_count"] == n
        else:
            assert abs(r["est_trust_count"] - n) <= 0.05 * n
