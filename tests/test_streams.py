"""Streams, once all input is processed, equal the batch jobs over the whole tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from rxlens import jobs
from tests.oracle import as_multiset


def same(a, b):
    assert a.columns == b.columns
    assert as_multiset([tuple(r) for r in a.collect()]) == as_multiset([tuple(r) for r in b.collect()])


def test_streamed_fact_equals_batch_fact(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    same(jobs.streaming_fact_build(spark, d), jobs.prescribing_fact(spark, d))


def test_streamed_trend_equals_batch_trend(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    same(jobs.streaming_monthly_totals(spark, d), jobs.monthly_totals(spark, d))


def test_streamed_landing_month_equals_batch(spark, data_root):
    d = os.path.join(data_root, "odd")
    same(jobs.streaming_latest_landed_month(spark, d), jobs.latest_landed_month(spark, d))


def test_requests_answered_on_arrival_equal_batch_rankings(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    streamed = jobs.request_reports_on_arrival(spark, d).drop("batch_id")
    same(streamed, jobs.request_top_products(spark, d))


def test_refresh_on_landing_rebuilds_once(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    decisions = jobs.refresh_on_landing(spark, d).collect()
    assert len(decisions) == 1 and decisions[0]["rebuilt"] is True
