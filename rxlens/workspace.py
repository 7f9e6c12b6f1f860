"""Shared building blocks for the jobs over one data folder.

A ``Workspace`` reads the inputs once and hands out the DataFrames that many
jobs share: organisation status, succession, scope, hospital labels and the
classified raw lines. Building a job runs a few small eager steps, none of
which touches more than one column of the raw lines:

- ``month_bounds``, a one-row lookup of the fact's first and last month, turned
  into literals so that the window and the scope cut-off reach the Parquet scan
  as plain period comparisons;
- writing small results that feed many joins as tables (``settle``);
- counting derived key sets before broadcasting them (``bounded_broadcast``).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators import fact as fact_ops
from rxlens.operators import organisations as org_ops
from rxlens.operators import report as report_ops
from rxlens.operators import requests as request_ops
from rxlens.operators import scope as scope_ops
from rxlens.operators import trends as trend_ops
from rxlens.functions.codes import NO_CD_STATUS
from rxlens.operators.requests import RID
from rxlens.plans.broadcast import bounded_broadcast, settle
from rxlens.sources import store as store_io
from rxlens.sources import tables

# Dispensing lines that one task holds while it answers all requests.
SHARE_LINES = 500_000


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.sources = tables.read_sources(spark, data_dir, fmt)

    # --- inputs -----------------------------------------------------------
    @cached_property
    def ods(self) -> DataFrame:
        return tables.read_organisations(self.spark, self.data_dir, self.fmt)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.read_requests(self.spark, self.data_dir, self.fmt)

    @cached_property
    def landing(self) -> DataFrame:
        return tables.read_landing_listing(self.spark, self.data_dir, self.fmt)

    # --- the fact -----------------------------------------------------------
    def fact(self, first_period: int | None = None, last_period: int | None = None) -> DataFrame:
        return fact_ops.build_fact(self.sources, first_period, last_period)

    def lines(self, first_period: int | None = None, last_period: int | None = None) -> DataFrame:
        """Classified raw lines (before aggregation) from the cut-off onward."""
        raw = fact_ops.in_periods(self.sources.raw_rx, first_period, last_period)
        return fact_ops.classified_lines(fact_ops.since(raw), self.sources)

    @cached_property
    def line_count(self) -> int:
        return self.sources.raw_rx.count()

    @cached_property
    def month_bounds(self) -> tuple[dt.date | None, dt.date | None]:
        row = fact_ops.fact_month_bounds(self.sources).first()
        return row["min_month"], row["max_month"]

    @property
    def earliest(self):
        return F.lit(self.month_bounds[0]).cast("date")

    @cached_property
    def window(self) -> tuple[dt.date, dt.date] | None:
        return report_ops.window_of(self.month_bounds[1])

    def window_lines(self) -> DataFrame:
        """Classified lines of the default window; empty when the fact is empty."""
        if self.window is None:
            return self.lines().where(F.lit(False))
        start, end = self.window
        lines = self.lines(report_ops.first_period_on_or_after(start), report_ops.last_period_on_or_before(end))
        return lines.where(F.col("month").between(F.lit(start), F.lit(end)))

    # --- organisations ------------------------------------------------------
    @cached_property
    def status(self) -> DataFrame:
        return org_ops.with_closed_date(self.ods)

    @cached_property
    def succession(self) -> DataFrame:
        return org_ops.successor_map(self.status)

    @cached_property
    def open_names(self) -> DataFrame:
        return org_ops.open_org_names(self.status)

    @cached_property
    def edges(self) -> DataFrame:
        return org_ops.successor_edges(self.status, self.earliest)

    @cached_property
    def scope_all(self) -> DataFrame:
        return scope_ops.scope_all(self.status, self.edges)

    @cached_property
    def raw_hospitals(self) -> DataFrame:
        """Distinct raw hospital codes: a superset of the fact's, read from one column."""
        return settle(self.sources.raw_rx.select(F.col("hospital_trust_code").alias("hospital")).distinct())

    @cached_property
    def matched_all(self) -> DataFrame:
        return bounded_broadcast(settle(scope_ops.hospitals_in_scope(self.raw_hospitals, self.scope_all)))

    def scoped(self, df: DataFrame, column: str = "hospital") -> DataFrame:
        return scope_ops.in_scope(df, self.matched_all, column)

    # --- the unselected report ------------------------------------------------
    @cached_property
    def detail(self) -> DataFrame:
        return report_ops.product_detail(self.scoped(self.window_lines()))

    @cached_property
    def labels(self) -> DataFrame:
        return bounded_broadcast(settle(report_ops.hospital_labels(self.raw_hospitals, self.succession, self.open_names)))

    @cached_property
    def labelled(self) -> DataFrame:
        return report_ops.labelled_detail(self.detail, self.labels)

    @cached_property
    def totals(self) -> DataFrame:
        return report_ops.product_totals(self.labelled)

    @cached_property
    def trust_scopes(self) -> DataFrame:
        return scope_ops.trust_scopes(self.status, self.edges)

    @cached_property
    def per_trust_monthly(self) -> DataFrame:
        base = trend_ops.hospital_month_sums(scope_ops.in_scope(self.lines(), self.trust_hospitals))
        monthly = trend_ops.totals_per_key(base, self.trust_hospitals, "trust")
        return monthly.withColumnRenamed("trust", "ods_code")

    @cached_property
    def per_level_monthly(self) -> DataFrame:
        """The monthly trend at every level of the hierarchy, from one pass over the lines."""
        keys = ["level", "value"]
        scopes = settle(scope_ops.level_scopes(self.status, self.edges))
        matched = bounded_broadcast(settle(scope_ops.hospitals_in_scope(self.raw_hospitals, scopes, keys)))
        base = trend_ops.hospital_month_sums(scope_ops.in_scope(self.lines(), matched))
        return trend_ops.totals_per_key(base, matched, *keys)

    @cached_property
    def trust_hospitals(self) -> DataFrame:
        """Each open trust with the hospitals in its scope."""
        return bounded_broadcast(settle(scope_ops.hospitals_in_scope(self.raw_hospitals, self.trust_scopes, ["trust"])))

    def request_set(self, requests: DataFrame | None = None) -> "RequestSet":
        return RequestSet(self, self.requests if requests is None else requests)


class StoredWorkspace(Workspace):
    """The same building blocks over the stored fact and organisations alone.

    Reports then aggregate the fact instead of classifying raw lines again, and
    a range of months reads only the folders of those months.
    """

    def __init__(self, spark: SparkSession, store: str, requests: DataFrame | None = None):
        self.spark = spark
        self.store = store
        self._requests = requests

    @cached_property
    def ods(self) -> DataFrame:
        return store_io.read_ods_mapping(self.spark, self.store)

    @property
    def requests(self) -> DataFrame:
        return self._requests

    def fact(self, first_period: int | None = None, last_period: int | None = None) -> DataFrame:
        rows = store_io.read_fact(self.spark, self.store)
        for period, keep in ((first_period, F.col("month").__ge__), (last_period, F.col("month").__le__)):
            if period is not None:
                rows = rows.where(keep(F.lit(dt.date(period // 100, period % 100, 1))))
        return rows

    def lines(self, first_period: int | None = None, last_period: int | None = None) -> DataFrame:
        """Fact rows in the shape of classified lines; their sums are the same."""
        return self.fact(first_period, last_period).withColumnsRenamed(
            {"cd_category": "_raw_category", "quantity": "total_quantity", "items": "total_items", "actual_cost": "total_actual_cost"}
        )

    @cached_property
    def line_count(self) -> int:
        return self.fact().count()

    @cached_property
    def month_bounds(self) -> tuple[dt.date | None, dt.date | None]:
        return tuple(self.fact().agg(F.min("month"), F.max("month")).first())

    @cached_property
    def raw_hospitals(self) -> DataFrame:
        return settle(self.fact().select("hospital").distinct())


class RequestSet:
    """All saved requests (or any table shaped like them) answered together.

    ``requests`` has the columns of ``report_requests``, one row per request;
    ``request_id`` may be any type that identifies a request.
    """

    def __init__(self, ws: Workspace, requests: DataFrame):
        self.ws = ws
        self.requests = requests

    @cached_property
    def plan(self) -> DataFrame:
        """Each request's valid selection, scope group, resolved window and settings, written once."""
        start, end = self.ws.window or (None, None)
        valid = request_ops.valid_selection(self.requests, self.ws.status)
        windows = request_ops.request_windows(self.requests, valid, start, end)
        return settle(windows.join(valid.drop("level"), RID))

    @cached_property
    def valid(self) -> DataFrame:
        return self.plan.select(RID, "valid_regions", "valid_icbs", "valid_trusts", "level")

    @cached_property
    def scopes(self) -> DataFrame:
        return settle(request_ops.group_scopes(self.valid, self.ws.status, self.ws.edges))

    @cached_property
    def scope(self) -> DataFrame:
        return request_ops.scope_per_request(self.valid, self.scopes)

    @cached_property
    def windows(self) -> DataFrame:
        return self.plan.select(
            RID, "scope_group", "level", "window_start", "window_end", "top_n", "sort_by",
            "cd_categories", "chapters", "bnf_names",
        )

    @cached_property
    def _window_stats(self):
        """Earliest window start, latest window end and largest ranking size, in one lookup."""
        return self.windows.agg(
            F.min("window_start").alias("s"), F.max("window_end").alias("e"), F.max("top_n").alias("n")
        ).first()

    @cached_property
    def period_range(self) -> tuple[int | None, int | None]:
        row = self._window_stats
        if row["s"] is None or row["e"] is None:
            return None, None
        return report_ops.first_period_on_or_after(row["s"]), report_ops.last_period_on_or_before(row["e"])

    @cached_property
    def max_n(self) -> int:
        return int(self._window_stats["n"] or 0)

    @cached_property
    def _kinds(self) -> DataFrame:
        return settle(request_ops.hospital_kinds(self.ws.raw_hospitals, self.scopes))

    @cached_property
    def _kind_classes(self) -> DataFrame:
        return settle(request_ops.kind_classes(self._kinds, self.scopes))

    @cached_property
    def classes(self) -> DataFrame:
        """(hospital, class) of every hospital in some request's scope."""
        return bounded_broadcast(settle(self._kinds.join(self._kind_classes, "codes").select("hospital", "class")))

    @cached_property
    def members(self) -> DataFrame:
        """(class, scope_group): the scope groups that hold each class of hospitals."""
        return self._kind_classes.select("class", "groups").distinct().select("class", F.explode("groups").alias("scope_group"))

    @cached_property
    def lines(self) -> DataFrame:
        """Lines of any request's scope and months, with the class of their hospital."""
        lines = self.ws.lines(*self.period_range).join(self.classes, "hospital")
        return lines.withColumn("cd_category", F.coalesce(F.col("_raw_category"), F.lit(NO_CD_STATUS)))

    @cached_property
    def shares(self) -> int:
        return 1 + self.ws.line_count // SHARE_LINES

    @cached_property
    def top(self) -> DataFrame:
        return settle(request_ops.top_products(self.lines, self.windows, self.members, self.max_n, self.shares))

    @cached_property
    def counts(self) -> DataFrame:
        return settle(request_ops.trust_counts(self.lines, self.ws.labels, self.windows, self.members, self.shares))

    @cached_property
    def shown(self) -> DataFrame:
        """Every display name in each request's filtered detail."""
        return request_ops.hospitals_shown(self.lines, self.ws.labels, self.windows, self.members, self.counts, self.shares)

    @cached_property
    def breakdown(self) -> DataFrame:
        picks = request_ops.ranked_products(self.top, self.counts, self.windows)
        return request_ops.trust_breakdown(self.lines, picks, self.members, self.ws.labels, self.shares)

    @cached_property
    def trend(self) -> DataFrame:
        base = self.ws.lines().join(self.classes, "hospital").groupBy("class", "month").agg(
            F.sum("total_items").alias("items"), F.sum("total_actual_cost").alias("actual_cost")
        )
        return request_ops.monthly_trend(base, self.members, self.windows)

    @cached_property
    def notice(self) -> DataFrame:
        return request_ops.predecessor_notice(self.valid, self.scope, self.ws.status)

    @cached_property
    def summary(self) -> DataFrame:
        return request_ops.report_summary(self.windows, self.counts, self.notice)

    @cached_property
    def pages(self) -> DataFrame:
        return request_ops.report_pages(self.summary, self.notice, self.top, self.trend)
