"""One job per report or check, each a function of (spark, data folder).

Each job reads the tables it needs from the folder and returns a DataFrame.
Jobs that must write (the fact build, refresh, upsert, quarantines) write under
a location given to them, or else under a new folder inside the session's
checkpoint folder, and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.operators import approx as approx_ops
from rxlens.operators import comparison as comparison_ops
from rxlens.operators import continuity as continuity_ops
from rxlens.operators import fact as fact_ops
from rxlens.operators import freshness as fresh_ops
from rxlens.operators import landing as landing_ops
from rxlens.operators import organisations as org_ops
from rxlens.operators import quality as quality_ops
from rxlens.operators import report as report_ops
from rxlens.operators import trends as trend_ops
from rxlens.plans.broadcast import settle
from rxlens.session import scratch_location
from rxlens.sources import store as store_io
from rxlens.workspace import StoredWorkspace, Workspace


def _sorted_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result bounded by a dimension (months, options) in one partition.

    A global ``orderBy`` samples its input to choose ranges, which re-runs the
    aggregation below it; for outputs this small one sorted partition is enough.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def _raw_codes(ws: Workspace) -> DataFrame:
    return ws.sources.raw_rx.select(F.col("bnf_code").alias("raw_code")).distinct()


# --- fact build and dictionary lookups ------------------------------------------


def raw_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw dispensing lines from January 2019 on, with the period parsed to a month."""
    return fact_ops.since(Workspace(spark, data_dir).sources.raw_rx)


def normalised_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw product code with its current code (one hop, trimmed)."""
    ws = Workspace(spark, data_dir)
    return fact_ops.normalised_codes(_raw_codes(ws), ws.sources.bnf_map)


def cd_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Controlled-drug category of each distinct raw code, inherited from its generic."""
    ws = Workspace(spark, data_dir)
    return fact_ops.cd_categories(_raw_codes(ws), ws.sources.vmp)


def chapter_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct chapter code and label pairs of the product dictionary."""
    return fact_ops.chapter_list(Workspace(spark, data_dir).sources.bnf)


def chapter_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter label of each distinct raw code; unknown chapters left out."""
    ws = Workspace(spark, data_dir)
    return fact_ops.chapter_assignment(_raw_codes(ws), ws.sources.bnf)


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of each distinct raw (code, name) pair."""
    ws = Workspace(spark, data_dir)
    pairs = ws.sources.raw_rx.select(F.col("bnf_code").alias("raw_code"), F.col("bnf_name").alias("raw_name")).distinct()
    return fact_ops.product_names(pairs, ws.sources.bnf)


def generic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived generic code of each raw code and how many vmp rows list it."""
    ws = Workspace(spark, data_dir)
    return fact_ops.generic_codes(_raw_codes(ws), ws.sources.vmp)


def build_prescribing_fact(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build the monthly fact, write it partitioned by month, and return the stored rows."""
    ws = Workspace(spark, data_dir)
    store = store or scratch_location(spark, "store")
    store_io.write_fact(fact_ops.build_fact_by_month(ws.sources), store)
    return store_io.read_fact(spark, store)


def prescribing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly fact as a DataFrame, without writing it."""
    return Workspace(spark, data_dir).fact()


def fact_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw against fact totals per month, showing rows dropped or multiplied by joins."""
    ws = Workspace(spark, data_dir)
    return quality_ops.fact_conservation(fact_ops.since(ws.sources.raw_rx), ws.sources.bnf, ws.fact())


def unmatched_chapter_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write raw lines dropped for an unknown chapter prefix to a quarantine table and return it."""
    ws = Workspace(spark, data_dir)
    rows = fact_ops.unmatched_chapter_lines(fact_ops.since(ws.sources.raw_rx), ws.sources.bnf)
    location = quarantine or scratch_location(spark, "quarantine-unmatched-chapter")
    store_io.materialise(rows, location)
    return spark.read.format("parquet").load(location).select(*rows.columns)


def dimension_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary and organisation keys occurring more than once."""
    ws = Workspace(spark, data_dir)
    s = ws.sources
    return quality_ops.dimension_key_repeats(s.bnf, s.bnf_map, s.vmp, ws.ods)


# --- store and freshness ----------------------------------------------------------


def load_ods_mapping(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Replace the stored organisation table with the snapshot, dates reduced to dates."""
    ws = Workspace(spark, data_dir)
    store = store or scratch_location(spark, "store")
    location = store_io.table_path(store, store_io.ODS_TABLE)
    store_io.materialise(fresh_ops.load_ods_mapping(ws.ods), location)
    return store_io.read_ods_mapping(spark, store)


def refresh_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the store when the newest landed month differs from the stored month."""
    ws = Workspace(spark, data_dir)
    store = store or scratch_location(spark, "store")
    return fresh_ops.refresh_store(spark, ws.landing, ws.sources, ws.ods, store)


def freshness_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the fact from current sources covers the newest landed month."""
    ws = Workspace(spark, data_dir)
    return fresh_ops.freshness_status(ws.landing, fact_ops.fact_month_bounds(ws.sources))


def latest_landed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest month with a landed monthly CSV file, from file names only."""
    return fresh_ops.latest_landed_month(Workspace(spark, data_dir).landing)


def loaded_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month of the fact as YYYYMM text."""
    return fresh_ops.loaded_month(fact_ops.fact_month_bounds(Workspace(spark, data_dir).sources))


def landing_name_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month each landing object's name announces, and whether it counts."""
    return fresh_ops.landing_name_months(Workspace(spark, data_dir).landing)


def fact_month_upsert(
    spark: SparkSession, data_dir: str, store: str, months: list[dt.date]
) -> DataFrame:
    """Rebuild only the listed months of a stored fact; other months stay as stored."""
    ws = Workspace(spark, data_dir)
    return fresh_ops.upsert_months(spark, ws.sources, store, months)


def refresh_changed_months(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Rewrite the stored months whose figures differ from the sources, and report every month."""
    return fresh_ops.refresh_changed_months(spark, Workspace(spark, data_dir).sources, store)


def load_landed_files(
    spark: SparkSession, root: str, prefix: str = "landing/hosp-rx/", table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load the monthly CSV files under ``<root>/<prefix>`` into the raw dispensing table."""
    table = table or scratch_location(spark, "landed-lines")
    return landing_ops.load_landed_files(spark, root, prefix, table, quarantine or scratch_location(spark, "quarantine-landed"))


def report_pages_from_store(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the store if it is stale, then answer every saved request from the stored tables alone."""
    store = store or scratch_location(spark, "store")
    refresh_store(spark, data_dir, store)
    return StoredWorkspace(spark, store, Workspace(spark, data_dir).requests).request_set().pages


# --- organisations ------------------------------------------------------------------


def organisation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing date and open or closed status of every organisation row."""
    return org_ops.organisation_status(Workspace(spark, data_dir).ods)


def successor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed organisation to the successor credited with its dispensing."""
    return Workspace(spark, data_dir).succession


def open_org_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One display name per open organisation code."""
    return Workspace(spark, data_dir).open_names


def hierarchy_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions and care boards on offer, from open organisations."""
    opts = org_ops.hierarchy_options(Workspace(spark, data_dir).status)
    return _sorted_small(opts, "level", F.col("region").asc_nulls_last(), "value")


def trust_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusts on offer, labelled 'name (code)'."""
    opts = org_ops.trust_options(Workspace(spark, data_dir).status)
    return _sorted_small(opts, "ods_name", "ods_code", F.col("region").asc_nulls_last(), F.col("icb").asc_nulls_last())


def scope_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in scope with nothing selected: open organisations and what they absorbed."""
    return Workspace(spark, data_dir).scope_all


def predecessor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successor to closed predecessor links within the data's history."""
    ws = Workspace(spark, data_dir)
    return org_ops.predecessor_edges(ws.status, ws.earliest)


def successor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow successor links to the organisation that finally carries each closed one."""
    ws = Workspace(spark, data_dir)
    return continuity_ops.successor_closure(ws.status, ws.succession)


def code_map_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every former product code through chains of code changes."""
    return continuity_ops.code_map_closure(Workspace(spark, data_dir).sources.bnf_map)


def ods_successor_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation rows whose successor data cannot be followed cleanly."""
    return quality_ops.ods_successor_validation(Workspace(spark, data_dir).ods)


# --- the unselected report ------------------------------------------------------------


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month of the fact."""
    return fact_ops.fact_month_bounds(Workspace(spark, data_dir).sources)


def default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default ranking window: the last month and the three before it."""
    return report_ops.default_window(fact_ops.fact_month_bounds(Workspace(spark, data_dir).sources))


def scoped_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of hospitals in the unselected scope."""
    ws = Workspace(spark, data_dir)
    return ws.scoped(ws.fact())


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly items and cost of all current trusts and their predecessors."""
    ws = Workspace(spark, data_dir)
    return _sorted_small(report_ops.monthly_totals(ws.scoped(ws.lines())), "month")


def product_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and items per product, hospital, category and chapter in the default window."""
    return Workspace(spark, data_dir).detail


def labelled_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product detail credited to successors and shown by organisation name."""
    return Workspace(spark, data_dir).labelled


def product_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names, categories and chapters on offer as product filters."""
    return _sorted_small(report_ops.product_options(Workspace(spark, data_dir).labelled), "facet", "value")


def filtered_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product name over the labelled detail."""
    return Workspace(spark, data_dir).totals


def trust_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hospital display names in the unselected report."""
    return report_ops.trust_count(Workspace(spark, data_dir).labelled)


def top_by_cost(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n products with the largest cost in the default window, all current trusts."""
    return report_ops.top_products(Workspace(spark, data_dir).totals, n, "cost")


def top_by_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n products with the most items in the default window, all current trusts."""
    return report_ops.top_products(Workspace(spark, data_dir).totals, n, "items")


def trust_breakdown(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per-hospital rows of each top product by cost, unless the report shows one trust."""
    ws = Workspace(spark, data_dir)
    top = report_ops.top_products(ws.totals, n, "cost")
    return report_ops.trust_breakdown(ws.labelled, top, report_ops.trust_count(ws.labelled), "cost")


def formatted_report(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The flagship ranking as exported: rank, BNF Name, Actual Cost (£1,234.50), Items."""
    from rxlens.operators.selection import format_report

    return format_report(report_ops.top_products(Workspace(spark, data_dir).totals, n, "cost"))


def controlled_drug_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly items and cost per controlled-drug category, all current trusts."""
    ws = Workspace(spark, data_dir)
    return trend_ops.category_monthly_totals(ws.scoped(ws.lines()))


def chapter_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly items and cost per therapeutic chapter, all current trusts and predecessors."""
    ws = Workspace(spark, data_dir)
    return trend_ops.chapter_monthly_totals(ws.scoped(ws.lines()))


# --- checks on the raw lines and the fact -------------------------------------------------


def raw_rx_validation(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write raw lines that fail a load check, with the reasons, to a quarantine table."""
    ws = Workspace(spark, data_dir)
    rows = quality_ops.raw_rx_validation(ws.sources.raw_rx)
    location = quarantine or scratch_location(spark, "quarantine-raw")
    store_io.materialise(rows, location)
    return spark.read.format("parquet").load(location).select(*rows.columns)


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once with identical values."""
    return quality_ops.duplicate_raw_rows(Workspace(spark, data_dir).sources.raw_rx)


def unmapped_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact hospitals no organisation code matches, with their volume."""
    ws = Workspace(spark, data_dir)
    return quality_ops.unmapped_hospitals(ws.fact(), ws.ods, ws.raw_hospitals)


def closed_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume under sites of closed trusts, shown under the raw site code."""
    ws = Workspace(spark, data_dir)
    return quality_ops.closed_site_rows(ws.scoped(ws.fact()), ws.ods, ws.succession, ws.raw_hospitals)


def former_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw volume from January 2019 on still dispensed under former product codes."""
    ws = Workspace(spark, data_dir)
    return quality_ops.former_code_usage(fact_ops.since(ws.sources.raw_rx), ws.sources.bnf_map)


def orphan_code_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code changes with an unknown current code, a still-listed former code, or a chain."""
    ws = Workspace(spark, data_dir)
    return quality_ops.orphan_code_map_entries(ws.sources.bnf_map, ws.sources.bnf)


# --- saved report requests ---------------------------------------------------------------


def valid_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's organisation choices that are on offer, and the level that applies."""
    return Workspace(spark, data_dir).request_set().valid


def scope_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation codes in scope for every request, with closed predecessors."""
    return Workspace(spark, data_dir).request_set().scope


def request_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's product ranking in its scope, window and filters."""
    return Workspace(spark, data_dir).request_set().top


def request_trust_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hospital rows of each ranked product, for requests spanning several trusts."""
    return Workspace(spark, data_dir).request_set().breakdown


def request_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's monthly items and cost over all history of its scope."""
    return Workspace(spark, data_dir).request_set().trend


def request_predecessor_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed predecessors included in the scope of requests that select organisations."""
    return Workspace(spark, data_dir).request_set().notice


def request_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per request: window, heading, trust count and predecessors."""
    return Workspace(spark, data_dir).request_set().summary


def region_requests(ws: Workspace, top_n: int = 20) -> DataFrame:
    """One request per region on offer: that region only, default window, by cost."""
    empty = F.array().cast("array<string>")
    regions = org_ops.hierarchy_options(ws.status).where(F.col("level") == "region").select("value").distinct()
    return regions.select(
        F.col("value").alias("request_id"),
        F.current_timestamp().alias("requested_at"),
        F.array(F.col("value")).alias("regions"),
        empty.alias("icbs"), empty.alias("trusts"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(top_n).cast("int").alias("top_n"), F.lit("Cost").alias("sort_by"),
        empty.alias("cd_categories"), empty.alias("chapters"), empty.alias("bnf_names"),
    )


def top_products_per_region(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The top products by cost in the default window for each region's scope."""
    ws = Workspace(spark, data_dir)
    top = ws.request_set(region_requests(ws, n)).top
    return top.select(F.col("request_id").alias("region"), "rank", "bnf_name", "items", "actual_cost")


# --- trust-level trends ---------------------------------------------------------------------


def monthly_totals_per_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend of every open trust with its own predecessors."""
    return Workspace(spark, data_dir).per_trust_monthly


def items_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of monthly items per open trust."""
    return trend_ops.items_trend_fit(Workspace(spark, data_dir).per_trust_monthly)


def spend_anomaly_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trust months whose cost departs sharply from the trust's usual level."""
    return trend_ops.spend_anomaly_months(Workspace(spark, data_dir).per_trust_monthly)


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each open trust's expected monthly cost in the coming year, and the same forecast made a year ago beside the actual cost."""
    ws = Workspace(spark, data_dir)
    return trend_ops.spend_forecast(settle(ws.per_trust_monthly), ws.month_bounds[1])


def monthly_totals_every_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend of the whole country, each region, each care board and each trust."""
    return Workspace(spark, data_dir).per_level_monthly


def trust_peers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The trusts whose dispensing is most like each open trust's own, with both costs per item."""
    ws = Workspace(spark, data_dir)
    return comparison_ops.trust_peers(ws.lines(), ws.trust_hospitals, n)


def generic_switch_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What branded products in the default window would have cost less at their generics' prices."""
    ws = Workspace(spark, data_dir)
    first, last = (d.year * 100 + d.month for d in ws.window) if ws.window else (None, None)
    return comparison_ops.generic_switch_savings(ws.scoped(ws.fact(first, last)), ws.labels)


# --- unbroken series -----------------------------------------------------------------------------


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unbroken monthly series per product, under its present code and name."""
    s = Workspace(spark, data_dir).sources
    return continuity_ops.product_history(fact_ops.since(s.raw_rx), s.bnf, s.bnf_map)


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's change in cost over the last two years, split into volume and price."""
    history = settle(product_history(spark, data_dir))
    return continuity_ops.cost_change_drivers(history, history.agg(F.max("month")).first()[0])


def present_day_fact(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Write every line since 2019 under the trust and the product that carry it today, and return the table."""
    ws = Workspace(spark, data_dir)
    trusts = continuity_ops.present_trusts(ws.raw_hospitals, ws.status, ws.succession)
    fact = continuity_ops.present_day_fact(fact_ops.since(ws.sources.raw_rx), ws.sources.bnf_map, trusts)
    table = table or scratch_location(spark, "present-day-fact")
    store_io.materialise(fact, table)
    return spark.read.schema(fact.schema).parquet(table)


def trust_cost_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month, every trust's cost against the average for the same products, and its place."""
    return continuity_ops.trust_cost_standing(present_day_fact(spark, data_dir), Workspace(spark, data_dir).open_names)


# --- approximate answers ----------------------------------------------------------------------


def approx_distinct_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and hospitals per month of the fact."""
    return approx_ops.distinct_per_month(Workspace(spark, data_dir).lines())


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all items in the fact."""
    return approx_ops.heavy_products(Workspace(spark, data_dir).lines())


def approx_trust_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct display names per request; exact for none or one."""
    ws = Workspace(spark, data_dir)
    rs = ws.request_set()
    return approx_ops.distinct_per_key(rs.shown, "request_id", "hospital", ws.requests)


def approx_distinct_any_period(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store one summary per month, and answer every span of months from the stored summaries."""
    table = table or scratch_location(spark, "monthly-sketches")
    sketches = approx_ops.monthly_sketches(Workspace(spark, data_dir).lines())
    store_io.materialise(sketches, table)
    return approx_ops.distinct_any_period(spark.read.schema(sketches.schema).parquet(table))


# --- streams -------------------------------------------------------------------------------------


def streaming_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines through the fact build and return the maintained fact table."""
    from rxlens.streaming import jobs as stream_jobs

    ws = Workspace(spark, data_dir)
    root = scratch_location(spark, "stream-fact")
    return stream_jobs.build_fact_streaming(spark, data_dir, ws.sources, f"{root}/fact", f"{root}/checkpoint")


def streaming_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into the unselected monthly trend and return it."""
    from rxlens.streaming import jobs as stream_jobs

    ws = Workspace(spark, data_dir)
    root = scratch_location(spark, "stream-trend")
    query = stream_jobs.streaming_monthly_totals(
        spark, data_dir, ws.sources, ws.scope_all, f"{root}/partials", f"{root}/checkpoint"
    )
    stream_jobs._run(query)
    return stream_jobs.read_trend(spark, f"{root}/partials")


def streaming_latest_landed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing listing and return the newest landed month."""
    from rxlens.streaming import jobs as stream_jobs

    root = scratch_location(spark, "stream-landing")
    return stream_jobs.latest_landed_month_streaming(spark, data_dir, f"{root}/landed", f"{root}/checkpoint")


def refresh_on_landing(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the store whenever the streamed listing brings a new landed month."""
    from rxlens.streaming import jobs as stream_jobs

    ws = Workspace(spark, data_dir)
    root = scratch_location(spark, "stream-refresh")
    store = store or f"{root}/store"
    return stream_jobs.refresh_on_landing(
        spark, data_dir, ws.sources, ws.ods, store, f"{root}/decisions", f"{root}/checkpoint"
    )


def request_reports_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer report requests as a stream; returns the rankings written so far."""
    from rxlens.streaming import jobs as stream_jobs

    ws = Workspace(spark, data_dir)
    root = scratch_location(spark, "stream-requests")
    return stream_jobs.reports_on_arrival(spark, data_dir, ws, f"{root}/answers", f"{root}/checkpoint")


def selection_report(spark: SparkSession, data_dir: str, selection) -> dict[str, DataFrame]:
    """Every table of the report for one selection (``rxlens.operators.selection.Selection``).

    Returns the ranking, breakdown, monthly trend, predecessor notice and
    summary, each computed exactly as for saved requests.
    """
    ws = Workspace(spark, data_dir)
    answers = ws.request_set(selection.as_request(spark))
    return {
        "ranking": answers.top,
        "breakdown": answers.breakdown,
        "trend": answers.trend,
        "predecessors": answers.notice,
        "summary": answers.summary,
    }
