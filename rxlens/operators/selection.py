"""One interactive selection: hierarchy filters, product filters and the exported report.

These operators take their lists literally (an empty list means no filter).
``Selection.as_request`` turns a selection into a one-row request table, so a
single report is answered by exactly the same jobs as saved requests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlens.functions.text import money, product_label, whole_number
from rxlens.operators.organisations import open_orgs
from rxlens.sources import schemas


def _isin(column: str, values) -> Column:
    """Membership that treats an empty list as no filter (``isin([])`` would match nothing)."""
    values = [v for v in values or []]
    return F.col(column).isin(*values) if values else F.lit(True)


def filter_hierarchy(open_rows: DataFrame, regions=(), icbs=()) -> DataFrame:
    """Open organisations in the chosen regions, then in the chosen care boards."""
    return open_rows.where(_isin("region", regions)).where(_isin("icb", icbs))


def selected_codes(status: DataFrame, regions=(), icbs=(), trusts=()) -> DataFrame:
    """Codes of the most specific non-empty level: trusts, else care boards, else regions, else all open."""
    rows = filter_hierarchy(open_orgs(status), regions, icbs)
    if trusts:
        rows = rows.where(_isin("ods_code", trusts))
    return rows.select("ods_code").distinct()


def in_date_range(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows with month between start and end, both included."""
    return fact.where(F.col("month").between(F.lit(start), F.lit(end)))


def filter_products(detail: DataFrame, categories=(), chapters=(), names=()) -> DataFrame:
    """Rows in the chosen categories, chapters and names; each empty list is no filter."""
    return detail.where(_isin("cd_category", categories) & _isin("bnf_chapter", chapters) & _isin("bnf_name", names))


def format_report(ranked: DataFrame, label: str = "bnf_name") -> DataFrame:
    """Export projection of a ranking or breakdown: display names and formatted measures.

    Sorting happens before this step, on the numbers; the text columns are for
    display only.
    """
    heading = "BNF Name" if label == "bnf_name" else "Hospital"
    return ranked.select(
        *[c for c in ("rank", "product_rank", "row_rank") if c in ranked.columns],
        F.col(label).alias(heading),
        money("actual_cost").alias("Actual Cost"),
        whole_number("items").alias("Items"),
    )


def ranking_labels(ranked: DataFrame) -> DataFrame:
    """One heading line per ranked product: name — £cost (n items)."""
    return ranked.select("rank", product_label("bnf_name", "actual_cost", "items").alias("label"))


@dataclass(frozen=True)
class Selection:
    """A report selection, as a dashboard user makes it."""

    regions: tuple[str, ...] = ()
    icbs: tuple[str, ...] = ()
    trusts: tuple[str, ...] = ()
    start: dt.date | None = None
    end: dt.date | None = None
    top_n: int = 20
    sort_by: str = "Cost"
    categories: tuple[str, ...] = ()
    chapters: tuple[str, ...] = ()
    names: tuple[str, ...] = field(default_factory=tuple)

    def as_request(self, spark: SparkSession, request_id: int = 0) -> DataFrame:
        row = (
            request_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), list(self.regions), list(self.icbs),
            list(self.trusts), self.start, self.end, self.top_n, self.sort_by, list(self.categories),
            list(self.chapters), list(self.names),
        )
        return spark.createDataFrame([row], schemas.REPORT_REQUESTS)
