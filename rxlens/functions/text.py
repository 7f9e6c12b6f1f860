"""Display text: money, counts, dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlens.functions.codes import col


def money(amount: str | Column) -> Column:
    """Pounds with two decimals and thousands separators, e.g. £1,234.50."""
    return F.concat(F.lit("£"), F.format_number(col(amount).cast("double"), 2))


def whole_number(value: str | Column) -> Column:
    return F.format_number(col(value).cast("double"), 0)


def long_date(d: str | Column) -> Column:
    """Day without leading zero, full month name, year: 5 March 2021."""
    return F.date_format(col(d), "d MMMM yyyy")


def month_year(d: str | Column) -> Column:
    """Three-letter month and year: Mar 2025."""
    return F.date_format(col(d), "MMM yyyy")


def trust_label(name: str | Column, code: str | Column) -> Column:
    return F.concat(col(name), F.lit(" ("), col(code), F.lit(")"))


def predecessor_line(name: str | Column, closed: str | Column) -> Column:
    return F.concat(F.lit("- "), col(name), F.lit(" (closed: "), long_date(closed), F.lit(")"))


def predecessor_notice(lines: str | Column) -> Column:
    """A heading, singular or plural, and the sorted predecessor lines under it; null without lines."""
    sorted_lines = F.sort_array(col(lines))
    noun = F.when(F.size(sorted_lines) == 1, "organisation").otherwise("organisations")
    text = F.concat(F.lit("Also includes predecessor "), noun, F.lit(":\n"), F.array_join(sorted_lines, "\n"))
    return F.when(F.size(sorted_lines) > 0, text)


def heading(top_n: str | Column, sort_by: str | Column, start: str | Column, end: str | Column) -> Column:
    return F.concat(
        F.lit("Top "), col(top_n).cast("string"), F.lit(" by "), F.lower(col(sort_by)),
        F.lit(" — "), month_year(start), F.lit(" to "), month_year(end),
    )


def product_label(name: str | Column, cost: str | Column, items: str | Column) -> Column:
    """Ranking line: name — £cost (n items)."""
    return F.concat(col(name), F.lit(" — "), money(cost), F.lit(" ("), whole_number(items), F.lit(" items)"))
