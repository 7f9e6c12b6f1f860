"""Expressions on product, period, organisation and file-name codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# History starts with this period (YYYYMM); earlier raw lines are not reported.
CUTOFF_PERIOD = 201901
# Category given to products whose generic has no controlled-drug entry.
NO_CD_STATUS = "No Controlled Drug Status"
# Label given to a known chapter code whose dictionary label is missing.
UNKNOWN_CHAPTER = "Unknown chapter"
# Monthly landing files: <prefix><anything>_YYYYMM.csv
LANDING_PREFIX = "landing/hosp-rx/HOSP_RX_MONTHLY_"
LANDING_MONTH_PATTERN = r"_(\d{6})\.csv\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_month(period: str | Column) -> Column:
    """YYYYMM period to the first day of its month (integer arithmetic, no text parsing)."""
    p = col(period)
    return F.make_date(F.floor(p / 100).cast("int"), (p % 100).cast("int"), F.lit(1))


def month_key(month: str | Column) -> Column:
    """A month date as YYYYMM text."""
    return F.date_format(col(month), "yyyyMM")


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def generic_code(code: str | Column) -> Column:
    """Code of the generic product: characters 1-9, 'AA', the last two characters twice."""
    c = col(code)
    tail = F.substring(c, -2, 2)
    return F.concat(F.substring(c, 1, 9), F.lit("AA"), tail, tail)


def chapter_prefix(code: str | Column) -> Column:
    return F.substring(col(code), 1, 2)


def prefixes(value: str | Column) -> Column:
    """All prefixes of a string, the empty one first; element k has length k."""
    v = col(value)
    return F.transform(F.sequence(F.lit(0), F.length(v)), lambda k: F.substring(v, 1, k))


def landing_month_text(name: str | Column) -> Column:
    """Six digits between the last '_' and a final '.csv'; null when the name ends otherwise."""
    extracted = F.regexp_extract(col(name), LANDING_MONTH_PATTERN, 1)
    return F.when(extracted != "", extracted)


def landing_counts(name: str | Column) -> Column:
    return landing_month_text(name).isNotNull() & col(name).startswith(LANDING_PREFIX)
