"""Trust-level trends: monthly totals per trust, straight-line fits, cost anomalies and forecasts.

Lines are first summed per hospital and month; only those partial sums are
fanned out to the trusts whose scope contains the hospital. A hospital that
holds a large share of all lines is still one row per month at that point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.codes import NO_CD_STATUS

# Month from which trend time is counted (t = 0).
TREND_ORIGIN = dt.date(2019, 1, 1)
# Robust z-score above which a trust month is flagged (modified z-score of Iglewicz and Hoaglin).
ANOMALY_THRESHOLD = 3.5
# Scales the median absolute deviation to a standard deviation under normality.
MAD_SCALE = 0.6745
# Scales the mean absolute deviation likewise, where more than half of a trust's months are equal.
MEAN_SCALE = 0.797885
# Months of history that a forecast rests on: whole years, so that every season counts alike.
FORECAST_HISTORY = 24


def hospital_month_sums(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("hospital").isNotNull()).groupBy("hospital", "month").agg(
        F.sum("total_items").alias("items"), F.sum("total_actual_cost").alias("actual_cost")
    )


def totals_per_key(base: DataFrame, matched: DataFrame, *keys: str) -> DataFrame:
    """Monthly items and cost per key from hospital-month sums and (key, hospital) pairs."""
    return base.join(matched, "hospital").groupBy(*keys, "month").agg(
        F.sum("items").cast("bigint").alias("items"), F.sum("actual_cost").cast("decimal(38,5)").alias("actual_cost")
    )


def items_trend_fit(monthly: DataFrame, key: str = "ods_code", min_months: int = 3) -> DataFrame:
    """Least-squares line of monthly items against months since January 2019, per key."""
    t = F.months_between(F.col("month"), F.lit(TREND_ORIGIN)).cast("double")
    points = monthly.where(F.col("items").isNotNull()).select(key, t.alias("t"), F.col("items").cast("double").alias("y"))
    fit = points.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_r2("y", "t").alias("_r2"),
        (F.min("y") == F.max("y")).alias("_flat"),
    )
    return fit.where(F.col("months") >= min_months).select(
        key, "months", "intercept", "slope", F.when(~F.col("_flat"), F.col("_r2")).alias("r2")
    )


def spend_anomaly_months(monthly: DataFrame, key: str = "ods_code") -> DataFrame:
    """Trust months whose cost is far from the trust's median, in units of its median absolute deviation.

    That deviation is zero when more than half of a trust's months are equal;
    the mean absolute deviation then takes its place. A trust's months are a
    bounded group (one row per month of history), so the exact median is
    computed per group.
    """
    costs = monthly.where(F.col("actual_cost").isNotNull()).select(key, "month", F.col("actual_cost").cast("double").alias("cost"))
    centre = costs.groupBy(key).agg(F.median("cost").alias("median_cost"))
    dev = costs.join(centre, key).withColumn("_abs_dev", F.abs(F.col("cost") - F.col("median_cost")))
    spread = dev.groupBy(key).agg(F.median("_abs_dev").alias("mad_cost"), F.avg("_abs_dev").alias("_mean_dev"))
    away = F.col("cost") - F.col("median_cost")
    z = F.when(F.col("mad_cost") > 0, MAD_SCALE * away / F.col("mad_cost")).when(
        F.col("_mean_dev") > 0, MEAN_SCALE * away / F.col("_mean_dev")
    )
    scored = dev.join(spread, key).withColumn("robust_z", z)
    flagged = scored.where(F.abs("robust_z") > ANOMALY_THRESHOLD)
    return flagged.select(
        key, "month", F.col("cost").alias("actual_cost"), "median_cost", "mad_cost", "robust_z",
        F.when(F.col("robust_z") > 0, "high").otherwise("low").alias("direction"),
    )


def spend_forecast(monthly: DataFrame, last_month: dt.date | None, key: str = "ods_code") -> DataFrame:
    """Monthly cost expected of each key in the year after ``last_month``, and in the year up to it as a test.

    The test forecasts rest only on what was known before the test year, so their
    errors show what to expect of the coming year's. A forecast is the key's
    average monthly cost over the last two years, or since its first month if
    that is later, times the season: how the calendar month's cost, over all keys
    together, compares with the average month's. Single trusts buy too unevenly
    to show a season of their own. Months without a row or a cost count as 0, and
    without any history the forecast is 0.
    """
    last = F.lit(last_month).cast("date")
    origin = lambda is_test: F.when(is_test, F.add_months(last, -12)).otherwise(last)
    costs = monthly.select(key, "month", F.coalesce("actual_cost", F.lit(0)).cast("decimal(38,5)").alias("actual_cost"))
    both = F.explode(F.array(F.lit(True), F.lit(False))).alias("is_test")
    age = F.months_between(origin(F.col("is_test")), F.col("month"))
    known = costs.select("*", both).where(age.between(0, FORECAST_HISTORY - 1))

    months = known.groupBy("is_test", "month").agg(F.sum("actual_cost").cast("double").alias("cost"))
    seasons = months.groupBy("is_test", F.month("month").alias("season")).agg(F.avg("cost").alias("cost"))
    # Corrections can outweigh a month's cost; such a month has no season.
    usual = F.avg(F.greatest("cost", F.lit(0.0))).over(Window.partitionBy("is_test"))
    seasons = seasons.select("is_test", "season", F.try_divide(F.greatest("cost", F.lit(0.0)), usual).alias("factor"))

    keys = costs.groupBy(key).agg(F.min("month").alias("first")).select("*", both)
    span = F.least(F.months_between(origin(F.col("is_test")), F.col("first")) + 1, F.lit(FORECAST_HISTORY))
    sums = known.groupBy(key, "is_test").agg(F.sum("actual_cost").cast("double").alias("total"))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.add_months(origin(F.col("is_test")), i)))
    rows = keys.join(sums, [key, "is_test"], "left").select(key, "is_test", (F.col("total") / span).alias("level"), ahead.alias("month"))
    rows = rows.where("month is not null").withColumn("season", F.month("month"))
    rows = rows.join(F.broadcast(seasons), ["is_test", "season"], "left").join(costs, [key, "month"], "left")
    return rows.select(
        key, "month", "is_test",
        F.coalesce(F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast"),
        F.when(F.col("is_test"), F.coalesce("actual_cost", F.lit(0))).cast("decimal(38,5)").alias("actual_cost"),
    )


def category_monthly_totals(lines: DataFrame) -> DataFrame:
    visible = lines.withColumn("cd_category", F.coalesce(F.col("_raw_category"), F.lit(NO_CD_STATUS)))
    return visible.groupBy("month", "cd_category").agg(
        F.sum("total_items").cast("bigint").alias("items"),
        F.sum("total_actual_cost").cast("decimal(38,5)").alias("actual_cost"),
    )


def chapter_monthly_totals(lines: DataFrame) -> DataFrame:
    """Items and cost per month and therapeutic chapter."""
    return lines.groupBy("month", "bnf_chapter").agg(
        F.sum("total_items").cast("bigint").alias("items"),
        F.sum("total_actual_cost").cast("decimal(38,5)").alias("actual_cost"),
    )
