"""URL filters that judge every capture by the lists as they stood when it was fetched.

Block lists change: a domain that is listed today may have been clean when it
was crawled. Dated additions and removals become validity intervals, and an
as-of join finds the entries in force at each capture's fetch time. An entry is
a domain, which covers its subdomains, or a host with the start of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlens.plans.broadcast import bounded_broadcast


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each entry was in force: entry, category, since, until (null: still is).

    ``entries`` has entry, category, dated and listed (false for a removal). The
    last word of a day counts, where an addition outweighs a removal dated
    alike. Entries may be written as URLs: scheme, user, port, query and a final
    slash do not count. Rows without a host, a date or a ``listed`` value are
    ignored.
    """
    known = entries.select(_entry(F.col("entry")).alias("entry"), "category", F.col("dated").cast("timestamp").alias("since"), "listed")
    days = known.where("entry is not null and since is not null and listed is not null").groupBy("entry", "category", "since")
    days = days.agg(F.max("listed").alias("listed"))
    until = F.lead("since").over(Window.partitionBy("entry", "category").orderBy("since"))
    return days.withColumn("until", until).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``categories``, the sorted categories that listed the URL at ``fetched_at``.

    ``captures`` has url and fetched_at. A row without either, or without a
    host, is not blocked. Repeated rows are judged alike; columns of the two
    names are replaced.
    """
    kept = [c for c in captures.columns if c.lower() not in ("blocked", "categories")]
    rows = captures.select("url", "fetched_at", F.struct(*[F.col(f"`{c}`") for c in kept]).alias("capture"))
    keyed = rows.select("url", "fetched_at").distinct().withColumn("key", F.explode(_keys(F.col("url"))))
    intervals = bounded_broadcast(validity_intervals(entries))
    begun, ended = F.col("fetched_at") >= F.col("since"), F.col("fetched_at") >= F.col("until")
    found = keyed.join(intervals, (F.col("key") == F.col("entry")) & begun & ~F.coalesce(ended, F.lit(False)))
    found = found.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories"))
    judged = rows.join(found, ["url", "fetched_at"], "left")
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    columns = [F.col("capture").getField(c).alias(c) for c in kept]
    return judged.select(*columns, F.col("categories").isNotNull().alias("blocked"), categories.alias("categories"))


def _host_and_steps(url: Column) -> tuple[Column, Column]:
    """The host of a URL, without user, port and final dot, and the steps of its path; all in lower case."""
    rest = F.regexp_replace(F.lower(F.trim(url)), r"^([a-z][a-z0-9+.-]*:)?//|[?#].*$", "")
    place = F.regexp_replace(rest, r"^[^/@]*@", "")
    host = F.regexp_replace(F.split_part(place, F.lit("/"), F.lit(1)), r"\.?(:\d*)?$", "")
    return host, F.filter(F.slice(F.split(place, "/"), 2, 1 << 30), lambda x: x != "")


def _entry(listed: Column) -> Column:
    """An entry in the form of the keys; null without a host."""
    host, steps = _host_and_steps(listed)
    return F.when(host != "", F.array_join(F.concat(F.array(host), steps), "/"))


def _keys(url: Column) -> Column:
    """All entries that would cover a URL: its host, every domain above it, and the host with each start of the path."""
    host, steps = _host_and_steps(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>"))
    paths = F.transform(starts, lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))
