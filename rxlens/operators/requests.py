"""Saved report requests: selection, scope, window, filters and rankings.

Requests are answered together in one set of jobs rather than one job each.
Requests with equal selections share one scope group (``"*"`` when nothing is
selected), so each scope is resolved once however many requests ask for it. Requests
overlap: many cover the whole country. So the dispensing lines are not copied for
each request. They are dealt out once, and every share answers all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlens.functions.text import heading, predecessor_line
from rxlens.functions.text import predecessor_notice as notice_text
from rxlens.operators.organisations import open_codes, open_orgs
from rxlens.operators.scope import prefix_matches, widen_with_predecessors
from rxlens.operators.window_sums import best_products, hospitals_counted, hospitals_seen, product_rows
from rxlens.plans.broadcast import bounded_broadcast, settle

ALL_GROUP = "*"
RID = "request_id"
# Rankings of one product that a task answers before its lines go to another task as well.
PICKS_PER_TASK = 1_000


def _list(c: str):
    return F.coalesce(F.col(c), F.array().cast("array<string>"))


def _explode(requests: DataFrame, column: str, alias: str) -> DataFrame:
    return requests.select(RID, F.explode(_list(column)).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.lit(True))


def _sorted_lists(df: DataFrame, value: str, name: str) -> DataFrame:
    return df.groupBy(RID).agg(F.array_sort(F.collect_set(value)).alias(name))


def valid_selection(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Region, care-board and trust choices that are on offer, and the level that applies."""
    o = open_orgs(status)
    region_opts = o.where(F.col("region").isNotNull()).select("region").distinct()
    valid_r = _explode(requests, "regions", "region").join(region_opts, "region", "left_semi")
    has_r = _flag(valid_r.select(RID).distinct(), "_has_r")
    r_ok = _flag(valid_r, "_r_ok")

    icb_regions = o.where(F.col("icb").isNotNull()).select("icb", "region").distinct()
    cand_i = (
        _explode(requests, "icbs", "icb").join(icb_regions, "icb")
        .join(has_r, RID, "left").join(r_ok, [RID, "region"], "left")
    )
    valid_i = cand_i.where(F.col("_has_r").isNull() | F.col("_r_ok").isNotNull()).select(RID, "icb").distinct()
    has_i = _flag(valid_i.select(RID).distinct(), "_has_i")
    i_ok = _flag(valid_i, "_i_ok")

    code_rows = o.select("ods_code", "region", "icb").distinct()
    cand_t = (
        _explode(requests, "trusts", "ods_code").join(code_rows, "ods_code")
        .join(has_r, RID, "left").join(r_ok, [RID, "region"], "left")
        .join(has_i, RID, "left").join(i_ok, [RID, "icb"], "left")
    )
    valid_t = cand_t.where(
        (F.col("_has_r").isNull() | F.col("_r_ok").isNotNull()) & (F.col("_has_i").isNull() | F.col("_i_ok").isNotNull())
    ).select(RID, "ods_code").distinct()

    empty = F.array().cast("array<string>")
    out = (
        requests.select(RID)
        .join(_sorted_lists(valid_r, "region", "valid_regions"), RID, "left")
        .join(_sorted_lists(valid_i, "icb", "valid_icbs"), RID, "left")
        .join(_sorted_lists(valid_t, "ods_code", "valid_trusts"), RID, "left")
    )
    out = out.select(
        RID,
        F.coalesce("valid_regions", empty).alias("valid_regions"),
        F.coalesce("valid_icbs", empty).alias("valid_icbs"),
        F.coalesce("valid_trusts", empty).alias("valid_trusts"),
    )
    level = (
        F.when(F.size("valid_trusts") > 0, "trust")
        .when(F.size("valid_icbs") > 0, "icb")
        .when(F.size("valid_regions") > 0, "region")
        .otherwise("all")
    )
    return out.withColumn("level", level)


def with_scope_group(valid: DataFrame) -> DataFrame:
    """Adds ``scope_group``, which names the valid choices, so that equal selections share one scope.

    Trusts decide alone; care boards also depend on the regions chosen. The
    name is a digest, as the choices can be long and every scope row repeats it.
    """
    choices = lambda *lists: F.to_json(F.struct("level", *lists))
    group = (
        F.when(F.col("level") == "trust", choices("valid_trusts"))
        .when(F.col("level") == "icb", choices("valid_icbs", "valid_regions"))
        .when(F.col("level") == "region", choices("valid_regions"))
    )
    return valid.withColumn("scope_group", F.coalesce(F.md5(group), F.lit(ALL_GROUP)))


def group_scopes(valid: DataFrame, status: DataFrame, edges: DataFrame) -> DataFrame:
    """(scope_group, ods_code, via_successor): each group's selection widened with predecessors."""
    o = open_orgs(status).select("ods_code", "region", "icb")
    v = with_scope_group(valid)
    trust_sel = v.where(F.col("level") == "trust").select("scope_group", F.explode("valid_trusts").alias("ods_code"))
    icb_sel = (
        v.where(F.col("level") == "icb")
        .select("scope_group", "valid_regions", F.explode("valid_icbs").alias("icb"))
        .join(o, "icb")
        .where((F.size("valid_regions") == 0) | F.array_contains("valid_regions", F.col("region")))
        .select("scope_group", "ods_code")
    )
    region_sel = (
        v.where(F.col("level") == "region")
        .select("scope_group", F.explode("valid_regions").alias("region"))
        .join(o, "region")
        .select("scope_group", "ods_code")
    )
    all_sel = open_codes(status).select(F.lit(ALL_GROUP).alias("scope_group"), "ods_code")
    selected = trust_sel.unionByName(icb_sel).unionByName(region_sel).unionByName(all_sel)
    return widen_with_predecessors(selected, edges, ["scope_group"])


def scope_per_request(valid: DataFrame, scopes: DataFrame) -> DataFrame:
    """One row per request and code in its scope."""
    groups = with_scope_group(valid).select(RID, "scope_group")
    return groups.join(scopes, "scope_group").select(RID, "ods_code", "via_successor")


def request_windows(requests: DataFrame, valid: DataFrame, default_start, default_end) -> DataFrame:
    """Per request: scope group, resolved window and ranking settings.

    A missing start or end takes the default window's value.
    """
    groups = with_scope_group(valid).select(RID, "scope_group", "level")
    return requests.join(groups, RID).select(
        RID, "scope_group", "level",
        F.coalesce(F.col("start_date"), F.lit(default_start).cast("date")).alias("window_start"),
        F.coalesce(F.col("end_date"), F.lit(default_end).cast("date")).alias("window_end"),
        "top_n", "sort_by", "cd_categories", "chapters", "bnf_names",
    )


def hospital_kinds(hospitals: DataFrame, scopes: DataFrame) -> DataFrame:
    """(hospital, codes): the scope codes that each hospital in any scope starts with, however many groups have them."""
    matches = prefix_matches(hospitals, "hospital", settle(scopes.select("ods_code").distinct()))
    return matches.groupBy("hospital").agg(F.array_sort(F.collect_set("ods_code")).alias("codes"))


def kind_classes(kinds: DataFrame, scopes: DataFrame) -> DataFrame:
    """(codes, class, groups): kinds of hospitals in the same scope groups are one class, numbered from 1."""
    codes = kinds.select("codes").distinct().select("codes", F.explode("codes").alias("ods_code"))
    grouped = codes.join(scopes, "ods_code").groupBy("codes").agg(F.array_sort(F.collect_set("scope_group")).alias("groups"))
    grouped = settle(grouped)
    # There are fewer classes than organisation codes and pairs of them, so one task can number them.
    numbers = grouped.select("groups").distinct().withColumn("class", F.row_number().over(Window.orderBy("groups")))
    return grouped.join(numbers, "groups").select("codes", "class", "groups")


def _chosen_names(windows: DataFrame) -> DataFrame:
    return windows.select(F.explode("bnf_names").alias("_name")).where("_name is not null").distinct()


def ask(lines: DataFrame, by: str, windows: DataFrame, members: DataFrame, answer, schema: str, shares: int) -> DataFrame:
    """Answer all requests from ``lines``, dealt by the values of ``by`` into ``shares`` that meet every request.

    ``answer`` is a function of ``rxlens.operators.window_sums``. Its rows also
    say which filters the share found to be on (see ``agreed``).
    """
    known = windows.where("window_start is not null and window_end is not null")
    request = F.struct(RID, "window_start", "window_end", "top_n", "sort_by", "cd_categories", "chapters", "bnf_names")
    groups = known.groupBy("scope_group").agg(F.collect_list(request).alias("asked")).join(_group_classes(members), "scope_group")
    dealt = groups.select("asked", "classes", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    # Lines without a value are spread, as no answer needs them together.
    value = F.xxhash64(by, F.when(F.col(by).isNull(), F.struct("class", "month")))
    # Lines in order of their value take far less room on their way.
    rows = lines.sortWithinPartitions(by, "class", "month").withColumn("share", F.pmod(value, F.lit(shares)).cast("int"))
    kind = windows.schema[RID].dataType.simpleString()
    return rows.groupBy("share").cogroup(dealt.groupBy("share")).applyInArrow(answer, f"{RID} {kind}, narrowed int, named int, {schema}")


def _group_classes(members: DataFrame) -> DataFrame:
    return members.groupBy("scope_group").agg(F.array_sort(F.collect_list("class")).alias("classes"))


def agreed(answers: DataFrame) -> DataFrame:
    """The answers of shares that found all filters on which are on for the request as a whole.

    A filter is on only when a choice occurs. A category choice counts when it
    occurs in the request's detail; a chapter choice when it occurs among rows
    that pass the category filter; a name choice when it occurs in the
    unfiltered detail. Because a row's own value always occurs, a row passes a
    filter that is on exactly when its value is chosen.
    """
    whole = Window.partitionBy(RID)
    most = answers.withColumns({"_narrowed": F.max("narrowed").over(whole), "_named": F.max("named").over(whole)})
    return most.where("narrowed = _narrowed and named = _named").drop("_narrowed", "_named")


def top_products(lines: DataFrame, windows: DataFrame, members: DataFrame, max_n: int, shares: int) -> DataFrame:
    """Top ``top_n`` names of each request, ties by name; rank from 1.

    All lines of a name are in one share, so the best of each share hold the
    best of all. ``max_n`` is the largest ``top_n`` of any request; filtering on
    it as a literal lets Spark keep only that many rows per request in each task
    before the window's shuffle.
    """
    measured = lines.select(
        "bnf_name", "class", "month", "cd_category", "bnf_chapter",
        F.col("total_items").alias("items"), F.col("total_actual_cost").alias("actual_cost"),
    )
    best = ask(measured, "bnf_name", windows, members, best_products, "bnf_name string, items bigint, actual_cost decimal(38,5)", shares)
    is_cost = F.col("sort_by") == "Cost"
    metric = F.when(is_cost, F.col("actual_cost")).otherwise(F.col("items").cast("decimal(38,5)"))
    scored = best.join(windows.select(RID, "top_n", "sort_by"), RID)
    # A share without a product for a request sends a null name, which only tells its filters.
    w = Window.partitionBy(RID, "narrowed", "named").orderBy(F.col("bnf_name").isNull(), metric.desc(), F.col("bnf_name").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(max_n))
    return agreed(ranked).where((F.col("rank") <= F.col("top_n")) & F.col("bnf_name").isNotNull()).select(
        RID, F.col("rank").cast("int").alias("rank"), "bnf_name", "items", "actual_cost"
    )


def _displayed(lines: DataFrame, labels: DataFrame, windows: DataFrame) -> DataFrame:
    """What decides about a line's hospital being shown; the product's name only where some request chose it."""
    shown = lines.join(labels.select("hospital", "display"), "hospital")
    shown = shown.join(F.broadcast(_chosen_names(windows)), F.col("bnf_name") == F.col("_name"), "left")
    return shown.select(F.col("display").alias("hospital"), "class", "month", "cd_category", "bnf_chapter", F.col("_name").alias("bnf_name"))


def hospitals_shown(lines: DataFrame, labels: DataFrame, windows: DataFrame, members: DataFrame, counts: DataFrame, shares: int) -> DataFrame:
    """(request_id, hospital): every display name in a request's filtered detail, once."""
    seen = ask(_displayed(lines, labels, windows), "hospital", windows, members, hospitals_seen, "hospital string", shares)
    filters = F.broadcast(counts.select(RID, "narrowed", "named"))
    return seen.join(filters, [RID, "narrowed", "named"]).select(RID, "hospital")


def trust_counts(lines: DataFrame, labels: DataFrame, windows: DataFrame, members: DataFrame, shares: int) -> DataFrame:
    """How many hospitals each request shows, and which filters are on for it."""
    counted = ask(_displayed(lines, labels, windows), "hospital", windows, members, hospitals_counted, "hospitals bigint", shares)
    counted = agreed(counted.groupBy(RID, "narrowed", "named").agg(F.sum("hospitals").alias("hospitals")))
    return windows.select(RID).join(counted, RID, "left").select(
        RID, F.coalesce("hospitals", F.lit(0)).cast("bigint").alias("trust_count"), "narrowed", "named"
    )


def ranked_products(top: DataFrame, counts: DataFrame, windows: DataFrame) -> DataFrame:
    """The ranked products of requests spanning several trusts, each with its request's scope, window and filters that are on."""
    on = {"cd_categories": "narrowed >= 2", "chapters": "narrowed % 2 = 1"}
    several = counts.where(F.col("trust_count") != 1).join(windows, RID).select(
        RID, "scope_group", "window_start", "window_end", "sort_by", *[F.when(F.expr(is_on), F.col(c)).alias(c) for c, is_on in on.items()]
    )
    return top.select(RID, F.col("rank").alias("product_rank"), "bnf_name").join(several, RID)


def trust_breakdown(lines: DataFrame, picks: DataFrame, members: DataFrame, labels: DataFrame, shares: int) -> DataFrame:
    """Each ranked product's detail rows per request spanning several trusts, largest first.

    ``picks`` comes from ``ranked_products``. The lines of a product meet the
    requests that rank it in one task, or in a few if very many do. The rows
    leave it ranked, so they are neither shuffled nor sorted again.
    """
    nth = F.row_number().over(Window.partitionBy("bnf_name").orderBy("scope_group", RID)) - 1
    picks = settle(picks.withColumn("part", F.floor(nth / PICKS_PER_TASK).cast("int")))
    share = F.pmod(F.xxhash64("bnf_name", "part"), F.lit(shares)).cast("int").alias("share")
    parts = bounded_broadcast(picks.select("bnf_name", share).distinct())
    rows = lines.join(parts, "bnf_name").join(labels.select("hospital", "display"), "hospital").select(
        "share", "bnf_name", "hospital", "display", "class", "month", "cd_category", "bnf_chapter",
        F.col("total_items").alias("items"), F.col("total_actual_cost").alias("actual_cost"),
    )
    pick = F.struct(RID, "product_rank", "bnf_name", "window_start", "window_end", "sort_by", "cd_categories", "chapters")
    asked = picks.groupBy("scope_group", share).agg(F.collect_list(pick).alias("asked")).join(_group_classes(members), "scope_group")
    both = rows.sortWithinPartitions("bnf_name", "hospital").unionByName(asked.drop("scope_group"), allowMissingColumns=True)
    kind = picks.schema[RID].dataType.simpleString()
    return both.groupBy("share").applyInArrow(
        product_rows,
        f"{RID} {kind}, product_rank int, bnf_name string, row_rank int, hospital string, cd_category string, "
        "bnf_chapter string, actual_cost decimal(38,5), items bigint",
    )


def monthly_trend(base: DataFrame, members: DataFrame, windows: DataFrame) -> DataFrame:
    """Items and cost per request and month over all history of its scope.

    ``base`` holds lines pre-summed per class of hospitals and month, so the
    fan-out to scope groups and requests multiplies only those small partial sums.
    """
    per_group = base.join(members, "class").groupBy("scope_group", "month").agg(
        F.sum("items").cast("bigint").alias("items"), F.sum("actual_cost").cast("decimal(38,5)").alias("actual_cost")
    )
    return windows.select(RID, "scope_group").join(per_group, "scope_group").select(RID, "month", "items", "actual_cost")


def predecessor_notice(valid: DataFrame, scope: DataFrame, status: DataFrame) -> DataFrame:
    """Closed organisations in the scope of requests that select something."""
    selecting = valid.where(F.col("level") != "all").select(RID)
    codes = scope.join(selecting, RID, "left_semi").select(RID, "ods_code")
    closed = status.where(F.col("closed_date").isNotNull()).select("ods_code", "ods_name", "closed_date")
    rows = codes.join(closed, "ods_code")
    return rows.select(RID, "ods_code", "ods_name", "closed_date", predecessor_line("ods_name", "closed_date").alias("line"))


def report_summary(windows: DataFrame, counts: DataFrame, notice: DataFrame) -> DataFrame:
    notices = notice.groupBy(RID).agg(F.count(F.lit(1)).alias("_n"))
    out = windows.join(counts, RID, "left").join(notices, RID, "left")
    return out.select(
        RID, "window_start", "window_end",
        heading("top_n", "sort_by", "window_start", "window_end").alias("heading"),
        F.coalesce(F.col("trust_count"), F.lit(0)).cast("bigint").alias("trust_count"),
        (F.coalesce(F.col("trust_count"), F.lit(0)) == 1).alias("single_trust"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("predecessor_count"),
    )


def report_pages(summary: DataFrame, notice: DataFrame, top: DataFrame, trend: DataFrame) -> DataFrame:
    """Each request's whole report in one row: heading, notice, ranking and trend.

    A ranking has at most ``top_n`` rows and a trend one per month of history,
    so a page is small however large the fact is.
    """
    money = "decimal(38,5)"
    notices = notice.groupBy(RID).agg(F.collect_list("line").alias("_lines"))
    ranked = F.sort_array(F.collect_list(F.struct("rank", "bnf_name", "items", F.col("actual_cost").cast(money).alias("actual_cost"))))
    ranked = F.transform(ranked, lambda p: F.struct(p["bnf_name"].alias("bnf_name"), p["items"].alias("items"), p["actual_cost"].alias("actual_cost")))
    months = F.sort_array(F.collect_list(F.struct("month", "items", F.col("actual_cost").cast(money).alias("actual_cost"))))
    pages = (
        summary.select(RID, "heading", "single_trust").join(notices, RID, "left")
        .join(top.groupBy(RID).agg(ranked.alias("products")), RID, "left")
        .join(trend.groupBy(RID).agg(months.alias("trend")), RID, "left")
    )
    return pages.select(
        RID, "heading", notice_text("_lines").alias("notice"), "single_trust",
        F.coalesce("products", F.array()).alias("products"), F.coalesce("trend", F.array()).alias("trend"),
    )
