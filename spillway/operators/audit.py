"""Audit-log detectors: egress calls, their summaries and log-quality checks.

All operators take the audit log as a DataFrame with the platform's audit
schema (``event_time``, ``event_date`` partition column, ``user_identity``
struct, ``service_name``, ``action_name``, ``request_params`` map, ...).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.params import summarize_params
from ..functions.time import as_utc, ts_lit, utc_date, whole_second

# Audit actions that move data or credentials out, and their egress category.
EGRESS_ACTIONS: dict[str, str] = {
    "workspaceExport": "workspace_export",
    "createDownloadUrl": "file_download",
    "getResults": "result_download",
    "downloadQueryResult": "result_download",
    "generateTemporaryTableCredential": "credential_vend",
    "generateTemporaryVolumeCredential": "credential_vend",
    "getForeignCredentials": "credential_vend",
    "tokenLogin": "api_token_auth",
    "oidcTokenAuthorization": "api_token_auth",
}

# Egress categories in report order.
CATEGORIES = (
    "workspace_export",
    "file_download",
    "result_download",
    "credential_vend",
    "api_token_auth",
)

# Actions that vend temporary storage credentials.
CREDENTIAL_ACTIONS = (
    "generateTemporaryTableCredential",
    "generateTemporaryVolumeCredential",
    "getForeignCredentials",
)

# The onboarding probe looks at the egress actions without the token logins.
PROBE_ACTIONS = tuple(a for a, c in EGRESS_ACTIONS.items() if c != "api_token_auth")


# Egress actions in name order: an action's position breaks ties between
# calls at the same instant.  Positions fit in the low four bits of a key.
ACTIONS_BY_NAME = tuple(sorted(EGRESS_ACTIONS))
_RANK_BITS = 4


def first_call_key(time: Column, action: Column) -> Column:
    """A long ordering egress calls by (event time, action name).

    The first call of a group is then a plain ``min`` over longs, which
    aggregates in a hash table with a fixed-width buffer; ``min_by`` over a
    struct would sort every partition instead.  Null for any other action,
    so ``min`` skips it.
    """
    rank = F.array_position(F.array(*[F.lit(a) for a in ACTIONS_BY_NAME]), action) - 1
    return F.when(rank >= 0, F.shiftleft(F.unix_micros(time), _RANK_BITS) + rank)


def first_call_time(key: Column) -> Column:
    return F.timestamp_micros(F.shiftright(key, _RANK_BITS))


def first_call_action(key: Column) -> Column:
    rank = key.bitwiseAND((1 << _RANK_BITS) - 1).cast("int")
    # Null, not an error, for a key that no egress action made.
    return F.try_element_at(F.array(*[F.lit(a) for a in ACTIONS_BY_NAME]), rank + 1)


def category_of(action: Column) -> Column:
    """Egress category of an action name (exact match), else 'other'."""
    pairs = [F.lit(x) for kv in EGRESS_ACTIONS.items() for x in kv]
    return F.coalesce(F.create_map(*pairs)[action], F.lit("other"))


def printed_email(email: Column) -> Column:
    """Caller as printed by egress reports: null or '' read as 'unknown'."""
    return F.coalesce(F.nullif(email, F.lit("")), F.lit("unknown"))


def since_filter(df: DataFrame, since: dt.datetime | str, time_col: str = "event_time") -> DataFrame:
    """Rows at or after a start (fraction cut), with the date bound first.

    The date bound on the partition column lets the scan skip whole
    partitions; the time bound then trims the first day.
    """
    start = whole_second(since)
    return df.where(F.col("event_date") >= F.lit(start.date())).where(
        F.col(time_col) >= ts_lit(start)
    )


def egress_rows(audit: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Raw audit rows of the nine egress actions at or after ``since``."""
    rows = audit if since is None else since_filter(audit, since)
    return rows.where(F.col("action_name").isin(*EGRESS_ACTIONS))


def audit_egress(audit: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Egress audit events since a start, categorised, with defaults applied.

    One row per kept audit row (repeated deliveries stay repeated).  ``since``
    None keeps every time.
    """
    rows = egress_rows(audit, since)
    return rows.select(
        F.col("event_time"),
        printed_email(F.col("user_identity.email")).alias("email"),
        F.coalesce(F.col("service_name"), F.lit("")).alias("service_name"),
        F.coalesce(F.col("action_name"), F.lit("")).alias("action_name"),
        category_of(F.col("action_name")).alias("category"),
        F.coalesce(F.col("source_ip_address"), F.lit("")).alias("source_ip_address"),
        F.coalesce(F.col("user_agent"), F.lit("")).alias("user_agent"),
        F.coalesce(F.col("request_id"), F.lit("")).alias("request_id"),
        summarize_params(F.col("request_params")).alias("request_summary"),
    )


def audit_by_category(egress: DataFrame) -> DataFrame:
    """Events and distinct printed callers per egress category."""
    return egress.groupBy("category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("email").alias("principals"),
    )


def by_workspace(audit: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Egress events, distinct printed callers and time range per workspace and category.

    A monitor that covers many workspaces shows where data leaves; the
    grouping is combined map-side, so one busy workspace costs one partial
    row per task and category.
    """
    rows = egress_rows(audit, since)
    return rows.groupBy(
        "workspace_id", category_of(F.col("action_name")).alias("category")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(printed_email(F.col("user_identity.email"))).alias("principals"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def dormant_returns(audit: DataFrame, min_days_since_last: int = 14) -> DataFrame:
    """Principals whose first day back after a quiet stretch includes egress.

    Activity is any audit row of a caller (e-mail neither null nor ''), by
    ``event_date``.  A return is an active day at least
    ``min_days_since_last`` days after the caller's previous active day; it
    is reported when the caller made egress calls that day, with their count
    and the first of them (least event time, then action).  One scan and one
    aggregate per caller and day carry the egress figures as conditional
    aggregates (combined map-side), and the window over a caller's days holds
    at most one row per day of history, however busy the caller.  The egress
    filter sits above the window, which must see every active day.
    """
    email = F.col("user_identity.email")
    is_egress = F.col("action_name").isin(*EGRESS_ACTIONS)
    known = audit.where(email.isNotNull() & (email != ""))
    first = F.when(is_egress, first_call_key(F.col("event_time"), F.col("action_name")))
    days = known.groupBy(email.alias("email"), F.col("event_date").alias("day")).agg(
        F.count_if(is_egress).alias("egress_events"),
        F.min(first).alias("_first"),
    )
    w = Window.partitionBy("email").orderBy("day")
    with_last = days.select("*", F.lag("day").over(w).alias("last_active_date"))
    gap = F.datediff("day", "last_active_date")
    returns = with_last.where((gap >= min_days_since_last) & (F.col("egress_events") > 0))
    return returns.select(
        "email",
        "last_active_date",
        F.col("day").alias("return_date"),
        gap.alias("days_since_last"),
        "egress_events",
        first_call_time(F.col("_first")).alias("first_egress_time"),
        first_call_action(F.col("_first")).alias("first_egress_action"),
    )


def request_summaries(audit: DataFrame) -> DataFrame:
    """Every audit row's request parameters reduced to the kept keys as JSON."""
    return audit.select(
        "event_id",
        "request_id",
        summarize_params(F.col("request_params")).alias("request_summary"),
    )


def dedup_events(audit: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id.

    Repeated deliveries are identical rows, so any copy may stay.  The
    aggregation is partial per partition before the shuffle on the id, so
    even an id delivered in a third of all rows sends at most one row per
    task to the shuffle.
    """
    return audit.dropDuplicates([key])


def quality_report(audit: DataFrame) -> DataFrame:
    """Counts of audit rows the detectors treat specially or miss.

    One shuffle on ``event_id``: per id the check counts are summed and the
    number of copies noted, then a global sum gives all eight figures.
    """
    email = F.col("user_identity.email")
    action = F.col("action_name")
    lowered = [a.lower() for a in EGRESS_ACTIONS]
    checks: dict[str, Column] = {
        "email_missing": email.isNull() | (email == ""),
        "email_unknown_literal": email == "unknown",
        "email_not_canonical": email.isNotNull()
        & (email != F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", ""))),
        "service_missing": F.col("service_name").isNull(),
        "action_variant": ~action.isin(*EGRESS_ACTIONS)
        & F.lower(F.regexp_replace(action, r"(?U)^\s+|\s+$", "")).isin(*lowered),
        "params_missing": F.col("request_params").isNull(),
        "date_mismatch": F.col("event_date") != utc_date("event_time"),
    }
    per_id = audit.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()],
    )
    totals = per_id.agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in checks],
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_delivery"),
    )
    names = list(checks) + ["repeated_delivery"]
    stack = "stack({}, {}) as (check_name, rows)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names)
    )
    return totals.selectExpr(stack)


def service_action_cube(audit: DataFrame, since_date: dt.date) -> DataFrame:
    """Call volume per (service, action) with service subtotals and a total."""
    rows = audit.where(F.col("event_date") >= F.lit(since_date))
    cube = rows.rollup("service_name", "action_name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.grouping_id().alias("gid"),
    )
    level = (
        F.when(F.col("gid") == 0, "action").when(F.col("gid") == 1, "service").otherwise("total")
    )
    return cube.select(
        level.alias("level"),
        F.when(F.col("gid") < 3, F.coalesce(F.col("service_name"), F.lit(""))).alias(
            "service_name"
        ),
        F.when(F.col("gid") == 0, F.col("action_name")).alias("action_name"),
        F.col("calls"),
    )


def approx_distinct_callers(audit: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct callers per day, service and action (HyperLogLog sketches).

    2^14 buckets keep the estimate well inside 5 % of the exact count; the sketch lists a small
    group's callers themselves, so collisions do not distort it.
    """
    email = F.col("user_identity.email")
    caller = F.when(email != "", email)
    return audit.groupBy("event_date", "service_name", "action_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(caller, log_buckets)).cast("double").alias("callers_estimate")
    )


def heavy_hitters(audit: DataFrame, phi: float = 0.01) -> DataFrame:
    """Callers making at least ``phi`` of all audit calls.

    Calls are counted per raw caller with a map-side combine, so a hot caller
    costs one partial row per partition.  The total N comes from a row count
    that reads no columns.  Counts are exact, which satisfies any error bound
    an approximate sketch would be held to.
    """
    email = F.col("user_identity.email")
    total = audit.count()
    per_caller = (
        audit.where(email.isNotNull() & (email != ""))
        .groupBy(email.alias("email"))
        .agg(F.count(F.lit(1)).alias("calls_estimate"))
    )
    return per_caller.where(F.col("calls_estimate") >= F.lit(phi * total))


def first_time_actors(egress: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Printed callers whose earliest egress event is at or after ``since``."""
    start = ts_lit(as_utc(since))
    per = egress.groupBy("email").agg(
        F.min("event_time").alias("first_event_time"),
        F.min(first_call_key(F.col("event_time"), F.col("action_name"))).alias("_first"),
        F.count_if(F.col("event_time") >= start).alias("events_since"),
    )
    return per.where(F.col("first_event_time") >= start).select(
        "email",
        "first_event_time",
        first_call_action(F.col("_first")).alias("first_action_name"),
        "events_since",
    )


def top_exporters(egress: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` callers with most egress events per category.

    A category holds an unbounded number of callers, so ranking it in one
    window would sort all of them in one task.  Callers are first ranked
    within (category, hash bucket of the e-mail) and only each bucket's best
    ``k`` survive; every overall top-``k`` caller is among its bucket's top
    ``k``, so the final rank over at most ``buckets * k`` rows per category is
    exact.
    """
    counts = egress.groupBy("category", "email").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("email").asc()]
    bucket = F.pmod(F.xxhash64("email"), F.lit(buckets))
    local = Window.partitionBy("category", "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
    )
    w = Window.partitionBy("category").orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "email", "events")


def egress_sessions(egress: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Bursts of egress per printed caller: calls at most ``gap`` apart form one session.

    Calls are first combined per caller and time bucket of width ``gap``
    (first and last time, count, categories as a bit mask), map-side, so a
    caller holding a third of all calls adds one row per bucket of history
    rather than one per call.  Two calls in one bucket are less than ``gap``
    apart, so sessions found over the buckets equal those over the calls.
    The window over a caller's buckets and the grouping into sessions share
    one shuffle on the caller.
    """
    width = int(gap.total_seconds() * 1_000_000)
    if width <= 0:
        raise ValueError("gap must be positive")
    micros = F.unix_micros("event_time")
    bits = [F.lit(x) for i, c in enumerate(CATEGORIES) for x in (c, 1 << i)]
    bit = F.coalesce(F.create_map(*bits)[F.col("category")], F.lit(0)).cast("long")
    buckets = egress.groupBy("email", F.floor(micros / F.lit(width)).alias("_b")).agg(
        F.min("event_time").alias("_start"),
        F.max("event_time").alias("_end"),
        F.count(F.lit(1)).alias("_events"),
        F.bit_or(bit).alias("_cats"),
    )
    w = Window.partitionBy("email").orderBy("_b")
    flagged = buckets.select(
        "*",
        F.when(
            F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(w)) <= width, 0
        ).otherwise(1).alias("_new"),
    )
    numbered = flagged.select(
        "*", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_session")
    )
    sessions = numbered.groupBy("email", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_events").alias("events"),
        F.bit_or("_cats").alias("_cats"),
    )
    return sessions.select(
        "email",
        "session_start",
        "session_end",
        F.col("events").cast("long").alias("events"),
        F.bit_count("_cats").cast("long").alias("categories"),
    )


def daily_trend(egress: DataFrame) -> DataFrame:
    """Egress events and distinct printed callers per UTC day and category."""
    return egress.groupBy(utc_date("event_time").alias("day"), "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("email").alias("principals"),
    )


def probe_actions(audit: DataFrame, now: dt.datetime | str, days: int = 7) -> DataFrame:
    """Probe-list actions in the last ``days`` days per service and action."""
    start = (as_utc(now) - dt.timedelta(days=days)).date()
    rows = audit.where(F.col("event_date") >= F.lit(start)).where(
        F.col("action_name").isin(*PROBE_ACTIONS)
    )
    return (
        rows.groupBy("service_name", "action_name")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.col("c").desc(), "service_name", "action_name")
    )
