"""API-usage profiling: daily call counts, per-key baselines and spikes.

Keys are the raw (caller e-mail, service, action) values; a null is its own
group.  Printed keys replace a null e-mail by 'unknown' and a null service or
action by '' only after grouping, so a null group and a literal 'unknown'
group stay separate rows that print alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_date

KEYS = ("email", "service_name", "action_name")


def daily_counts(audit: DataFrame, start: dt.date | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Calls per (event_date, email, service, action) and the columns ``by``, repeats counted.

    The date bound prunes partitions; the count is combined map-side, so a
    caller that makes a third of all calls adds one partial row per task.
    """
    rows = audit if start is None else audit.where(F.col("event_date") >= F.lit(start))
    return rows.groupBy(
        "event_date",
        F.col("user_identity.email").alias("email"),
        "service_name",
        "action_name",
        *by,
    ).agg(F.count(F.lit(1)).alias("call_count"))


def printed_keys() -> list[Column]:
    return [
        F.coalesce(F.col("email"), F.lit("unknown")).alias("email"),
        F.coalesce(F.col("service_name"), F.lit("")).alias("service_name"),
        F.coalesce(F.col("action_name"), F.lit("")).alias("action_name"),
    ]


def _score(mean: Column, sd: Column, threshold: float) -> tuple[Column, Column, Column, Column]:
    mean = F.coalesce(mean, F.lit(0.0))
    sd = F.coalesce(sd, F.lit(0.0))
    z = F.when(sd > 0, (F.col("call_count") - mean) / sd).otherwise(F.lit(0.0))
    spike = (sd > 0) & (z > F.lit(threshold))
    return mean, sd, z, spike


def api_usage_daily(
    audit: DataFrame,
    since: dt.date | dt.datetime | str,
    baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Daily counts for days on or after ``since`` with baseline and spike flag.

    The baseline of a key is the mean and sample standard deviation of all its
    daily counts from ``since - baseline_days`` on, the scored day and later
    days included (days without calls are absent, not zero).  It is a window
    over the aggregated daily rows, so the log is scanned once and the second
    shuffle moves one row per key and day.  The report-day filter sits above
    the window and is never pushed below it.
    """
    day = as_date(since)
    return score_daily(daily_counts(audit, day - dt.timedelta(days=baseline_days)), day, threshold)


def score_daily(daily: DataFrame, day: dt.date, threshold: float = 3.0) -> DataFrame:
    """Days on or after ``day`` scored against all days of their key in ``daily`` (one row per key and day)."""
    w = Window.partitionBy(*KEYS)
    scored = daily.select(
        "*",
        F.avg("call_count").over(w).alias("_mean"),
        F.stddev_samp("call_count").over(w).alias("_sd"),
    ).where(F.col("event_date") >= F.lit(day))
    mean, sd, z, spike = _score(F.col("_mean"), F.col("_sd"), threshold)
    return scored.select(
        "event_date",
        *printed_keys(),
        "call_count",
        mean.alias("baseline_mean"),
        sd.alias("baseline_stddev"),
        z.alias("zscore"),
        spike.alias("is_spike"),
    )


def api_usage_baseline(
    audit: DataFrame, since: dt.date | dt.datetime | str, baseline_days: int = 14
) -> DataFrame:
    """Per key: active days, mean and sample spread of daily counts."""
    day = as_date(since)
    daily = daily_counts(audit, day - dt.timedelta(days=baseline_days))
    per_key = daily.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("call_count").alias("baseline_mean"),
        F.coalesce(F.stddev_samp("call_count"), F.lit(0.0)).alias("baseline_stddev"),
    )
    return per_key.select(*printed_keys(), "days", "baseline_mean", "baseline_stddev")


def api_usage_spikes(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("is_spike"))


def spike_count(daily: DataFrame) -> DataFrame:
    """One row: reported daily rows and how many are spikes."""
    return daily.agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.count_if(F.col("is_spike")).alias("spikes"),
    )


def api_usage_trailing(
    audit: DataFrame,
    since: dt.date | dt.datetime | str,
    baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Daily scoring against only the key's previous ``baseline_days`` days."""
    day = as_date(since)
    daily = daily_counts(audit, day - dt.timedelta(days=baseline_days))
    w = (
        Window.partitionBy(*KEYS)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-baseline_days, -1)
    )
    scored = daily.select(
        "*",
        F.avg("call_count").over(w).alias("_mean"),
        F.stddev_samp("call_count").over(w).alias("_sd"),
    ).where(F.col("event_date") >= F.lit(day))
    mean, sd, z, spike = _score(F.col("_mean"), F.col("_sd"), threshold)
    return scored.select(
        "event_date",
        *printed_keys(),
        "call_count",
        mean.alias("baseline_mean"),
        sd.alias("baseline_stddev"),
        z.alias("zscore"),
        spike.alias("is_spike"),
    )


def spike_context(
    audit: DataFrame,
    since: dt.date | dt.datetime | str,
    baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """The audit rows behind every spike day, for triage.

    Spike groups are found on raw keys, then joined back to the log on the
    four raw keys with null-safe equality.  The spike side is an aggregate
    with at most one row per key and day; adaptive execution broadcasts it
    when its measured size is small and otherwise splits skewed partitions of
    the log side, so a hot caller does not land in one task.
    """
    day = as_date(since)
    daily = daily_counts(audit, day - dt.timedelta(days=baseline_days))
    w = Window.partitionBy(*KEYS)
    scored = daily.select(
        "*",
        F.avg("call_count").over(w).alias("_mean"),
        F.stddev_samp("call_count").over(w).alias("_sd"),
    ).where(F.col("event_date") >= F.lit(day))
    _, _, z, spike = _score(F.col("_mean"), F.col("_sd"), threshold)
    spikes = scored.where(spike).select(
        F.col("event_date").alias("s_date"),
        F.col("email").alias("s_email"),
        F.col("service_name").alias("s_service"),
        F.col("action_name").alias("s_action"),
        z.alias("zscore"),
        "call_count",
    )
    rows = audit.where(F.col("event_date") >= F.lit(day)).select(
        "event_date",
        F.col("user_identity.email").alias("email"),
        "service_name",
        "action_name",
        "event_id",
        "event_time",
        "source_ip_address",
        "user_agent",
    )
    cond = (
        (rows["event_date"] == spikes["s_date"])
        & rows["email"].eqNullSafe(spikes["s_email"])
        & rows["service_name"].eqNullSafe(spikes["s_service"])
        & rows["action_name"].eqNullSafe(spikes["s_action"])
    )
    joined = rows.join(spikes, cond, "inner")
    return joined.select(
        "event_date",
        *printed_keys(),
        "zscore",
        "call_count",
        "event_id",
        "event_time",
        "source_ip_address",
        "user_agent",
    )


def count_quantiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each key's daily counts over all dates.

    ``percentile_approx`` keeps a bounded sketch per key (rank error at most
    1/accuracy of the key's days) and returns observed counts.
    """
    daily = daily_counts(audit)
    per_key = daily.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("call_count", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_key.select(
        *printed_keys(),
        "days",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )
