"""Outbound-network detectors over the serverless egress log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import ts_lit, whole_second


SUMMARY_COLUMNS = ("event_id", "destination", "destination_type", "access_type", "event_time", "workspace_id")


def distinct_events(network: DataFrame, columns: tuple[str, ...] = SUMMARY_COLUMNS) -> DataFrame:
    """One row per event id, keeping ``columns``.

    Repeated deliveries are identical rows, so a plain ``distinct`` over the
    needed columns removes them: a hash aggregation with map-side combine,
    instead of the sort that dropping duplicates by key alone would plan.
    """
    return network.select(*columns).distinct()


def destination_summary(network: DataFrame) -> DataFrame:
    """Events, denials, allows, time range and workspaces per destination host.

    Hosts are compared lower-cased.  Deduplication on the event id comes
    first (one shuffle on a near-unique key); the summary then combines
    map-side, so a host that takes a large share of traffic adds one partial
    row per task.
    """
    events = distinct_events(network)
    return events.groupBy(
        F.lower("destination").alias("destination"), "destination_type"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("access_type") == "DROP").alias("drops"),
        F.count_if(F.col("access_type") == "ALLOW").alias("allows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("workspace_id").alias("workspaces"),
    )


def host_activity(network: DataFrame) -> DataFrame:
    """Distinct events and drops per lower-cased destination host."""
    return (
        distinct_events(network)
        .groupBy(F.lower("destination").alias("host"))
        .agg(
            F.count(F.lit(1)).alias("network_events"),
            F.count_if(F.col("access_type") == "DROP").alias("network_drops"),
        )
    )


def hosts_vs_network(code_hosts: DataFrame, network: DataFrame) -> DataFrame:
    """Hosts named in code with how often the network log saw each."""
    joined = code_hosts.join(host_activity(network), "host", "left")
    return joined.select(
        "host",
        "notebooks",
        F.coalesce(F.col("network_events"), F.lit(0)).cast("long").alias("network_events"),
        F.coalesce(F.col("network_drops"), F.lit(0)).cast("long").alias("network_drops"),
    )


def network_events(network: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Outbound network rows at or after a start, projected for the sink."""
    start = whole_second(since)
    rows = network.where(F.col("event_time") >= ts_lit(start))
    return rows.select(
        "event_time",
        "workspace_id",
        "destination_type",
        "destination",
        "access_type",
        F.coalesce(F.col("network_source_type"), F.lit("")).alias("network_source_type"),
        "event_id",
    )


def probe_counts(
    audit: DataFrame, network: DataFrame, lineage: DataFrame, now: dt.datetime | str, days: int = 7
) -> DataFrame:
    """Rows each monitored table received in the last ``days`` days."""
    start = whole_second(now) - dt.timedelta(days=days)
    a = audit.where(F.col("event_date") >= F.lit(start.date())).agg(
        F.lit("audit_7d").alias("t"), F.count(F.lit(1)).alias("c")
    )
    n = network.where(F.col("event_time") >= ts_lit(start)).agg(
        F.lit("outbound_7d").alias("t"), F.count(F.lit(1)).alias("c")
    )
    ln = lineage.where(F.col("event_time") >= ts_lit(start)).agg(
        F.lit("lineage_7d").alias("t"), F.count(F.lit(1)).alias("c")
    )
    return a.unionByName(n).unionByName(ln)
