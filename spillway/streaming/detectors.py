"""Streaming forms of the detectors.

Row-wise detectors (audit egress, lineage egress, code scan) are stateless
maps, written with the file sink: its commit log and the checkpoint make
every row land exactly once across stops and restarts.  Running counts are
streaming aggregations in update mode; each micro-batch's updated groups are
written to their own batch folder (replayed batches overwrite themselves),
and readers take every group's row from its newest batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import audit as audit_ops
from ..operators import code_scan
from ..operators import lineage as lineage_ops
from ..operators.rules import Rule
from ..operators.usage import printed_keys

BATCH_COL = "batch_id"


def write_rows(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append a stateless stream to a parquet folder, exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_updates(stream: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated groups under ``batch_id=<n>``.

    A batch replayed after a restart overwrites its own folder, so the log
    never holds a batch twice.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COL}={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def newest_per_group(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Each group's row from the newest batch that updated it (null keys match).

    An aggregation rather than a window over the batch log: ``max_by`` keeps
    one row per group and combines map-side, so a group updated in every
    batch sends one partial row per task and the log is never sorted.
    """
    log = spark.read.parquet(sink)
    others = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_row")
    )
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def audit_egress_stream(audit: DataFrame, since: dt.datetime | str) -> DataFrame:
    return audit_ops.audit_egress(audit, since)


def lineage_egress_stream(lineage: DataFrame, since: dt.datetime | str) -> DataFrame:
    return lineage_ops.lineage_egress(lineage, since)


def code_findings_stream(
    sources: DataFrame,
    rules: list[Rule],
    max_bytes: int = code_scan.DEFAULT_MAX_BYTES,
    snippet_chars: int = code_scan.DEFAULT_SNIPPET_CHARS,
) -> DataFrame:
    """Findings of sources as they arrive; every source is scanned once."""
    return code_scan.scan(sources, rules, None, max_bytes, snippet_chars)


def daily_count_updates(audit: DataFrame) -> DataFrame:
    """Running calls per raw (event_date, email, service, action).

    There is no watermark: a late row must still raise its own day's count,
    however old, so every group stays in the state store.
    """
    return audit.groupBy(
        "event_date",
        F.col("user_identity.email").alias("email"),
        "service_name",
        "action_name",
    ).agg(F.count(F.lit(1)).alias("call_count"))


def daily_counts_view(spark: SparkSession, sink: str) -> DataFrame:
    rows = newest_per_group(spark, sink, ["event_date", "email", "service_name", "action_name"])
    return rows.select("event_date", *printed_keys(), "call_count")


def destination_updates(network: DataFrame) -> DataFrame:
    """Running per-destination summary; repeated deliveries count once.

    Every event id seen stays in the deduplication state, since a copy or a late first
    delivery may arrive in any later batch.  Workspaces are kept as a set per
    destination, which is bounded by the number of workspaces.
    """
    events = network.dropDuplicates(["event_id"])
    return events.groupBy(F.lower("destination").alias("destination"), "destination_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("access_type") == "DROP").alias("drops"),
        F.count_if(F.col("access_type") == "ALLOW").alias("allows"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.collect_set("workspace_id").alias("_workspaces"),
    )


def destination_view(spark: SparkSession, sink: str) -> DataFrame:
    rows = newest_per_group(spark, sink, ["destination", "destination_type"])
    return rows.select(
        "destination",
        "destination_type",
        "events",
        "drops",
        "allows",
        "first_seen",
        "last_seen",
        F.size("_workspaces").cast("long").alias("workspaces"),
    )
