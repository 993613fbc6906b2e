"""Who was behind a denied outbound connection: the latest code run in its workspace."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import principal

CODE_RUNS = ("runCommand", "commandSubmit", "runStart", "submitRun")


def denied_callers(network: DataFrame, audit: DataFrame, actions: Sequence[str] = CODE_RUNS) -> DataFrame:
    """Each denied connection with the latest code run at or before it in its workspace.

    Among runs at the same instant the smallest event id counts.  Connections
    before every run, or without a workspace, keep null run columns.

    A busy workspace is split into hours: a window inside each hour finds the
    run for most connections, and the last run of the earlier hours, one row
    per workspace and hour, serves those that come before the hour's first.
    """
    denied = (
        network.where(F.col("access_type") == "DROP")
        .dropDuplicates(["event_id"])
        .select("event_id", "event_time", "workspace_id", "destination")
    )
    run = F.struct(
        F.col("event_id").alias("run_event_id"),
        F.col("event_time").alias("run_time"),
        F.col("action_name"),
        principal(F.col("user_identity.email")).alias("email"),
    )
    runs = (
        audit.where(F.col("action_name").isin(*actions) & F.col("workspace_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("workspace_id", "event_time")
        .agg(F.min(run).alias("run"))
    )
    hour = F.date_trunc("hour", "event_time").alias("hour")
    both = denied.select("*", hour).unionByName(runs.select("*", hour), allowMissingColumns=True)

    hourly = both.groupBy("workspace_id", "hour").agg(F.max_by("run", F.when(F.col("run").isNotNull(), F.col("event_time"))).alias("run"))
    earlier_hours = Window.partitionBy("workspace_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("workspace_id", "hour", F.last("run", ignorenulls=True).over(earlier_hours).alias("carried"))

    # A run sorts before a connection of the same instant.
    so_far = (
        Window.partitionBy("workspace_id", "hour")
        .orderBy("event_time", F.col("run").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = both.withColumn("latest", F.last("run", ignorenulls=True).over(so_far)).where(F.col("run").isNull())
    return (
        matched.join(carried, ["workspace_id", "hour"], "left")
        .withColumn("latest", F.coalesce("latest", "carried"))
        .select("event_id", "event_time", "workspace_id", "destination", "latest.*")
    )
