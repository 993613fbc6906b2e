"""Lineage detectors: reads from and writes to storage outside managed tables.

A lineage row is one observed read or write between tables and storage
paths.  A *side* (source or target) qualifies as external when its type is
exactly 'PATH' and its path is set and not managed table storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import ts_lit, whole_second
from ..functions.urls import is_external_path_side, storage_location


def source_external() -> Column:
    return is_external_path_side(F.col("source_type"), F.col("source_path"))


def target_external() -> Column:
    return is_external_path_side(F.col("target_type"), F.col("target_path"))


def principal(created_by: Column) -> Column:
    """Creator as printed: null or '' read as 'unknown'."""
    return F.coalesce(F.nullif(created_by, F.lit("")), F.lit("unknown"))


def external_rows(lineage: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Raw lineage rows since a start with at least one external side."""
    rows = lineage
    if since is not None:
        start = whole_second(since)
        rows = rows.where(F.col("event_date") >= F.lit(start.date())).where(
            F.col("event_time") >= ts_lit(start)
        )
    return rows.where(source_external() | target_external())


def egress_columns(strict_direction: bool = False) -> list[Column]:
    """Printed columns of an external lineage row, after time and e-mail.

    By default a row is a write whenever its target type is 'PATH', even when
    only its source side qualified.  ``strict_direction`` makes the direction
    follow the side that qualified instead.
    """
    if strict_direction:
        is_write = target_external()
    else:
        is_write = F.coalesce(F.col("target_type") == "PATH", F.lit(False))
    return [
        F.coalesce(F.col("entity_type"), F.lit("")).alias("entity_type"),
        F.coalesce(F.col("source_type"), F.lit("")).alias("source_type"),
        F.coalesce(F.col("source_path"), F.col("source_table_full_name"), F.lit("")).alias(
            "source"
        ),
        F.coalesce(F.col("target_type"), F.lit("")).alias("target_type"),
        F.coalesce(F.col("target_path"), F.col("target_table_full_name"), F.lit("")).alias(
            "target"
        ),
        F.when(is_write, "write_external").otherwise("read_external").alias("direction"),
    ]


def lineage_egress(
    lineage: DataFrame, since: dt.datetime | str | None, strict_direction: bool = False
) -> DataFrame:
    """External-path lineage events since a start, with a read or write direction."""
    rows = external_rows(lineage, since)
    return rows.select(
        "event_time",
        principal(F.col("created_by")).alias("email"),
        *egress_columns(strict_direction),
    )


def by_direction(egress: DataFrame) -> DataFrame:
    return egress.groupBy("direction").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("email").alias("principals"),
    )


def external_sides(lineage: DataFrame) -> DataFrame:
    """One row per qualifying side: (path, kind, event_time, principal, ...).

    Both sides of a row are produced by one ``explode`` in the same stage, so
    the lineage table is read once.
    """
    def side(q: Column, path: Column, kind: str) -> Column:
        return F.when(q, F.struct(path.alias("path"), F.lit(kind).alias("kind")))

    sides = F.filter(
        F.array(
            side(source_external(), F.col("source_path"), "read"),
            side(target_external(), F.col("target_path"), "write"),
        ),
        lambda s: s.isNotNull(),
    )
    return lineage.select(
        "event_time",
        "entity_type",
        "entity_id",
        principal(F.col("created_by")).alias("principal"),
        F.explode(sides).alias("side"),
    ).select("*", "side.path", "side.kind")


def destination_inventory(lineage: DataFrame) -> DataFrame:
    """External storage locations with read/write counts, time range, principals."""
    sides = external_sides(lineage)
    return sides.groupBy(storage_location(F.col("path")).alias("location")).agg(
        F.count_if(F.col("kind") == "read").alias("reads"),
        F.count_if(F.col("kind") == "write").alias("writes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct("principal").alias("principals"),
    )


def new_destinations(lineage: DataFrame, since: dt.datetime | str) -> DataFrame:
    """External storage locations first read or written at or after ``since``.

    A location seen for the first time is a new place data goes to or comes
    from.  Its first contribution is the least (event_time, principal, kind)
    over all of lineage; the counts cover contributions since the start.

    Two stages: per (location, principal) a hash aggregate keeps the first
    (time, kind) as one long (microseconds shifted left one bit, plus one
    for a write, so a read sorts first) and the counts since the start; per
    location the first principal is then picked among those few rows and
    the principals since the start are the rows with any recent side.  A
    location holding a third of all rows is split over its principals in
    the first stage and combined map-side.
    """
    start = ts_lit(whole_second(since))
    recent = F.col("event_time") >= start
    is_write = F.col("kind") == "write"
    sides = external_sides(lineage).select(
        storage_location(F.col("path")).alias("location"), "kind", "event_time", "principal"
    )
    first = F.shiftleft(F.unix_micros("event_time"), 1) + is_write.cast("long")
    per_principal = sides.groupBy("location", "principal").agg(
        F.min(first).alias("_first"),
        F.count_if(recent & ~is_write).alias("_reads"),
        F.count_if(recent & is_write).alias("_writes"),
    )
    per = per_principal.groupBy("location").agg(
        F.min(F.struct(F.shiftright("_first", 1).alias("at"), "principal", "_first")).alias("_earliest"),
        F.sum("_reads").alias("reads_since"),
        F.sum("_writes").alias("writes_since"),
        F.count_if((F.col("_reads") + F.col("_writes")) > 0).alias("principals_since"),
    )
    located = per.select("*", "_earliest._first", F.col("_earliest.principal").alias("first_principal")).select(
        "location",
        F.timestamp_micros(F.shiftright("_first", 1)).alias("first_seen"),
        "first_principal",
        F.when(F.col("_first").bitwiseAND(1) == 1, "write").otherwise("read").alias("first_kind"),
        F.col("reads_since").cast("long").alias("reads_since"),
        F.col("writes_since").cast("long").alias("writes_since"),
        "principals_since",
    )
    return located.where(F.col("first_seen") >= start)


def by_entity(lineage: DataFrame, since: dt.datetime | str | None) -> DataFrame:
    """Jobs, notebooks, pipelines, dashboards and queries touching external paths."""
    rows = external_rows(lineage, since)
    return rows.groupBy("entity_type", "entity_id").agg(
        F.count_if(source_external()).alias("reads"),
        F.count_if(target_external()).alias("writes"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(principal(F.col("created_by"))).alias("principals"),
    )


def late_aware_egress(lineage: DataFrame, arrivals: DataFrame, lateness: dt.timedelta, lookback_days: int = 2) -> DataFrame:
    """External lineage as daily runs at 00:00 UTC report it, late arrivals included.

    A record belongs to the first run at or after its arrival (its event time
    when no arrival is logged).  A run starts ``lateness`` before its resume
    point, the newest event time that earlier runs saw, and reports the records
    at or after that start; ``late`` marks those older than the resume point.
    The first run looks back ``lookback_days``.

    Resume points come from one row per run day, so the window over the days
    stays small whatever the volume.
    """
    records = external_rows(lineage, None).where(F.col("event_time").isNotNull()).dropDuplicates(["record_id"])
    arrived = arrivals.groupBy("record_id").agg(F.min("arrived_at").alias("_arrived"))
    # The midnight at or after a time is the day after the last instant before it.
    before = F.coalesce("_arrived", "event_time") - F.expr("INTERVAL 1 MICROSECOND")
    taken = records.join(arrived, "record_id", "left").withColumn(
        "run_time", F.date_trunc("day", before) + F.expr("INTERVAL 1 DAY")
    )
    earlier_runs = Window.orderBy("run_time").rowsBetween(Window.unboundedPreceding, -1)
    points = (
        taken.groupBy("run_time")
        .agg(F.max("event_time").alias("_newest"))
        .select("run_time", F.max("_newest").over(earlier_runs).alias("_point"))
    )
    start = F.date_trunc("second", F.coalesce(F.col("_point") - F.lit(lateness), F.col("run_time") - F.lit(dt.timedelta(days=lookback_days))))
    return taken.join(points, "run_time").where(F.col("event_time") >= start).select(
        "run_time",
        "record_id",
        F.coalesce(F.col("event_time") < F.col("_point"), F.lit(False)).alias("late"),
        "event_time",
        principal(F.col("created_by")).alias("email"),
        *egress_columns(),
    )
