"""Backfill of stored audit findings: recompute whole days and replace just those."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sinks
from ..operators.audit import audit_egress
from ..schemas import TABLES, stamped
from ..session import new_work_dir
from ..sources.tables import path_exists

TABLE = "egress_audit_events"
DAY = "event_day"


def write_days(findings: DataFrame, path: str) -> None:
    """Write stamped findings by UTC day; each day present replaces what the table holds for it."""
    (
        findings.withColumn(DAY, F.to_date("event_time"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored findings of all days."""
    columns = stamped(TABLES[TABLE])
    by_day = T.StructType([*columns.fields, T.StructField(DAY, T.DateType())])
    return spark.read.schema(by_day).parquet(path).select(*columns.fieldNames())


def backfill_audit(
    audit: DataFrame, path: str, first_day: dt.date, last_day: dt.date, run_id: str, run_ts: dt.datetime
) -> None:
    """Recompute the egress findings of ``first_day`` to ``last_day`` and replace those days in the table.

    The findings are computed in full before the table is touched, so a failing
    backfill leaves it as it was.  Other days, and resume points, stay as they
    are; a day without egress calls ends up empty.
    """
    spark = audit.sparkSession
    until = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    rows = audit.where((F.col("event_date") <= F.lit(last_day)) & (F.col("event_time") < F.lit(until)))
    staged = new_work_dir(spark, "backfill")
    sinks.stamp_run(audit_egress(rows, dt.datetime.combine(first_day, dt.time())), TABLE, run_id, run_ts).write.parquet(staged)
    fresh = spark.read.schema(stamped(TABLES[TABLE])).parquet(staged)

    filled = {r[0] for r in fresh.select(F.to_date("event_time").cast("string")).distinct().collect()}
    write_days(fresh, path)
    for n in range((last_day - first_day).days + 1):
        day = f"{first_day + dt.timedelta(days=n)}"
        if day not in filled and path_exists(spark, f"{path}/{DAY}={day}"):
            fresh.limit(0).write.mode("overwrite").parquet(f"{path}/{DAY}={day}")
