"""Daily API-usage runs that keep their own history and read only newly arrived audit rows.

The history is a table of calls per day and key.  A run adds the counts of the rows that arrived since the run
before it, however old their dates, and scores the days to report against the sum.  Mean and spread of daily counts
need no more than that, so the result equals a computation over all rows known.

Each run writes the history anew in a folder of its own, without days that no later baseline can reach, so its size
stays that of one baseline window.  The run's resume point names the folder and is stored last: a run that fails
leaves history and resume point as they were.

Where several runs are due, ``count_arrivals`` reads the log once for all of them.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..functions.time import as_utc, to_micros, ts_lit
from ..operators import usage
from ..session import new_work_dir
from ..state import ResumePoints
from .jobs import RunConfig, SurfaceResult

SURFACE, TABLE = "api_usage", "api_usage_daily"
HISTORY_SCHEMA = "event_date date, email string, service_name string, action_name string, call_count long"


def _folder(cfg: RunConfig, run_id: str) -> str:
    return f"{cfg.warehouse.rstrip('/')}/api_usage_history/{run_id}"


def stored_history(spark: SparkSession, cfg: RunConfig, store: ResumePoints) -> DataFrame:
    """Daily counts that the last finished run left."""
    last = store.last_run(SURFACE)
    if last is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(_folder(cfg, last[1]))


def _since(newest: dt.datetime | None, cfg: RunConfig) -> dt.date:
    """First day to report: the newest day reported so far, at first the one ``lookback_days`` back."""
    return (newest or as_utc(cfg.now) - dt.timedelta(days=cfg.lookback_days)).date()


def _arrivals(audit: DataFrame, last: tuple | None, now: dt.datetime, arrived: str) -> DataFrame:
    """The rows that reached the log before ``now``, and not yet when the last finished run took place."""
    new = audit.where(F.col(arrived) < ts_lit(now))
    return new if last is None else new.where(F.col(arrived) >= ts_lit(last[2]))


def count_arrivals(audit: DataFrame, runs: list[RunConfig], store: ResumePoints, arrived: str = "arrived_at") -> DataFrame:
    """Daily counts of all rows that arrived for the ``runs`` that are due, from one reading of the log.

    They are stored by ``first_run``, the time of the first run that knows the rows, so that each run reads only its own.
    """
    spark, last = audit.sparkSession, store.last_run(SURFACE)
    times = sorted({to_micros(cfg.now) for cfg in runs})
    start = min(_since(last and last[0], cfg) for cfg in runs) - dt.timedelta(days=max(cfg.baseline_days for cfg in runs))
    new = _arrivals(audit, last, max(as_utc(cfg.now) for cfg in runs), arrived).withColumn("_arrived", F.unix_micros(arrived).cast("double"))
    run_no = Bucketizer(splits=[-math.inf, *map(float, times), math.inf], inputCol="_arrived", outputCol="_run_no")
    first_run = F.get(F.array(*map(F.lit, times)), F.col("_run_no").cast("int"))
    counts = usage.daily_counts(run_no.transform(new).withColumn("first_run", first_run), start, by=("first_run",))
    path = f"{new_work_dir(spark, 'usage-arrivals')}/counts"
    counts.hint("rebalance", "first_run").write.partitionBy("first_run").parquet(path)
    return spark.read.schema(f"{HISTORY_SCHEMA}, first_run long").parquet(path)


def run_usage_with_history(
    audit: DataFrame, cfg: RunConfig, store: ResumePoints, arrived: str = "arrived_at", counted: DataFrame | None = None
) -> SurfaceResult:
    """One run at ``cfg.now``: report days from the newest day reported so far on (at first, from ``lookback_days`` back).

    ``audit`` has a timestamp column ``arrived`` that says when a row reached the log; the run
    reads those of the time since the run before it.  One of several due runs takes them from
    ``counted``, the result of ``count_arrivals`` for these runs.
    """
    spark, now = audit.sparkSession, as_utc(cfg.now)
    last = store.last_run(SURFACE)
    newest = None if last is None else last[0]
    since = _since(newest, cfg)
    start = since - dt.timedelta(days=cfg.baseline_days)
    columns = ["event_date", *usage.KEYS, "call_count"]
    if counted is None:
        parts = [usage.daily_counts(_arrivals(audit, last, now, arrived), start).select(columns)]
    else:
        known = F.lit(True) if last is None else F.col("first_run") > to_micros(last[2])
        parts = [counted.where(known & (F.col("first_run") <= to_micros(now)) & (F.col("event_date") >= F.lit(start))).select(columns)]
    if last is not None:
        parts.append(spark.read.schema(HISTORY_SCHEMA).parquet(_folder(cfg, last[1])).where(F.col("event_date") >= F.lit(start)))
    counts = reduce(DataFrame.unionByName, parts).groupBy("event_date", *usage.KEYS).agg(F.sum("call_count").alias("call_count"))
    counts.write.mode("overwrite").parquet(_folder(cfg, cfg.run_id))

    daily = spark.read.schema(HISTORY_SCHEMA).parquet(_folder(cfg, cfg.run_id))
    rows = usage.score_daily(daily, since, cfg.threshold)
    result = sinks.append(sinks.stamp_run(rows, TABLE, cfg.run_id, cfg.run_ts), cfg.warehouse, TABLE, time_col="event_date", fmt=cfg.fmt)
    point = max(filter(None, (newest, result.max_time)), default=None)
    store.set(SURFACE, point, cfg.run_id, now)
    return SurfaceResult(SURFACE, TABLE, result.rows, None, now, point)
