"""Runs outside the workspace: results arrive as text only, are typed, and are written as files.

Whoever runs the detectors' queries delivers each surface's rows with every value as text.  Baselines and
spike flags are part of what is delivered.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import sinks
from ..functions import coerce
from ..functions.time import ts_lit
from ..schemas import TABLES, stamped
from ..state import ResumePoints, resolve_since
from .jobs import SURFACE_TABLES, RunConfig, SurfaceResult
from .side_by_side import run_side_by_side

log = logging.getLogger(__name__)

TEXT_SURFACES = ("audit", "api_usage", "lineage")

# Gives a surface's results from a start time on, all columns as text.
Deliver = Callable[[str, dt.datetime], DataFrame]

_TYPING: dict[type[T.DataType], Callable[[Column], Column]] = {
    T.TimestampType: coerce.as_timestamp,
    T.DateType: coerce.as_date,
    T.LongType: coerce.as_long,
    T.DoubleType: coerce.as_float,
    T.BooleanType: coerce.as_bool,
    T.StringType: coerce.as_str,
}


def typed_results(text: DataFrame, table: str) -> DataFrame:
    """An output table's columns from text, with the default rules for bad or missing values; a column not delivered counts as null."""
    return text.select(
        *(_TYPING[type(f.dataType)](F.col(f.name) if f.name in text.columns else F.lit(None).cast("string")).alias(f.name) for f in TABLES[table])
    )


def delivered_files(spark: SparkSession, folder: str) -> Deliver:
    """Results delivered as JSON lines in one sub-folder per surface."""

    def deliver(surface: str, since: dt.datetime) -> DataFrame:
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in TABLES[SURFACE_TABLES[surface]]])
        return spark.read.schema(text).json(f"{folder.rstrip('/')}/{surface}")

    return deliver


def _run(spark: SparkSession, deliver: Deliver, cfg: RunConfig, store: ResumePoints, surface: str) -> SurfaceResult:
    table = SURFACE_TABLES[surface]
    try:
        since, _ = resolve_since(store, surface, cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
        rows = typed_results(deliver(surface, since), table)
        time_col = "event_date" if surface == "api_usage" else "event_time"
        start = F.lit(since.date()) if surface == "api_usage" else F.date_trunc("second", ts_lit(since))
        # Rows whose time cannot be read stay, so that nobody misses them.
        batch = sinks.stamp_run(rows.where(F.col(time_col).isNull() | (F.col(time_col) >= start)), table, cfg.run_id, cfg.run_ts)
        written, newest = sinks.write_json_observed(batch, f"{cfg.warehouse}/json", table, cfg.run_id, time_col)
        back = sinks.read_json_export(spark, f"{cfg.warehouse}/json/{table}/{cfg.run_id}", table)
        sinks.write_csv_mirror(back, cfg.csv_dir or f"{cfg.warehouse}/csv", table, cfg.run_id)
        if newest is not None:
            store.set(surface, newest, cfg.run_id, cfg.run_ts)
        return SurfaceResult(surface, table, written, None, since, newest)
    except Exception as exc:
        log.error("surface %s failed: %s", surface, exc)
        return SurfaceResult(surface, table, None, f"{type(exc).__name__}: {exc}")


def run_text_results(
    spark: SparkSession, deliver: Deliver, cfg: RunConfig, store: ResumePoints, surfaces: list[str] | None = None
) -> list[SurfaceResult]:
    """Type each surface's delivered text and write it to one JSON and one CSV file per run, also when empty.

    A surface's resume point moves only after its rows are written, and its failure leaves the others alone.
    """
    unknown = set(surfaces or ()) - set(TEXT_SURFACES)
    if unknown:
        raise ValueError(f"no text results for {', '.join(sorted(unknown))}; valid surfaces: {', '.join(TEXT_SURFACES)}")
    chosen = [s for s in TEXT_SURFACES if not surfaces or s in surfaces]
    return run_side_by_side(spark, {s: partial(_run, spark, deliver, cfg, store, s) for s in chosen}, cfg.at_once)


def read_results(spark: SparkSession, results: list[SurfaceResult], cfg: RunConfig) -> DataFrame:
    """The rows that a run wrote, all surfaces in one table; columns that a surface lacks are null."""
    parts = [
        sinks.read_json_export(spark, f"{cfg.warehouse}/json/{r.table}/{cfg.run_id}", r.table).select(F.lit(r.surface).alias("surface"), "*")
        for r in results
        if not r.error
    ]
    fields = {f.name: f.dataType for s in TEXT_SURFACES for f in TABLES[SURFACE_TABLES[s]]}
    order = ["surface", "event_time", "event_date", *(n for n in fields if n not in ("event_time", "event_date")), "run_id", "run_ts"]
    empty = spark.createDataFrame([], T.StructType([T.StructField("surface", T.StringType()), *stamped(TABLES["egress_audit_events"])]))
    together = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts, empty)
    known = set(together.columns)
    return together.select(*(F.col(n) if n in known else F.lit(None).cast(fields[n]).alias(n) for n in order))
