"""Per-surface resume points kept as an append-only state log.

Each detector run appends one row (surface, last_event_time, run_id, run_ts).
The current point of a surface is its row with the greatest run_ts (ties go
to the greater time).  Appending instead of updating in place works on any
file format, never loses history, and a run that stops before recording
leaves the previous point current.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.time import as_utc, from_micros, whole_second
from .schemas import SCAN_STATE
from .sources.tables import path_exists

EVENT_SURFACES = ("audit", "api_usage", "lineage", "outbound_network")
CODE_SURFACE = "notebooks"


def current_points(log: DataFrame) -> DataFrame:
    """The current row of each surface in a state log."""
    newest = F.max(F.struct("run_ts", "last_event_time", "run_id")).alias("_newest")
    return log.groupBy("surface").agg(newest).select(
        "surface", "_newest.last_event_time", "_newest.run_id", "_newest.run_ts"
    )


@dataclass
class ResumePoints:
    """State log = optional seed table (earlier history) + rows appended here."""

    spark: SparkSession
    path: str
    seed: DataFrame | None = None
    _known: dict | None = None
    _last: dict = field(default_factory=dict)
    # Surfaces that run side by side append in turn: two writes into one folder at a time would undo each other.
    _turn: threading.Lock = field(default_factory=threading.Lock)

    def log(self) -> DataFrame:
        parts = [] if self.seed is None else [self.seed.select(*SCAN_STATE.fieldNames())]
        if path_exists(self.spark, self.path):
            parts.append(self.spark.read.schema(SCAN_STATE).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], SCAN_STATE)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self) -> DataFrame:
        return current_points(self.log())

    def get(self, surface: str) -> dt.datetime | None:
        """The stored point of one surface (one scalar to the driver).

        A point read or recorded once is remembered, so repeated runs of one
        job do not re-read the log; one store object is meant to be the only
        writer of its log while it is in use.
        """
        if self._known is not None and surface in self._known:
            return self._known[surface]
        row = self.current().where(F.col("surface") == surface).select(F.unix_micros("last_event_time")).first()
        point = None if row is None else from_micros(row[0])
        if self._known is None:
            self._known = {}
        self._known[surface] = point
        return point

    def last_run(self, surface: str) -> tuple[dt.datetime | None, str, dt.datetime] | None:
        """last_event_time, run_id and run_ts of a surface's current row; remembered like ``get``'s answer."""
        if surface in self._last:
            return self._last[surface]
        row = self.current().where(F.col("surface") == surface).select(
            F.unix_micros("last_event_time"), "run_id", F.unix_micros("run_ts")
        ).first()
        self._last[surface] = None if row is None else (from_micros(row[0]), row[1], from_micros(row[2]))
        return self._last[surface]

    def set(
        self, surface: str, last_event_time: dt.datetime | None, run_id: str, run_ts: dt.datetime | str
    ) -> None:
        point = None if last_event_time is None else as_utc(last_event_time)
        values = (surface, point, run_id, as_utc(run_ts))
        # One row built from literals in the JVM: a local Python list would be
        # shipped to a Python worker just to decode it.
        row = self.spark.range(1, numPartitions=1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for f, v in zip(SCAN_STATE.fields, values)]
        )
        with self._turn:
            row.write.mode("append").parquet(self.path)
        if self._known is None:
            self._known = {}
        self._known[surface] = point
        self._last[surface] = (point, run_id, as_utc(run_ts))


def resolve_since(
    store: ResumePoints | None,
    surface: str,
    now: dt.datetime | str,
    lookback_days: int = 2,
    full_scan: bool = False,
    lateness: dt.timedelta = dt.timedelta(0),
) -> tuple[dt.datetime | None, str]:
    """Start of the next run of a surface and how it was chosen.

    Event surfaces resume at the stored point, else ``now - lookback_days``.
    The code scan resumes at the stored point, else scans every source.
    ``lateness`` moves a stored start back so that rows arriving up to that
    much later than newer rows are still read (the newest-run view removes
    the rows read twice); it is zero by default.
    """
    stored = None if (full_scan or store is None) else store.get(surface)
    if stored is not None:
        return stored - lateness, "stored"
    if surface == CODE_SURFACE:
        return None, "none"
    return as_utc(now) - dt.timedelta(days=lookback_days), "lookback"


def resolve_all(
    spark: SparkSession,
    log: DataFrame,
    now: dt.datetime | str,
    lookback_days: int = 2,
    full_scan: bool = False,
) -> DataFrame:
    """The start every surface would use next, as a DataFrame.

    Computed with a join of the current points against the surface list, so
    nothing but the answer leaves the cluster.
    """
    surfaces = [CODE_SURFACE, *EVENT_SURFACES]
    names = spark.createDataFrame([(s,) for s in surfaces], "surface string")
    fallback = F.lit(as_utc(whole_second(now)) - dt.timedelta(days=lookback_days)).cast("timestamp")
    cur = current_points(log).select("surface", "last_event_time")
    joined = names.join(cur, "surface", "left")
    stored = F.lit(None).cast("timestamp") if full_scan else F.col("last_event_time")
    is_code = F.col("surface") == CODE_SURFACE
    since = F.when(stored.isNotNull(), stored).when(is_code, F.lit(None).cast("timestamp")).otherwise(
        fallback
    )
    how = F.when(stored.isNotNull(), "stored").when(is_code, "none").otherwise("lookback")
    return joined.select("surface", since.alias("since"), how.alias("how"))
