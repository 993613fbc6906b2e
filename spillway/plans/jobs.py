"""Daily detector jobs.

A job resolves its start from the resume-point log (or the lookback window),
runs its detector, stamps the rows with the run id and time, appends them to
its table, and only after the append succeeds records the newest written
time as the next resume point.  Row count and newest time are observed
during the write, so the detector runs once per job.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..functions.time import as_utc
from ..operators import audit as audit_ops
from ..operators import code_scan, lineage, network, usage
from ..operators import rules as rule_ops
from ..operators.schema_check import require_columns
from ..operators.standard_rules import STANDARD_RULES
from ..state import ResumePoints, resolve_since
from .claims import Claim, Claims
from .scan_ledger import ScanLedger, scan_changes
from .side_by_side import run_side_by_side

log = logging.getLogger(__name__)

SURFACE_ORDER = ("notebooks", "audit", "api_usage", "lineage")


@dataclass
class Inputs:
    """The monitored tables a job reads (any may be absent if unused).

    Without a rule table the code scan uses the standard rules.
    """

    audit: DataFrame | None = None
    lineage: DataFrame | None = None
    sources: DataFrame | None = None
    rules: DataFrame | None = None
    network: DataFrame | None = None


@dataclass
class RunConfig:
    warehouse: str
    run_id: str
    run_ts: dt.datetime
    now: dt.datetime
    full_scan: bool = False
    lookback_days: int = 2
    baseline_days: int = 14
    threshold: float = 3.0
    max_bytes: int = code_scan.DEFAULT_MAX_BYTES
    snippet_chars: int = code_scan.DEFAULT_SNIPPET_CHARS
    csv_dir: str | None = None
    fmt: str = "parquet"
    lateness: dt.timedelta = dt.timedelta(0)
    # When set, findings go to catalog tables of this database instead of
    # folders under ``warehouse``.
    database: str | None = None
    # Workspace folder that the code scan is limited to.
    scan_root: str = "/"
    # Rules see whole statements instead of single lines.
    whole_statements: bool = False
    # The code scan keeps a ledger and scans what it has not scanned yet, instead of what changed since the resume point.
    scan_ledger: bool = False
    # With claims, at most one run of a surface reads and writes at a time; ``claim`` is the running surface's.
    claims: Claims | None = None
    claim: Claim | None = None
    # How many surfaces, or environments, run at a time.
    at_once: int = 1


@dataclass
class SurfaceResult:
    surface: str
    table: str
    rows_written: int | None
    error: str | None = None
    since: dt.datetime | None = None
    new_point: dt.datetime | None = None
    extra: dict = field(default_factory=dict)


def _write(
    spark: SparkSession,
    cfg: RunConfig,
    store: ResumePoints,
    surface: str,
    table: str,
    rows: DataFrame,
    time_col: str,
    to_point: Callable[[object], dt.datetime | None],
    since: dt.datetime | None,
) -> SurfaceResult:
    batch = sinks.stamp_run(rows, table, cfg.run_id, cfg.run_ts)
    if cfg.claim:
        cfg.claim.renew()
    if cfg.database:
        result = sinks.append_to_catalog(batch, cfg.database, table, time_col=time_col, fmt=cfg.fmt)
    else:
        result = sinks.append(batch, cfg.warehouse, table, time_col=time_col, fmt=cfg.fmt)
    point = to_point(result.max_time) if result.rows and result.max_time is not None else None
    if point is not None:
        store.set(surface, point, cfg.run_id, cfg.run_ts)
    if result.rows:
        _mirror(spark, cfg, table)
    return SurfaceResult(surface, table, result.rows, None, since, point)


def _mirror(spark: SparkSession, cfg: RunConfig, table: str) -> None:
    """Copy the run's rows to CSV where the configuration asks for it."""
    if cfg.csv_dir:
        if cfg.database:
            written = spark.table(f"`{cfg.database}`.`{table}`").where(F.col("run_id") == cfg.run_id)
        else:
            written = run_rows(spark, cfg.warehouse, table, cfg.run_id, cfg.fmt)
        sinks.write_csv_mirror(written, cfg.csv_dir, table, cfg.run_id)


def _as_point(value: object) -> dt.datetime | None:
    return None if value is None else as_utc(value)


def _midnight(value: object) -> dt.datetime | None:
    if value is None:
        return None
    d = value if isinstance(value, dt.date) else as_utc(value).date()
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def run_audit(spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    since, _ = resolve_since(store, "audit", cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
    rows = audit_ops.audit_egress(require_columns(inputs.audit, "audit_log"), since)
    return _write(spark, cfg, store, "audit", "egress_audit_events", rows, "event_time", _as_point, since)


def run_api_usage(spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    since, _ = resolve_since(store, "api_usage", cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
    audit = require_columns(inputs.audit, "audit_log")
    rows = usage.api_usage_daily(audit, since.date(), cfg.baseline_days, cfg.threshold)
    return _write(spark, cfg, store, "api_usage", "api_usage_daily", rows, "event_date", _midnight, since)


def run_lineage(spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    since, _ = resolve_since(store, "lineage", cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
    rows = lineage.lineage_egress(require_columns(inputs.lineage, "table_lineage"), since)
    return _write(spark, cfg, store, "lineage", "egress_lineage", rows, "event_time", _as_point, since)


def run_notebooks(spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    rules = STANDARD_RULES if inputs.rules is None else rule_ops.collect_rules(rule_ops.enabled(inputs.rules))
    sources = require_columns(inputs.sources, "notebook_sources")
    if cfg.scan_ledger:
        return _scan_with_ledger(spark, sources, rules, cfg)
    since, _ = resolve_since(store, "notebooks", cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
    rows = code_scan.scan(
        sources, rules, since, cfg.max_bytes, cfg.snippet_chars, root=cfg.scan_root, whole_statements=cfg.whole_statements
    )
    if cfg.whole_statements:
        rows = rows.drop("last_line")
    return _write(
        spark, cfg, store, "notebooks", "egress_notebook_findings", rows, "modified_at", _as_point, since
    )


def _scan_with_ledger(spark: SparkSession, sources: DataFrame, rules: list[rule_ops.Rule], cfg: RunConfig) -> SurfaceResult:
    if cfg.database:
        raise ValueError("a scan ledger needs findings in folder tables")
    if cfg.claim:
        cfg.claim.renew()
    entries = scan_changes(
        sources, rules, ScanLedger(spark, cfg.warehouse), cfg.run_id, cfg.run_ts,
        max_bytes=cfg.max_bytes, snippet_chars=cfg.snippet_chars, root=cfg.scan_root, whole_statements=cfg.whole_statements,
    )
    rows = int(entries.agg(F.sum("findings")).first()[0] or 0)
    if rows:
        _mirror(spark, cfg, "egress_notebook_findings")
    return SurfaceResult("notebooks", "egress_notebook_findings", rows)


def run_network(spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    since, _ = resolve_since(store, "outbound_network", cfg.now, cfg.lookback_days, cfg.full_scan, cfg.lateness)
    rows = network.network_events(inputs.network, since)
    return _write(
        spark, cfg, store, "outbound_network", "egress_network_events", rows, "event_time", _as_point, since
    )


SURFACE_JOBS: dict[str, Callable[..., SurfaceResult]] = {
    "notebooks": run_notebooks,
    "audit": run_audit,
    "api_usage": run_api_usage,
    "lineage": run_lineage,
    "outbound_network": run_network,
}

SURFACE_TABLES = {
    "notebooks": "egress_notebook_findings",
    "audit": "egress_audit_events",
    "api_usage": "api_usage_daily",
    "lineage": "egress_lineage",
    "outbound_network": "egress_network_events",
}


def choose_surfaces(names: list[str] | tuple[str, ...] | None) -> list[str]:
    """Validate surface names before anything runs; empty means the four that every platform has."""
    if not names:
        return list(SURFACE_ORDER)
    unknown = [n for n in names if n not in SURFACE_JOBS]
    if unknown:
        raise ValueError(
            f"unknown surface(s) {', '.join(unknown)}; valid surfaces: {', '.join(SURFACE_JOBS)}"
        )
    return [s for s in SURFACE_JOBS if s in names]


def run_surface(name: str, spark: SparkSession, inputs: Inputs, cfg: RunConfig, store: ResumePoints) -> SurfaceResult:
    """Run one surface, under a claim where the configuration has claims."""
    if cfg.claims is None:
        return SURFACE_JOBS[name](spark, inputs, cfg, store)
    claim = cfg.claims.take(name, cfg.run_id)
    try:
        return SURFACE_JOBS[name](spark, inputs, replace(cfg, claim=claim), store)
    finally:
        claim.give_back()


def run_surfaces(
    spark: SparkSession,
    inputs: Inputs,
    cfg: RunConfig,
    store: ResumePoints,
    surfaces: list[str] | None = None,
) -> list[SurfaceResult]:
    """Run the chosen surfaces, ``cfg.at_once`` at a time, each isolated from the others' failures."""

    def attempt(name: str) -> SurfaceResult:
        try:
            return run_surface(name, spark, inputs, cfg, store)
        except Exception as exc:
            log.error("surface %s failed: %s", name, exc)
            return SurfaceResult(name, SURFACE_TABLES[name], None, f"{type(exc).__name__}: {exc}")

    return run_side_by_side(spark, {name: partial(attempt, name) for name in choose_surfaces(surfaces)}, cfg.at_once)


def summary(spark: SparkSession, results: list[SurfaceResult]) -> DataFrame:
    """One row per surface: rows written (null on failure) and the error."""
    rows = [(r.surface, r.rows_written, r.error) for r in results]
    return spark.createDataFrame(rows, "surface string, rows_written bigint, error string")


def outcome(spark: SparkSession, results: list[SurfaceResult]) -> DataFrame:
    """``summary`` with the resume point that each surface stored (null if none)."""
    rows = [(r.surface, r.rows_written, r.new_point, r.error) for r in results]
    return spark.createDataFrame(rows, "surface string, rows_written bigint, last_event_time timestamp, error string")


def exit_status(results: list[SurfaceResult]) -> int:
    return 1 if any(r.error for r in results) else 0


def run_rows(spark: SparkSession, warehouse: str, table: str, run_id: str, fmt: str = "parquet") -> DataFrame:
    """The rows one run appended to a table, read back from the table."""
    return sinks.read_back(spark, warehouse, table, fmt).where(F.col("run_id") == run_id)


