"""Reports that run the detector jobs: appends, resume points, mirrors.

Each call works in a fresh folder under the session's shared folder, seeds
the resume-point log with the stored state table, and returns what the run
wrote, read back from its table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..operators import audit as audit_ops
from ..operators import code_scan, export
from ..operators import rules as rule_ops
from ..plans import environments, jobs
from ..plans.export_load import load_export
from ..session import new_work_dir, use_utc
from ..state import ResumePoints, current_points, resolve_all
from ..state import resolve_since as resolve_start
from ..sources.tables import (
    AUDIT_EXPORT,
    AUDIT_LOG,
    EGRESS_RULES,
    NOTEBOOK_SOURCES,
    OUTBOUND_NETWORK,
    SCAN_STATE,
    TABLE_LINEAGE,
    catalog_table,
    read_table,
)
from . import defaults as d


def inputs(spark: SparkSession, root: str) -> jobs.Inputs:
    return jobs.Inputs(
        audit=read_table(spark, root, AUDIT_LOG),
        lineage=read_table(spark, root, TABLE_LINEAGE),
        sources=read_table(spark, root, NOTEBOOK_SOURCES),
        rules=read_table(spark, root, EGRESS_RULES),
        network=read_table(spark, root, OUTBOUND_NETWORK),
    )


def setup(
    spark: SparkSession, root: str, label: str, full_scan: bool = False, csv_dir: str | None = None
) -> tuple[jobs.Inputs, jobs.RunConfig, ResumePoints]:
    use_utc(spark)
    work = new_work_dir(spark, label)
    cfg = jobs.RunConfig(
        warehouse=f"{work}/warehouse",
        run_id=d.RUN_ID,
        run_ts=d.RUN_TS,
        now=d.NOW,
        full_scan=full_scan,
        lookback_days=d.LOOKBACK_DAYS,
        csv_dir=csv_dir,
    )
    store = ResumePoints(spark, f"{work}/state", seed=read_table(spark, root, SCAN_STATE))
    return inputs(spark, root), cfg, store


def _one(spark: SparkSession, root: str, surface: str, job) -> DataFrame:
    ins, cfg, store = setup(spark, root, surface)
    result = job(spark, ins, cfg, store)
    return jobs.run_rows(spark, cfg.warehouse, result.table, cfg.run_id)


def audit_egress_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental audit run: rows it appended to egress_audit_events."""
    return _one(spark, root, "audit", jobs.run_audit)


def api_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental usage run: rows it appended to api_usage_daily."""
    return _one(spark, root, "api_usage", jobs.run_api_usage)


def lineage_egress_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental lineage run: rows it appended to egress_lineage."""
    return _one(spark, root, "lineage", jobs.run_lineage)


def notebook_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Incremental code scan: findings it appended."""
    return _one(spark, root, "notebooks", jobs.run_notebooks)


def outbound_network_job(spark: SparkSession, root: str) -> DataFrame:
    """Network surface run: rows it appended to egress_network_events."""
    return _one(spark, root, "outbound_network", jobs.run_network)


def monitor_run_all(spark: SparkSession, root: str, surfaces=None) -> DataFrame:
    """All chosen surfaces in one job; one summary row per surface."""
    ins, cfg, store = setup(spark, root, "all")
    results = jobs.run_surfaces(spark, ins, cfg, store, surfaces)
    return jobs.summary(spark, results)


def full_rescan_run(spark: SparkSession, root: str) -> DataFrame:
    """All four surfaces ignoring stored resume points."""
    ins, cfg, store = setup(spark, root, "rescan", full_scan=True)
    return jobs.summary(spark, jobs.run_surfaces(spark, ins, cfg, store))


def watermark_advance(spark: SparkSession, root: str) -> DataFrame:
    """Resume points after one run of all four surfaces."""
    ins, cfg, store = setup(spark, root, "advance")
    jobs.run_surfaces(spark, ins, cfg, store)
    return store.current()


def environment_probe(spark: SparkSession, root: str, now=d.NOW) -> tuple[DataFrame, DataFrame]:
    """The onboarding probe: table counts and probed actions; writes nothing."""
    from .audit import probe_actions, probe_counts

    return probe_counts(spark, root, now), probe_actions(spark, root, now)


def environment_probe_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the onboarding probe (the action list is its second result)."""
    return environment_probe(spark, root)[0]


def current_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """The current stored point of each surface."""
    use_utc(spark)
    return current_points(read_table(spark, root, SCAN_STATE))


def resolve_since(spark: SparkSession, root: str, now=d.NOW, full_scan=False) -> DataFrame:
    """The start each surface would use on its next run."""
    use_utc(spark)
    return resolve_all(spark, read_table(spark, root, SCAN_STATE), now, d.LOOKBACK_DAYS, full_scan)


def max_event_time(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Rows of the audit surface and their newest time (the next resume point)."""
    use_utc(spark)
    rows = audit_ops.audit_egress(read_table(spark, root, AUDIT_LOG), since)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("max_event_time"))


def _stamped(spark: SparkSession, root: str, run: tuple) -> DataFrame:
    run_id, since, run_ts = run
    rows = audit_ops.audit_egress(read_table(spark, root, AUDIT_LOG), since)
    return sinks.stamp_run(rows, "egress_audit_events", run_id, run_ts)


def _two_runs(spark: SparkSession, root: str, label: str) -> str:
    use_utc(spark)
    warehouse = f"{new_work_dir(spark, label)}/warehouse"
    for run in (d.R1, d.R2):
        sinks.append(_stamped(spark, root, run), warehouse, "egress_audit_events", "event_time")
    return warehouse


def findings_append(spark: SparkSession, root: str) -> DataFrame:
    """The audit table after two overlapping runs were appended."""
    warehouse = _two_runs(spark, root, "append")
    return sinks.read_back(spark, warehouse, "egress_audit_events")


def latest_findings(spark: SparkSession, root: str) -> DataFrame:
    """Newest-run view over two overlapping appended runs."""
    warehouse = _two_runs(spark, root, "latest")
    table = sinks.read_back(spark, warehouse, "egress_audit_events")
    return sinks.latest(table, sinks.BUSINESS_KEYS["egress_audit_events"])


def findings_csv_mirror(spark: SparkSession, root: str) -> DataFrame:
    """A run's audit rows written and mirrored to CSV, read back from the CSV."""
    use_utc(spark)
    work = new_work_dir(spark, "csv")
    warehouse, csv_dir = f"{work}/warehouse", f"{work}/csv"
    batch = _stamped(spark, root, (d.RUN_ID, d.AUDIT_SINCE, d.RUN_TS))
    res = sinks.append(batch, warehouse, "egress_audit_events", "event_time")
    folder = f"{csv_dir}/egress_audit_events/{d.RUN_ID}"
    if res.rows:
        written = jobs.run_rows(spark, warehouse, "egress_audit_events", d.RUN_ID)
        folder = sinks.write_csv_mirror(written, csv_dir, "egress_audit_events", d.RUN_ID)
        return sinks.read_csv_mirror(spark, folder, "egress_audit_events")
    return sinks.empty_table(spark, "egress_audit_events")


def findings_json_export(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """A run's code findings written as one JSON file, read back."""
    use_utc(spark)
    out = f"{new_work_dir(spark, 'json')}/files"
    rules = rule_ops.enabled(read_table(spark, root, EGRESS_RULES))
    findings = code_scan.scan(read_table(spark, root, NOTEBOOK_SOURCES), rules, since)
    batch = sinks.stamp_run(findings, "egress_notebook_findings", d.RUN_ID, d.RUN_TS)
    folder = sinks.write_json_export(batch, out, "egress_notebook_findings", d.RUN_ID)
    return sinks.read_json_export(spark, folder, "egress_notebook_findings")


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A run that appended but stopped before recording, then its restart.

    Run 1 appends its rows and stops before storing a resume point, so the
    restart resolves the same start and appends the same rows under a newer
    run; the newest-run view then equals one clean run.
    """
    ins, cfg, store = setup(spark, root, "restart")
    since, _ = resolve_start(store, "audit", cfg.now, cfg.lookback_days, cfg.full_scan)
    first = sinks.stamp_run(
        audit_ops.audit_egress(ins.audit, since), "egress_audit_events", "stopped-run", cfg.run_ts - dt.timedelta(hours=1)
    )
    sinks.append(first, cfg.warehouse, "egress_audit_events", "event_time")
    jobs.run_audit(spark, ins, cfg, store)
    table = sinks.read_back(spark, cfg.warehouse, "egress_audit_events")
    return sinks.latest(table, sinks.BUSINESS_KEYS["egress_audit_events"])


def audit_export_egress_job(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Egress rows from the text export, written as per-run JSON and CSV files.

    The JSON file is written first (also for an empty batch) with the row
    count and newest time observed on that write; the CSV copy is made from
    the JSON file, so the export is typed and filtered once.  The resume
    point goes to a state file next to the outputs.
    """
    use_utc(spark)
    work = new_work_dir(spark, "export")
    rows = export.export_egress(read_table(spark, root, AUDIT_EXPORT), since)
    batch = sinks.stamp_run(rows, "egress_audit_events", d.RUN_ID, d.RUN_TS)
    obs_rows, max_time = sinks.write_json_observed(batch, f"{work}/files", "egress_audit_events", d.RUN_ID)
    folder = f"{work}/files/egress_audit_events/{d.RUN_ID}"
    written = sinks.read_json_export(spark, folder, "egress_audit_events")
    sinks.write_csv_mirror(written, f"{work}/csv", "egress_audit_events", d.RUN_ID)
    if obs_rows and max_time is not None:
        ResumePoints(spark, f"{work}/state").set("audit_export", max_time, d.RUN_ID, d.RUN_TS)
    return written


def audit_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the text export, each event once, and tell which events and columns could not be read."""
    use_utc(spark)
    return load_export(read_table(spark, root, AUDIT_EXPORT), new_work_dir(spark, "export-load"))


def all_workspaces_run(spark: SparkSession, root: str, at_once: int = 4) -> DataFrame:
    """First run of every workspace as an environment of its own, with what each surface wrote."""
    use_utc(spark)
    work = new_work_dir(spark, "workspaces")
    ins = inputs(spark, root)
    cfg = jobs.RunConfig(
        work, d.RUN_ID, d.RUN_TS, d.NOW, lookback_days=d.LOOKBACK_DAYS, baseline_days=d.BASELINE_DAYS, threshold=d.THRESHOLD, at_once=at_once
    )
    results = environments.run_environments(spark, ins, cfg, environments.find_environments(ins, work))
    return environments.environments_outcome(spark, results)


def new_workspace_run(spark: SparkSession, source: str, findings: str, now=d.NOW) -> DataFrame:
    """First run of all five surfaces in a fresh workspace.

    The monitored tables are read from the catalog database ``source``; the
    database ``findings`` and its tables are created.  There are no resume
    points yet, and the code scan uses the standard rules.
    """
    use_utc(spark)
    ins = jobs.Inputs(
        audit=catalog_table(spark, source, AUDIT_LOG),
        lineage=catalog_table(spark, source, TABLE_LINEAGE),
        sources=catalog_table(spark, source, NOTEBOOK_SOURCES),
        network=catalog_table(spark, source, OUTBOUND_NETWORK),
    )
    work = new_work_dir(spark, "first-run")
    cfg = jobs.RunConfig(warehouse=work, database=findings, run_id=d.RUN_ID, run_ts=d.RUN_TS, now=now)
    results = jobs.run_surfaces(spark, ins, cfg, ResumePoints(spark, f"{work}/state"), list(jobs.SURFACE_JOBS))
    return jobs.outcome(spark, results)
