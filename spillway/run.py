"""Command-line entry point: run detector surfaces as one daily job.

    python -m spillway.run --tables /data/monitoring --warehouse /data/findings \
        --state /data/findings/egress_scan_state --surfaces audit lineage

The exit status is non-zero exactly when a surface failed.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import sys
import uuid

from pyspark.sql import SparkSession

from .functions.time import as_utc
from .plans import environments, jobs, text_results
from .plans.claims import Claims
from .session import use_utc
from .sources.tables import (
    AUDIT_LOG,
    EGRESS_RULES,
    NOTEBOOK_SOURCES,
    OUTBOUND_NETWORK,
    TABLE_LINEAGE,
    catalog_table,
    path_exists,
    read_table,
    table_path,
)
from .state import ResumePoints


def parse_args(argv: list[str] | None) -> argparse.Namespace:
    defaults = {f.name: f.default for f in dataclasses.fields(jobs.RunConfig)}
    p = argparse.ArgumentParser(prog="spillway.run", description=__doc__.splitlines()[0])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding the monitored tables")
    source.add_argument("--source-database", help="catalog database holding the monitored tables")
    source.add_argument("--text-results", help="folder of results that arrived as text, to be typed and written as files")
    p.add_argument("--warehouse", required=True, help="folder of the output tables")
    p.add_argument("--state", required=True, help="resume-point table folder")
    p.add_argument("--surfaces", nargs="*", default=[], help=f"subset of {', '.join(jobs.SURFACE_JOBS)}")
    p.add_argument("--scan-root", default="/", help="limit the code scan to this workspace folder")
    p.add_argument("--max-bytes", type=int, default=defaults["max_bytes"], help="largest source that the code scan reads")
    p.add_argument("--snippet-chars", type=int, default=defaults["snippet_chars"], help="length of the snippets in code findings")
    p.add_argument("--whole-statements", action="store_true", help="let rules see statements that span lines as one text")
    p.add_argument("--scan-ledger", action="store_true", help="scan only sources and rules that no earlier scan covered")
    p.add_argument("--baseline-days", type=int, default=defaults["baseline_days"], help="days before the first reported one in a usage baseline")
    p.add_argument("--threshold", type=float, default=defaults["threshold"], help="z-score above which a day of API usage is a spike")
    p.add_argument("--lateness-hours", type=float, default=0.0, help="read again so much before the resume point, for late rows")
    p.add_argument("--claim-minutes", type=int, default=0, help="hold each surface for so long against other runs; 0: no claims")
    p.add_argument("--at-once", type=int, default=defaults["at_once"], help="surfaces, or workspaces, that run side by side")
    p.add_argument("--each-workspace", action="store_true", help="run every workspace as an environment of its own, in its own folder of the warehouse")
    p.add_argument("--workspace-folder", nargs=2, action="append", default=[], metavar=("ID", "FOLDER"), help="another folder for one workspace's tables")
    p.add_argument("--full-scan", action="store_true", help="ignore stored resume points")
    p.add_argument("--now", default=None, help="run time (ISO, UTC); default: current time")
    p.add_argument("--run-id", default=None)
    p.add_argument("--lookback-days", type=int, default=2)
    p.add_argument("--csv-dir", default=None, help="write a CSV copy of each surface's rows here")
    p.add_argument("--database", default=None, help="append findings to catalog tables of this database instead")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    surfaces = args.surfaces if args.text_results else jobs.choose_surfaces(args.surfaces)
    spark = use_utc(SparkSession.builder.appName("spillway").getOrCreate())
    now = as_utc(args.now) if args.now else dt.datetime.now(dt.timezone.utc).replace(microsecond=0)

    def optional(name: str):
        if args.source_database:
            return catalog_table(spark, args.source_database, name)
        if args.text_results:
            return None
        return read_table(spark, args.tables, name) if path_exists(spark, table_path(args.tables, name)) else None

    inputs = jobs.Inputs(
        audit=optional(AUDIT_LOG),
        lineage=optional(TABLE_LINEAGE),
        sources=optional(NOTEBOOK_SOURCES),
        rules=optional(EGRESS_RULES),
        network=optional(OUTBOUND_NETWORK),
    )
    cfg = jobs.RunConfig(
        warehouse=args.warehouse,
        run_id=args.run_id or uuid.uuid4().hex,
        run_ts=dt.datetime.now(dt.timezone.utc),  # a rerun for the same ``now`` is the newer run
        now=now,
        full_scan=args.full_scan,
        lookback_days=args.lookback_days,
        csv_dir=args.csv_dir,
        database=args.database,
        scan_root=args.scan_root,
        max_bytes=args.max_bytes,
        snippet_chars=args.snippet_chars,
        whole_statements=args.whole_statements,
        scan_ledger=args.scan_ledger,
        baseline_days=args.baseline_days,
        threshold=args.threshold,
        lateness=dt.timedelta(hours=args.lateness_hours),
        at_once=args.at_once,
        claims=Claims(spark, f"{args.state.rstrip('/')}_claims", args.claim_minutes) if args.claim_minutes else None,
    )
    if args.text_results:
        deliver = text_results.delivered_files(spark, args.text_results)
        results = text_results.run_text_results(spark, deliver, cfg, ResumePoints(spark, args.state), surfaces)
        jobs.summary(spark, results).show(truncate=False)
        return jobs.exit_status(results)
    if args.each_workspace:
        folders = {int(i): folder for i, folder in args.workspace_folder}
        found = environments.find_environments(inputs, args.warehouse, folders)
        ran = environments.run_environments(spark, inputs, cfg, found, args.surfaces)
        environments.environments_outcome(spark, ran).show(len(ran) * len(jobs.SURFACE_JOBS), truncate=False)
        return jobs.exit_status([r for results in ran.values() for r in results])
    results = jobs.run_surfaces(spark, inputs, cfg, ResumePoints(spark, args.state), surfaces)
    jobs.summary(spark, results).show(truncate=False)
    return jobs.exit_status(results)


if __name__ == "__main__":
    sys.exit(main())
