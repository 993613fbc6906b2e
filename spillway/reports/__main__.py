"""Run one named report over a tables folder and write its rows.

    python -m spillway.reports egress_sessions --tables /data/monitoring \\
        --out /data/reports/egress_sessions

Every report reads the monitored tables under ``--tables`` with its standard
parameters and is written by Spark in the chosen format; nothing is collected
to the driver.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import audit, code, lineage, runs, streams

MODULES = (audit, lineage, code, runs, streams)


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Named reports: public functions of (spark, root) that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    reports = available()
    p = argparse.ArgumentParser(prog="spillway.reports", description=__doc__.splitlines()[0])
    p.add_argument("report", choices=sorted(reports))
    p.add_argument("--tables", required=True, help="folder holding the monitored tables")
    p.add_argument("--out", required=True, help="where to write the report")
    p.add_argument("--format", default="parquet")
    p.add_argument("--mode", default="errorifexists", help="save mode: errorifexists, overwrite, append")
    args = p.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"spillway-{args.report}").getOrCreate()
    reports[args.report](session, args.tables).write.mode(args.mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
