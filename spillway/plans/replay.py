"""Several audit runs in sequence, each resuming where the previous stopped."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import sinks
from ..functions.time import as_utc
from ..operators.audit import audit_egress
from ..state import ResumePoints

TABLE = "egress_audit_events"


@dataclass
class AuditRun:
    """One run: the audit table as that run sees it, its id, time and 'now'."""

    audit: DataFrame
    run_id: str
    run_ts: dt.datetime
    now: dt.datetime


def replay_audit_runs(
    spark: SparkSession,
    runs: list[AuditRun],
    warehouse: str,
    store: ResumePoints,
    first_since: dt.datetime | None = None,
    lookback_days: int = 2,
) -> list[sinks.AppendResult]:
    """Run the audit surface once per entry, in order, carrying the resume point.

    Each run starts at the stored point, else at ``first_since`` (first run
    only), else at its ``now - lookback_days``; it appends its stamped rows
    and then, if it wrote a non-null time, stores its newest event time.
    """
    results = []
    for i, run in enumerate(runs):
        since = store.get("audit")
        if since is None:
            since = first_since if (i == 0 and first_since is not None) else (
                as_utc(run.now) - dt.timedelta(days=lookback_days)
            )
        rows = sinks.stamp_run(audit_egress(run.audit, since), TABLE, run.run_id, run.run_ts)
        res = sinks.append(rows, warehouse, TABLE, time_col="event_time")
        if res.rows and res.max_time is not None:
            store.set("audit", as_utc(res.max_time), run.run_id, run.run_ts)
        results.append(res)
    return results


def daily_runs(first_now: dt.datetime, days: int) -> list[tuple[dt.datetime, str]]:
    """(now, run_id) of a daily schedule; run ids are the run dates."""
    out = []
    for i in range(days):
        now = as_utc(first_now) + dt.timedelta(days=i)
        out.append((now, now.strftime("%Y-%m-%d")))
    return out
