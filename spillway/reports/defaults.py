"""Standard parameters of the named reports (all times UTC)."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

# Start of the egress reports over the audit log (fraction is cut off).
AUDIT_SINCE = dt.datetime(2026, 10, 27, 6, 0, 0, 250000, tzinfo=UTC)
# First reported day of API-usage scoring.
USAGE_SINCE = dt.date(2026, 10, 25)
BASELINE_DAYS = 14
THRESHOLD = 3.0
# First day of the service/action volume cube.
CUBE_SINCE = dt.date(2026, 10, 1)
# Start of the lineage and cross-surface reports.
LINEAGE_SINCE = dt.datetime(2026, 10, 1, tzinfo=UTC)
# Code-scan resume point used by the scan reports.
CODE_SINCE = dt.datetime(2026, 10, 15, 12, 0, 0, tzinfo=UTC)
# Run time of the jobs and probes.
NOW = dt.datetime(2026, 11, 1, tzinfo=UTC)
LOOKBACK_DAYS = 2
RUN_ID = "run-20261101"
RUN_TS = NOW
# Start of the daily egress trend (the beginning of the data).
TREND_SINCE = dt.datetime(2026, 9, 1, tzinfo=UTC)
# Start from which a principal's first egress counts as new.
FIRST_TIME_SINCE = dt.datetime(2026, 10, 15, tzinfo=UTC)
# Start from which an external storage location counts as new: the first week
# of history is the set of known locations.
NEW_DESTINATION_SINCE = dt.datetime(2026, 9, 8, tzinfo=UTC)
# Longest pause between two egress calls of one session.
SESSION_GAP = dt.timedelta(minutes=30)
# Days since a caller's previous activity after which egress counts as a dormant return.
DORMANT_DAYS = 14
TOP_K = 10
RISK_K = 20
HEAVY_PHI = 0.01
MAX_BYTES = 5_000_000
SNIPPET_CHARS = 200
# Rules of the custom-rule scan: the normally disabled rule and the URL rule.
CUSTOM_RULE_IDS = (26, 25)
# Stand-in time of the previous code scan for the findings diff.
PREVIOUS_SCAN = dt.datetime(2026, 10, 15, 12, 0, 0, tzinfo=UTC)
# Two stamped runs that overlap, for the append and newest-run reports.
R1 = ("r1", dt.datetime(2026, 10, 20, 6, 0, 0, 250000, tzinfo=UTC), dt.datetime(2026, 10, 20, 7, 5, tzinfo=UTC))
R2 = ("r2", dt.datetime(2026, 10, 27, 6, 0, 0, 250000, tzinfo=UTC), dt.datetime(2026, 10, 27, 7, 5, tzinfo=UTC))
# Incremental audit runs: start and the cut between the two runs.
INCREMENTAL_START = dt.datetime(2026, 10, 1, tzinfo=UTC)
INCREMENTAL_CUT = dt.datetime(2026, 10, 20, tzinfo=UTC)
CORRELATION_WINDOW = dt.timedelta(hours=1)
# First day scored by the behaviour model; earlier days train it.
ANOMALY_SINCE = dt.date(2026, 10, 18)
# How far behind the resume point a daily lineage run still looks for late arrivals.
LATENESS = dt.timedelta(days=7)
# A leak to follow: the catalog and the time from which its data counts as leaked.
LEAKED_CATALOG = "finance"
LEAKED_SINCE = dt.datetime(2026, 9, 15, tzinfo=UTC)
# Days whose stored audit findings are recomputed, both included.
BACKFILL_DAYS = (dt.date(2026, 10, 10), dt.date(2026, 10, 16))
