"""Spike alerts of a stream equal the batch report, whatever the batches, late rows and restarts."""

from __future__ import annotations

import datetime as dt

from spillway.operators.usage import api_usage_trailing
from spillway.streaming.detectors import write_updates
from spillway.streaming.spikes import current_spikes, spike_updates

from .builders import AUDIT_SCHEMA, audit_df, audit_row, ts


def calls(n, day, email="a@example.org", action="get", month=10):
    return [audit_row(f"{email}{month}-{day}-{i}", ts(2026, month, day, 9), email=email, action=action) for i in range(n)]


def test_alerts_follow_late_rows_and_restarts(spark, tmp_path):
    steady = [r for day in range(1, 15) for r in calls(4 + day % 2, day)]
    batches = [
        steady + calls(30, 15) + calls(3, 15, email=None) + calls(3, 15, email="unknown"),
        # A late burst on an earlier day spreads the baseline, which ends the first alert.
        calls(60, 10) + [r for day in range(1, 9) for r in calls(1 + day % 2, day, email=None)],
        calls(300, 16) + calls(20, 9, email=None) + calls(1, 1, month=1) + steady[:5],
    ]
    table, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "alerts", "checkpoint"))
    seen = []
    for n, rows in enumerate(batches):
        audit_df(spark, rows).coalesce(1).write.mode("append").parquet(table)
        stream = spark.readStream.schema(AUDIT_SCHEMA).parquet(table)
        write_updates(spike_updates(stream), sink, checkpoint).awaitTermination()
        got = sorted(map(tuple, current_spikes(spark, sink).collect()), key=str)
        batch = api_usage_trailing(spark.read.parquet(table), dt.date(2000, 1, 1)).where("is_spike")
        assert got == sorted(map(tuple, batch.collect()), key=str)
        seen.append({(r[0].day, r[1]) for r in got})
    assert (15, "a@example.org") in seen[0] and (15, "a@example.org") not in seen[1]
    assert {(16, "a@example.org"), (9, "unknown")} <= seen[2]


def test_state_is_one_row_for_each_caller_and_service(spark, tmp_path):
    """Keys with null parts, rows that come twice, and a caller with far more calls than the others."""
    table, sink, checkpoint = (f"{tmp_path}/{name}" for name in ("log", "alerts", "checkpoint"))
    keys = [(email, action, service) for email in ("busy@example.org", "b@example.org", None) for action in ("get", "put", None) for service in ("s3", None)]
    for first, last in ((1, 9), (8, 16)):
        rows = []
        for n, (email, action, service) in enumerate(keys):
            for day in range(first, last):
                size = (1 + (day + n) % 3) * (5 if email == "busy@example.org" else 1) * (20 if day == 7 + n % 8 else 1)
                rows += [audit_row(f"{n}-{day}-{i}", ts(2026, 10, day, 9), email=email, service=service, action=action) for i in range(size)]
        audit_df(spark, rows + rows[::7]).write.mode("append").parquet(table)
        query = write_updates(spike_updates(spark.readStream.schema(AUDIT_SCHEMA).parquet(table)), sink, checkpoint)
        query.awaitTermination()
        got = sorted(map(tuple, current_spikes(spark, sink).collect()), key=str)
        batch = api_usage_trailing(spark.read.parquet(table), dt.date(2000, 1, 1)).where("is_spike")
        assert got == sorted(map(tuple, batch.collect()), key=str) and got
        assert [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]][-1] == 6
