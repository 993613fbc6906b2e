"""Backfilled days and loaded exports on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spillway import sinks
from spillway.operators.audit import audit_egress
from spillway.plans import backfill, export_load

from .builders import audit_df, audit_row, ts


def test_backfill_replaces_only_its_days(spark, tmp_path):
    path = str(tmp_path / "egress_audit_events")
    stored = [audit_row("a", ts(2026, 10, 9, 23, 59, 59)), audit_row("b", ts(2026, 10, 10)), audit_row("gone", ts(2026, 10, 11, 5)),
              audit_row("c", ts(2026, 10, 12))]
    backfill.write_days(sinks.stamp_run(audit_egress(audit_df(spark, stored), None), backfill.TABLE, "r0", ts(2026, 11, 1)), path)
    late = audit_row("late", ts(2026, 10, 10, 23, 59, 59))
    log = audit_df(spark, [r for r in stored if r[0] not in ("gone", "c")] + [late, late, audit_row("d", ts(2026, 10, 12, 1))])

    def rows():
        return sorted((r.request_id, r.run_id) for r in backfill.read_days(spark, path).collect())

    want = [("req-a", "r0"), ("req-b", "r1"), ("req-c", "r0"), ("req-late", "r1"), ("req-late", "r1")]
    for _ in range(2):
        backfill.backfill_audit(log, path, dt.date(2026, 10, 10), dt.date(2026, 10, 11), "r1", ts(2026, 11, 2))
        assert rows() == want

    broken = log.withColumn("request_id", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        backfill.backfill_audit(broken, path, dt.date(2026, 10, 9), dt.date(2026, 10, 12), "r2", ts(2026, 11, 3))
    assert rows() == want


def test_export_load_types_or_quarantines_each_event_once(spark, tmp_path):
    columns = ["event_id", "event_time", "event_date", "email", "service_name", "action_name", "source_ip_address",
               "user_agent", "request_id", "request_params", "response_status"]

    def row(event_id, time, date="2026-10-01", params="{}", status="200"):
        return (event_id, time, date, "a@example.org", "s", "a", None, None, None, params, status)

    export = spark.createDataFrame(
        [row("fine", "2026-10-01T10:00:00Z"), row("fine", "2026-10-01T10:00:00Z"),
         row("partly", "1790848800000", "1 Oct", "[1]", "OK"), row("blank", " ", " ", None, ""),
         row("garbled", "yesterday", "2026-02-30", '{"a":', "99999999999")],
        ", ".join(f"{c} string" for c in columns),
    )
    warehouse = str(tmp_path)
    for _ in range(2):
        status = {r.event_id: (r.loaded, r.unreadable) for r in export_load.load_export(export, warehouse).collect()}
        assert status == {
            "fine": (True, []),
            "partly": (True, ["event_date", "request_params", "response_status"]),
            "blank": (False, []),
            "garbled": (False, ["event_time", "event_date", "request_params"]),
        }
        typed = sinks.read_back(spark, warehouse, export_load.TYPED)
        assert sorted(r.event_id for r in typed.collect()) == ["fine", "partly"]
        kept = {r.event_id: r.event_time for r in sinks.read_back(spark, warehouse, export_load.QUARANTINE).collect()}
        assert kept == {"blank": " ", "garbled": "yesterday"}
