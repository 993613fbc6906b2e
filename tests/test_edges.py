"""Values at the edges: process time zones, text that files must keep, numbers out of range."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spillway import sinks
from spillway.functions import urls
from spillway.operators.audit import approx_distinct_callers
from spillway.operators.lineage import new_destinations
from tests.builders import UTC, audit_df, audit_row, lineage_df, lineage_row, ts

ZONE_SCRIPT = """
import datetime as dt, sys
from pyspark.sql import SparkSession
from spillway import sinks
from spillway.state import ResumePoints
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate()
when = dt.datetime(2026, 10, 24, 23, 30, 0, 5, tzinfo=dt.timezone.utc)
ResumePoints(spark, sys.argv[1] + "/state").set("audit", when, "r", when)
rows = spark.range(1).selectExpr("timestamp_micros(1792884600000005) as at", "date'2026-10-24' as day")
print("GOT", ResumePoints(spark, sys.argv[1] + "/state").get("audit").isoformat(),
      sinks.append(rows, sys.argv[1], "t", time_col="at").max_time.isoformat(),
      sinks.append(rows, sys.argv[1], "t", time_col="day").max_time.isoformat())
"""


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_resume_points_do_not_follow_the_process_zone(tmp_path, zone):
    root = str(Path(__file__).resolve().parents[1])
    env = os.environ | {"TZ": zone, "PYTHONPATH": root}
    said = subprocess.run([sys.executable, "-c", ZONE_SCRIPT, str(tmp_path)], env=env, capture_output=True, text=True, timeout=120)
    line = next(x for x in said.stdout.splitlines() if x.startswith("GOT"))
    assert line.split()[1:] == ["2026-10-24T23:30:00.000005+00:00"] * 2 + ["2026-10-24T00:00:00+00:00"]


def test_csv_mirror_keeps_text_as_written(spark, tmp_path):
    texts = ["  padded\t", "", None, "two\nlines", 'a "quoted", word', "\\", "plain", "\\N", "\\\\N"]
    rows = spark.createDataFrame([(ts(2026, 9, 1), str(k), t) for k, t in enumerate(texts)], "event_time timestamp, request_id string, email string")
    batch = sinks.stamp_run(rows, "egress_audit_events", "r1", ts(2026, 9, 2))
    folder = sinks.write_csv_mirror(batch, str(tmp_path), "egress_audit_events", "r1")
    back = sinks.read_csv_mirror(spark, folder, "egress_audit_events")
    assert {r.request_id: r.email for r in back.collect()} == {str(k): t for k, t in enumerate(texts)}


def test_catalog_append_adds_new_columns(spark):
    first, second = spark.range(1).selectExpr("id", "'a' as x"), spark.range(1, 2).selectExpr("id", "7 as extra")
    spark.sql("DROP TABLE IF EXISTS edges_db.t")
    sinks.append_to_catalog(first, "edges_db", "t")
    sinks.append_to_catalog(second, "edges_db", "t")
    assert sorted(map(tuple, spark.table("edges_db.t").select("id", "x", "extra").collect())) == [(0, "a", None), (1, None, 7)]


def test_link_inside_a_host_is_found(spark):
    row = spark.createDataFrame([("get http://http://evil.example.com/x",)], "l string").select(urls.external_hosts(F.col("l"))).first()
    assert row[0] == ["http", "evil.example.com"]


def test_small_groups_of_callers_are_counted_exactly(spark):
    rows = [audit_row(f"{g}-{c}", ts(2026, 9, 1), email=f"u{g}-{c}@example.org", service=f"s{g}") for g in range(150) for c in range(15)]
    got = approx_distinct_callers(audit_df(spark, rows)).collect()
    assert len(got) == 150 and all(abs(r.callers_estimate - 15) < 0.1 for r in got)


def test_first_destination_goes_by_time_then_principal(spark):
    when = ts(2026, 9, 10)
    rows = [
        lineage_row(when, "zed", st="PATH", sp="s3://b/x"),
        lineage_row(when, "amy", tt="PATH", tp="s3://b/y"),
    ]
    got = new_destinations(lineage_df(spark, rows), "2026-09-08").first()
    assert (got.first_principal, got.first_kind) == ("amy", "write")
