"""Sinks, resume points, jobs and streams: appends, restarts, isolation."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway import sinks
from spillway.plans import jobs
from spillway.schemas import canonical_columns
from spillway.sources.tables import read_table, read_table_stream
from spillway.state import ResumePoints, current_points, resolve_since
from spillway.streaming import detectors as S

from .builders import ts

UTC = dt.timezone.utc


def multiset(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stamp_run_order_and_missing(spark):
    df = spark.createDataFrame([("x", 1)], "email string, extra int")
    out = sinks.stamp_run(df, "egress_audit_events", "r1", ts(2026, 11, 1))
    assert out.columns == canonical_columns("egress_audit_events") + ["extra"]
    row = out.first()
    assert row.event_time is None and row.email == "x" and row.run_id == "r1"


def test_append_empty_creates_table_and_merges_columns(spark, tmp_path):
    wh = str(tmp_path / "wh")
    empty = sinks.stamp_run(spark.createDataFrame([], "email string"), "egress_audit_events", "r0", ts(2026, 1, 1))
    res = sinks.append(empty, wh, "egress_audit_events", "event_time")
    assert res.rows == 0 and res.max_time is None
    table = sinks.read_back(spark, wh, "egress_audit_events")
    assert table.columns == canonical_columns("egress_audit_events") and table.count() == 0
    one = sinks.stamp_run(
        spark.createDataFrame([("a", ts(2026, 1, 2))], "email string, event_time timestamp"),
        "egress_audit_events", "r1", ts(2026, 1, 3),
    )
    res = sinks.append(one, wh, "egress_audit_events", "event_time")
    assert res.rows == 1 and res.max_time.replace(tzinfo=None) == dt.datetime(2026, 1, 2)
    wider = sinks.stamp_run(
        spark.createDataFrame([("b", 7)], "email string, note int"), "egress_audit_events", "r2", ts(2026, 1, 4)
    )
    sinks.append(wider, wh, "egress_audit_events", "event_time")
    rows = {r.run_id: r for r in sinks.read_back(spark, wh, "egress_audit_events").collect()}
    assert rows["r1"].note is None and rows["r2"].note == 7


def test_csv_and_json_round_trip(spark, tmp_path):
    df = sinks.stamp_run(
        spark.createDataFrame(
            [("a,b", ts(2026, 1, 2, 3, 4, 5, 600000), '{"path":"/x"}'), (None, None, "{}")],
            "email string, event_time timestamp, request_summary string",
        ),
        "egress_audit_events", "r1", ts(2026, 1, 3),
    )
    folder = sinks.write_csv_mirror(df, str(tmp_path / "csv"), "egress_audit_events", "r1")
    files = [p for p in (tmp_path / "csv" / "egress_audit_events" / "r1").iterdir() if p.suffix == ".csv"]
    assert len(files) == 1 and files[0].read_text().splitlines()[0].split(",")[:2] == ["event_time", "email"]
    back = sinks.read_csv_mirror(spark, folder, "egress_audit_events")
    assert multiset(back) == multiset(df)
    jfolder = sinks.write_json_export(df, str(tmp_path / "json"), "egress_audit_events", "r1")
    text = "".join(p.read_text() for p in (tmp_path / "json" / "egress_audit_events" / "r1").glob("*.json"))
    assert '"event_time":null' in text and "2026-01-02T03:04:05.600000Z" in text
    assert multiset(sinks.read_json_export(spark, jfolder, "egress_audit_events")) == multiset(df)


def test_latest_keeps_newest_run_with_repeats(spark):
    rows = [
        (ts(2026, 1, 1), "q1", "getResults", "r1", ts(2026, 1, 2)),
        (ts(2026, 1, 1), "q1", "getResults", "r2", ts(2026, 1, 3)),
        (ts(2026, 1, 1), "q1", "getResults", "r2", ts(2026, 1, 3)),
        (ts(2026, 1, 1), "q2", "getResults", "r1", ts(2026, 1, 2)),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, request_id string, action_name string, run_id string, run_ts timestamp")
    got = Counter((r.request_id, r.run_id) for r in sinks.latest(df, ("event_time", "request_id", "action_name")).collect())
    assert got == Counter({("q1", "r2"): 2, ("q2", "r1"): 1})


def test_resume_points(spark, tmp_path):
    seed = spark.createDataFrame(
        [
            ("audit", ts(2026, 10, 20), "a", ts(2026, 10, 20, 7)),
            ("audit", ts(2026, 10, 27), "b", ts(2026, 10, 27, 7)),
            ("lineage", ts(2026, 10, 1), "c", ts(2026, 10, 1, 7)),
            ("lineage", None, "d", ts(2026, 10, 26, 7)),
        ],
        "surface string, last_event_time timestamp, run_id string, run_ts timestamp",
    )
    store = ResumePoints(spark, str(tmp_path / "state"), seed=seed)
    now = ts(2026, 11, 1)
    assert resolve_since(store, "audit", now) == (ts(2026, 10, 27), "stored")
    assert resolve_since(store, "lineage", now) == (ts(2026, 10, 30), "lookback")
    assert resolve_since(store, "audit", now, full_scan=True) == (ts(2026, 10, 30), "lookback")
    assert resolve_since(store, "notebooks", now) == (None, "none")
    store.set("audit", ts(2026, 10, 31), "e", ts(2026, 11, 1))
    fresh = ResumePoints(spark, str(tmp_path / "state"), seed=seed)
    assert fresh.get("audit") == ts(2026, 10, 31)
    cur = {r.surface: r.run_id for r in current_points(fresh.log()).collect()}
    assert cur == {"audit": "e", "lineage": "d"}


def test_job_advances_only_after_write_and_isolates_failures(spark, tmp_path, small_dir):
    ins = jobs.Inputs(
        audit=read_table(spark, small_dir, "audit_log"),
        lineage=spark.createDataFrame([], "x int"),  # made-up broken input: the lineage surface must fail
        sources=read_table(spark, small_dir, "notebook_sources"),
        rules=read_table(spark, small_dir, "egress_rules"),
    )
    cfg = jobs.RunConfig(warehouse=str(tmp_path / "wh"), run_id="r9", run_ts=ts(2026, 11, 1), now=ts(2026, 11, 1))
    store = ResumePoints(spark, str(tmp_path / "state"), seed=read_table(spark, small_dir, "scan_state"))
    results = {r.surface: r for r in jobs.run_surfaces(spark, ins, cfg, store)}
    assert results["lineage"].error and results["lineage"].rows_written is None
    assert results["audit"].error is None and results["api_usage"].error is None
    assert jobs.exit_status(list(results.values())) == 1
    cur = {r.surface: r for r in store.current().collect()}
    assert cur["lineage"].run_id != "r9"
    if results["audit"].rows_written:
        newest = jobs.run_rows(spark, cfg.warehouse, "egress_audit_events", "r9").agg(F.max("event_time")).first()[0]
        assert cur["audit"].run_id == "r9" and cur["audit"].last_event_time == newest
    day = jobs.run_rows(spark, cfg.warehouse, "api_usage_daily", "r9").agg(F.max("event_date")).first()[0]
    if day is not None:
        assert cur["api_usage"].last_event_time.replace(tzinfo=None) == dt.datetime(day.year, day.month, day.day)
    with pytest.raises(ValueError, match="valid surfaces"):
        jobs.choose_surfaces(["audit", "bogus"])


def test_stream_split_and_restart_equals_batch(spark, tmp_path, mid_dir):
    audit = read_table(spark, mid_dir, "audit_log")
    src = tmp_path / "in" / "audit_log.parquet"
    audit.repartition(6).write.parquet(str(src))
    parts = sorted(p for p in src.iterdir() if p.suffix == ".parquet")
    staged = tmp_path / "staged" / "audit_log.parquet"
    staged.mkdir(parents=True)
    since = ts(2026, 10, 27, 6, 0, 0, 250000)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts):  # files arrive one by one; the query stops and restarts
        shutil.copy(part, staged / part.name)
        stream = read_table_stream(spark, str(tmp_path / "staged"), "audit_log", max_files_per_trigger=1)
        q = S.write_rows(S.audit_egress_stream(stream, since), sink, ckpt)
        q.awaitTermination()
    from spillway.operators.audit import audit_egress

    assert multiset(spark.read.parquet(sink)) == multiset(audit_egress(audit, since))
    counts_sink, counts_ckpt = str(tmp_path / "csink"), str(tmp_path / "cckpt")
    for _ in range(2):
        stream = read_table_stream(spark, str(tmp_path / "staged"), "audit_log", max_files_per_trigger=2)
        S.write_updates(S.daily_count_updates(stream), counts_sink, counts_ckpt).awaitTermination()
    from spillway.operators.usage import daily_counts, printed_keys

    want = daily_counts(audit).select("event_date", *printed_keys(), "call_count")
    assert multiset(S.daily_counts_view(spark, counts_sink)) == multiset(want)


def test_network_stream_counts_repeats_once(spark, tmp_path, mid_dir):
    net = read_table(spark, mid_dir, "outbound_network")
    folder = tmp_path / "net" / "outbound_network.parquet"
    net.repartition(4).write.parquet(str(folder))
    net.limit(50).write.mode("append").parquet(str(folder))  # repeated deliveries arriving later
    stream = read_table_stream(spark, str(tmp_path / "net"), "outbound_network", max_files_per_trigger=1)
    sink, ckpt = str(tmp_path / "nsink"), str(tmp_path / "nckpt")
    S.write_updates(S.destination_updates(stream), sink, ckpt).awaitTermination()
    from spillway.operators.network import destination_summary

    assert multiset(S.destination_view(spark, sink)) == multiset(destination_summary(net))


def test_code_stream_equals_batch_scan(spark, tmp_path, small_dir):
    from spillway.operators import code_scan
    from spillway.operators import rules as rule_ops

    sources = read_table(spark, small_dir, "notebook_sources")
    folder = tmp_path / "src" / "notebook_sources.parquet"
    sources.repartition(3).write.parquet(str(folder))
    rules = rule_ops.collect_rules(rule_ops.enabled(read_table(spark, small_dir, "egress_rules")))
    sink, ckpt = str(tmp_path / "findings"), str(tmp_path / "ckpt")
    for _ in range(2):  # the second start finds nothing new and must add nothing
        stream = read_table_stream(spark, str(tmp_path / "src"), "notebook_sources", max_files_per_trigger=1)
        S.write_rows(S.code_findings_stream(stream, rules), sink, ckpt).awaitTermination()
    want = code_scan.scan(sources, rules, None)
    assert multiset(spark.read.parquet(sink)) == multiset(want)


def test_jobs_append_to_catalog_tables(spark, tmp_path, small_dir):
    """Two runs into catalog tables equal the same runs into folder tables."""
    ins = jobs.Inputs(audit=read_table(spark, small_dir, "audit_log"), lineage=read_table(spark, small_dir, "table_lineage"))
    counts = {}
    for mode in ("catalog", "folders"):
        store = ResumePoints(spark, str(tmp_path / f"state-{mode}"))
        for run_id, now in (("r1", ts(2026, 10, 28)), ("r2", ts(2026, 11, 1))):
            cfg = jobs.RunConfig(
                warehouse=str(tmp_path / "wh"), run_id=run_id, run_ts=now, now=now,
                database="monitoring_test" if mode == "catalog" else None,
            )
            jobs.run_surfaces(spark, ins, cfg, store, ["audit", "lineage"])
        if mode == "catalog":
            tables = {t: spark.table(f"monitoring_test.{t}") for t in ("egress_audit_events", "egress_lineage")}
        else:
            tables = {t: sinks.read_back(spark, str(tmp_path / "wh"), t) for t in ("egress_audit_events", "egress_lineage")}
        counts[mode] = {t: multiset(df) for t, df in tables.items()}
    assert counts["catalog"] == counts["folders"]
    assert sum(len(v) for v in counts["catalog"].values()) > 0
    # An empty batch still creates its table.
    empty = sinks.stamp_run(spark.table("monitoring_test.egress_audit_events").limit(0), "egress_audit_events", "r3", ts(2026, 11, 2))
    res = sinks.append_to_catalog(empty, "monitoring_test", "egress_audit_events_empty", time_col="event_time")
    assert res.rows == 0 and spark.catalog.tableExists("monitoring_test.egress_audit_events_empty")
