"""Audit detectors on small made-up rows with nulls, repeats and boundaries."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spillway.operators import audit as A

from .builders import audit_df, audit_row, ts

SINCE = ts(2026, 10, 27, 6, 0, 0, 250000)


def egress_rows(spark):
    rows = [
        audit_row("e1", ts(2026, 10, 27, 6, 0, 0), email=None, params={"path": "/a", "other": "x", "name": None}),
        audit_row("e2", ts(2026, 10, 27, 5, 59, 59), email=""),
        audit_row("e3", ts(2026, 10, 27, 6, 0, 0, 500000), email="", service=None, action="tokenLogin", params={}),
        audit_row("e4", ts(2026, 10, 28), email="unknown", action="getResults",
                  params={"operation": "READ", "securable_type": "TABLE", "full_name_arg": "c.s.t", "name": "n", "path": "/p/é"}),
        audit_row("e5", ts(2026, 10, 28), email="Title.Case@Example.Org ", action="workspaceexport"),
        audit_row("e6", ts(2026, 10, 28), action=" tokenLogin"),
        audit_row("e7", ts(2026, 10, 28), action="runCommand"),
        audit_row("e4", ts(2026, 10, 28), email="unknown", action="getResults",
                  params={"operation": "READ", "securable_type": "TABLE", "full_name_arg": "c.s.t", "name": "n", "path": "/p/é"}),
        audit_row("e8", ts(2026, 10, 29), email=..., action="getForeignCredentials", ip=None, agent=None),
    ]
    return audit_df(spark, rows)


def test_egress_selection_and_defaults(spark):
    out = {r.request_id: r for r in A.audit_egress(egress_rows(spark), SINCE).collect()}
    assert sorted(out) == ["req-e1", "req-e3", "req-e4", "req-e8"]
    assert out["req-e1"].email == "unknown" and out["req-e3"].email == "unknown"
    assert out["req-e4"].email == "unknown" and out["req-e8"].email == "unknown"
    assert out["req-e3"].service_name == "" and out["req-e3"].category == "api_token_auth"
    assert out["req-e8"].source_ip_address == "" and out["req-e8"].user_agent == ""
    assert json.loads(out["req-e1"].request_summary) == {"path": "/a", "name": None}
    assert list(json.loads(out["req-e1"].request_summary)) == ["path", "name"]
    assert out["req-e3"].request_summary == "{}" and out["req-e8"].request_summary == "{}"
    assert list(json.loads(out["req-e4"].request_summary).items()) == [
        ("path", "/p/é"), ("name", "n"), ("full_name_arg", "c.s.t"), ("securable_type", "TABLE"), ("operation", "READ")
    ]


def test_repeated_deliveries_stay(spark):
    rows = A.audit_egress(egress_rows(spark), SINCE).where(F.col("request_id") == "req-e4").count()
    assert rows == 2
    cats = {r.category: (r.events, r.principals) for r in A.audit_by_category(A.audit_egress(egress_rows(spark), SINCE)).collect()}
    assert cats["result_download"] == (2, 1)
    assert cats["api_token_auth"] == (1, 1)


def test_quality_report(spark):
    got = {r.check_name: r.rows for r in A.quality_report(egress_rows(spark)).collect()}
    assert got == {
        "email_missing": 4, "email_unknown_literal": 2, "email_not_canonical": 1, "service_missing": 1,
        "action_variant": 2, "params_missing": 5, "date_mismatch": 0, "repeated_delivery": 1,
    }


def test_dedup_and_cube(spark):
    df = egress_rows(spark)
    assert A.dedup_events(df).count() == 8
    cube = A.service_action_cube(df, ts(2026, 10, 1).date()).collect()
    total = [r.calls for r in cube if r.level == "total"]
    services = {r.service_name: r.calls for r in cube if r.level == "service"}
    actions = [r for r in cube if r.level == "action"]
    assert total == [9] and sum(services.values()) == 9 and services[""] == 1
    assert sum(r.calls for r in actions) == 9
    assert all(r.action_name is None for r in cube if r.level != "action")


def test_heavy_hitters_exact_threshold(spark):
    rows = [audit_row(f"h{i}", ts(2026, 10, 2), email="hot@example.org") for i in range(30)]
    rows += [audit_row(f"c{i}", ts(2026, 10, 2), email=f"u{i}@example.org") for i in range(70)]
    rows += [audit_row(f"n{i}", ts(2026, 10, 2), email=None) for i in range(20)]
    got = {r.email: r.calls_estimate for r in A.heavy_hitters(audit_df(spark, rows), 0.05).collect()}
    assert got == {"hot@example.org": 30}


def test_first_time_and_top(spark):
    rows = [
        audit_row("a", ts(2026, 10, 1), email="old@example.org"),
        audit_row("b", ts(2026, 10, 20), email="old@example.org"),
        audit_row("c", ts(2026, 10, 16), email="new@example.org", action="tokenLogin"),
        audit_row("d", ts(2026, 10, 16), email="new@example.org", action="getResults"),
        audit_row("e", ts(2026, 10, 17), email="new@example.org"),
    ]
    eg = A.audit_egress(audit_df(spark, rows), None)
    got = A.first_time_actors(eg, ts(2026, 10, 15)).collect()
    assert [(r.email, r.first_action_name, r.events_since) for r in got] == [("new@example.org", "getResults", 3)]
    top = A.top_exporters(eg, 1).collect()
    assert {(r.category, r.rank, r.email, r.events) for r in top} == {
        ("workspace_export", 1, "old@example.org", 2),
        ("api_token_auth", 1, "new@example.org", 1),
        ("result_download", 1, "new@example.org", 1),
    }


def test_approx_distinct_within_bound(spark, mid_dir):
    from spillway.sources.tables import read_table

    audit = read_table(spark, mid_dir, "audit_log")
    email = F.col("user_identity.email")
    exact = audit.groupBy("event_date", "service_name", "action_name").agg(
        F.countDistinct(F.when(email != "", email)).alias("exact")
    )
    approx = A.approx_distinct_callers(audit)
    cond = [exact["event_date"] == approx["event_date"], exact["service_name"].eqNullSafe(approx["service_name"]),
            exact["action_name"] == approx["action_name"]]
    joined = exact.join(approx, cond, "full").collect()
    assert len(joined) == exact.count() == approx.count()
    for r in joined:
        assert abs(r.callers_estimate - r.exact) <= 0.05 * r.exact


def test_partition_pruning(spark, tmp_path, mid_dir):
    from spillway.sources.tables import read_table

    path = str(tmp_path / "audit_by_date")
    read_table(spark, mid_dir, "audit_log").write.partitionBy("event_date").parquet(path)
    plan = A.audit_egress(spark.read.parquet(path), SINCE)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-10-27" in plan
    assert "PushedFilters" in plan and "In(action_name" in plan


def test_egress_by_workspace_groups_workspace_and_category(spark):
    from spillway.operators.audit import by_workspace

    rows = [
        ("w1", "workspaceExport", "a@example.org", ts(2026, 10, 2, 1)),
        ("w1", "workspaceExport", "", ts(2026, 10, 2, 2)),
        ("w1", "workspaceExport", None, ts(2026, 10, 2, 3)),
        ("w1", "getResults", "a@example.org", ts(2026, 10, 2, 4)),
        ("w2", "workspaceExport", "b@example.org", ts(2026, 10, 3, 5)),
        ("w2", "listTables", "b@example.org", ts(2026, 10, 3, 6)),  # not an egress action
        ("w2", "workspaceExport", "b@example.org", ts(2026, 9, 30)),  # before the start
    ]
    df = spark.createDataFrame(
        [(i, ws, act, {"email": em} if em is not None else None, t, t.date()) for i, (ws, act, em, t) in enumerate(rows)],
        "event_id int, workspace_id string, action_name string, user_identity struct<email:string>, "
        "event_time timestamp, event_date date",
    )
    got = {(r.workspace_id, r.category): r for r in by_workspace(df, ts(2026, 10, 1)).collect()}
    assert set(got) == {("w1", "workspace_export"), ("w1", "result_download"), ("w2", "workspace_export")}
    w1 = got[("w1", "workspace_export")]
    assert (w1.events, w1.principals) == (3, 2)  # '' and null both print as 'unknown'
    assert w1.first_event_time.replace(tzinfo=None) == dt.datetime(2026, 10, 2, 1)
    assert w1.last_event_time.replace(tzinfo=None) == dt.datetime(2026, 10, 2, 3)
    assert got[("w2", "workspace_export")].events == 1


def test_dormant_returns_boundary_and_egress_only(spark):
    from spillway.operators.audit import dormant_returns

    rows = [
        # a: active 1 Oct, back 15 Oct (14 days) with two exports: reported.
        audit_row("a1", ts(2026, 10, 1, 9), email="a@example.org", action="listTables"),
        audit_row("a2", ts(2026, 10, 15, 8), email="a@example.org", action="getResults"),
        audit_row("a3", ts(2026, 10, 15, 8), email="a@example.org", action="workspaceExport"),
        # b: back after 13 days: too soon.
        audit_row("b1", ts(2026, 10, 1, 9), email="b@example.org"),
        audit_row("b2", ts(2026, 10, 14, 9), email="b@example.org"),
        # c: back after 20 days but without egress that day; egress the next day is not a return.
        audit_row("c1", ts(2026, 10, 1, 9), email="c@example.org"),
        audit_row("c2", ts(2026, 10, 21, 9), email="c@example.org", action="listTables"),
        audit_row("c3", ts(2026, 10, 22, 9), email="c@example.org"),
        # '' callers are not attributed to anyone.
        audit_row("d1", ts(2026, 10, 1, 9), email=""),
        audit_row("d2", ts(2026, 10, 25, 9), email=""),
    ]
    got = dormant_returns(audit_df(spark, rows), 14).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.email, str(r.last_active_date), str(r.return_date), r.days_since_last) == (
        "a@example.org", "2026-10-01", "2026-10-15", 14)
    # Ties at the first instant go to the lesser action name.
    assert (r.egress_events, r.first_egress_action) == (2, "getResults")


def test_first_call_key_orders_and_round_trips(spark):
    from spillway.operators.audit import ACTIONS_BY_NAME, first_call_action, first_call_key, first_call_time

    calls = [
        (dt.datetime(2026, 10, 5, 8, 0, 0, 123456, tzinfo=dt.timezone.utc), "workspaceExport"),
        (dt.datetime(2026, 10, 5, 8, 0, 0, 123456, tzinfo=dt.timezone.utc), "getResults"),  # same instant
        (dt.datetime(2026, 10, 5, 8, 0, 0, 123457, tzinfo=dt.timezone.utc), "createDownloadUrl"),
        (dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc), "tokenLogin"),  # before 1970
    ]
    df = spark.createDataFrame(calls, "t timestamp, a string")
    keyed = df.select("t", "a", first_call_key(F.col("t"), F.col("a")).alias("k"))
    back = keyed.select("t", "a", "k", first_call_time(F.col("k")).alias("t2"), first_call_action(F.col("k")).alias("a2"))
    rows = back.collect()
    assert all(r.t == r.t2 and r.a == r.a2 for r in rows)
    by_key = [(r.t, r.a) for r in sorted(rows, key=lambda r: r.k)]
    assert by_key == sorted((r.t, r.a) for r in rows)
    assert list(ACTIONS_BY_NAME) == sorted(A.EGRESS_ACTIONS)
    other = df.select(first_call_key(F.col("t"), F.lit("listTables")).alias("k")).first()
    assert other.k is None


def test_egress_sessions_split_at_the_gap(spark):
    from spillway.operators.audit import audit_egress, egress_sessions

    base = ts(2026, 10, 5, 9, 55)
    step = dt.timedelta(minutes=30)
    rows = [
        # a: a chain of calls exactly 30 minutes apart crossing several buckets: one session.
        audit_row("a1", base, email="a@example.org"),
        audit_row("a2", base + step, email="a@example.org", action="getResults"),
        audit_row("a3", base + 2 * step, email="a@example.org", action="tokenLogin"),
        # then a pause of 30 minutes and one microsecond: a new session.
        audit_row("a4", base + 3 * step + dt.timedelta(microseconds=1), email="a@example.org"),
        # b: two calls in the same instant, and a null caller printed as unknown.
        audit_row("b1", base, email="b@example.org"),
        audit_row("b2", base, email="b@example.org"),
        audit_row("u1", base, email=None),
    ]
    out = egress_sessions(audit_egress(audit_df(spark, rows), None), step).collect()
    got = sorted((r.email, r.session_start.replace(tzinfo=None), r.events, r.categories) for r in out)
    naive = base.replace(tzinfo=None)
    assert got == [
        ("a@example.org", naive, 3, 3),
        ("a@example.org", naive + 3 * step + dt.timedelta(microseconds=1), 1, 1),
        ("b@example.org", naive, 2, 1),
        ("unknown", naive, 1, 1),
    ]
