"""Workspaces as environments of their own, and surfaces side by side."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F

from spillway import run, sinks
from spillway.plans import environments as E
from spillway.plans import jobs
from spillway.plans.claims import Claims
from spillway.plans.side_by_side import run_side_by_side
from spillway.sources.tables import read_table
from spillway.state import ResumePoints

from .builders import ts

NOW = ts(2026, 11, 1)


def given(spark, folder):
    return jobs.Inputs(*(read_table(spark, folder, t) for t in ("audit_log", "table_lineage")), network=read_table(spark, folder, "outbound_network"))


def config(folder, **more):
    return jobs.RunConfig(str(folder), "r1", NOW, NOW, **more)


def test_one_environment_alone_gives_the_same_rows(spark, tmp_path, small_dir):
    ins = given(spark, small_dir)
    found = E.find_environments(ins, str(tmp_path / "all"), {0: str(tmp_path / "account")})
    assert found[0] == E.Environment(0, str(tmp_path / "account")) and len(found) > 2
    cfg = config(tmp_path, at_once=3, csv_dir=str(tmp_path / "csv"), claims=Claims(spark, str(tmp_path / "claims")))
    together = E.run_environments(spark, ins, cfg, found)
    assert not any(r.error for ran in together.values() for r in ran)
    one = found[-1]
    alone = E.Environment(one.workspace_id, str(tmp_path / "alone"))
    E.run_environment(spark, ins, config(tmp_path), alone)
    for table in (jobs.SURFACE_TABLES[s] for s in E.WORKSPACE_SURFACES):
        rows = [sorted(map(str, sinks.read_back(spark, e.folder, table).collect())) for e in (one, alone)]
        assert rows[0] == rows[1]
    again = E.run_environment(spark, ins, config(tmp_path), alone)
    points = {r.surface: r.new_point for r in together[one]}
    assert {r.surface: r.since for r in again if points[r.surface]} == {s: p for s, p in points.items() if p}


def test_a_failing_surface_or_environment_leaves_the_others_alone(spark, tmp_path, small_dir):
    ins = given(spark, small_dir)
    ins.lineage = ins.lineage.drop("source_path")
    blocked = tmp_path / "blocked"
    blocked.write_text("a file where the folder should be")
    ids = [e.workspace_id for e in E.find_environments(ins, "x")][:2]
    ran = E.run_environments(spark, ins, config(tmp_path, at_once=2), [E.Environment(ids[0], str(blocked)), E.Environment(ids[1], str(tmp_path / "ok"))])
    failed = {(r.workspace_id, r.surface) for r in E.environments_outcome(spark, ran).where("error is not null").collect()}
    assert failed == {(ids[0], s) for s in E.WORKSPACE_SURFACES} | {(ids[1], "lineage")}
    with pytest.raises(ValueError):
        E.run_environments(spark, ins, config(tmp_path), [], ["notebooks"])


def test_surfaces_side_by_side_write_what_they_write_in_turn(spark, tmp_path, small_dir):
    ins, names = given(spark, small_dir), list(E.WORKSPACE_SURFACES)
    ran, points = {}, {}
    for at_once in (1, 4):
        store = ResumePoints(spark, str(tmp_path / f"state{at_once}"))
        ran[at_once] = jobs.run_surfaces(spark, ins, config(tmp_path / f"out{at_once}", at_once=at_once), store, names)
        points[at_once] = sorted(map(str, store.log().select("surface", F.unix_micros("last_event_time")).collect()))
    figures = [[(r.surface, r.rows_written, r.new_point, r.error) for r in rows] for rows in ran.values()]
    assert figures[0] == figures[1] and points[1] == points[4] and len(points[1]) == 4


def test_jobs_really_run_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=60)
    assert run_side_by_side(spark, {"a": lambda: both.wait() >= 0, "b": lambda: both.wait() >= 0}, 2) == [True, True]


def test_command_line_runs_each_workspace(spark, tmp_path, small_dir):
    tables = ["--tables", small_dir, "--warehouse", str(tmp_path / "out"), "--state", str(tmp_path / "state"), "--now", "2026-11-01T00:00:00Z"]
    more = ["--each-workspace", "--surfaces", "lineage", "--at-once", "2", "--workspace-folder", "0", str(tmp_path / "account")]
    assert run.main([*tables, *more]) == 0
    assert (tmp_path / "account" / "egress_lineage").is_dir() and len(list((tmp_path / "out").glob("workspace-*"))) > 1
