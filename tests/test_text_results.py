"""Results that arrive as text: typing, files, resume points and failures."""

from __future__ import annotations

import json

import pytest

from spillway import run
from spillway.plans import text_results as T
from spillway.plans.jobs import RunConfig, exit_status
from spillway.state import ResumePoints

from .builders import ts


def test_run_from_the_command_line_then_resume(spark, tmp_path):
    lines = {
        "api_usage": [
            {"event_date": "2026-10-30", "email": "a", "call_count": "5.0", "baseline_mean": "2.5", "baseline_stddev": "0.5", "zscore": "5.0", "is_spike": "TRUE"},
            {"event_date": "2026-10-29", "email": "early", "call_count": "1.0"},
            {"event_date": "soon", "email": "unreadable"},
        ],
        "lineage": [],
    }
    for surface, rows in lines.items():
        (tmp_path / "in" / surface).mkdir(parents=True)
        (tmp_path / "in" / surface / "rows.json").write_text("".join(json.dumps(r) + "\n" for r in rows))
    args = ["--text-results", str(tmp_path / "in"), "--warehouse", str(tmp_path / "out"), "--state", str(tmp_path / "state"), "--now", "2026-11-01"]
    # Nothing was delivered for the audit surface, which fails alone.
    assert run.main([*args, "--run-id", "r1"]) == 1
    assert run.main([*args, "--run-id", "r2", "--surfaces", "api_usage", "lineage"]) == 0
    for kind in ("csv", "json"):
        for table in ("api_usage_daily", "egress_lineage"):
            assert len(list((tmp_path / "out" / kind / table / "r1").glob(f"part-*.{kind}"))) == 1
    (header,) = (tmp_path / "out" / "csv" / "egress_lineage" / "r1").glob("part-*.csv")
    assert header.read_text().startswith("event_time,email")
    (written,) = (tmp_path / "out" / "json" / "api_usage_daily" / "r1").glob("part-*.json")
    got = {r["email"]: r for r in map(json.loads, written.read_text().splitlines())}
    assert set(got) == {"a", "unreadable"} and (got["a"]["call_count"], got["a"]["is_spike"]) == (5, True)
    assert got["unreadable"]["event_date"] is None
    store = ResumePoints(spark, str(tmp_path / "state"))
    assert store.get("api_usage") == ts(2026, 10, 30) and store.get("lineage") is None


def test_unknown_surfaces_and_failed_ones(spark, tmp_path):
    cfg, store = RunConfig(str(tmp_path), "r1", ts(2026, 11, 1), ts(2026, 11, 1)), ResumePoints(spark, str(tmp_path / "state"))
    with pytest.raises(ValueError, match="notebooks"):
        T.run_text_results(spark, T.delivered_files(spark, "none"), cfg, store, ["notebooks"])
    results = T.run_text_results(spark, T.delivered_files(spark, str(tmp_path / "none")), cfg, store)
    assert exit_status(results) == 1 and all(r.error for r in results)
    assert T.read_results(spark, results, cfg).count() == 0 and len(T.read_results(spark, results, cfg).columns) == 24
