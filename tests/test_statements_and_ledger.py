"""Whole statements, scans with a ledger, usage runs with a history, and claims on surfaces, on rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway import run, sinks
from spillway.operators import code_scan, usage
from spillway.operators.rules import Rule
from spillway.operators.source_lines import explode_statements
from spillway.plans import jobs
from spillway.plans.claims import Claims, ClaimLost, SurfaceBusy
from spillway.plans.scan_ledger import ScanLedger, scan_changes
from spillway.plans.usage_history import count_arrivals, run_usage_with_history, stored_history
from spillway.state import ResumePoints

from . import scan_model
from .builders import audit_df, audit_row, ts

SOURCES = "object_id long, path string, object_type string, language string, modified_at long, content string"


def plain_statements(lines):
    """First line, last line and text of the statements in a cell, character by character."""
    out, depth, quote, held, start = [], 0, None, [], 0
    for number, line in enumerate(lines):
        start = start if held else number
        held.append(line)
        at = 0
        while at < len(line):
            if quote:
                if line[at] != "\\" and line.startswith(quote, at):
                    at, quote = at + len(quote), None
                else:
                    at += 2 if line[at] == "\\" else 1
                continue
            c = line[at]
            if c == "#":
                break
            if c in "'\"":
                quote = c * 3 if line.startswith(c * 3, at) else c
            depth = max(depth + (c in "([{") - (c in ")]}"), 0)
            at += len(quote) if quote else 1
        quote = quote if quote and len(quote) == 3 else None
        if not depth and not quote:
            out.append((start, number, "\n".join(held)))
            held = []
    return out + ([(start, len(lines) - 1, "\n".join(held))] if held else [])


def test_statements_equal_a_plain_scanner(spark):
    pick = random.Random(4)
    parts = ["(", ")", "[", "}", '"', "'", '"""', "'''", "#", "\\", "\n", "\n", "a", "\n# COMMAND ----------\n", "# MAGIC ", "\r\n"]
    texts = [(k, "".join(pick.choices(parts, k=pick.randint(0, 25)))) for k in range(900)] + [(901, "x = (\n" + "'a' + \\\n" * 20_000)]
    want = []
    for object_id, text in texts:
        cells = {}
        for _, cell, number, line in scan_model.lines([{"text": text}]):
            cells.setdefault(cell, []).append((number, line))
        for cell, lines in cells.items():
            want += [(object_id, cell, lines[a][0], lines[b][0], t) for a, b, t in plain_statements([x for _, x in lines])]
    got = explode_statements(spark.createDataFrame(texts, "object_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    """Contents are base64 text, so that one of them can be unreadable."""
    code = {"get": "requests.get(u)", "both": "requests.get(u); boto3.client('s3')", "none": "x = 1"}

    def sources(**contents):
        rows = [(int(k[1:]), f"/n/{k}", "NOTEBOOK", None, None, v) for k, v in contents.items()]
        readable = spark.createDataFrame([r for r in rows if r[-1] != "broken"], SOURCES).withColumn("content", F.base64(F.encode("content", "utf-8")))
        return readable.unionByName(spark.createDataFrame([(*r[:-1], "not base64!") for r in rows if r[-1] == "broken"], SOURCES))

    calls = Rule(1, "http", r"requests\.get", "c", "high")
    cloud = Rule(2, "cloud", r"boto3\.client", "c", "high")
    changed = Rule(1, "http", r"requests\.(get|put)", "c", "high")
    ledger, times = ScanLedger(spark, str(tmp_path)), iter(range(1, 9))

    def scan(rules, **contents):
        day = next(times)
        entries = scan_changes(sources(**contents), rules, ledger, f"r{day}", ts(2026, 9, day)).collect()
        in_force = {(r.object_id, r.pattern_name) for r in ledger.findings(rules).collect()}
        want = {(r.object_id, r.pattern_name) for r in code_scan.scan(sources(**contents), rules).collect()}
        assert in_force == want
        return {r.object_id: (len(r.rules), r.findings, r.outcome) for r in entries}

    first = {"n1": code["get"], "n2": code["both"], "n3": "broken"}
    assert scan([calls], **first) == {1: (1, 1, "scanned"), 2: (1, 1, "scanned"), 3: (0, 0, "failed")}
    assert scan([calls], **first) == {3: (0, 0, "failed")}
    assert scan([calls, cloud], **first | {"n3": code["both"]}) == {1: (1, 0, "scanned"), 2: (1, 1, "scanned"), 3: (2, 2, "scanned")}
    assert scan([calls, cloud], n1=code["none"], n2=code["both"]) == {1: (2, 0, "scanned"), 3: (0, 0, "gone")}
    assert scan([calls, cloud], n1=code["get"], n2=code["both"]) == {1: (0, 0, "scanned")}  # known content is back
    assert scan([changed, cloud], n1=code["get"], n2=code["both"]) == {1: (1, 1, "scanned"), 2: (1, 1, "scanned")}


def test_known_sources_are_searched_for_new_rules_only(spark, tmp_path, monkeypatch):
    searched, scan_inventory = [], code_scan.scan_inventory

    def noted(inventory, rules, *args, **options):
        searched.append(({r.object_id for r in inventory.collect()}, [r.rule_name for r in rules]))
        return scan_inventory(inventory, rules, *args, **options)

    rules = [Rule(n, name, rf"{name}\(", "c", "low") for n, name in enumerate(("get", "put", "post"))]
    ledger = ScanLedger(spark, str(tmp_path))
    texts = {1: "get(u)\nput(u)", 2: "post(u)", 3: "", 4: None}
    for day, (known, changed) in enumerate([(rules[:2], {}), (rules, {2: "get(u); post(u)", 5: "put(u)"}), (rules, {})], 1):
        texts |= changed
        sources = spark.createDataFrame([(k, f"/n/{k}", "NOTEBOOK", None, None, v) for k, v in texts.items()], SOURCES).withColumn("content", F.encode("content", "utf-8"))
        with monkeypatch.context() as patch:
            patch.setattr(code_scan, "scan_inventory", noted)
            scan_changes(sources, known, ledger, f"r{day}", ts(2026, 9, day))
        want = sorted((r.object_id, r.line_no, r.pattern_name) for r in code_scan.scan(sources, known).collect())
        assert sorted((r.object_id, r.line_no, r.pattern_name) for r in ledger.findings(known).collect()) == want
    assert searched == [({1, 2, 3, 4}, ["get", "put"]), ({1, 3, 4}, ["post"]), ({2, 5}, ["get", "put", "post"]), (set(), [])]


def test_usage_history_equals_all_rows_known(spark, tmp_path):
    pick = random.Random(1)
    rows = []
    for day in range(1, 25):
        for _ in range(pick.choice([1, 2, 3, 9])):
            rows.append(audit_row(str(len(rows)), ts(2026, 9, day, 12), pick.choice(["a@example.org", None]), params={}))
    late = [pick.choice([0, 0, 1, 6]) for _ in rows]
    arrivals = spark.createDataFrame([(str(k), n) for k, n in enumerate(late)], "event_id string, late int")
    log = audit_df(spark, rows).join(arrivals, "event_id").withColumn("arrived_at", F.col("event_time") + F.make_dt_interval("late")).cache()
    store, since = ResumePoints(spark, str(tmp_path / "state")), None
    for day in (3, 4, 9, 20, 27):
        now = ts(2026, 9, day)
        cfg = jobs.RunConfig(str(tmp_path), f"r{day}", now, now, baseline_days=8)
        result = run_usage_with_history(log, cfg, store)
        got = jobs.run_rows(spark, str(tmp_path), "api_usage_daily", f"r{day}").drop("run_id", "run_ts").collect()
        want = usage.api_usage_daily(log.where(F.col("arrived_at") < F.lit(now)), since or dt.date(2026, 9, day - 2), 8).collect()
        rounded = lambda rows: Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)
        assert rounded(got) == rounded(want) and result.rows_written == len(want) > 0
        since = max(r.event_date for r in want)
    before = sorted(map(str, stored_history(spark, cfg, store).collect()))
    broken = jobs.RunConfig(str(tmp_path), "r30", ts(2026, 9, 30), ts(2026, 9, 30), fmt="no such format")
    with pytest.raises(Exception, match="no such format"):
        run_usage_with_history(log, broken, store)
    again = ResumePoints(spark, str(tmp_path / "state"))
    assert again.last_run("api_usage")[1] == "r27" and sorted(map(str, stored_history(spark, cfg, again).collect())) == before


def test_due_usage_runs_read_the_log_once(spark, tmp_path):
    """Runs at odd hours over rows with null keys, dates and arrivals, some delivered twice, equal runs that read the log each."""
    pick = random.Random(2)
    rows = [audit_row(str(k), ts(2026, 9, pick.randint(1, 12), 9), pick.choice(["a@example.org", "b@example.org", None]), params={}) for k in range(150)]
    hour = F.hash("event_id") % 90
    log = (
        audit_df(spark, rows + rows[:20]).withColumn("arrived_at", F.col("event_time") + F.make_dt_interval(hours=hour))
        .withColumn("arrived_at", F.when(F.col("event_id") != "7", F.col("arrived_at")))
        .withColumn("event_date", F.when(F.col("event_id") != "8", F.col("event_date")))
    )
    log.write.parquet(str(tmp_path / "log"))
    log, read = spark.read.parquet(str(tmp_path / "log")), spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # The first row arrives exactly when the third run takes place, so only the fourth knows it.
    times = [ts(2026, 9, 3), ts(2026, 9, 4, 17), log.where("event_id = '0'").first().arrived_at.astimezone(dt.timezone.utc), ts(2026, 9, 18)]
    reports = {}
    for way in ("alone", "together"):
        folder = str(tmp_path / way)
        store = ResumePoints(spark, f"{folder}/state")
        due = [jobs.RunConfig(folder, f"r{n}", now, now, baseline_days=5) for n, now in enumerate(sorted(times))]
        run_usage_with_history(log, due[0], store)
        seen = log.mapInArrow(noted, log.schema) if way == "together" else log
        counted = count_arrivals(seen, due[1:], store) if way == "together" else None
        for cfg in due[1:]:
            run_usage_with_history(seen, cfg, store, counted=counted)
        reports[way] = Counter(map(str, sinks.read_back(spark, folder, "api_usage_daily").collect()))
    assert reports["together"] == reports["alone"] and len(reports["alone"]) > 10
    assert read.value == log.count()


def test_one_run_of_a_surface_at_a_time(spark, tmp_path):
    now = [ts(2026, 9, 1, 10)]
    claims = Claims(spark, str(tmp_path), 60, lambda: now[0])
    first = claims.take("audit", "r1")
    claims.take("lineage", "r1")
    with pytest.raises(SurfaceBusy):
        claims.take("audit", "r2")
    now[0] = ts(2026, 9, 1, 10, 50)
    first.renew()
    now[0] = ts(2026, 9, 1, 11, 30)
    with pytest.raises(SurfaceBusy):
        claims.take("audit", "r2")
    now[0] = ts(2026, 9, 1, 12)
    second = claims.take("audit", "r2")
    with pytest.raises(ClaimLost):
        first.renew()
    first.give_back()
    with pytest.raises(SurfaceBusy):
        claims.take("audit", "r3")
    second.give_back()
    assert claims.take("audit", "r3").number > second.number
    assert not claims._create("audit", 1, "r4", now[0])  # a number is given once


def test_settings_reach_the_jobs(spark, small_dir, tmp_path, monkeypatch):
    seen = {}
    monkeypatch.setattr(jobs, "run_surfaces", lambda spark, inputs, cfg, store, surfaces: seen.update(cfg=cfg) or [])
    options = "--max-bytes 10 --snippet-chars 20 --baseline-days 7 --threshold 2.5 --lateness-hours 36 --whole-statements --scan-ledger --claim-minutes 5"
    assert run.main(["--tables", small_dir, "--warehouse", str(tmp_path), "--state", str(tmp_path / "s"), *options.split()]) == 0
    cfg = seen["cfg"]
    assert (cfg.max_bytes, cfg.snippet_chars, cfg.baseline_days, cfg.threshold, cfg.lateness) == (10, 20, 7, 2.5, dt.timedelta(hours=36))
    assert cfg.whole_statements and cfg.scan_ledger and cfg.claims.minutes == 5


def test_ledger_and_claims_in_a_job(spark, small_dir, tmp_path):
    args = ["--tables", small_dir, "--warehouse", str(tmp_path / "w"), "--state", str(tmp_path / "s"), "--surfaces", "notebooks", "--scan-ledger", "--claim-minutes", "5"]
    assert run.main([*args, "--run-id", "r1"]) == 0 == run.main([*args, "--run-id", "r2"])
    rows = sinks.read_back(spark, str(tmp_path / "w"), "egress_notebook_findings").groupBy("run_id").count().collect()
    assert [r.run_id for r in rows] == ["r1"]
