"""API-usage scoring on made-up keys with known baselines."""

from __future__ import annotations

import datetime as dt
import statistics

from spillway.operators import usage as U

from .builders import audit_df, audit_row, ts

SINCE = dt.date(2026, 10, 25)


def usage_rows():
    rows = []
    n = 0
    for day in range(11, 31):  # steady key with a burst on the 28th
        for _ in range(40 if day == 28 else 5):
            n += 1
            rows.append(audit_row(f"s{n}", ts(2026, 10, day, 9), email="steady@example.org", action="getStatus"))
    for day in range(20, 31):  # equal counts every day
        for _ in range(3):
            n += 1
            rows.append(audit_row(f"q{n}", ts(2026, 10, day, 9), email="flat@example.org", action="list"))
    rows.append(audit_row("one", ts(2026, 10, 26, 9), email="single@example.org", action="get"))
    for i in range(2):  # null e-mail and the literal 'unknown' are separate keys
        rows.append(audit_row(f"nul{i}", ts(2026, 10, 26, 9), email=None, action="get"))
    rows.append(audit_row("unk", ts(2026, 10, 26, 9), email="unknown", action="get"))
    rows.append(audit_row("svc", ts(2026, 10, 26, 9), email="x@example.org", service=None, action=None))
    rows.append(audit_row("old", ts(2026, 10, 1, 9), email="steady@example.org", action="getStatus"))
    return rows


def test_daily_scores(spark):
    out = U.api_usage_daily(audit_df(spark, usage_rows()), SINCE).collect()
    steady = [r for r in out if r.email == "steady@example.org"]
    counts = [5] * 17 + [40] + [5] * 2
    m, sd = statistics.mean(counts), statistics.stdev(counts)
    assert len(steady) == 6
    burst = [r for r in steady if r.event_date == dt.date(2026, 10, 28)][0]
    assert abs(burst.baseline_mean - m) < 1e-9 and abs(burst.baseline_stddev - sd) < 1e-9
    assert abs(burst.zscore - (40 - m) / sd) < 1e-9 and burst.is_spike
    assert not any(r.is_spike for r in steady if r.event_date != dt.date(2026, 10, 28))
    flat = [r for r in out if r.email == "flat@example.org"]
    assert all(r.baseline_stddev == 0.0 and r.zscore == 0.0 and not r.is_spike for r in flat)
    single = [r for r in out if r.email == "single@example.org"][0]
    assert (single.baseline_stddev, single.zscore, single.is_spike) == (0.0, 0.0, False)
    unknown = sorted(r.call_count for r in out if r.email == "unknown")
    assert unknown == [1, 2]
    blank = [r for r in out if r.email == "x@example.org"][0]
    assert blank.service_name == "" and blank.action_name == ""
    spikes = U.spike_count(U.api_usage_daily(audit_df(spark, usage_rows()), SINCE)).first()
    assert (spikes.daily_rows, spikes.spikes) == (len(out), 1)


def test_baseline_and_trailing(spark):
    df = audit_df(spark, usage_rows())
    base = {(r.email, r.action_name): r for r in U.api_usage_baseline(df, SINCE).collect()}
    assert base[("steady@example.org", "getStatus")].days == 20
    assert base[("single@example.org", "get")].baseline_stddev == 0.0
    trailing = {(r.email, r.event_date): r for r in U.api_usage_trailing(df, SINCE).collect()}
    r = trailing[("steady@example.org", dt.date(2026, 10, 28))]
    prev = [5] * 14
    assert r.baseline_mean == 5.0 and r.baseline_stddev == 0.0 and not r.is_spike
    r = trailing[("steady@example.org", dt.date(2026, 10, 29))]
    prev = [5] * 13 + [40]
    assert abs(r.baseline_mean - statistics.mean(prev)) < 1e-9
    assert abs(r.baseline_stddev - statistics.stdev(prev)) < 1e-9
    first = trailing[("single@example.org", dt.date(2026, 10, 26))]
    assert (first.baseline_mean, first.baseline_stddev) == (0.0, 0.0)


def test_spike_context_rows_equal_call_count(spark):
    df = audit_df(spark, usage_rows())
    ctx = U.spike_context(df, SINCE).collect()
    assert len(ctx) == 40 and {r.call_count for r in ctx} == {40}


def test_quantiles_positions(spark):
    df = audit_df(spark, usage_rows())
    q = {r.email: r for r in U.count_quantiles(df).collect()}
    steady = q["steady@example.org"]
    assert steady.days == 21 and steady.p50 == 5 and steady.p99 == 40
    assert (q["single@example.org"].p50, q["single@example.org"].p99) == (1, 1)


def test_daily_plan_scans_log_once(spark):
    plan = U.api_usage_daily(audit_df(spark, usage_rows()), SINCE)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") + plan.count("FileScan") == 1
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_quantile_positions_on_real_log(spark, mid_dir):
    import math
    from collections import defaultdict

    from spillway.sources.tables import read_table

    audit = read_table(spark, mid_dir, "audit_log")
    per_key = defaultdict(list)
    for r in U.daily_counts(audit).collect():
        per_key[(r.email, r.service_name, r.action_name)].append(r.call_count)
    printed = defaultdict(list)
    for r in U.count_quantiles(audit).collect():
        printed[(r.email, r.service_name, r.action_name)].append(r)
    assert sum(len(v) for v in printed.values()) == len(per_key)

    def fits(row, counts):
        n = len(counts)
        if row.days != n:
            return False
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = [i + 1 for i, c in enumerate(counts) if c == value]
            if not positions or min(abs(p - math.ceil(q * n)) for p in positions) > math.ceil(0.01 * n):
                return False
        return True

    for (e, s, a), counts in per_key.items():
        counts.sort()
        key = ("unknown" if e is None else e, s or "", a or "")
        assert any(fits(row, counts) for row in printed[key]), key
