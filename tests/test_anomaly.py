"""Behaviour-model scores against a plain-Python computation, and an injected anomaly."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter, defaultdict

from spillway.operators.anomaly import score_days

SINCE = dt.date(2026, 10, 10)


def made_up_features():
    # Made-up activity: a steady principal, then one day with an unusual mix.
    rows = []
    for day in range(1, 15):
        d = dt.date(2026, 10, day)
        rows += [("p@example.org", d, "service:workspace")] * (5 + day % 3)
        rows += [("p@example.org", d, "action:getStatus")] * (5 + day % 3)
        if day % 2:
            rows += [("p@example.org", d, "action:list")] * 2
    d = dt.date(2026, 10, 12)
    rows += [("p@example.org", d, "action:workspaceExport")] * 30
    rows += [("p@example.org", d, "category:workspace_export")] * 30
    rows += [("q@example.org", dt.date(2026, 10, 11), "service:accounts")]
    return rows


def brute_force(rows, since, alpha=1.0):
    daily = Counter((p, d, f) for p, d, f in rows)
    days = defaultdict(dict)
    for (p, d, f), n in daily.items():
        days[(p, d)][f] = n
    out = {}
    for (p, d), feats in days.items():
        train = Counter()
        for (p2, d2), f2 in days.items():
            if p2 == p and d2 < since and d2 != d:
                train.update(f2)
        total = sum(train.values())
        vocab = len(train) + 1
        events = sum(feats.values())
        bits = sum(-n * math.log2((train[f] + alpha) / (total + alpha * vocab)) for f, n in feats.items())
        out[(p, d)] = (events, bits / events, sorted(f for f in feats if train[f] == 0))
    result = {}
    for (p, d), (events, s, new) in out.items():
        base = [v[1] for (p2, d2), v in out.items() if p2 == p and d2 < since]
        m = statistics.mean(base) if base else 0.0
        sd = statistics.stdev(base) if len(base) > 1 else 0.0
        z = (s - m) / sd if sd > 0 else 0.0
        result[(p, d)] = (events, s, m, sd, z, new)
    return result


def test_scores_match_brute_force(spark):
    rows = made_up_features()
    df = spark.createDataFrame(rows, "principal string, day date, feature string")
    got = {(r.email, r.event_date): r for r in score_days(df, SINCE).collect()}
    want = brute_force(rows, SINCE)
    assert set(got) == set(want)
    for key, (events, s, m, sd, z, new) in want.items():
        r = got[key]
        assert r.events == events and list(r.new_features) == new
        for a, b in ((r.surprise, s), (r.baseline_mean, m), (r.baseline_stddev, sd), (r.zscore, z)):
            assert abs(a - b) < 1e-9


def test_injected_day_is_flagged(spark):
    df = spark.createDataFrame(made_up_features(), "principal string, day date, feature string")
    flagged = {(r.email, r.event_date) for r in score_days(df, SINCE).where("is_anomalous").collect()}
    assert flagged == {("p@example.org", dt.date(2026, 10, 12))}
