"""Lineage detectors on made-up rows: sides, markers, directions, reach."""

from __future__ import annotations

import datetime as dt
import random
from collections import deque
from itertools import pairwise

import pyarrow.parquet as pq

from spillway.operators import lineage as L
from spillway.operators import reach

from .builders import lineage_df, lineage_row, ts

T = ts(2026, 10, 2)


def rows():
    return [
        lineage_row(T, st="PATH", sp="s3://ext/a", tt="TABLE", ttn="c.s.t1"),  # external read
        lineage_row(T, st="TABLE", stn="c.s.t1", tt="PATH", tp="abfss://x/out"),  # external write
        lineage_row(T, st="PATH", sp="s3://m/__unitystorage/1", tt="TABLE", ttn="c.s.t1"),  # managed
        lineage_row(T, st="PATH", sp="s3://m/xyunitystorage/1", tt="TABLE", ttn="c.s.t2"),  # look-alike dropped
        lineage_row(T, st="PATH", sp="/a_unitystorage", tt="TABLE", ttn="c.s.t2"),  # marker from the 4th char: dropped
        lineage_row(T, st="PATH", sp="/unitystorage/x", tt="TABLE", ttn="c.s.t2"),  # marker at the 2nd char: kept
        lineage_row(T, st="path", sp="s3://ext/lower", tt="TABLE", ttn="c.s.t2"),  # lower case type
        lineage_row(T, st="PATH", sp=None, stn="c.s.t9", tt="TABLE", ttn="c.s.t2"),  # null path
        lineage_row(T, created_by="", st="PATH", sp="gs://ext/b", tt="PATH", tp="s3://m/__unitystorage/2"),
        lineage_row(T, created_by=None, st=None, tt="PATH", tp="/Volumes/c/s/v/f"),
        lineage_row(ts(2026, 9, 30), st="PATH", sp="s3://ext/early", tt="TABLE", ttn="c.s.t1"),
    ]


def test_sides_and_direction(spark):
    df = lineage_df(spark, rows())
    out = L.lineage_egress(df, ts(2026, 10, 1)).collect()
    by_source = {r.source: r for r in out}
    assert set(by_source) == {"s3://ext/a", "c.s.t1", "/unitystorage/x", "gs://ext/b", ""}
    assert by_source["s3://ext/a"].direction == "read_external"
    assert by_source["c.s.t1"].direction == "write_external"
    assert by_source["gs://ext/b"].direction == "write_external" and by_source["gs://ext/b"].email == "unknown"
    assert by_source[""].email == "unknown" and by_source[""].source_type == ""
    strict = {r.source: r.direction for r in L.lineage_egress(df, ts(2026, 10, 1), strict_direction=True).collect()}
    assert strict["gs://ext/b"] == "read_external" and strict["c.s.t1"] == "write_external"


def test_inventory_locations(spark):
    inv = {r.location: r for r in L.destination_inventory(lineage_df(spark, rows())).collect()}
    assert set(inv) == {"s3://ext", "abfss://x", "/unitystorage/x", "gs://ext", "/Volumes/c"}
    assert (inv["s3://ext"].reads, inv["s3://ext"].writes) == (2, 0)
    assert inv["/Volumes/c"].principals == 1 and inv["/Volumes/c"].writes == 1


def bfs_reach(edges, exits, max_hops=1 << 30):
    preds = {}
    for s, d in edges:
        preds.setdefault(d, set()).add(s)
    best = {}
    for t, p in exits:
        seen = {t: 1}
        q = deque([t])
        while q:
            u = q.popleft()
            for v in preds.get(u, ()):
                if v not in seen and seen[u] < max_hops:
                    seen[v] = seen[u] + 1
                    q.append(v)
        for table, hops in seen.items():
            h, paths = best.get(table, (hops, set()))
            best[table] = (min(h, hops), paths | {p})
    return {t: (h, len(p)) for t, (h, p) in best.items()}


def test_reach_matches_bfs_with_cycle(spark):
    chain = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y")]
    data = [lineage_row(T, st="TABLE", stn=s, tt="TABLE", ttn=d) for s, d in chain]
    data += [lineage_row(T, st="TABLE", stn="d", tt="PATH", tp="s3://out/1"),
             lineage_row(T, st="TABLE", stn="b", tt="PATH", tp="s3://out/2"),
             lineage_row(T, st="TABLE", stn="b", tt="PATH", tp="s3://m/__unitystorage/9")]
    exits = [("d", "s3://out/1"), ("b", "s3://out/2")]
    want = bfs_reach(chain, exits)
    got = {r.table_name: (r.min_hops, r.external_targets) for r in reach.external_reach(lineage_df(spark, data)).collect()}
    assert got == want
    assert got["a"] == (2, 2) and "x" not in got


def reached(spark, edges, exits, **limits):
    data = [lineage_row(T, st="TABLE", stn=s, tt="TABLE", ttn=d) for s, d in edges]
    data += [lineage_row(T, st="TABLE", stn=t, tt="PATH", tp=p) for t, p in exits]
    found = reach.external_reach(lineage_df(spark, data), **limits).collect()
    return {r.table_name: (r.min_hops, r.external_targets) for r in found}


def test_reach_counts_shared_and_own_targets(spark):
    rng = random.Random(5)
    layers = [[f"l{k}.t{i}" for i in range(12)] for k in range(5)]
    edges = {(rng.choice(a), rng.choice(b)) for a, b in [*pairwise(layers), (layers[2], layers[2])] for _ in range(18)}
    exits = {(rng.choice(rng.choice(layers)), f"s3://out/{rng.randrange(700)}") for _ in range(900)}
    assert reached(spark, edges, exits) == bfs_reach(edges, exits)
    assert reached(spark, edges, exits, max_hops=2) == bfs_reach(edges, exits, 2)


def test_reach_stores_no_row_per_table_and_target(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reach, "new_work_dir", lambda *_: str(tmp_path / "reach"))
    n = 150
    edges = [(f"t{i}", f"t{(3 * i + k) % n}") for i in range(n) for k in range(3)]
    exits = [(f"t{i}", f"s3://out/{i}") for i in range(n)]
    assert {targets for _, targets in reached(spark, edges, exits).values()} == {n}
    stored = sum(pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "reach").rglob("*.parquet"))
    assert stored < 5 * (len(edges) + len(exits))


def test_credential_pairs_match_brute_force(spark, mid_dir):
    from spillway.operators.correlate import credential_then_external
    from spillway.sources.tables import read_table

    audit = read_table(spark, mid_dir, "audit_log")
    lin = read_table(spark, mid_dir, "table_lineage")
    got = sorted(tuple(r) for r in credential_then_external(audit, lin).collect())
    vends = [r for r in audit.collect() if r.action_name in L_CRED and r.user_identity and r.user_identity.email]
    events = L.external_rows(lin, None).collect()
    egress = {id(e): e for e in events}
    want = []
    for v in vends:
        for e in egress.values():
            if e.created_by == v.user_identity.email and v.event_time <= e.event_time <= v.event_time + dt.timedelta(hours=1):
                direction = "write_external" if e.target_type == "PATH" else "read_external"
                want.append((v.user_identity.email, v.event_time, v.action_name, v.request_id, e.event_time, direction,
                             e.source_path or e.source_table_full_name or "", e.target_path or e.target_table_full_name or ""))
    assert got == sorted(want)


L_CRED = {"generateTemporaryTableCredential", "generateTemporaryVolumeCredential", "getForeignCredentials"}


def test_new_destinations_first_contribution_and_counts(spark):
    since = ts(2026, 10, 1)
    data = [
        # s3://old is first seen before the start: known, not new.
        lineage_row(ts(2026, 9, 20), st="PATH", sp="s3://old/a", tt="TABLE", ttn="c.s.t1"),
        lineage_row(ts(2026, 10, 3), st="PATH", sp="s3://old/b", tt="TABLE", ttn="c.s.t1"),
        # gs://new: two contributions in the same first instant; the lesser principal is first.
        lineage_row(ts(2026, 10, 5), created_by="zed@example.org", st="TABLE", stn="c.s.t1", tt="PATH", tp="gs://new/x"),
        lineage_row(ts(2026, 10, 5), created_by="amy@example.org", st="PATH", sp="gs://new/y", tt="TABLE", ttn="c.s.t2"),
        lineage_row(ts(2026, 10, 6), created_by=None, st="PATH", sp="gs://new/z", tt="TABLE", ttn="c.s.t2"),
        # Managed storage never counts.
        lineage_row(ts(2026, 10, 7), st="PATH", sp="s3://m/__unitystorage/1", tt="TABLE", ttn="c.s.t3"),
    ]
    out = {r.location: r for r in L.new_destinations(lineage_df(spark, data), since).collect()}
    assert set(out) == {"gs://new"}
    new = out["gs://new"]
    assert new.first_seen.replace(tzinfo=None) == dt.datetime(2026, 10, 5)
    assert (new.first_principal, new.first_kind) == ("amy@example.org", "read")
    assert (new.reads_since, new.writes_since, new.principals_since) == (2, 1, 3)
