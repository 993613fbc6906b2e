"""Storage leads and case files against hand-written rows and a plain model of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from spillway.operators import evidence as E
from spillway.operators import code_scan, lineage
from spillway.reports import code
from spillway.sources.tables import read_table

from .builders import AUDIT_SCHEMA, LINEAGE_SCHEMA, audit_row, lineage_row, ts

FINDINGS = "object_id long, path string, modified_at timestamp, line_no int, rule_id int, pattern_name string"


def lineage_with_ids(spark, rows):
    return spark.createDataFrame([(f"r{n}" if n else None, *r) for n, r in rows], f"record_id string, {LINEAGE_SCHEMA}")


def test_leads_count_records_and_the_owners_own(spark):
    lines = spark.createDataFrame(
        [
            (1, "/Users/ann@example.org/n", "df.write.save('s3a://lake/x') # s3://lake, gs://pit) and gs:///none"),
            (1, "/Users/ann@example.org/n", "copy s3n://lake"),
            (1, "/Users/ann@example.org/n", "xs3://lake S3://lake"),
            (1, "/Users/ann@example.org/n", None),
            (2, "/Shared/n", "s3://a:gs://pit wasb://c@acc.example/x"),
        ],
        "object_id long, path string, line string",
    )
    day = lambda n: ts(2026, 10, n)
    read = lambda when, who, path: lineage_row(when, who, st="PATH", sp=path)
    both = lineage_row(day(3), "bob@example.org", st="PATH", sp="s3://lake/a", tt="PATH", tp="s3a://lake/b")
    events = lineage_with_ids(spark, [
        (1, read(day(1), "ann@example.org", "s3://lake/a")), (1, read(day(1), "ann@example.org", "s3://lake/a")), (2, both),
        (3, read(day(4), None, "s3n://lake/a")), (4, read(day(2), "bob@example.org", "wasbs://c@acc.example/y")),
        (5, read(day(9), "ann@example.org", "s3://other/a")),
    ])
    got = {(r.object_id, r.location): r[2:] for r in E.storage_leads(lines, events).collect()}
    when = lambda n: dt.datetime(2026, 10, n)
    assert got == {
        (1, "s3://lake"): (2, 3, 1, when(4)),
        (1, "gs://pit"): (1, 0, 0, None),
        (2, "s3://a:gs:"): (1, 0, 0, None),
        (2, "gs://pit"): (1, 0, 0, None),
        (2, "wasbs://c@acc.example"): (1, 1, 0, when(2)),
    }
    assert E.storage_leads(lines.limit(0), events).count() == 0


def test_leads_equal_a_plain_model(spark, oracle_dir):
    inventory = code_scan.load_sources(read_table(spark, oracle_dir, "notebook_sources"))
    named, owners = Counter(), {}
    link = re.compile(r"(?<!\w)(?=((?:s3[an]?|gs|abfss?|wasbs?)://[^/\s'\"`,)\]>]+))")
    same = lambda x: re.sub(r"^wasb:", "wasbs:", re.sub(r"^abfs:", "abfss:", re.sub(r"^s3[an]:", "s3:", x)))
    for r in code_scan.explode_lines(inventory, ("path",)).where(F.col("line").contains("://")).collect():
        owner = re.match(r"/(?:Users|Repos)/([^/]*)", r.path)
        owners[r.object_id] = owner and owner[1]
        named.update({(r.object_id, same(x)) for x in link.findall(r.line)})
    records, own = defaultdict(set), defaultdict(set)
    for r in read_table(spark, oracle_dir, "table_lineage").where(lineage.source_external() | lineage.target_external()).collect():
        for kind, path in ((r.source_type, r.source_path), (r.target_type, r.target_path)):
            if kind == "PATH" and path and "unitystorage" not in path[2:] and "://" in path:
                place = same(re.match(r".*?://[^/]*", path)[0])
                records[place].add(r.record_id)
                own[place, r.created_by].add(r.record_id)
    want = {
        (o, place, n, len(records[place]), len(own[place, owners[o]]) if owners[o] is not None else 0) for (o, place), n in named.items()
    }
    got = code.storage_leads_check(spark, oracle_dir).collect()
    assert {tuple(r[:5]) for r in got} == want and len(got) == len(want) > 0
    assert all((r.last_seen is None) == (r.events == 0) for r in got)


def test_case_files_order_a_principals_evidence(spark, tmp_path):
    audit = spark.createDataFrame(
        [audit_row("a1", ts(2026, 10, 2, 9), " Ann@Example.org"), audit_row("a1", ts(2026, 10, 2, 9), " Ann@Example.org"),
         audit_row("a2", ts(2026, 10, 1, 9), "ann@example.org", ip=None), audit_row("a3", ts(2026, 10, 2, 9), "ANN@example.org"),
         audit_row("a4", ts(2026, 10, 2, 9), "  "), audit_row("a5", ts(2026, 10, 2, 9), action="list")],
        AUDIT_SCHEMA,
    )
    moves = lineage_with_ids(spark, [
        (1, lineage_row(ts(2026, 10, 2, 10), "ann@example.org", st="PATH", sp="s3://in/a", tt="TABLE", ttn="c.s.t")),
        (2, lineage_row(ts(2026, 9, 2, 10), None, st="TABLE", stn="c.s.t", tt="PATH", tp="s3://out/a")),
    ])
    found = spark.createDataFrame(
        [(7, "/Users/ann@example.org/n", None, 3, 5, "rule"), (8, "/Shared/n", ts(2026, 10, 5), 1, 5, "rule")], FINDINGS
    )
    E.write_case_files(E.evidence(audit, moves, found), str(tmp_path / "files"))
    rows = E.read_case_files(spark, str(tmp_path / "files"))
    got = {(r.principal, r.evidence_id): (r.place, r.what, r.location) for r in rows.collect()}
    ann = "ann@example.org"
    assert got == {
        (ann, "a2"): (1, "workspaceExport", ""), (ann, "a1"): (2, "workspaceExport", "192.0.2.1"), (ann, "a3"): (2, "workspaceExport", "192.0.2.1"),
        (ann, "r1"): (4, "read_external", "s3://in/a"), (ann, "7:3:5"): (5, "rule", "/Users/ann@example.org/n"),
        ("unknown", "r2"): (1, "write_external", "s3://out/a"), ("unknown", "a4"): (2, "workspaceExport", "192.0.2.1"),
        ("unknown", "8:1:5"): (3, "rule", "/Shared/n"),
    }
    one = E.read_case_files(spark, str(tmp_path / "files"), " ANN@example.org ")
    assert {r.evidence_id for r in one.collect()} == {e for p, e in got if p == ann}
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(principal), EqualTo(principal" in plan


def test_places_on_the_given_tables(spark, oracle_dir):
    rows = code.principal_timeline(spark, oracle_dir).collect()
    assert len({(r.surface, r.evidence_id) for r in rows}) == len(rows) > 0
    assert {r.surface for r in rows} == {"audit", "lineage", "notebooks"}
    per = defaultdict(list)
    for r in rows:
        per[r.principal].append((r.event_time or dt.datetime.max, r.place))
    for pieces in per.values():
        pieces.sort()
        times = [t for t, _ in pieces]
        assert [p for _, p in pieces] == [times.index(t) + 1 for t in times]
