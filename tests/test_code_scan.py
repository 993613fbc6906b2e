"""Code scan against a brute-force Python model, on real tables and odd rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spillway.operators import code_scan as C
from spillway.operators import rules as R
from spillway.sources.tables import read_table

from . import scan_model as M

UTC = dt.timezone.utc
SINCE = dt.datetime(2026, 10, 15, 12, tzinfo=UTC)


def naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def source_rows(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "notebook_sources").collect()]


def rule_rows(spark, folder, enabled_only=True):
    df = read_table(spark, folder, "egress_rules")
    if enabled_only:
        df = df.where("enabled")
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("since", [None, SINCE])
def test_inventory_matches_model(spark, oracle_dir, since):
    want = M.inventory(source_rows(spark, oracle_dir), since)
    got = C.load_sources(read_table(spark, oracle_dir, "notebook_sources"), since).collect()
    assert sorted((r.object_id, r.path, r.language, naive(r.modified_at), r.n_bytes, r.text) for r in got) == sorted(
        (w["object_id"], w["path"], w["language"], w["modified_at"], w["n_bytes"], w["text"]) for w in want
    )


def test_lines_match_model(spark, oracle_dir):
    inv = M.inventory(source_rows(spark, oracle_dir))
    want = Counter((s["object_id"], cell, no, line) for s, cell, no, line in M.lines(inv))
    lines = C.explode_lines(C.load_sources(read_table(spark, oracle_dir, "notebook_sources")))
    got = Counter(tuple(r) for r in lines.collect())
    assert got == want


@pytest.mark.parametrize("since", [None, SINCE])
def test_findings_match_model(spark, oracle_dir, since):
    inv = M.inventory(source_rows(spark, oracle_dir), since)
    want = Counter(M.findings(inv, rule_rows(spark, oracle_dir)))
    df = C.scan(
        read_table(spark, oracle_dir, "notebook_sources"),
        R.enabled(read_table(spark, oracle_dir, "egress_rules")),
        since,
    )
    got = Counter(
        tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()
    )
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_strict_hosts_match_model(spark, oracle_dir):
    inv = M.inventory(source_rows(spark, oracle_dir))
    want = {
        (s["object_id"], no): M.external_hosts(line)
        for s, _, no, line in M.lines(inv)
        if M.external_hosts(line)
    }
    lines = C.explode_lines(C.load_sources(read_table(spark, oracle_dir, "notebook_sources")))
    got = {(r.object_id, r.line_no): list(r.hosts) for r in C.strict_host_lines(lines).collect()}
    assert got == want


def test_scan_status_counts(spark, oracle_dir):
    sources = read_table(spark, oracle_dir, "notebook_sources")
    rules = R.enabled(read_table(spark, oracle_dir, "egress_rules"))
    findings = C.scan(sources, rules, SINCE)
    status = C.scan_status(sources, findings, SINCE).collect()
    rows = source_rows(spark, oracle_dir)
    kept = {s["object_id"] for s in M.inventory(rows, SINCE)}
    for r in status:
        if r.status == "scanned":
            assert r.object_id in kept
        else:
            assert r.object_id not in kept and r.findings == 0
    assert sum(r.findings for r in status) == findings.count()
    assert len(status) == len(rows)
    counters = C.scan_counters(C.scan_status(sources, findings, SINCE)).first()
    assert counters.scanned == len(kept)
    assert counters.findings == findings.count()


# Made-up notebook sources for the test: odd separators, markers, magic lines,
# invalid bytes, sizes and modification times.
ODD_TEXTS = {
    1: "import requests\r\n# COMMAND ----------\r\n# MAGIC %sql\n# MAGIC requests.get (x)\n",
    2: "a = 1\rb = 's3://bucket/key'   # COMMAND ----------  \nboto3.client('s3')",
    3: "x import requests\n" + "y" * 300 + " gs://long/line\n",
    4: "",
    5: "plain line\x0bimport smtplib\x0csmtplib.SMTP('h')\x1cftplib.FTP('h')\x1d\x1e\x85 end",
}


def odd_sources(spark):
    rows = [
        (i, f"/Users/u{i}@example.org/nb{i}", "NOTEBOOK", "PYTHON", 0, 1_760_000_000_000 + i, t.encode("utf-8"))
        for i, t in ODD_TEXTS.items()
    ]
    rows += [
        (6, "/Shared/bad", "NOTEBOOK", None, 0, None, b"import requests \xff\xfe tail\n"),
        (7, "/Shared/none", "NOTEBOOK", "SQL", 0, 0, None),
        (8, "/Shared/dir", "DIRECTORY", None, 0, 5, None),
        (9, "/Repos/r@example.org/big", "NOTEBOOK", "PYTHON", 0, 7, ("import requests\n" * 10).encode()),
        (10, "/Shared/old", "NOTEBOOK", "PYTHON", 0, 1_000, b"import requests\n"),
        (11, "/Shared/at", "NOTEBOOK", "PYTHON", 0, 2_000, b"import requests\n"),
        (12, "/Shared/after", "NOTEBOOK", "PYTHON", 0, 2_001, b"import requests\n"),
    ]
    schema = (
        "object_id bigint, path string, object_type string, language string, created_at bigint, "
        "modified_at bigint, content binary"
    )
    return rows, spark.createDataFrame(rows, schema)


def test_odd_rows_match_model(spark, mid_dir):
    cols = ["object_id", "path", "object_type", "language", "created_at", "modified_at", "content"]
    rows, df = odd_sources(spark)
    dicts = [dict(zip(cols, r)) for r in rows]
    rules = rule_rows(spark, mid_dir)
    since = dt.datetime(1970, 1, 1, 0, 0, 2, tzinfo=UTC)
    for max_bytes in (5_000_000, 100):
        inv = M.inventory(dicts, since, max_bytes)
        want = Counter(M.findings(inv, rules, 20))
        rdf = R.enabled(read_table(spark, mid_dir, "egress_rules"))
        got = Counter(
            tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r)
            for r in C.scan(df, rdf, since, max_bytes, 20).collect()
        )
        assert got == want
    lines = C.explode_lines(C.load_sources(df))
    want_lines = Counter((s["object_id"], c, n, ln) for s, c, n, ln in M.lines(M.inventory(dicts)))
    assert Counter(tuple(r) for r in lines.collect()) == want_lines
    kept = {r.object_id for r in C.load_sources(df, since).collect()}
    assert 10 not in kept and 11 not in kept and 12 in kept and 7 in kept and 6 in kept and 8 not in kept


def test_rule_catalogue_views(spark, mid_dir):
    rules = read_table(spark, mid_dir, "egress_rules")
    chosen = R.chosen(rules, [26, 25, 999]).collect()
    assert sorted(r.rule_id for r in chosen) == [25, 26]
    assert R.chosen(rules, []).count() == 0
    by_cat = {(r.category, r.severity): list(r.rule_names) for r in R.rules_by_category(rules).collect()}
    enabled = sorted(rule_rows(spark, mid_dir), key=lambda r: r["rule_id"])
    for (cat, sev), names in by_cat.items():
        assert names == [r["rule_name"] for r in enabled if r["category"] == cat and r["severity"] == sev]


def test_no_shuffle_before_matching_on_partitioned_input(spark, mid_dir):
    sources = read_table(spark, mid_dir, "notebook_sources").repartition(64)
    rules = R.collect_rules(R.enabled(read_table(spark, mid_dir, "egress_rules")))
    lines = C.explode_lines(C.load_sources(sources))
    plan = C.match_rules(lines, rules)._jdf.queryExecution().executedPlan().toString()
    # The small rule table is broadcast; the lines stay where they are.
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # Rule hits are exploded and filtered in generated code, not by an interpreted lambda.
    assert "explode(filter(" not in plan


def test_url_rule_pages(spark, mid_dir):
    import re

    rule = [r for r in rule_rows(spark, mid_dir) if r["rule_name"] == "external_http_literal"][0]
    pages = read_table(spark, mid_dir, "pages")
    want = sorted((p.page_id, p.url) for p in pages.collect() if p.url and re.search(rule["pattern"], p.url))
    rules = read_table(spark, mid_dir, "egress_rules")
    got = sorted(tuple(r) for r in C.pages_matching(pages, R.rule_pattern(rules, "external_http_literal")).collect())
    assert got == want


def test_owner_and_ranking(spark, mid_dir):
    sources = read_table(spark, mid_dir, "notebook_sources")
    findings = C.scan(sources, R.enabled(read_table(spark, mid_dir, "egress_rules")), None).cache()
    rows = findings.collect()
    ranking = C.risk_ranking(findings, 5).collect()
    per = Counter()
    high = Counter()
    for r in rows:
        per[r.object_id] += 1
        high[r.object_id] += r.severity == "high"
    order = sorted(per, key=lambda o: (-high[o], -per[o], o))[:5]
    assert [r.object_id for r in ranking] == order
    assert [r.rank for r in ranking] == list(range(1, len(order) + 1))
    owners = {r.owner: r for r in C.findings_by_owner(findings).collect()}
    for r in rows:
        p = r.path
        owner = p.split("/")[2] if p.startswith(("/Users/", "/Repos/")) else None
        assert owner in owners
    assert sum(o.high + o.medium + o.low for o in owners.values()) == len(rows)
    findings.unpersist()


def test_source_files_scan_equals_table_scan(spark, tmp_path, mid_dir):
    from spillway.sources.files import source_files

    table = read_table(spark, mid_dir, "notebook_sources").where("object_type = 'NOTEBOOK' and content is not null")
    chosen = [r for r in table.collect() if len(r.content) < 20_000][:12]
    for r in chosen:
        target = tmp_path / "export" / r.path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.with_suffix(".py").write_bytes(r.content)
    files = source_files(spark, str(tmp_path / "export"), max_bytes=5_000_000)
    rules = R.enabled(read_table(spark, mid_dir, "egress_rules"))
    from_files = Counter((r.line_no, r.pattern_name, r.snippet) for r in C.scan(files, rules).collect())
    ids = [r.object_id for r in chosen]
    from_table = Counter(
        (r.line_no, r.pattern_name, r.snippet)
        for r in C.scan(table.where(F.col("object_id").isin(ids)), rules).collect()
    )
    assert from_files == from_table and sum(from_files.values()) > 0
    assert {r.language for r in files.collect()} == {"PYTHON"}


def test_base64_content_equals_binary(spark):
    rows, df = odd_sources(spark)
    text = df.withColumn("content", F.base64("content"))
    rules = [R.Rule(1, "requests_import", r"\bimport\s+requests\b", "http_client", "high")]
    assert Counter(map(tuple, C.scan(text, rules).collect())) == Counter(map(tuple, C.scan(df, rules).collect()))


def test_indexed_rules_find_what_each_pattern_finds(spark):
    """Rules with shared beginnings, several literals, none at all, and text beyond the basic plane."""
    patterns = [r"http", r"https?://x", r"import\s+os|os\.path", r"import", r"^\s*$", r"\d+", r"a|b", r"😀+é", r"(?i)OS", r"x{0}",
                "verylongliteral_one", "verylongliteral_two", *(f"q{i}z" for i in range(300)), "|".join(f"w{i}w" for i in range(40))]
    rules = [R.Rule(i, f"r{i}", p, "c", "low") for i, p in enumerate(patterns)]
    texts = ["", None, " ", "import os; os.path", "https://x http://x", "see 😀😀é", "q7zq70zq299z", "w3w w39w", "verylongliteral_two", "os", "b",
             "verylongliteral_one" * 3, "OS 12"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no int, line string")
    got = sorted((r.line_no, r.rule_id) for r in C.match_rules(lines, rules).collect())
    hits = lines.select("line_no", *[F.col("line").rlike(r.java_pattern).alias(str(r.rule_id)) for r in rules]).collect()
    assert got == sorted((h.line_no, r.rule_id) for h in hits for r in rules if h[str(r.rule_id)])
    assert C.match_rules(lines, []).count() == 0
