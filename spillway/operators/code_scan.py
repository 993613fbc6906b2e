"""Source-code scan: notebooks to lines to rule hits to findings.

The whole scan is one narrow stage per partition of sources: decode, split
into lines and cells inside the row, explode, look up the rules whose
required text a line contains, run their patterns.  No shuffle is needed to
number lines or cells, and sources are scanned in parallel across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import snippet
from ..functions.time import as_utc, epoch_millis_to_ts, ts_lit
from ..functions.urls import external_hosts
from .rules import Rule, collect_rules, rule_index
from .source_lines import explode_lines, explode_statements

DEFAULT_MAX_BYTES = 5_000_000
DEFAULT_SNIPPET_CHARS = 200
NOTEBOOK = "NOTEBOOK"
SEVERITIES = ("high", "medium", "low")


def in_root(path: Column, root: str) -> Column:
    """Path equals ``root`` or lies below it; root '/' takes everything."""
    r = root.rstrip("/")
    if r == "":
        return F.lit(True)
    return (path == r) | path.startswith(r + "/")


def decoded_text(content: Column) -> Column:
    """UTF-8 text with each invalid sequence replaced by U+FFFD; null → ''."""
    return F.coalesce(F.make_valid_utf8(content.cast("string")), F.lit(""))


def content_digest(content: Column) -> Column:
    return F.sha2(F.coalesce(content, F.lit(b"")), 256)


def _bytes(sources: DataFrame) -> Column:
    """Content as bytes; where it arrives as base64 text (as a workspace export returns it), decoded, or null if that fails."""
    is_text = dict(sources.dtypes).get("content") == "string"
    return F.try_to_binary("content", F.lit("base64")) if is_text else F.col("content")


def as_bytes(sources: DataFrame) -> DataFrame:
    return sources.withColumn("content", _bytes(sources))


def is_unreadable(sources: DataFrame) -> Column:
    """True for content that is present but cannot be decoded to bytes."""
    return F.col("content").isNotNull() & _bytes(sources).isNull()


def _modified(col: str = "modified_at") -> Column:
    return epoch_millis_to_ts(F.col(col))


def _unchanged(since: dt.datetime | str | None) -> Column:
    if since is None:
        return F.lit(False)
    m = _modified()
    return F.coalesce(m.isNotNull() & (m <= ts_lit(as_utc(since))), F.lit(False))


def load_sources(
    sources: DataFrame,
    since: dt.datetime | str | None = None,
    max_bytes: int = DEFAULT_MAX_BYTES,
    root: str = "/",
    with_digest: bool = False,
) -> DataFrame:
    """Notebooks a scan should read, decoded to text.

    Keeps objects of type NOTEBOOK under ``root`` changed after ``since``
    (unknown times are kept) whose decoded text is at most ``max_bytes``
    bytes of UTF-8.  ``with_digest`` adds the SHA-256 of the content, null counting as empty.
    """
    rows = as_bytes(sources).where(F.col("object_type") == NOTEBOOK).where(in_root(F.col("path"), root))
    rows = rows.where(~_unchanged(since))
    # Decoding with replacement never shortens text, so a source whose raw
    # bytes exceed the limit is oversized and need not be decoded.
    rows = rows.where(F.coalesce(F.octet_length("content"), F.lit(0)) <= max_bytes)
    text = rows.select(
        "object_id",
        "path",
        F.coalesce(F.col("language"), F.lit("UNKNOWN")).alias("language"),
        _modified().alias("modified_at"),
        decoded_text(F.col("content")).alias("text"),
        *([content_digest(F.col("content")).alias("digest")] if with_digest else []),
    ).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return text.where(F.col("n_bytes") <= max_bytes).select(
        "object_id", "path", "language", "modified_at", "n_bytes", "text", *(["digest"] if with_digest else [])
    )


def spread_lines(lines: DataFrame) -> DataFrame:
    """Deal the lines of all sources out over the shuffle partitions before matching.

    Hashing on (object_id, line_no) splits a large source across tasks and is
    deterministic, so a retried task sees the same rows.
    """
    spark = lines.sparkSession
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return lines.repartition(partitions, "object_id", "line_no")


def match_rules(lines: DataFrame, rules: list[Rule], spread: bool = False) -> DataFrame:
    """Every (line, rule) pair where the rule's pattern occurs in the line.

    The rules are a table.  One search per line finds the literals that rules
    require, a join on them brings up the few rules that could match, and only
    their patterns run, so the time per line hardly depends on the number of
    rules.  A rule with several literals in a line comes up by the first alone.
    ``spread`` deals the lines with such a literal, and no others, out over the cluster first.

    Where lines have a column ``untried`` (array of rule versions), only those rules are tried on
    them; null means all.
    """
    index = rule_index(lines.sparkSession, rules)
    line = F.col("line")
    found = lines.withColumn("key", F.explode(index.keys_of(line)))
    candidates = (spread_lines(found) if spread else found).join(index.table, "key")
    kept = [c for c in lines.columns if c != "untried"]
    if "untried" in lines.columns:
        candidates = candidates.where(F.col("untried").isNull() | F.array_contains("untried", F.col("version")))
    # regexp_instr keeps the compiled pattern while it stays the same; rlike compiles a column's anew per row.
    hit = (
        line.contains(F.col("literal"))
        & ((F.size("earlier") == 0) | ~F.exists("earlier", lambda s: F.col("line").contains(s)))
        & (F.regexp_instr(line, F.col("java_pattern")) > 0)
    )
    return candidates.where(hit).select(*kept, "rule_id", "rule_name", "category", "severity")


def scan_inventory(
    inventory: DataFrame,
    rules: list[Rule],
    snippet_chars: int = DEFAULT_SNIPPET_CHARS,
    with_rule_id: bool = False,
    whole_statements: bool = False,
) -> DataFrame:
    """Findings in sources that ``load_sources`` chose: one row per line and hit rule.

    With ``whole_statements`` rules see each statement as one text, and a finding has its first line's number.
    """
    keep = ("path", "language", "modified_at", *(c for c in inventory.columns if c == "untried"))
    lines = (explode_statements if whole_statements else explode_lines)(inventory, keep)
    hits = match_rules(lines, rules, spread=True)
    cols = [
        "path",
        "language",
        "object_id",
        "modified_at",
        "cell_no",
        "line_no",
        "category",
        F.col("rule_name").alias("pattern_name"),
        "severity",
        snippet(F.col("line"), snippet_chars).alias("snippet"),
    ]
    if with_rule_id:
        cols.append("rule_id")
    if whole_statements:
        cols.append("last_line")
    return hits.select(*cols)


def scan(
    sources: DataFrame,
    rules: DataFrame | list[Rule],
    since: dt.datetime | str | None = None,
    max_bytes: int = DEFAULT_MAX_BYTES,
    snippet_chars: int = DEFAULT_SNIPPET_CHARS,
    root: str = "/",
    with_rule_id: bool = False,
    whole_statements: bool = False,
) -> DataFrame:
    """Findings of the code scan over all sources changed after ``since``; see ``scan_inventory``."""
    rule_list = rules if isinstance(rules, list) else collect_rules(rules)
    inventory = load_sources(sources, since, max_bytes, root)
    return scan_inventory(inventory, rule_list, snippet_chars, with_rule_id, whole_statements)


def findings_by_rule(findings: DataFrame, rules: DataFrame) -> DataFrame:
    """Findings and distinct notebooks per enabled rule, zero rows included.

    Findings must carry ``rule_id``.  The per-rule aggregate is joined to the
    enabled catalogue, which is a bounded configuration table.
    """
    per_rule = findings.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("object_id").alias("notebooks"),
    )
    catalogue = rules.where(F.col("enabled")).select("rule_id", "rule_name", "category", "severity")
    joined = catalogue.join(per_rule, "rule_id", "left")
    return joined.select(
        "rule_id",
        "rule_name",
        "category",
        "severity",
        F.coalesce(F.col("findings"), F.lit(0)).cast("long").alias("findings"),
        F.coalesce(F.col("notebooks"), F.lit(0)).cast("long").alias("notebooks"),
    )


def owner_of(path: Column) -> Column:
    """Folder owner of a workspace path: the user or repo folder name, else null."""
    name = F.regexp_extract(path, r"^/(?:Users|Repos)/([^/]*)", 1)
    return F.when(path.startswith("/Users/") | path.startswith("/Repos/"), name)


def findings_by_owner(findings: DataFrame) -> DataFrame:
    return findings.groupBy(owner_of(F.col("path")).alias("owner")).agg(
        F.countDistinct("object_id").alias("notebooks"),
        *[F.count_if(F.col("severity") == s).alias(s) for s in SEVERITIES],
    )


def risk_ranking(findings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` notebooks with most high-severity findings.

    A top-k over per-notebook counts: each partition keeps its best ``k``
    before the merge, so no task sees more than ``k`` rows per partition.
    """
    per = findings.groupBy("object_id").agg(
        F.first("path").alias("path"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.count(F.lit(1)).alias("total"),
    )
    order = [F.col("high").desc(), F.col("total").desc(), F.col("object_id").asc()]
    top = per.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "object_id", "path", "high", "total"
    )


def strict_host_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least one external link host, judged by the whole host."""
    hosts = lines.select("object_id", "line_no", external_hosts(F.col("line")).alias("hosts"))
    return hosts.where(F.size("hosts") > 0)


def url_hosts(lines: DataFrame) -> DataFrame:
    """External link hosts with the lines and notebooks that mention them."""
    per_line = strict_host_lines(lines).select("object_id", F.explode("hosts").alias("host"))
    return per_line.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("object_id").alias("notebooks"),
    )


def scan_status(
    sources: DataFrame,
    findings: DataFrame,
    since: dt.datetime | str | None = None,
    max_bytes: int = DEFAULT_MAX_BYTES,
) -> DataFrame:
    """One status row per workspace object, with its finding count.

    Status is the first that applies: not_notebook, unchanged, oversized,
    failed (content present but unreadable), scanned.  Content is decoded only where its raw length leaves
    the size open: decoding never shortens it, and makes it at most three times as long.
    """
    content = _bytes(sources)
    raw = F.coalesce(F.octet_length(content), F.lit(0))
    oversized = F.when(raw > max_bytes, True).when(3 * raw <= max_bytes, False).otherwise(F.octet_length(decoded_text(content)) > max_bytes)
    status = (
        F.when(F.col("object_type") != NOTEBOOK, "not_notebook")
        .when(_unchanged(since), "unchanged")
        .when(is_unreadable(sources), "failed")
        .when(oversized, "oversized")
        .otherwise("scanned")
    )
    objects = sources.select("object_id", "path", status.alias("status"))
    per_object = findings.groupBy("object_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = objects.join(per_object, "object_id", "left")
    return joined.select(
        "object_id",
        "path",
        "status",
        F.when(F.col("status") == "scanned", F.coalesce(F.col("_n"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("findings"),
    )


def scan_counters(status: DataFrame) -> DataFrame:
    """Run counters of a scan from its status rows (non-notebooks not counted)."""
    return status.agg(
        F.count_if(F.col("status") == "scanned").alias("scanned"),
        F.count_if(F.col("status").isin("unchanged", "oversized")).alias("skipped"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.coalesce(F.sum("findings"), F.lit(0)).cast("long").alias("findings"),
    )


def diff_findings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Findings that appeared ('new') or disappeared ('resolved') between scans.

    Identity is (object_id, line_no, pattern_name).  Both scans are tagged and
    grouped once on the identity instead of a full outer join, so each side is
    shuffled once and the map-side combine collapses repeats.
    """
    key = ["object_id", "line_no", "pattern_name"]
    tagged = previous.select(*key, "snippet", F.lit(1).alias("_prev"), F.lit(0).alias("_cur")).unionByName(
        current.select(*key, "snippet", F.lit(0).alias("_prev"), F.lit(1).alias("_cur"))
    )
    grouped = tagged.groupBy(*key).agg(
        F.max("_prev").alias("in_prev"),
        F.max("_cur").alias("in_cur"),
        F.first("snippet").alias("snippet"),
    )
    return grouped.where(F.col("in_prev") != F.col("in_cur")).select(
        F.when(F.col("in_cur") == 1, "new").otherwise("resolved").alias("change"),
        *key,
        "snippet",
    )


def pages_matching(pages: DataFrame, rule: Rule) -> DataFrame:
    """Pages whose url the rule's pattern matches somewhere."""
    return pages.where(F.col("url").isNotNull() & rule.matches(F.col("url"))).select(
        "page_id", "url"
    )
