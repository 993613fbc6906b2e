"""Reports of the source-code scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import code_scan as scan_ops
from ..operators import evidence, network
from ..operators import rules as rule_ops
from ..session import new_work_dir, use_utc
from ..sources.tables import AUDIT_LOG, EGRESS_RULES, NOTEBOOK_SOURCES, OUTBOUND_NETWORK, PAGES, TABLE_LINEAGE, read_table
from . import defaults as d


def _sources(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, NOTEBOOK_SOURCES)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EGRESS_RULES)


def _lines(spark: SparkSession, root: str, since=None) -> DataFrame:
    inventory = scan_ops.load_sources(_sources(spark, root), since, d.MAX_BYTES)
    return scan_ops.explode_lines(inventory)


def _findings(spark: SparkSession, root: str, since=None, with_rule_id=False) -> DataFrame:
    rules = rule_ops.enabled(_rules(spark, root))
    return scan_ops.scan(
        _sources(spark, root), rules, since, d.MAX_BYTES, d.SNIPPET_CHARS, with_rule_id=with_rule_id
    )


def source_inventory(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """Notebooks a scan reads: changed since the point, within the size limit."""
    return scan_ops.load_sources(_sources(spark, root), since, d.MAX_BYTES)


def source_lines(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """Numbered lines with cell numbers, markers dropped, magic prefix removed."""
    return _lines(spark, root, since)


def rule_matches(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """Every (line, enabled rule) pair where the rule matches."""
    rules = rule_ops.collect_rules(rule_ops.enabled(_rules(spark, root)))
    hits = scan_ops.match_rules(_lines(spark, root, since), rules, spread=True)
    return hits.select("object_id", "line_no", "rule_id", "rule_name")


def code_findings(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """Findings of the code scan with location, rule and snippet."""
    return _findings(spark, root, since)


def code_findings_by_rule(spark: SparkSession, root: str) -> DataFrame:
    """Findings and notebooks per enabled rule over a full scan."""
    findings = _findings(spark, root, None, with_rule_id=True)
    return scan_ops.findings_by_rule(findings, _rules(spark, root))


def rules_by_category(spark: SparkSession, root: str) -> DataFrame:
    """The enabled catalogue per category and severity."""
    return rule_ops.rules_by_category(_rules(spark, root))


def url_rule_pages(spark: SparkSession, root: str) -> DataFrame:
    """Web pages whose url the external-link rule matches."""
    rule = rule_ops.rule_pattern(_rules(spark, root), "external_http_literal")
    return scan_ops.pages_matching(read_table(spark, root, PAGES), rule)


def external_http_strict_host(spark: SparkSession, root: str) -> DataFrame:
    """Lines linking to external hosts, judged by the whole host."""
    return scan_ops.strict_host_lines(_lines(spark, root))


def code_url_hosts(spark: SparkSession, root: str) -> DataFrame:
    """External hosts named in code with line and notebook counts."""
    return scan_ops.url_hosts(_lines(spark, root))


def code_hosts_vs_network(spark: SparkSession, root: str) -> DataFrame:
    """Hosts named in code against hosts seen in the network log."""
    hosts = scan_ops.url_hosts(_lines(spark, root))
    return network.hosts_vs_network(hosts, read_table(spark, root, OUTBOUND_NETWORK))


def notebook_findings_by_owner(spark: SparkSession, root: str) -> DataFrame:
    """Findings per owner folder, by severity."""
    return scan_ops.findings_by_owner(_findings(spark, root))


def notebook_risk_ranking(spark: SparkSession, root: str, k=d.RISK_K) -> DataFrame:
    """The notebooks with most high-severity findings."""
    return scan_ops.risk_ranking(_findings(spark, root), k)


def custom_rule_findings(spark: SparkSession, root: str, rule_ids=d.CUSTOM_RULE_IDS) -> DataFrame:
    """A full scan with a chosen rule set, enabled flag ignored."""
    rules = rule_ops.chosen(_rules(spark, root), list(rule_ids))
    return scan_ops.scan(_sources(spark, root), rules, None, d.MAX_BYTES, d.SNIPPET_CHARS)


def scan_status(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """One status row per workspace object with its finding count."""
    sources = _sources(spark, root)
    return scan_ops.scan_status(sources, _findings(spark, root, since), since, d.MAX_BYTES)


def scan_counters(spark: SparkSession, root: str, since=d.CODE_SINCE) -> DataFrame:
    """Scanned, skipped and failed sources and findings of a scan."""
    return scan_ops.scan_counters(scan_status(spark, root, since))


def storage_leads_check(spark: SparkSession, root: str) -> DataFrame:
    """Storage locations that notebooks name, with the lineage events that really touched them."""
    inventory = scan_ops.load_sources(_sources(spark, root), None, d.MAX_BYTES)
    lines = scan_ops.explode_lines(inventory, ("path",))
    return evidence.storage_leads(lines, read_table(spark, root, TABLE_LINEAGE))


def principal_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every principal's evidence from audit log, lineage and code in time order, read back from the case files."""
    findings = _findings(spark, root, None, with_rule_id=True)
    folder = new_work_dir(spark, "case-files")
    pieces = evidence.evidence(read_table(spark, root, AUDIT_LOG), read_table(spark, root, TABLE_LINEAGE), findings)
    evidence.write_case_files(pieces, folder)
    return evidence.read_case_files(spark, folder)
