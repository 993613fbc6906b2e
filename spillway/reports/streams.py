"""Reports that run the streaming detectors over a table to completion.

Each call streams the table from a fresh checkpoint with an available-now
trigger, then returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import rules as rule_ops
from ..session import new_work_dir, use_utc
from ..sources.tables import (
    AUDIT_LOG,
    EGRESS_RULES,
    NOTEBOOK_SOURCES,
    OUTBOUND_NETWORK,
    TABLE_LINEAGE,
    read_table,
    read_table_stream,
)
from ..streaming import detectors as s
from ..streaming.spikes import current_spikes, spike_updates
from . import defaults as d


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _folders(spark: SparkSession, label: str, table: str) -> tuple[str, str]:
    """Sink table folder and checkpoint folder of one stream run."""
    use_utc(spark)
    work = new_work_dir(spark, label)
    return f"{work}/warehouse/{table}", f"{work}/checkpoints/{table}"


def audit_egress_stream(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Audit egress detected from the log read as a stream."""
    sink, ckpt = _folders(spark, "audit-stream", "egress_audit_events")
    stream = read_table_stream(spark, root, AUDIT_LOG)
    _run(s.write_rows(s.audit_egress_stream(stream, since), sink, ckpt))
    return spark.read.parquet(sink)


def lineage_egress_stream(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """Lineage egress detected from lineage read as a stream."""
    sink, ckpt = _folders(spark, "lineage-stream", "egress_lineage")
    stream = read_table_stream(spark, root, TABLE_LINEAGE)
    _run(s.write_rows(s.lineage_egress_stream(stream, since), sink, ckpt))
    return spark.read.parquet(sink)


def code_findings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Findings of sources scanned as they arrive."""
    sink, ckpt = _folders(spark, "code-stream", "egress_notebook_findings")
    rules = rule_ops.collect_rules(rule_ops.enabled(read_table(spark, root, EGRESS_RULES)))
    stream = read_table_stream(spark, root, NOTEBOOK_SOURCES)
    _run(s.write_rows(s.code_findings_stream(stream, rules, d.MAX_BYTES, d.SNIPPET_CHARS), sink, ckpt))
    return spark.read.parquet(sink)


def api_usage_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running daily call counts per caller, service and action."""
    sink, ckpt = _folders(spark, "usage-stream", "api_usage_daily_running")
    stream = read_table_stream(spark, root, AUDIT_LOG)
    _run(s.write_updates(s.daily_count_updates(stream), sink, ckpt))
    return s.daily_counts_view(spark, sink)


def api_usage_spikes_stream(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a key made far more calls than in the two weeks before, kept current while rows arrive."""
    sink, ckpt = _folders(spark, "spike-stream", "api_usage_spikes_running")
    stream = read_table_stream(spark, root, AUDIT_LOG)
    _run(s.write_updates(spike_updates(stream, d.BASELINE_DAYS, d.THRESHOLD), sink, ckpt))
    return current_spikes(spark, sink)


def network_destination_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running per-destination summary of the network log."""
    sink, ckpt = _folders(spark, "network-stream", "network_destination_running")
    stream = read_table_stream(spark, root, OUTBOUND_NETWORK)
    _run(s.write_updates(s.destination_updates(stream), sink, ckpt))
    return s.destination_view(spark, sink)
