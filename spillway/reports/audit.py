"""Reports over the audit log and its text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as ops
from ..operators import export, network, usage
from ..operators import schema_check
from ..session import use_utc
from ..sinks import stamp_run
from ..sources.tables import (
    AUDIT_EXPORT,
    AUDIT_LOG,
    NOTEBOOK_SOURCES,
    OUTBOUND_NETWORK,
    TABLE_LINEAGE,
    read_table,
)
from . import defaults as d


def _audit(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, AUDIT_LOG)


def audit_egress(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Egress audit calls since a start, categorised, parameters summarised."""
    return ops.audit_egress(_audit(spark, root), since)


def audit_by_category(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Egress events and distinct callers per category."""
    return ops.audit_by_category(ops.audit_egress(_audit(spark, root), since))


def egress_sessions(spark: SparkSession, root: str, since=d.LINEAGE_SINCE, gap=d.SESSION_GAP) -> DataFrame:
    """Bursts of egress calls per caller: calls at most the gap apart form one session."""
    return ops.egress_sessions(ops.audit_egress(_audit(spark, root), since), gap)


def egress_by_workspace(spark: SparkSession, root: str, since=d.AUDIT_SINCE) -> DataFrame:
    """Egress events, distinct callers and time range per workspace and category."""
    return ops.by_workspace(_audit(spark, root), since)


def dormant_principal_egress(spark: SparkSession, root: str, min_days=d.DORMANT_DAYS) -> DataFrame:
    """Callers whose first day back after a quiet stretch includes egress."""
    return ops.dormant_returns(_audit(spark, root), min_days)


def audit_request_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every audit call's request parameters reduced to the kept keys."""
    return ops.request_summaries(_audit(spark, root))


def stamped_audit(
    spark: SparkSession, root: str, since=d.AUDIT_SINCE, run_id=d.RUN_ID, run_ts=d.RUN_TS
) -> DataFrame:
    """Egress audit rows stamped for the sink, columns in canonical order."""
    rows = ops.audit_egress(_audit(spark, root), since)
    return stamp_run(rows, "egress_audit_events", run_id, run_ts)


def normalized_types(spark: SparkSession, root: str) -> DataFrame:
    """The text-only audit export as typed columns."""
    use_utc(spark)
    return export.normalize_export(read_table(spark, root, AUDIT_EXPORT))


def audit_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The audit log with each event once."""
    return ops.dedup_events(_audit(spark, root))


def audit_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of rows the detectors treat specially or miss."""
    return ops.quality_report(_audit(spark, root))


def service_action_cube(spark: SparkSession, root: str, since=d.CUBE_SINCE) -> DataFrame:
    """Call volume per service and action with subtotals and a total."""
    return ops.service_action_cube(_audit(spark, root), since)


def approx_distinct_callers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct callers per day, service and action."""
    return ops.approx_distinct_callers(_audit(spark, root))


def heavy_hitter_principals(spark: SparkSession, root: str, phi=d.HEAVY_PHI) -> DataFrame:
    """Callers making at least a share ``phi`` of all calls."""
    return ops.heavy_hitters(_audit(spark, root), phi)


def egress_daily_trend(spark: SparkSession, root: str, since=d.TREND_SINCE) -> DataFrame:
    """Egress events and callers per day and category."""
    return ops.daily_trend(ops.audit_egress(_audit(spark, root), since))


def top_exporters(spark: SparkSession, root: str, since=d.LINEAGE_SINCE, k=d.TOP_K) -> DataFrame:
    """The callers with most egress events per category."""
    return ops.top_exporters(ops.audit_egress(_audit(spark, root), since), k)


def first_time_egress_actors(spark: SparkSession, root: str, since=d.FIRST_TIME_SINCE) -> DataFrame:
    """Callers whose first egress event is on or after ``since``."""
    return ops.first_time_actors(ops.audit_egress(_audit(spark, root), None), since)


def probe_actions(spark: SparkSession, root: str, now=d.NOW) -> DataFrame:
    """Egress actions seen in the last seven days per service and action."""
    return ops.probe_actions(_audit(spark, root), now)


def probe_counts(spark: SparkSession, root: str, now=d.NOW) -> DataFrame:
    """Rows each monitored table received in the last seven days."""
    audit = _audit(spark, root)
    net = read_table(spark, root, OUTBOUND_NETWORK)
    lin = read_table(spark, root, TABLE_LINEAGE)
    return network.probe_counts(audit, net, lin, now)


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Required columns of the inputs against what the tables hold."""
    names = (AUDIT_LOG, TABLE_LINEAGE, NOTEBOOK_SOURCES)
    return schema_check.schema_report(spark, {n: read_table(spark, root, n).schema for n in names})


def api_usage_daily(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """Daily call counts with baseline, z-score and spike flag."""
    return usage.api_usage_daily(_audit(spark, root), since, d.BASELINE_DAYS, d.THRESHOLD)


def api_usage_baseline(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """Per-key active days, mean and spread of daily counts."""
    return usage.api_usage_baseline(_audit(spark, root), since, d.BASELINE_DAYS)


def api_usage_spikes(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """Only the daily usage rows flagged as spikes."""
    daily = usage.api_usage_daily(_audit(spark, root), since, d.BASELINE_DAYS, d.THRESHOLD)
    return usage.api_usage_spikes(daily)


def api_usage_spike_count(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """Reported daily rows and spikes, as one row."""
    daily = usage.api_usage_daily(_audit(spark, root), since, d.BASELINE_DAYS, d.THRESHOLD)
    return usage.spike_count(daily)


def api_usage_trailing_baseline(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """Daily scoring against the previous fourteen days only."""
    return usage.api_usage_trailing(_audit(spark, root), since, d.BASELINE_DAYS, d.THRESHOLD)


def spike_context_events(spark: SparkSession, root: str, since=d.USAGE_SINCE) -> DataFrame:
    """The audit calls behind every spike."""
    return usage.spike_context(_audit(spark, root), since, d.BASELINE_DAYS, d.THRESHOLD)


def api_usage_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of daily counts per key."""
    return usage.count_quantiles(_audit(spark, root))
