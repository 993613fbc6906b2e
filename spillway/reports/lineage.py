"""Reports over table lineage, the network log and both audit and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit as audit_ops
from ..operators import callers, correlate, lineage, network, reach, spread
from ..operators.anomaly import principal_anomalies
from ..session import use_utc
from ..sources.tables import AUDIT_LOG, LINEAGE_ARRIVALS, OUTBOUND_NETWORK, TABLE_LINEAGE, read_table
from . import defaults as d


def _lineage(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, TABLE_LINEAGE)


def lineage_egress(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """Lineage events touching storage outside managed tables."""
    return lineage.lineage_egress(_lineage(spark, root), since)


def lineage_egress_strict_direction(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """The same events, direction taken from the side that qualified."""
    return lineage.lineage_egress(_lineage(spark, root), since, strict_direction=True)


def lineage_by_direction(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """External reads and writes with distinct principals."""
    return lineage.by_direction(lineage.lineage_egress(_lineage(spark, root), since))


def external_destination_inventory(spark: SparkSession, root: str) -> DataFrame:
    """External storage locations read or written, over all lineage."""
    return lineage.destination_inventory(_lineage(spark, root))


def new_external_destinations(spark: SparkSession, root: str, since=d.NEW_DESTINATION_SINCE) -> DataFrame:
    """External storage locations whose first read or write falls on or after the start."""
    return lineage.new_destinations(_lineage(spark, root), since)


def lineage_by_entity(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """Jobs, notebooks and other entities touching external paths."""
    return lineage.by_entity(_lineage(spark, root), since)


def lineage_external_reach(spark: SparkSession, root: str) -> DataFrame:
    """Tables whose data reaches external storage through lineage chains."""
    return reach.external_reach(_lineage(spark, root))


def credential_then_external_read(spark: SparkSession, root: str, window=d.CORRELATION_WINDOW) -> DataFrame:
    """Credential vends followed within the window by external lineage."""
    audit = read_table(spark, root, AUDIT_LOG)
    return correlate.credential_then_external(audit, _lineage(spark, root), window)


def egress_user_summary(spark: SparkSession, root: str, since=d.LINEAGE_SINCE) -> DataFrame:
    """Per principal: egress by category and external lineage by direction."""
    lin = _lineage(spark, root)
    audit = read_table(spark, root, AUDIT_LOG)
    return correlate.user_summary(
        audit_ops.audit_egress(audit, since), lineage.lineage_egress(lin, since)
    )


def network_destination_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per destination host: events, denials, allows, time range, workspaces."""
    use_utc(spark)
    return network.destination_summary(read_table(spark, root, OUTBOUND_NETWORK))


def principal_anomaly_model(spark: SparkSession, root: str, score_since=d.ANOMALY_SINCE) -> DataFrame:
    """Days on which a principal's mix of services, actions and egress departs from its norm."""
    audit = read_table(spark, root, AUDIT_LOG)
    return principal_anomalies(audit, _lineage(spark, root), score_since)


def lineage_late_rows(spark: SparkSession, root: str, lateness=d.LATENESS) -> DataFrame:
    """Daily lineage runs that also report records arriving late, within an allowance."""
    return lineage.late_aware_egress(_lineage(spark, root), read_table(spark, root, LINEAGE_ARRIVALS), lateness)


def leaked_data_spread(spark: SparkSession, root: str, catalog=d.LEAKED_CATALOG, since=d.LEAKED_SINCE) -> DataFrame:
    """Tables and external paths that one catalog's data may have reached since a leak."""
    return spread.data_spread(_lineage(spark, root), catalog, since)


def denied_connection_callers(spark: SparkSession, root: str, actions=callers.CODE_RUNS) -> DataFrame:
    """Denied outbound connections with the latest code run in the workspace and its caller."""
    use_utc(spark)
    return callers.denied_callers(read_table(spark, root, OUTBOUND_NETWORK), read_table(spark, root, AUDIT_LOG), actions)
