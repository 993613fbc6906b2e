"""Fixed output schemas of the detector tables.

Output tables are declared, never inferred: empty batches and all-null columns
would otherwise produce a different schema from run to run.  Column order is
the canonical order used by every sink.
"""

from __future__ import annotations

from pyspark.sql import types as T

RUN_FIELDS = [
    T.StructField("run_id", T.StringType(), False),
    T.StructField("run_ts", T.TimestampType(), False),
]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT_EVENTS = _schema(
    ("event_time", T.TimestampType()),
    ("email", T.StringType()),
    ("service_name", T.StringType()),
    ("action_name", T.StringType()),
    ("category", T.StringType()),
    ("source_ip_address", T.StringType()),
    ("user_agent", T.StringType()),
    ("request_id", T.StringType()),
    ("request_summary", T.StringType()),
)

API_USAGE_DAILY = _schema(
    ("event_date", T.DateType()),
    ("email", T.StringType()),
    ("service_name", T.StringType()),
    ("action_name", T.StringType()),
    ("call_count", T.LongType()),
    ("baseline_mean", T.DoubleType()),
    ("baseline_stddev", T.DoubleType()),
    ("zscore", T.DoubleType()),
    ("is_spike", T.BooleanType()),
)

LINEAGE_EVENTS = _schema(
    ("event_time", T.TimestampType()),
    ("email", T.StringType()),
    ("entity_type", T.StringType()),
    ("source_type", T.StringType()),
    ("source", T.StringType()),
    ("target_type", T.StringType()),
    ("target", T.StringType()),
    ("direction", T.StringType()),
)

NOTEBOOK_FINDINGS = _schema(
    ("path", T.StringType()),
    ("language", T.StringType()),
    ("object_id", T.LongType()),
    ("modified_at", T.TimestampType()),
    ("cell_no", T.IntegerType()),
    ("line_no", T.IntegerType()),
    ("category", T.StringType()),
    ("pattern_name", T.StringType()),
    ("severity", T.StringType()),
    ("snippet", T.StringType()),
)

NETWORK_EVENTS = _schema(
    ("event_time", T.TimestampType()),
    ("workspace_id", T.LongType()),
    ("destination_type", T.StringType()),
    ("destination", T.StringType()),
    ("access_type", T.StringType()),
    ("network_source_type", T.StringType()),
    ("event_id", T.StringType()),
)

SCAN_STATE = T.StructType(
    [
        T.StructField("surface", T.StringType(), False),
        T.StructField("last_event_time", T.TimestampType(), True),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("run_ts", T.TimestampType(), False),
    ]
)

# Output table name -> result schema (without the run columns).
TABLES: dict[str, T.StructType] = {
    "egress_audit_events": AUDIT_EVENTS,
    "api_usage_daily": API_USAGE_DAILY,
    "egress_lineage": LINEAGE_EVENTS,
    "egress_notebook_findings": NOTEBOOK_FINDINGS,
    "egress_network_events": NETWORK_EVENTS,
}


def stamped(schema: T.StructType) -> T.StructType:
    """The schema of a table row: result columns, then run id and run time."""
    return T.StructType(list(schema.fields) + RUN_FIELDS)


def canonical_columns(table: str) -> list[str]:
    """Column order of a stamped output table."""
    return [f.name for f in stamped(TABLES[table]).fields]
