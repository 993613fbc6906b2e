"""Input requirements: the columns and types each surface reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Required (column, type) per input table; nested fields as 'a.b'.
REQUIRED: dict[str, list[tuple[str, str]]] = {
    "audit_log": [
        ("event_time", "timestamp"),
        ("event_date", "date"),
        ("user_identity.email", "string"),
        ("service_name", "string"),
        ("action_name", "string"),
        ("source_ip_address", "string"),
        ("user_agent", "string"),
        ("request_id", "string"),
        ("request_params", "map<string,string>"),
    ],
    "table_lineage": [
        ("event_time", "timestamp"),
        ("event_date", "date"),
        ("created_by", "string"),
        ("entity_type", "string"),
        ("source_type", "string"),
        ("source_path", "string"),
        ("source_table_full_name", "string"),
        ("target_type", "string"),
        ("target_path", "string"),
        ("target_table_full_name", "string"),
    ],
    "notebook_sources": [
        ("object_id", "bigint"),
        ("path", "string"),
        ("language", "string"),
        ("modified_at", "bigint"),
        ("content", "binary"),
    ],
}

# Columns that may also arrive as JSON text instead of their typed form.
ALSO_ACCEPTED = {("audit_log", "request_params"): "string"}


def field_type(schema: T.StructType, dotted: str) -> str | None:
    """Simple-string type of a possibly nested column, or None when absent."""
    current: T.DataType = schema
    for part in dotted.split("."):
        if not isinstance(current, T.StructType) or part not in current.fieldNames():
            return None
        current = current[part].dataType
    return current.simpleString()


def check_rows(schemas: dict[str, T.StructType]) -> list[tuple[str, str, str, str | None, bool]]:
    rows = []
    for table, required in REQUIRED.items():
        schema = schemas.get(table, T.StructType([]))
        for column, expected in required:
            found = field_type(schema, column)
            ok = found == expected or (
                found is not None and ALSO_ACCEPTED.get((table, column)) == found
            )
            rows.append((table, column, expected, found, ok))
    return rows


def schema_report(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per required column with the type found (no data rows read)."""
    return spark.createDataFrame(
        check_rows(schemas),
        "table_name string, column_name string, expected_type string, found_type string, ok boolean",
    )


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Stop a surface early with a clear message when its input lacks a column."""
    bad = [r for r in check_rows({table: df.schema}) if r[0] == table and not r[4]]
    if bad:
        detail = ", ".join(f"{c} (expected {e}, found {f or 'nothing'})" for _, c, e, f, _ in bad)
        raise ValueError(f"input table {table} does not fit the detector: {detail}")
    return df
