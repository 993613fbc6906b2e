"""Sinks: run stamping, typed appends, per-run CSV and JSON files, newest-run view.

Tables are folders of parquet files (or any format Spark writes, such as
Delta where its library is installed) under a warehouse folder.  Appends
keep earlier runs; the newest-run view reads around the overlap that an
inclusive resume point creates.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.time import MICROS_PER_DAY, from_micros, ts_lit
from .schemas import TABLES, stamped
from .sources.tables import path_exists

log = logging.getLogger(__name__)

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Text comes back as written: padding, quotes and line breaks kept, null told from ''.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": ISO_TIMESTAMP,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "multiLine": "true",
}


# Business key of each table: rows with equal keys from different runs are
# the same finding reported twice.
BUSINESS_KEYS: dict[str, tuple[str, ...]] = {
    "egress_audit_events": ("event_time", "request_id", "action_name"),
    "api_usage_daily": ("event_date", "email", "service_name", "action_name"),
    "egress_lineage": ("event_time", "email", "source", "target", "direction"),
    "egress_notebook_findings": ("object_id", "line_no", "pattern_name"),
    "egress_network_events": ("event_id",),
}


def stamp_run(df: DataFrame, table: str, run_id: str, run_ts: dt.datetime | str) -> DataFrame:
    """Add run id and time and put the columns in the table's canonical order.

    A canonical column missing from ``df`` becomes a typed null; columns
    beyond the canonical ones follow them unchanged.
    """
    schema = stamped(TABLES[table])
    cols: list[Column] = []
    for f in schema.fields:
        if f.name == "run_id":
            cols.append(F.lit(run_id).cast("string").alias("run_id"))
        elif f.name == "run_ts":
            cols.append(ts_lit(run_ts).alias("run_ts"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    names = set(schema.fieldNames())
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols, *extras)


@dataclass
class AppendResult:
    rows: int
    max_time: object
    path: str


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _newest(df: DataFrame, time_col: str) -> Column:
    """The greatest time or date of a column as epoch microseconds."""
    if isinstance(df.schema[time_col].dataType, T.DateType):
        return (F.max(F.unix_date(time_col)).cast("long") * MICROS_PER_DAY).alias("max_time")
    return F.max(F.unix_micros(time_col)).alias("max_time")


def append(
    df: DataFrame,
    warehouse: str,
    table: str,
    time_col: str | None = None,
    fmt: str = "parquet",
) -> AppendResult:
    """Append a stamped batch; report rows written and the newest time.

    Both figures come from an ``Observation`` on the write itself, so the
    batch is computed once.  An empty batch still leaves a table with the
    full schema behind.
    """
    spark = df.sparkSession
    path = table_path(warehouse, table)
    obs = Observation(f"append_{table}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if time_col:
        metrics.append(_newest(df, time_col))
    observed = df.observe(obs, *metrics)
    observed.write.mode("append").format(fmt).option("mergeSchema", "true").save(path)
    values = obs.get
    rows = int(values.get("rows", 0) or 0)
    if rows == 0 and not _has_data_files(spark, path, fmt):
        empty = spark.createDataFrame([], df.schema)
        empty.coalesce(1).write.mode("append").format(fmt).save(path)
    return AppendResult(rows, from_micros(values.get("max_time")), path)


def append_to_catalog(
    df: DataFrame,
    database: str,
    table: str,
    time_col: str | None = None,
    fmt: str = "parquet",
) -> AppendResult:
    """Append a stamped batch to the catalog table ``database.table``.

    The database and the table are created when missing (an empty batch
    still creates the table with its schema); rows written and the newest
    time come from an ``Observation`` on the write, as for folder tables.
    Columns line up by name; a column that the table lacks is added to it, and one that
    the batch lacks is null.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    obs = Observation(f"append_{database}_{table}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if time_col:
        metrics.append(_newest(df, time_col))
    observed = df.observe(obs, *metrics)
    if spark.catalog.tableExists(f"{database}.{table}"):
        there = spark.table(name).columns
        added = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in there]
        if added:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
        observed.select(
            *(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(name).schema)
        ).write.insertInto(name)
    else:
        observed.write.mode("append").format(fmt).saveAsTable(name)
    values = obs.get
    return AppendResult(int(values.get("rows", 0) or 0), from_micros(values.get("max_time")), name)


def read_back(spark: SparkSession, warehouse: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A table's whole contents; columns added by later batches read null earlier."""
    return spark.read.format(fmt).option("mergeSchema", "true").load(table_path(warehouse, table))


def _has_data_files(spark: SparkSession, path: str, fmt: str) -> bool:
    if not path_exists(spark, path):
        return False
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except Exception:
        return False


def latest(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows of the newest run per business key, repeats within that run kept.

    The newest run time per key is an aggregation (combined map-side, so a
    key repeated across many copies and runs shrinks before the shuffle),
    then joined back on the key with null-safe equality.  Adaptive execution
    broadcasts the per-key side when it is small and otherwise splits a hot
    key's partition of the table side, so no single task holds a hot key's
    rows.
    """
    newest = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.max("run_ts").alias("_newest")
    )
    cond = [df[k].eqNullSafe(newest[f"_k_{k}"]) for k in keys]
    joined = df.join(newest, cond, "inner")
    return joined.where(F.col("run_ts") == F.col("_newest")).select(*df.columns)


def _escape_null_mark(df: DataFrame, undo: bool = False) -> DataFrame:
    """Tell the text ``\\N`` in a CSV file from null: such texts get one more backslash, and lose it when read."""
    change = (r"^\\(\\+N)$", "$1") if undo else (r"^(\\+N)$", r"\\$1")
    return df.select(
        *(F.regexp_replace(f"`{f.name}`", *change).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema)
    )


def write_csv_mirror(df: DataFrame, csv_dir: str, table: str, run_id: str) -> str | None:
    """One CSV file with a header for a run's rows; a failure only warns.

    The caller passes the rows as written (read back from the table), so the
    mirror never recomputes the detector.  Returns the folder written, or None.
    The single file is written by one task after a shuffle (``repartition(1)``,
    not ``coalesce(1)``), so the stage that produces the rows keeps its
    parallelism and only the finished rows meet in the writer.
    """
    out = f"{csv_dir.rstrip('/')}/{table}/{run_id}"
    try:
        (
            _escape_null_mark(df)
            .repartition(1)
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(out)
        )
        return out
    except Exception as exc:  # a mirror must never fail the surface
        log.warning("CSV mirror of %s for run %s failed: %s", table, run_id, exc)
        return None


def read_csv_mirror(spark: SparkSession, folder: str, table: str) -> DataFrame:
    rows = spark.read.schema(stamped(TABLES[table])).options(**CSV_OPTIONS).csv(folder)
    return _escape_null_mark(rows, undo=True)


def write_json_export(df: DataFrame, out_dir: str, table: str, run_id: str) -> str:
    """One JSON-lines file per run with every key present and ISO times.

    As for the CSV mirror, one writer task receives the rows through a shuffle,
    so the plan feeding it (a code scan, say) still runs over all cores.
    """
    out = f"{out_dir.rstrip('/')}/{table}/{run_id}"
    (
        df.repartition(1)
        .write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", ISO_TIMESTAMP)
        .json(out)
    )
    return out


def write_json_observed(
    df: DataFrame, out_dir: str, table: str, run_id: str, time_col: str = "event_time"
) -> tuple[int, object]:
    """``write_json_export`` that also returns rows written and their newest time."""
    obs = Observation(f"json_{table}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), _newest(df, time_col))
    write_json_export(observed, out_dir, table, run_id)
    values = obs.get
    return int(values.get("rows", 0) or 0), from_micros(values.get("max_time"))


def read_json_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return (
        spark.read.schema(stamped(TABLES[table]))
        .option("timestampFormat", ISO_TIMESTAMP)
        .json(folder)
    )


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], stamped(TABLES[table]))


def as_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
