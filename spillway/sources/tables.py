"""Batch and streaming readers for the monitored tables.

Inputs are parquet tables under one folder, one ``<name>.parquet`` per table
(a file or a folder of files).  A deployment that keeps them in a metastore
can pass ``spark.table(...)`` results to the operators instead; nothing below
the readers depends on where a table lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT_LOG = "audit_log"
AUDIT_EXPORT = "audit_export"
TABLE_LINEAGE = "table_lineage"
LINEAGE_ARRIVALS = "lineage_arrivals"
NOTEBOOK_SOURCES = "notebook_sources"
OUTBOUND_NETWORK = "outbound_network"
EGRESS_RULES = "egress_rules"
SCAN_STATE = "scan_state"
PAGES = "pages"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A monitored table as a DataFrame (lazy; filters and columns push down)."""
    return spark.read.parquet(table_path(root, name))


def catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame | None:
    """A monitored table by its catalog name, or None where the database lacks it."""
    full = f"{database}.{name}"
    return spark.table(full) if spark.catalog.tableExists(full) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(hpath.getFileSystem(conf).exists(hpath))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return bool(hpath.getFileSystem(conf).getFileStatus(hpath).isFile())


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The same table read as a stream of appended files.

    The schema is taken from the table as it stands, so the stream does not
    rely on inference; new files with the same schema are picked up in the
    order they arrive.  A table stored as one file is streamed from its
    folder with a file-name filter, since a file stream watches folders.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).load(folder)
    return reader.load(path)
