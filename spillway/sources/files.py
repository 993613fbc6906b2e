"""Exported source files read straight from storage with Spark's binaryFile source.

Gives the same columns as a notebook-sources table, so the code scan runs on
either.  Files over the size limit are dropped on their listed length, so
they are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Source-file extensions of exported notebooks and their language.
LANGUAGES = {"py": "PYTHON", "sql": "SQL", "scala": "SCALA", "r": "R"}


def _language(path: Column) -> Column:
    ext = F.lower(F.regexp_extract(path, r"\.([^./]+)$", 1))
    pairs = [F.lit(x) for kv in LANGUAGES.items() for x in kv]
    return F.create_map(*pairs)[ext]


def source_files(
    spark: SparkSession,
    root: str,
    path_glob: str | None = None,
    max_bytes: int | None = None,
    strip_prefix: str | None = None,
) -> DataFrame:
    """Files under ``root`` (recursively) as notebook sources.

    object_id is a 64-bit hash of the path; files with a known source
    extension are notebooks, other files are FILE objects.  ``strip_prefix``
    turns storage paths into workspace paths (``/Users/...``).
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.load(root)
    if max_bytes is not None:
        files = files.where(F.col("length") <= max_bytes)
    path = F.col("path")
    if strip_prefix:
        path = F.when(path.startswith(strip_prefix), F.substring(path, len(strip_prefix) + 1, 1 << 30)).otherwise(path)
    language = _language(F.col("path"))
    millis = F.unix_millis(F.col("modificationTime"))
    return files.select(
        F.xxhash64(F.col("path")).alias("object_id"),
        path.alias("path"),
        F.when(language.isNotNull(), "NOTEBOOK").otherwise("FILE").alias("object_type"),
        language.alias("language"),
        millis.alias("created_at"),
        millis.alias("modified_at"),
        F.col("content"),
    )
