"""Where leaked data may have gone: lineage followed forward in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.time import as_utc, ts_lit
from ..session import new_work_dir
from .lineage import target_external

REACHED_SCHEMA = "kind string, name string, first_time timestamp, hops int"


def transfers(lineage: DataFrame, since: dt.datetime | str) -> DataFrame:
    """Distinct (source, kind, name, at): table data passed to a table or an external path."""
    targets = F.array(
        F.struct(F.lit("table").alias("kind"), F.col("target_table_full_name").alias("name")),
        F.struct(F.lit("path").alias("kind"), F.when(target_external(), F.col("target_path")).alias("name")),
    )
    rows = lineage.where(F.col("source_table_full_name").isNotNull() & (F.col("event_time") >= ts_lit(as_utc(since))))
    passed = rows.select(F.col("source_table_full_name").alias("source"), F.col("event_time").alias("at"), F.inline(targets))
    return passed.where(F.col("name").isNotNull()).distinct()


def data_spread(lineage: DataFrame, catalog: str, since: dt.datetime | str) -> DataFrame:
    """Tables and external paths that a catalog's data may have reached since a time.

    ``first_time`` is the earliest time each can hold the data and ``hops`` the
    fewest lineage rows that bring it there; a row passes on only what its
    source holds by then.  The catalog's own tables are not listed.

    Each step follows the rows one further and keeps the names that are new or
    reached earlier than before, so cycles end the search.  Steps are written
    to the shared folder: a lost executor repeats the current one only.
    """
    spark = lineage.sparkSession
    work = new_work_dir(spark, "spread")
    inside = f"{catalog}."
    transfers(lineage, since).where(~((F.col("kind") == "table") & F.col("name").startswith(inside))).write.parquet(f"{work}/transfers")
    passed = spark.read.parquet(f"{work}/transfers")
    found = f"{work}/reached"

    step = passed.where(F.col("source").startswith(inside))
    hops = 1
    while _write_step(_earliest(step, spark.read.schema(REACHED_SCHEMA).parquet(found) if hops > 1 else None), found, hops):
        newest = spark.read.parquet(f"{found}/hops={hops}").where(F.col("kind") == "table")
        holders = newest.select(F.col("name").alias("source"), F.col("first_time").alias("held"))
        step = passed.join(holders, "source").where(F.col("at") >= F.col("held"))
        hops += 1
    reached = spark.read.schema(REACHED_SCHEMA).parquet(found)
    return reached.groupBy("kind", "name").agg(F.min("first_time").alias("first_time"), F.min("hops").alias("hops"))


def _earliest(step: DataFrame, known: DataFrame | None) -> DataFrame:
    """The names of a step with their earliest time, where that improves on what is known."""
    now = step.groupBy("kind", "name").agg(F.min("at").alias("first_time"))
    if known is None:
        return now
    before = known.groupBy("kind", "name").agg(F.min("first_time").alias("_before"))
    better = F.col("_before").isNull() | (F.col("first_time") < F.col("_before"))
    return now.join(before, ["kind", "name"], "left").where(better).drop("_before")


def _write_step(reached: DataFrame, folder: str, hops: int) -> int:
    """Write one step's names under ``hops=<hops>``; return how many there were."""
    obs = Observation(f"spread_{hops}")
    reached.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/hops={hops}")
    return int(obs.get.get("rows", 0) or 0)
