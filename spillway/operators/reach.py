"""Reachability of external storage through chains of table lineage.

Tables form layers: raw paths feed the first tables, each table feeds the
next, and the last ones write out to paths.  A table's data leaves the
platform if some chain of table-to-table edges ends at an external write.
The searches are breadth-first, run as Spark joins, one join per hop; only what
a hop newly found is carried into the next, so cycles end a search instead of
looping.

The fewest hops need one search over tables.  Counting targets needs to know
which targets each table reaches, which is as many pairs as tables times targets
in a well connected graph.  Two steps keep that small: tables that lead to one
busy table (the hub) share the count of all that the hub reaches, and the
remaining targets are carried as bits, 512 to a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..session import new_work_dir
from .lineage import target_external

# Stored layouts of the search's own files; given on read so that an empty
# graph or search (no partition folders written) still reads as empty.
GRAPH_SCHEMA = "a string, b string, kind string"
WALKS_SCHEMA = "walk string, table_name string, hops int"

# A row of target bits: 8 words of 64 targets.
WORDS = [f"w{k}" for k in range(8)]
BITS_SCHEMA = "table_name string, block long, " + ", ".join(f"{w} long" for w in WORDS)

# Rows of bits that one task passes on, each to all tables that feed its table.
TASK_ROWS = 1 << 14


def graph_parts(lineage: DataFrame) -> DataFrame:
    """Distinct table edges and table exits from one pass over the lineage.

    Each row yields up to two records, tagged by ``kind``: an ``edge``
    (src table, dst table) when both table names are set, and an ``exit``
    (table, external target path) when a table writes an external path.
    Repeated rows add nothing to reach, so the records are de-duplicated,
    combined map-side before the one shuffle.
    """
    src = F.col("source_table_full_name")
    edge = F.when(
        src.isNotNull() & F.col("target_table_full_name").isNotNull(),
        F.struct(
            F.lit("edge").alias("kind"),
            src.alias("a"),
            F.col("target_table_full_name").alias("b"),
        ),
    )
    leaves = F.when(
        src.isNotNull() & target_external(),
        F.struct(F.lit("exit").alias("kind"), src.alias("a"), F.col("target_path").alias("b")),
    )
    # inline turns a null element into a row of nulls, dropped by the kind
    # test; this stays in generated code, where a lambda filter would not.
    records = lineage.select(F.inline(F.array(edge, leaves)))
    return records.where(F.col("kind").isNotNull()).distinct()


def table_edges(parts: DataFrame) -> DataFrame:
    """The (src, dst) table edges of ``graph_parts``."""
    return parts.where(F.col("kind") == "edge").select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )


def table_exits(parts: DataFrame) -> DataFrame:
    """The (table, external target path) exits of ``graph_parts``."""
    return parts.where(F.col("kind") == "exit").select(
        F.col("a").alias("table_name"), F.col("b").alias("path")
    )


def external_reach(lineage: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Per table that reaches an exit: fewest hops and distinct external targets.

    ``min_hops`` is one plus the least number of edges followed before an
    exit.  ``max_hops`` stops early only when a caller asks for it; by default
    the search runs until it finds nothing new.  Each hop is written as one
    partition of a table in the shared folder and read back, which cuts the plan
    (the n-th hop does not re-plan the ones before it, and a lost executor only
    repeats the current hop); the row count observed on that write ends the
    search.  The lineage table itself is read once, for the edges and the exits
    together.
    """
    spark = lineage.sparkSession
    work = new_work_dir(spark, "reach")
    graph_parts(lineage).write.partitionBy("kind").parquet(f"{work}/graph")
    parts = spark.read.schema(GRAPH_SCHEMA).parquet(f"{work}/graph")
    edges = table_edges(parts)
    exits = table_exits(parts)
    start = exits.select(F.lit("exit").alias("walk"), "table_name").distinct()
    if max_hops is None:  # what lies behind the hub is not limited to a number of hops
        start = start.unionByName(_hub(edges))
    walks = _walk(start, edges, f"{work}/walks", max_hops)
    below = walks.where(F.col("walk") == "below").select("table_name", F.lit(True).alias("below"))
    above = walks.where(F.col("walk") == "above").select("table_name", F.lit(True).alias("above"))
    shared = exits.join(below, "table_name", "left_semi").agg(F.countDistinct("path").alias("shared"))
    own = _own_targets(edges, exits, below, above, work, max_hops)
    tables = walks.where(F.col("walk") == "exit").join(above, "table_name", "left").join(own, "table_name", "left")
    return tables.crossJoin(shared).select(
        "table_name",
        F.col("hops").cast("int").alias("min_hops"),
        (F.coalesce("own", F.lit(0)) + F.when(F.col("above"), F.col("shared")).otherwise(0)).alias("external_targets"),
    )


def _hub(edges: DataFrame) -> DataFrame:
    """Starts of the walks down and up from the table with most edges in times edges out.

    Any table gives right counts; one amid a large cycle spares most work.
    """
    ends = edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) as (table_name, leaving, entering)")
    degrees = ends.groupBy("table_name").agg((F.sum("leaving") * F.sum("entering")).alias("ways"))
    hub = degrees.orderBy(F.desc("ways"), "table_name").limit(1)
    return hub.select(F.explode(F.array(F.lit("below"), F.lit("above"))).alias("walk"), "table_name")


def _walk(start: DataFrame, edges: DataFrame, folder: str, max_hops: int | None) -> DataFrame:
    """Tables found by each walk and in how many hops; ``below`` follows the edges, the others go against them."""
    spark = edges.sparkSession
    steps = edges.selectExpr("stack(2, true, src, dst, false, dst, src) as (down, at, next)")
    rows, hop = _write_hop(start, folder, 1), 1
    while rows and (max_hops is None or hop < max_hops):
        frontier = spark.read.schema("walk string, table_name string").parquet(f"{folder}/hops={hop}")
        known = spark.read.schema(WALKS_SCHEMA).parquet(folder).select("walk", "table_name")
        on = (steps["at"] == frontier["table_name"]) & (steps["down"] == (frontier["walk"] == "below"))
        step = steps.join(frontier, on).select("walk", F.col("next").alias("table_name")).distinct()
        hop += 1
        rows = _write_hop(step.join(known, ["walk", "table_name"], "left_anti"), folder, hop)
    return spark.read.schema(WALKS_SCHEMA).parquet(folder)


def _own_targets(
    edges: DataFrame, exits: DataFrame, below: DataFrame, above: DataFrame, work: str, max_hops: int | None
) -> DataFrame:
    """Per table, how many targets it reaches, for tables ``above`` the hub without those the hub reaches."""
    spark = edges.sparkSession
    _numbered_targets(exits, below, above).write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")
    edges.join(above.withColumnRenamed("table_name", "src"), "src", "left").write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")

    # Targets that the hub reaches have odd blocks.
    block = F.shiftright("target", 9) * 2 + F.col("behind_hub").cast("long")
    bit = F.expr("shiftleft(1L, cast(target & 63 as int))")
    word = F.shiftright("target", 6).bitwiseAND(7)
    set_bits = [F.bit_or(F.when(word == k, bit).otherwise(F.lit(0).cast("long"))).alias(w) for k, w in enumerate(WORDS)]

    folder, zero = f"{work}/bits", F.lit(0).cast("long")
    rows, hop = _write_hop(targets.groupBy("table_name", block.alias("block")).agg(*set_bits), folder, 1), 1
    while rows and (max_hops is None or hop < max_hops):
        frontier = spark.read.schema(BITS_SCHEMA).parquet(f"{folder}/hops={hop}")
        frontier = frontier.repartition(rows // TASK_ROWS + 1, "table_name")
        on = (edges["dst"] == frontier["table_name"]) & (edges["above"].isNull() | (frontier["block"] % 2 == 0))
        step = edges.join(frontier, on).select(F.col("src").alias("table_name"), "block", *WORDS, *[zero.alias(f"old_{w}") for w in WORDS])
        known = spark.read.schema(BITS_SCHEMA).parquet(folder).select(
            "table_name", "block", *[zero.alias(w) for w in WORDS], *[F.col(w).alias(f"old_{w}") for w in WORDS]
        )
        fresh = step.unionByName(known).groupBy("table_name", "block").agg(
            *[F.bit_or(w).bitwiseAND(F.bitwise_not(F.bit_or(f"old_{w}"))).alias(w) for w in WORDS]
        )
        hop += 1
        rows = _write_hop(fresh.where(reduce(Column.bitwiseOR, map(F.col, WORDS)) != 0), folder, hop)

    # A target stands for one or more paths: its bit is set in the masks of the powers of two that add up to their number.
    powers = F.expr("filter(sequence(0, 62), k -> shiftright(paths, k) & 1 = 1)")
    masks = targets.select("target", "behind_hub", F.explode(powers).alias("power")).groupBy(block.alias("block"), "power").agg(
        *[b.alias(f"mask_{w}") for b, w in zip(set_bits, WORDS, strict=True)]
    )
    found = reduce(Column.__add__, [F.bit_count(F.col(w).bitwiseAND(F.col(f"mask_{w}"))) for w in WORDS])
    bits = spark.read.schema(BITS_SCHEMA).parquet(folder)  # each bit of a table is in one hop only
    return bits.join(masks, "block").groupBy("table_name").agg(F.sum(found * F.expr("shiftleft(1L, power)")).alias("own"))


def _numbered_targets(exits: DataFrame, below: DataFrame, above: DataFrame) -> DataFrame:
    """The targets to carry, one row per table that writes them: table_name, target, behind_hub and paths.

    Paths that only one table writes are one target; ``paths`` is their number.
    """
    marked = exits.join(below, "table_name", "left").join(above, "table_name", "left")
    behind = F.max("below").isNotNull()
    per_path = marked.groupBy("path").agg(
        behind.alias("behind_hub"), F.when(behind, F.count_if(F.col("above").isNull())).otherwise(F.count("*")).alias("writers")
    )
    carried = marked.join(per_path, "path").where(~F.col("behind_hub") | F.col("above").isNull()).select(
        "table_name", "behind_hub", (F.col("writers") == 1).alias("alone"),
        F.when(F.col("writers") == 1, F.col("table_name")).otherwise(F.col("path")).alias("name"),
    )
    keys = ["behind_hub", "alone", "name"]
    paths = F.when(F.col("alone"), F.count("*")).otherwise(1).alias("paths")
    numbered = carried.groupBy(keys).agg(paths).sortWithinPartitions(keys).withColumn("target", F.monotonically_increasing_id())
    return carried.distinct().join(numbered, keys).select("table_name", "target", "behind_hub", "paths")


def _write_hop(found: DataFrame, folder: str, hop: int) -> int:
    """Write what one hop found under ``hops=<hop>``; return how many rows were written."""
    obs = Observation(f"reach_hop_{hop}")
    found.observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/hops={hop}")
    return int(obs.get.get("rows", 0) or 0)
