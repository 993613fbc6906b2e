"""Code scans that remember what they scanned.

The ledger is an append-only table with a row for each source that a scan tried or found changed: the digest of
its content, the versions of the rules tried on it and the outcome.  The next scan tries a rule on a source only if
no scan has tried it on equal content, so changed sources, new or altered rules and failed sources are scanned and
nothing else, whatever their modification times say.

Findings are appended first and the ledger after them.  A scan that stops in between is repeated by the next one, and
what it appended never counts, because only findings that the ledger vouches for are in force.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import sinks
from ..functions.time import ts_lit
from ..operators import code_scan
from ..operators.rules import Rule
from ..sources.tables import path_exists

TABLE = "egress_notebook_findings"
LEDGER_SCHEMA = (
    "object_id long, path string, digest string, rules array<string>, outcome string, findings long, run_id string, run_ts timestamp"
)


@dataclass
class ScanLedger:
    """The ledger, and the findings table in the ``warehouse`` folder beside it."""

    spark: SparkSession
    warehouse: str

    @property
    def path(self) -> str:
        return f"{self.warehouse.rstrip('/')}/scan_ledger"

    def rows(self) -> DataFrame:
        """Every entry: outcome is 'scanned', 'failed' (content that could not be read) or 'gone' (no longer among the sources)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def current(self) -> DataFrame:
        """object_id, path, digest and outcome of each source's newest entry."""
        newest = F.max(F.struct("run_ts", "run_id", "path", "digest", "outcome")).alias("n")
        return self.rows().groupBy("object_id").agg(newest).select("object_id", "n.path", "n.digest", "n.outcome")

    def tried(self) -> DataFrame:
        """object_id, digest and the versions of all rules tried on that content."""
        rows = self.rows().where("outcome = 'scanned'").select("object_id", "digest", F.explode("rules").alias("rule"))
        return rows.groupBy("object_id", "digest").agg(F.collect_set("rule").alias("tried"))

    def findings(self, rules: list[Rule]) -> DataFrame:
        """The findings in force: those of present rules in the present content of present sources."""
        entries = self.rows().join(self.current().where("outcome <> 'gone'").select("object_id", "digest"), ["object_id", "digest"])
        # One entry of a source for each rule version, so a version tried twice (after a stopped scan) counts once.
        first = F.min(F.struct("run_ts", "run_id")).alias("by")
        vouched = (
            entries.select("object_id", "run_id", "run_ts", F.explode("rules").alias("version"))
            .groupBy("object_id", "version").agg(first).select("object_id", "version", "by.run_id")
        )
        versions = self.spark.createDataFrame([(r.rule_name, r.version) for r in rules], "pattern_name string, version string")
        table = sinks.read_back(self.spark, self.warehouse, TABLE)
        return table.join(versions, "pattern_name").join(vouched, ["object_id", "version", "run_id"]).select(*table.columns)


def _plan(sources: DataFrame, rules: list[Rule], ledger: ScanLedger, max_bytes: int, root: str) -> DataFrame:
    """The ledger's next entries: each source with the rules to try, and each that changed without any left to try."""
    present = code_scan.load_sources(sources, None, max_bytes, root, with_digest=True).select("object_id", "path", "digest")
    present = present.join(sources.where(code_scan.is_unreadable(sources)).select("object_id", F.lit(True).alias("failed")), "object_id", "left")
    versions = F.array(*[F.lit(r.version) for r in rules]).cast("array<string>")
    known = ledger.current().select("object_id", F.col("path").alias("old_path"), F.col("digest").alias("old_digest"), F.col("outcome").alias("old_outcome"))
    in_root = code_scan.in_root(F.col("old_path"), root)
    rows = present.join(known.where(in_root), "object_id", "full").join(ledger.tried(), ["object_id", "digest"], "left")
    left = F.array_except(versions, F.coalesce("tried", F.array().cast("array<string>")))
    gone, failed = F.col("path").isNull(), F.coalesce("failed", F.lit(False))
    changed = ~F.col("old_digest").eqNullSafe(F.col("digest")) | (F.col("old_outcome") != "scanned")
    return (
        rows.where(~gone | (F.col("old_outcome") != "gone"))
        .select(
            "object_id",
            F.coalesce("path", "old_path").alias("path"),
            "digest",
            F.when(gone | failed, F.array()).otherwise(left).cast("array<string>").alias("rules"),
            F.when(gone, "gone").when(failed, "failed").otherwise("scanned").alias("outcome"),
            changed.alias("changed"),
        )
        .where((F.size("rules") > 0) | F.col("changed") | (F.col("outcome") == "failed"))
        .drop("changed")
    )


def _findings(inventory: DataFrame, plan: DataFrame, rules: list[Rule], snippet_chars: int, whole_statements: bool) -> DataFrame:
    """Findings of the planned rules.

    Sources that need every rule and those that need only some are scanned apart: looking for the text of all rules is most of a
    scan's work, and known sources have few rules left to try, such as a new one.
    """
    planned = plan.select((F.size("rules") == len(rules)).alias("every"), F.explode("rules").alias("version")).distinct().collect()
    parts = []
    for every in sorted({row.every for row in planned}):
        versions = {row.version for row in planned if row.every == every}
        sources = inventory.where(F.col("untried").isNull() == every)
        parts.append((sources, [r for r in rules if r.version in versions]))
    found = [code_scan.scan_inventory(*part, snippet_chars, whole_statements=whole_statements) for part in parts or [(inventory, [])]]
    return reduce(DataFrame.unionByName, found).drop("last_line")


def scan_changes(
    sources: DataFrame,
    rules: list[Rule],
    ledger: ScanLedger,
    run_id: str,
    run_ts: dt.datetime,
    *,
    max_bytes: int = code_scan.DEFAULT_MAX_BYTES,
    snippet_chars: int = code_scan.DEFAULT_SNIPPET_CHARS,
    root: str = "/",
    whole_statements: bool = False,
) -> DataFrame:
    """Try every rule on every source where it was not tried before, and append findings and ledger entries.

    Returns the entries of this scan.  Sources that cannot be read are entered as failed and come up again in
    every scan until they can be.
    """
    spark = sources.sparkSession
    work = f"{ledger.warehouse.rstrip('/')}/scan_plans/{run_id}"
    _plan(sources, rules, ledger, max_bytes, root).write.mode("overwrite").parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")
    todo = plan.where(F.size("rules") > 0).select(
        "object_id", F.col("digest").alias("planned"), F.when(F.size("rules") < len(rules), F.col("rules")).alias("untried")
    )
    # The texts to scan are written, so that entries are made for exactly what was read: a source that changes after
    # the plan waits for the next scan.
    (
        code_scan.load_sources(sources.join(todo.select("object_id"), "object_id", "left_semi"), None, max_bytes, root, with_digest=True)
        .join(todo, "object_id").where("digest = planned").drop("planned")
        .write.mode("overwrite").parquet(f"{work}/inventory")
    )
    inventory = spark.read.parquet(f"{work}/inventory")
    found = _findings(inventory, plan, rules, snippet_chars, whole_statements)
    sinks.append(sinks.stamp_run(found, TABLE, run_id, run_ts), ledger.warehouse, TABLE, time_col="modified_at")
    counts = sinks.read_back(spark, ledger.warehouse, TABLE).where(F.col("run_id") == run_id).groupBy("object_id").agg(F.count("*").alias("n"))
    read = inventory.select("object_id", F.lit(True).alias("read"))
    (
        plan.join(read, "object_id", "left").where((F.size("rules") == 0) | F.col("read")).join(counts, "object_id", "left")
        .select(
            "object_id", "path", "digest", "rules", "outcome", F.coalesce("n", F.lit(0)).alias("findings"),
            F.lit(run_id).alias("run_id"), ts_lit(run_ts).alias("run_ts"),
        )
        .write.mode("append").parquet(ledger.path)
    )
    return ledger.rows().where(F.col("run_id") == run_id)
