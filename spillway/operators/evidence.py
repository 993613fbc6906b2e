"""Evidence across surfaces: storage named in code against lineage, and case files per principal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.urls import storage_location
from .audit import egress_rows, printed_email
from .code_scan import owner_of
from .lineage import egress_columns, external_rows, external_sides, principal

# Schemes of cloud storage links, each with the name it is compared under.
STORAGE_SCHEMES = {
    "s3": "s3", "s3a": "s3", "s3n": "s3", "gs": "gs",
    "abfs": "abfss", "abfss": "abfss", "wasb": "wasbs", "wasbs": "wasbs",
}

# A link's scheme and the storage it names, up to the first '/', white space, quote, comma or closing bracket.
# Looking ahead leaves a link inside another's text to be found as well.
STORAGE_LINK = rf"(?U)(?<!\w)(?=((?:{'|'.join(STORAGE_SCHEMES)})://[^/\s'\"`,)\]>]+))\w"


def same_scheme(location: Column) -> Column:
    """A location with its scheme under the name that all clients' spellings share."""
    names = F.create_map(*(F.lit(x) for pair in STORAGE_SCHEMES.items() for x in pair))
    scheme = F.substring_index(location, "://", 1)
    known = F.try_element_at(names, scheme)
    return F.when(location.contains("://") & known.isNotNull(), F.concat(known, F.substr(location, F.length(scheme) + 1))).otherwise(location)


def storage_leads(lines: DataFrame, lineage: DataFrame) -> DataFrame:
    """Storage locations that notebooks name, with the lineage events that touched them.

    ``lines`` are source lines with object_id, path and line.  One row per notebook and location: lines naming
    it, distinct lineage records that read or wrote it, those created by the notebook's owner, and the latest.
    Null ``line``s name nothing; notebooks outside owners' folders have no owner events.

    Lineage is reduced to one row per location and creator before it meets the notebooks, so a location that
    a third of all events touch costs the join no more than its creators.
    """
    found = F.regexp_extract_all("line", F.lit(STORAGE_LINK), 1)
    named = lines.select(
        "object_id", owner_of(F.col("path")).alias("owner"), F.explode(F.array_distinct(F.transform(found, same_scheme))).alias("location")
    )
    leads = named.groupBy("object_id", "location").agg(F.count(F.lit(1)).alias("lines"), F.max("owner").alias("owner"))
    sides = external_sides(lineage.withColumn("entity_id", F.struct("record_id", "created_by")))
    events = sides.select(
        same_scheme(storage_location(F.col("path"))).alias("location"), "entity_id.record_id", "entity_id.created_by", "event_time"
    )
    records = events.groupBy("location", "record_id").agg(F.max("event_time").alias("at"), F.collect_set("created_by").alias("creators"))
    total = records.groupBy("location").agg(F.count("record_id").alias("events"), F.max("at").alias("last_seen"))
    own = records.select("location", "record_id", F.explode("creators").alias("owner")).groupBy("location", "owner").agg(
        F.count("record_id").alias("owner_events")
    )
    return leads.join(total, "location", "left").join(own, ["location", "owner"], "left").select(
        "object_id",
        "location",
        "lines",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("owner_events", F.lit(0)).cast("long").alias("owner_events"),
        "last_seen",
    )


def person(name: Column) -> Column:
    """A principal's address however it was written: trimmed and lower-cased, blank and null as 'unknown'."""
    bare = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(F.nullif(bare, F.lit("")), F.lit("unknown"))


def evidence(audit: DataFrame, lineage: DataFrame, findings: DataFrame) -> DataFrame:
    """Egress calls, external lineage and code findings as one table, one row per surface and evidence_id.

    Of several rows with one id the least counts, so that the order of deliveries never shows.

    ``findings`` carry their ``rule_id``.  Columns: principal, event_time, surface, evidence_id, what, location.
    """
    calls = egress_rows(audit, None).select(
        person(printed_email(F.col("user_identity.email"))).alias("principal"),
        "event_time",
        F.lit("audit").alias("surface"),
        F.col("event_id").alias("evidence_id"),
        F.col("action_name").alias("what"),
        F.coalesce("source_ip_address", F.lit("")).alias("location"),
    )
    moves = external_rows(lineage, None).select(
        "event_time", "record_id", person(principal(F.col("created_by"))).alias("principal"), *egress_columns()
    )
    moves = moves.select(
        "principal",
        "event_time",
        F.lit("lineage").alias("surface"),
        F.col("record_id").alias("evidence_id"),
        F.col("direction").alias("what"),
        F.when(F.col("direction") == "write_external", F.col("target")).otherwise(F.col("source")).alias("location"),
    )
    code = findings.select(
        person(owner_of(F.col("path"))).alias("principal"),
        F.col("modified_at").alias("event_time"),
        F.lit("notebooks").alias("surface"),
        F.concat_ws(":", "object_id", "line_no", "rule_id").alias("evidence_id"),
        F.col("pattern_name").alias("what"),
        F.col("path").alias("location"),
    )
    pieces = calls.unionByName(moves).unionByName(code)
    once = pieces.groupBy("surface", "evidence_id").agg(F.min(F.struct("event_time", "principal", "what", "location")).alias("piece"))
    return once.select("piece.principal", "piece.event_time", "surface", "evidence_id", "piece.what", "piece.location")


def in_time_order(pieces: DataFrame) -> DataFrame:
    """Number each principal's pieces by time as ``place``: equal times share one, null is later than all.

    Pieces are ranked within a day, and the days' counts are added up over each principal's history.  So no
    task sorts the whole history of a principal who has a third of all pieces.  ``pieces`` are read twice.
    """
    day = F.to_date("event_time")
    days = pieces.groupBy(F.col("principal").alias("_principal"), day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_principal").orderBy(F.col("_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("_principal", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_day = F.rank().over(Window.partitionBy("principal", day).orderBy("event_time"))
    ranked = pieces.withColumn("_rank", in_day)
    placed = ranked.join(before, (F.col("principal") == F.col("_principal")) & day.eqNullSafe(F.col("_day")))
    return placed.select(
        "principal", (F.col("_before") + F.col("_rank")).alias("place"), "event_time", "surface", "evidence_id", "what", "location"
    )


CASE_BUCKETS = 64


def _bucket(name: Column) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(CASE_BUCKETS)).cast("int")


def write_case_files(pieces: DataFrame, folder: str) -> None:
    """Store the pieces of evidence in time order, in folders by a hash of the principal and sorted within each file.

    The pieces are stored first under ``folder``, since ordering them takes two readings.
    """
    pieces.write.parquet(f"{folder}/evidence")
    timeline = in_time_order(pieces.sparkSession.read.parquet(f"{folder}/evidence"))
    # Days spread one busy principal's rows over several tasks and files.
    dealt = timeline.withColumn("bucket", _bucket(F.col("principal"))).repartition("bucket", F.to_date("event_time"))
    dealt.sortWithinPartitions("bucket", "principal", "place").write.partitionBy("bucket").parquet(f"{folder}/cases")


def read_case_files(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """The stored timelines, or one principal's; that reads one folder, and in it only row groups that can hold the name."""
    rows = spark.read.parquet(f"{folder}/cases")
    if name is not None:
        one = person(F.lit(name))
        rows = rows.where((F.col("bucket") == _bucket(one)) & (F.col("principal") == one))
    return rows.drop("bucket")
