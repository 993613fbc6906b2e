"""Load of a text-only audit export: typed events in one table, unreadable times in another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import sinks
from ..functions import coerce
from ..operators.export import normalize_export
from ..sources.tables import path_exists

TYPED = "audit_export_typed"
QUARANTINE = "audit_export_quarantine"

# Columns whose text can fail to read, in the order they are reported.
CHECKED = ("event_time", "event_date", "request_params", "response_status")


def events_once(export: DataFrame) -> DataFrame:
    """One row per event id; of copies that differ, always the same one stays."""
    others = [c for c in export.columns if c != "event_id"]
    ids = coerce.as_str(F.col("event_id")).alias("event_id")
    return export.groupBy(ids).agg(F.min(F.struct(*others)).alias("_row")).select("event_id", "_row.*")


def judged(events: DataFrame) -> DataFrame:
    """Each event's text with ``event`` (its typed row) and ``unreadable`` (columns that hold text but no value)."""
    typed = {
        "event_time": coerce.as_timestamp(F.col("event_time")).isNotNull(),
        "event_date": coerce.as_date(F.col("event_date")).isNotNull(),
        "request_params": coerce.as_params(F.col("request_params")).isNotNull(),
        "response_status": coerce.is_number(F.col("response_status")),
    }
    bad = [F.when(F.col(c).rlike(r"(?U)\S") & ~typed[c], F.lit(c)) for c in CHECKED]
    return events.select(
        "*", typed["event_time"].alias("loaded"), F.array_compact(F.array(*bad)).alias("unreadable")
    )


def load_export(export: DataFrame, warehouse: str) -> DataFrame:
    """Add an export's events to the typed or the quarantine table; return one status row per event.

    An event with a readable time is typed, whatever else is wrong with it;
    any other keeps its text as delivered in the quarantine.  Events already in
    their table are skipped, so loading an export again, or after a stop
    halfway, adds only what is missing.
    """
    events = judged(events_once(export))
    text = events.drop("loaded", "unreadable")
    _add_new(normalize_export(text.where(events["loaded"])), warehouse, TYPED)
    _add_new(text.where(~events["loaded"]), warehouse, QUARANTINE)
    return events.select(
        "event_id", "loaded", coerce.as_timestamp(F.col("event_time")).alias("event_time"), "unreadable"
    )


def _add_new(events: DataFrame, warehouse: str, table: str) -> None:
    if path_exists(events.sparkSession, sinks.table_path(warehouse, table)):
        there = sinks.read_back(events.sparkSession, warehouse, table).select("event_id")
        events = events.join(there, "event_id", "left_anti")
    sinks.append(events, warehouse, table)
