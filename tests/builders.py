"""Small made-up input tables in the monitored schemas (all values invented)."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

AUDIT_SCHEMA = (
    "event_id string, event_time timestamp, event_date date, "
    "user_identity struct<email:string,subject_name:string>, service_name string, action_name string, "
    "source_ip_address string, user_agent string, request_id string, request_params map<string,string>"
)

LINEAGE_SCHEMA = (
    "event_time timestamp, event_date date, created_by string, entity_type string, entity_id string, "
    "source_type string, source_path string, source_table_full_name string, "
    "target_type string, target_path string, target_table_full_name string"
)


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=UTC)


def audit_row(eid, when, email="a@example.org", service="workspace", action="workspaceExport", params=None,
              ip="192.0.2.1", agent="cli", request_id=None):
    return (eid, when, when.date(), None if email is ... else {"email": email, "subject_name": None},
            service, action, ip, agent, request_id or f"req-{eid}", params)


def audit_df(spark, rows):
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def lineage_row(when, created_by="u@example.org", st=None, sp=None, stn=None, tt=None, tp=None, ttn=None,
                entity_type="JOB", entity_id="j1"):
    return (when, when.date(), created_by, entity_type, entity_id, st, sp, stn, tt, tp, ttn)


def lineage_df(spark, rows):
    return spark.createDataFrame(rows, LINEAGE_SCHEMA)
