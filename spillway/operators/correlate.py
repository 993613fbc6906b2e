"""Cross-surface correlation: credential vends followed by external lineage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .audit import CATEGORIES, CREDENTIAL_ACTIONS
from .lineage import egress_columns, external_rows


def credential_then_external(
    audit: DataFrame, lineage: DataFrame, window: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Pairs of a credential vend and the same principal's external lineage event
    within ``window`` after it (both ends included).

    A band join on time: both sides are keyed by (principal, time bucket of
    width ``window``); a vend is offered to its own bucket and the next one,
    which together cover its whole window, and each lineage row sits in
    exactly one bucket, so every pair is produced once.  The bucket splits a
    principal that vends all day (a service account) into many join keys
    instead of one hot key, and no pair outside the window is ever formed.
    """
    width = int(window.total_seconds() * 1_000_000)
    if width <= 0:
        raise ValueError("window must be positive")
    email = F.col("user_identity.email")
    vends = (
        audit.where(F.col("action_name").isin(*CREDENTIAL_ACTIONS))
        .where(email.isNotNull() & (email != ""))
        .select(
            email.alias("email"),
            F.col("event_time").alias("vend_time"),
            F.col("action_name").alias("vend_action"),
            "request_id",
        )
        .withColumn("_b0", F.floor(F.unix_micros("vend_time") / F.lit(width)))
        .withColumn("v_bucket", F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)))
        .drop("_b0")
    )
    events = external_rows(lineage, None).select(
        F.col("created_by").alias("creator"),
        F.col("event_time").alias("lineage_time"),
        F.floor(F.unix_micros("event_time") / F.lit(width)).alias("l_bucket"),
        *egress_columns(),
    )
    end = F.timestamp_micros(F.unix_micros(vends["vend_time"]) + F.lit(width))
    cond = (
        (vends["email"] == events["creator"])
        & (vends["v_bucket"] == events["l_bucket"])
        & (events["lineage_time"] >= vends["vend_time"])
        & (events["lineage_time"] <= end)
    )
    return vends.join(events, cond).select(
        "email",
        "vend_time",
        "vend_action",
        "request_id",
        "lineage_time",
        "direction",
        "source",
        "target",
    )


def user_summary(audit_egress: DataFrame, lineage_egress: DataFrame) -> DataFrame:
    """Per printed principal: egress events by category and external lineage
    reads and writes.  Both inputs are tagged, unioned and grouped once."""
    kinds = list(CATEGORIES) + ["lineage_write_external", "lineage_read_external"]
    tagged = audit_egress.select("email", F.col("category").alias("kind")).unionByName(
        lineage_egress.select(
            "email", F.concat(F.lit("lineage_"), F.col("direction")).alias("kind")
        )
    )
    return tagged.groupBy("email").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in kinds]
    )
