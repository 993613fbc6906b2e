"""Per-principal behaviour profiles and daily departure scores.

Each principal's calls are described by features: the service, the action,
the egress category of egress actions, and the direction of external-path
lineage events they create.  Training days (before ``score_since``) give the
principal's normal feature mix, smoothed so unseen features keep a small
probability.  Every day is scored by its surprise: the average number of
bits per event under that mix.  A training day is scored against the mix of
the other training days (leave-one-out), so training surprises are honest;
their mean and spread per principal turn a scored day's surprise into a
z-score.

All steps are aggregations and equi-joins on (principal, feature); the
log itself is grouped once, so a hot principal is one group per day and
feature, not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import as_date, utc_date
from .audit import EGRESS_ACTIONS, category_of
from .lineage import external_rows


def audit_features(audit: DataFrame) -> DataFrame:
    """(principal, day, feature) per audit call; callers without e-mail are skipped."""
    email = F.col("user_identity.email")
    action = F.col("action_name")
    feats = F.array(
        F.concat(F.lit("service:"), F.coalesce(F.col("service_name"), F.lit(""))),
        F.concat(F.lit("action:"), F.coalesce(action, F.lit(""))),
        F.when(action.isin(*EGRESS_ACTIONS), F.concat(F.lit("category:"), category_of(action))),
    )
    return audit.where(email.isNotNull() & (email != "")).select(
        email.alias("principal"),
        F.col("event_date").alias("day"),
        F.explode(F.filter(feats, lambda f: f.isNotNull())).alias("feature"),
    )


def lineage_features(lineage: DataFrame) -> DataFrame:
    """(principal, day, feature) per external lineage event, by direction."""
    rows = external_rows(lineage, None).where(
        F.col("created_by").isNotNull() & (F.col("created_by") != "")
    )
    direction = F.when(
        F.coalesce(F.col("target_type") == "PATH", F.lit(False)), "write_external"
    ).otherwise("read_external")
    return rows.select(
        F.col("created_by").alias("principal"),
        utc_date("event_time").alias("day"),
        F.concat(F.lit("lineage:"), direction).alias("feature"),
    )


def score_days(
    features: DataFrame,
    score_since: dt.date | str,
    alpha: float = 1.0,
    threshold: float = 3.0,
) -> DataFrame:
    """Daily surprise of each principal's feature mix against its profile.

    Returns one row per principal and day: events, surprise (bits per event),
    the principal's training mean and spread of surprise, z-score, features
    never seen in the other training days, and an anomaly flag (a scored day
    whose z-score exceeds ``threshold``).
    """
    since = as_date(score_since)
    daily = features.groupBy("principal", "day", "feature").agg(F.count(F.lit(1)).alias("n"))
    train = daily.where(F.col("day") < F.lit(since))
    profile = train.groupBy("principal", "feature").agg(F.sum("n").alias("c"))
    totals = profile.groupBy("principal").agg(
        F.sum("c").alias("total"), F.count(F.lit(1)).alias("vocab")
    )
    joined = daily.join(profile, ["principal", "feature"], "left").join(totals, "principal", "left")
    is_train = F.col("day") < F.lit(since)
    own = F.when(is_train, F.col("n")).otherwise(F.lit(0))
    c = F.coalesce(F.col("c"), F.lit(0)) - own
    day_events = F.sum("n").over(_day_window())
    total = F.coalesce(F.col("total"), F.lit(0)) - F.when(is_train, day_events).otherwise(F.lit(0))
    vocab = F.coalesce(F.col("vocab"), F.lit(0)) + 1
    prob = (c + F.lit(alpha)) / (total + F.lit(alpha) * vocab)
    per_feature = joined.select(
        "principal",
        "day",
        "feature",
        "n",
        (-F.col("n") * F.log2(prob)).alias("bits"),
        (c <= 0).alias("unseen"),
    )
    per_day = per_feature.groupBy("principal", "day").agg(
        F.sum("n").alias("events"),
        (F.sum("bits") / F.sum("n")).alias("surprise"),
        F.array_sort(F.collect_list(F.when(F.col("unseen"), F.col("feature")))).alias("new_features"),
    )
    baseline = (
        per_day.where(F.col("day") < F.lit(since))
        .groupBy("principal")
        .agg(
            F.avg("surprise").alias("baseline_mean"),
            F.coalesce(F.stddev_samp("surprise"), F.lit(0.0)).alias("baseline_stddev"),
            F.count(F.lit(1)).alias("training_days"),
        )
    )
    scored = per_day.join(baseline, "principal", "left")
    sd = F.coalesce(F.col("baseline_stddev"), F.lit(0.0))
    z = F.when(sd > 0, (F.col("surprise") - F.col("baseline_mean")) / sd).otherwise(F.lit(0.0))
    return scored.select(
        F.col("principal").alias("email"),
        F.col("day").alias("event_date"),
        (F.col("day") >= F.lit(since)).alias("scored"),
        "events",
        "surprise",
        F.coalesce(F.col("baseline_mean"), F.lit(0.0)).alias("baseline_mean"),
        sd.alias("baseline_stddev"),
        F.coalesce(F.col("training_days"), F.lit(0)).alias("training_days"),
        z.alias("zscore"),
        "new_features",
        ((F.col("day") >= F.lit(since)) & (z > F.lit(threshold))).alias("is_anomalous"),
    )


def _day_window() -> Window:
    return Window.partitionBy("principal", "day")


def principal_anomalies(
    audit: DataFrame,
    lineage: DataFrame,
    score_since: dt.date | str,
    alpha: float = 1.0,
    threshold: float = 3.0,
) -> DataFrame:
    """Scored days of every principal from audit calls and external lineage."""
    feats = audit_features(audit).unionByName(lineage_features(lineage))
    return score_days(feats, score_since, alpha, threshold).where(F.col("scored")).drop("scored")
