"""Session helpers: UTC time zone and the shared folder for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Audit and lineage times are instants and every date in the detectors is a
    UTC date, so rendering and date extraction must not follow the host zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts there.  The
    setting is read from the session; only a local-mode session without one
    gets a fresh private folder (and the setting is recorded so later calls
    agree).  On a cluster an unset folder is an error, because a machine-local
    temporary folder is not visible to executors.
    """
    conf = spark.sparkContext.getConf()
    value = spark.conf.get(CHECKPOINT_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster"
        )
    value = tempfile.mkdtemp(prefix="spillway-")
    spark.sparkContext.setCheckpointDir(value)
    spark.conf.set(CHECKPOINT_CONF, value)
    return value


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
