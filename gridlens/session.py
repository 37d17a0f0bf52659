"""Session settings the library relies on.

All calendar parts (dates, hours, weekdays) are defined in UTC, so the session
time zone is pinned to UTC before any plan is built.  ANSI mode stays on; the
operators use ``try_*`` functions wherever a value may be invalid.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (plans resolve zones when built)."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


PLANNED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def ensure_measured_broadcasts(spark: SparkSession, planned: str = "256KB") -> SparkSession:
    """Broadcast by the size that a table has in memory, once it is known at run time.

    Before that, Spark goes by the size of the files.  JSON bodies and Parquet tables grow by thirty times
    and more when they are read, so only files up to ``planned`` are broadcast on that estimate.  A session
    that sets the run-time limit itself, or that turns broadcasts off, keeps its settings.
    """
    limit = spark.conf.get(PLANNED_BROADCAST)
    if spark.conf.get(MEASURED_BROADCAST, None) is None and not limit.startswith("-"):
        spark.conf.set(MEASURED_BROADCAST, limit)
        spark.conf.set(PLANNED_BROADCAST, planned)
    return spark


def build_session(app: str = "gridlens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the operators assume.

    Adaptive execution is on so that shuffle partitions are coalesced and
    skewed joins are split at run time; the UI server is off.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder there; the fallback is only used where the
    setting is unset (tests and local runs), and is then registered on the
    session so that ``DataFrame.checkpoint`` writes to the same place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if fallback is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is unset; a cluster must name a shared folder there")
        # Single-machine session: a private scratch folder is shared by all of its tasks.
        fallback = tempfile.mkdtemp(prefix="gridlens-checkpoints-")
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write has ended."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
