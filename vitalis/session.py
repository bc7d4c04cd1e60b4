"""Session settings and the shared work folder used for published tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts with try_* where a
# value may be unreadable, and adaptive execution so that joins against small
# aggregates are turned into broadcasts from runtime sizes, not guesses.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vitalis") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, submit with spark-submit and let the cluster manager pick
    the master; this helper is meant for local runs and tests.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage that every
    executor can reach; it is used as is. A local session without one gets a
    fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vitalis jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitalis-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for published tables under the shared checkpoint folder.

    Every call gives a new folder, so tables that an earlier call returned stay
    readable; without ``fresh`` the same name gives the same folder.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{root}/vitalis/{name}{suffix}"
