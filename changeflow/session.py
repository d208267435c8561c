"""Session settings and the shared working folder.

Jobs that write tables (targets, quarantine, changelogs, stream checkpoints)
need a folder every executor can reach. A cluster names it in
``spark.checkpoint.dir``; that setting is read from the session and only set
here when it is missing on a local master (tests, single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings a replication job relies on: UTC session time so that timestamp
# output does not depend on the machine, and AQE so that shuffle partition
# counts and skewed partitions are re-planned from runtime statistics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

# Planner settings the jobs need on any session. Constraint propagation
# infers filters from every aliased expression of a projection; for the wide,
# rule-per-column projections of replication its cost grows combinatorially
# while it finds nothing useful, so it is switched off unless the user set it.
PLANNER_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply :data:`PLANNER_CONF` where the session does not set the key."""
    for key, value in PLANNER_CONF.items():
        if spark.conf.get(key, None) in (None, "true") and not _user_set(spark, key):
            spark.conf.set(key, value)
    return spark


def _user_set(spark: SparkSession, key: str) -> bool:
    return spark.sparkContext.getConf().contains(key)


def build_session(master: str = "local[*]", app_name: str = "changeflow",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, from ``spark.checkpoint.dir``.

    On a local master without the setting a fresh folder is made and set, so
    that local runs behave like a cluster run. On any other master the setting
    is required.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="changeflow-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    folder = f"{base}/changeflow-runs/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder
