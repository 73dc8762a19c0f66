"""Session settings the jobs are written for, and where they keep scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime join and partition
# re-planning, skew splitting), ANSI casts, and UTC as the zone of all dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "spokewise",
                  shuffle_partitions: int | None = None, shuffle_partitions_upper: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session configured as the jobs expect.

    On a cluster leave ``master`` unset so spark-submit decides it.
    ``shuffle_partitions_upper`` starts every shuffle with that many partitions
    and lets adaptive execution merge them down to about 64 MB each; size it for
    the largest shuffle (input bytes / 128 MB), since adaptive execution merges
    partitions but does not split them outside skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if shuffle_partitions_upper:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(shuffle_partitions_upper))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staging tables, targets, landed feeds and streaming checkpoints live below it,
    so a lost executor or a restarted job finds them again. Only a local-mode
    session without that setting gets a fresh private folder, registered back
    into the session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    context_dir = spark.sparkContext.getCheckpointDir()
    if configured and not context_dir:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or context_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="spokewise-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/spokewise/{job}/{uuid.uuid4().hex}"
