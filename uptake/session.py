"""Spark session and storage-location helpers shared by every job.

Jobs never invent machine-local folders on a cluster: anything they write
(landing tables, staged merges, stream checkpoints) goes under the shared
folder named by ``spark.checkpoint.dir``.  Only a local-mode session with no
such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics, adaptive execution
# (partition coalescing, skew splitting for joins and rebalanced writes),
# parquet timestamps written with min/max statistics so range filters prune.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sized_shuffle_partitions(input_bytes: int, cores: int, target_bytes: int = 256 << 20) -> int:
    """Initial shuffle partitions for jobs reading about ``input_bytes``: enough
    that each holds about ``target_bytes`` before adaptive execution merges
    small ones, and at least three per core."""
    return max(3 * cores, -(-input_bytes // target_bytes))


def create_session(master: str | None = None, app_name: str = "uptake",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session configured for the jobs in this package.

    On a cluster pass ``shuffle_partitions=sized_shuffle_partitions(...)`` for
    the data size at hand (100 TB over 1,000 executors is on the order of
    400,000 initial partitions, coalesced at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a new temporary folder (and the setting is filled in); a cluster
    session must name one, since executors cannot share a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="uptake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/uptake/{job}-{uuid.uuid4().hex[:12]}"
