"""Session construction and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "corelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with UTC time and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All time arithmetic in this library is UTC; its files and shuffles are read in small parts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    bound_task_reads(spark)


def bound_task_reads(spark: SparkSession) -> None:
    """Keep the memory of a task the same however many samples there are.

    Samples take about 12 bytes each in a shuffle, but hundreds in a sort or an aggregate.
    By default Spark merges up to 64 MB of shuffled data into one task, which then
    holds gigabytes; 4 MB are some 300,000 samples.  The same holds for files, of which
    Spark gives up to 128 MB to a task: 16 MB are about a million samples.  Small parts are
    merged but never cut, so ``spread_shuffles`` makes more of them for larger tables.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    _shuffle_parts(spark, 400)


def _shuffle_parts(spark: SparkSession, least: int) -> None:
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(setting, None) or 0) < least:
        spark.conf.set(setting, str(least))


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Cut shuffles into at least one part for every 2 MB of the files at ``path``, which may be a pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = store.globStatus(hpath) or []
    _shuffle_parts(spark, sum(store.getContentSummary(f.getPath()).getLength() for f in found) >> 21)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of the jobs that run within are deleted as soon as each job ends.

    Otherwise they stay until the driver happens to collect its garbage, and the files of a
    long chain of stored steps pile up.  For tables that are computed once and read from
    where they were stored: one that is computed again shuffles again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only when neither is set and the master is local, as in a
    local run, a fresh local folder is created and registered; on a cluster a
    machine-local folder would not survive a lost executor, so an unset
    setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one job run."""
    return f"{shared_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
