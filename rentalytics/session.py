"""Session settings and the shared work folder used for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rentalytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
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


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, landed tables and stream sinks of the jobs go below it. On a
    cluster the setting must be given (a machine-local folder would be lost with
    its executor). Only a local-mode session without the setting gets a fresh
    temporary folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: give the cluster a shared folder "
                "for checkpoints and job outputs")
        root = tempfile.mkdtemp(prefix="rentalytics-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write a result to the shared folder and read it again.

    This cuts the lineage: later steps survive the loss of an executor without
    repeating the work, and values such as row numbers stay as they were written.
    Tables whose rows take megabytes need a limit of ``rows_per_file``: a task that reads
    them holds thousands of rows of one file at a time.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each SQL job as soon as it ends.

    Otherwise they stay until the driver's next garbage collection, so jobs that shuffle the
    rows again and again fill the disk. The setting is the session's, so threads belong inside.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
