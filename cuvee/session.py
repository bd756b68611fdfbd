"""Spark session settings the operators are written against."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs: UTC session clock (all instants are
# compared as UTC), adaptive execution for join strategy and skew handling,
# shuffle partitions sized by the caller, and order documents that repeat a key
# (the last value counts).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "cuvee",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, from ``spark.checkpoint.dir``.

    Where it is unset, a local session uses its warehouse folder; a cluster
    has no safe default, so the job stops.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cuvee_work"
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for intermediate tables under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of a file or folder, or None where nothing is."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(where) if files.exists(where) else None


def job_dir(spark: SparkSession, name: str, data_dir: str, table: str | None = None) -> str:
    """The lasting folder of one job over one data folder, where a stopped job
    finds its progress.  If ``table`` is a single file, a rewritten file counts
    as other data."""
    status = file_status(spark, f"{data_dir.rstrip('/')}/{table}.parquet") if table else None
    version = status.getModificationTime() if status and status.isFile() else ""
    key = hashlib.sha256(f"{data_dir.rstrip('/')} {version}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/{name}-{key}"


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where the next run of a job writes: of two places the one written longer
    ago.  Each run so replaces older output, while what the last run returned
    can still be read."""
    slots = [f"{job_dir(spark, name, data_dir)}/{slot}" for slot in ("a", "b")]
    ages = [(status.getModificationTime() if (status := file_status(spark, slot)) else 0, slot) for slot in slots]
    return min(ages)[1]
