"""Report and snapshot sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.sources.versions import current_state, new_name, switch_state


def write_result(result: DataFrame, path: str) -> DataFrame:
    """Write a job's result rows as parquet at ``path``, replacing earlier
    output, and return them read back.

    The caller gets a durable table with no lineage into the job's cached
    inputs, so the job can release its caches before returning and the
    result is not recomputed when it is read.
    """
    result.write.mode("overwrite").parquet(path)
    return result.sparkSession.read.parquet(path)


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row nested report as a single JSON document, replacing
    any earlier report at ``path``.  Null fields are kept as JSON null."""
    (report.coalesce(1).write.mode("overwrite")
     .option("ignoreNullFields", "false").json(path))


def publish_snapshot(document: DataFrame, path: str, dry_run: bool = False) -> None:
    """Publish a one-row snapshot document as JSON under ``path``.  Null
    measures are written as JSON null.  A dry run computes the document but
    writes nothing.

    The document gets a folder of its own and counts from the moment it is
    complete; until then readers find the one before it.
    """
    if dry_run:
        document.collect()
        return
    version = new_name("snapshot")
    write_json_report(document, f"{path}/{version}")
    switch_state(document.sparkSession, path, [version])


def read_snapshot(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The snapshot document published last under ``path``."""
    published = current_state(spark, path)
    if not published:
        raise FileNotFoundError(f"no snapshot is published under {path}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.json(f"{path}/{published[0]}")
