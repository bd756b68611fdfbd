"""Scorecard view state: the latest present value of each snapshot section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import jsonpaths as J
from cuvee.schemas import SNAPSHOT_LOG_SCHEMA

SECTIONS = ("audiences", "sku", "channel", "daily", "totals")


def section_versions(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot, section) where the section is present and not
    JSON null; an empty object counts as present."""
    c = F.col
    v = F.try_parse_json("body")
    parsed = snapshots.select("snapshot_id", "generated_at", v.alias("_v"))
    entries = F.array(*[F.struct(F.lit(s).alias("section"), J.get(c("_v"), s).alias("value"))
                        for s in SECTIONS])
    exploded = parsed.select("snapshot_id", "generated_at", F.inline(entries))
    return exploded.filter(c("value").isNotNull() & ~F.is_variant_null("value")).select(
        "section", "snapshot_id", "generated_at", F.to_json("value").alias("value"))


def latest_sections(versions: DataFrame) -> DataFrame:
    """Latest version per section (greatest generated_at, then snapshot id)."""
    c = F.col
    kept = F.max_by(F.struct("snapshot_id", "generated_at", "value"), F.struct("generated_at", "snapshot_id"))
    return versions.groupBy("section").agg(kept.alias("_k")).select(
        "section", "_k.snapshot_id", "_k.generated_at", "_k.value")


def latest_snapshot_state(snapshots: DataFrame) -> DataFrame:
    """Always five rows; a section never present has nulls."""
    spine = snapshots.sparkSession.createDataFrame([(s,) for s in SECTIONS], "section string")
    return spine.join(latest_sections(section_versions(snapshots)), "section", "left").select(
        "section", "snapshot_id", "generated_at", "value")


def latest_snapshot_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from cuvee.sources.tables import read_table
    return latest_snapshot_state(read_table(spark, data_dir, "snapshot_log"))


def start_snapshot_state_stream(spark: SparkSession, source: str, checkpoint: str, query_name: str,
                                file_glob: str | None = None, available_now: bool = True):
    """The same state kept by a streaming aggregation over snapshot files,
    published in complete mode to an in-memory table named ``query_name``."""
    stream = spark.readStream.schema(SNAPSHOT_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
    if file_glob:
        stream = stream.option("pathGlobFilter", file_glob)
    state = latest_sections(section_versions(stream.parquet(source)))
    writer = (state.writeStream.outputMode("complete").format("memory").queryName(query_name)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
