"""The fetch log as a stream, and a standing table of order versions.

Each batch or fetch run adds one part holding its latest version of every
order it names, so the cost of a merge follows the new data, not the history.
The table is the latest version over all parts, taken when it is read.  That is
a maximum per order: parts may arrive late, in any grouping, or twice, and an
order's lines always belong to the version of its header.

Parts are kept in size tiers.  Once a tier has ``TIER_PARTS`` parts they are
merged into one of the next tier, so a table of n batches has a number of parts
in line with log n, and a version is rewritten once per tier.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators.ingest import latest_versions, unwrap_pages
from cuvee.schemas import API_PAGES_SCHEMA
from cuvee.session import file_status
from cuvee.sources.versions import current_state, new_name, switch_state

VERSIONS = "order_id string, page_id long, fetched_at timestamp, position int, doc string"
PAGES = "page_id long, fetch_run long"
TIER_PARTS = 8


def read_page_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Fetch-log pages as a stream, up to ``max_files_per_trigger`` files per
    micro-batch.  ``source`` is a folder of Parquet files or one such file."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    status = file_status(spark, source)
    if status is not None and status.isFile():
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _parts(spark: SparkSession, table_dir: str, names: list[str], what: str, schema: str) -> DataFrame:
    paths = [f"{table_dir}/{name}/{what}" for name in names]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_part(pages: DataFrame, table_dir: str) -> None:
    """Add the order versions of some pages as one part, then merge full tiers.
    Adding pages again changes nothing in the table."""
    spark, part = pages.sparkSession, new_name("tier-0")
    latest_versions(unwrap_pages(pages)).drop("n_versions").write.parquet(f"{table_dir}/{part}/versions")
    pages.select("page_id", "fetch_run").write.parquet(f"{table_dir}/{part}/pages")
    switch_state(spark, table_dir, [*current_state(spark, table_dir), part])
    merge_tiers(spark, table_dir)


def merge_tiers(spark: SparkSession, table_dir: str) -> None:
    """Merge the parts of every full tier.  The old parts hold until the merged
    one is complete."""
    while True:
        parts, tiers = current_state(spark, table_dir), defaultdict(list)
        for part in parts:
            tiers[int(part.split("-")[1])].append(part)
        full = min((tier for tier, held in tiers.items() if len(held) >= TIER_PARTS), default=None)
        if full is None:
            return
        old, merged = tiers[full], new_name(f"tier-{full + 1}")
        latest_versions(_parts(spark, table_dir, old, "versions", VERSIONS)).drop("n_versions").write.parquet(f"{table_dir}/{merged}/versions")
        _parts(spark, table_dir, old, "pages", PAGES).distinct().write.parquet(f"{table_dir}/{merged}/pages")
        switch_state(spark, table_dir, [*[part for part in parts if part not in old], merged])


def merged_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pages that the table has taken in."""
    return _parts(spark, table_dir, current_state(spark, table_dir), "pages", PAGES)


def standing_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every order over all valid parts."""
    return latest_versions(_parts(spark, table_dir, current_state(spark, table_dir), "versions", VERSIONS))


def run_stream(page_stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
               processing_time: str = "15 minutes"):
    """Add each micro-batch to the table.  With ``available_now`` the stream
    stops once it has read what is there, else it looks again every
    ``processing_time``."""
    writer = page_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda pages, _: add_part(pages, table_dir))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
