"""A standing order table merged one fetch run at a time, restartable.

Every run becomes one part of the table (see ``pages``).  The table records the
pages it has taken in, so a restarted job takes up exactly what is missing: late
runs, and late pages of runs that it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.ingest import flatten_orders
from cuvee.session import job_dir
from cuvee.sources.tables import read_table
from cuvee.streaming.pages import add_part, merged_pages, standing_versions


def merged_runs(spark: SparkSession, table_dir: str) -> list[int]:
    """Fetch runs of which the table has pages."""
    return sorted(row.fetch_run for row in merged_pages(spark, table_dir).select("fetch_run").distinct().collect())


def merge_run(pages: DataFrame, run: int, table_dir: str) -> None:
    add_part(pages.filter(F.col("fetch_run") == run), table_dir)


def upsert_runs(spark: SparkSession, pages: DataFrame, table_dir: str, stop_after: int | None = None) -> None:
    """Merge the pages that the table has not taken in, run by run in ascending
    order, at most ``stop_after`` runs (to stop a job part way and resume it
    later)."""
    missing = pages.join(merged_pages(spark, table_dir).select("page_id"), "page_id", "left_anti").select(*pages.columns)
    for row in missing.select("fetch_run").distinct().orderBy("fetch_run").collect()[:stop_after]:
        merge_run(missing, row.fetch_run, table_dir)


def order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return flatten_orders(standing_versions(spark, table_dir))


def upsert_order_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge every new fetch run of the fetch log of ``data_dir`` into a
    standing order table and return the flat order table."""
    table_dir = table_dir or job_dir(spark, "order_history", data_dir, "api_pages")
    upsert_runs(spark, read_table(spark, data_dir, "api_pages"), table_dir)
    return order_table(spark, table_dir)
