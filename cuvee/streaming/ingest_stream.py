"""Continuous ingest: the fetch log in, standing order and line tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.operators.ingest import flatten_order_lines, flatten_orders
from cuvee.session import job_dir
from cuvee.streaming.pages import read_page_stream, run_stream, standing_versions


def standing_tables(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """The order table (one row per order id) and the line table, both from
    each order's latest version."""
    latest = standing_versions(spark, table_dir)
    return flatten_orders(latest), flatten_order_lines(latest)


def stream_ingest_pages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run the ingest stream over the fetch log of ``data_dir`` until it has
    read everything new, and return the standing order table.  A later call
    goes on where this one stopped."""
    work = work or job_dir(spark, "stream_ingest", data_dir, "api_pages")
    pages = read_page_stream(spark, f"{data_dir.rstrip('/')}/api_pages.parquet")
    run_stream(pages, f"{work}/versions", f"{work}/checkpoint").awaitTermination()
    return standing_tables(spark, f"{work}/versions")[0]
