"""Ingest queries and jobs over the raw order-API fetch log."""

from __future__ import annotations

import itertools
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import ingest as I
from cuvee.operators import landing as L
from cuvee.operators import quarantine as Q
from cuvee.schemas import ORDER_CSV_HEADER
from cuvee.session import output_dir, work_dir
from cuvee.sources.exports import read_export_text, write_order_tables
from cuvee.sources.reports import write_json_report, write_result
from cuvee.sources.tables import read_order_exports, read_table

log = logging.getLogger(__name__)


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def unwrap_pages(spark, data_dir):
    return I.unwrap_pages(pages(spark, data_dir))


def latest_order_versions(spark, data_dir):
    return I.latest_order_versions(unwrap_pages(spark, data_dir))


def _latest(spark, data_dir):
    return I.latest_versions(unwrap_pages(spark, data_dir))


def flatten_orders(spark, data_dir):
    return I.flatten_orders(_latest(spark, data_dir))


def order_change_history(spark, data_dir):
    return I.order_change_history(unwrap_pages(spark, data_dir))


def normalize_order_labels(spark, data_dir):
    return I.normalize_order_labels(_latest(spark, data_dir))


def flatten_order_lines(spark, data_dir):
    return I.flatten_order_lines(_latest(spark, data_dir))


def field_profile(spark, data_dir):
    return I.field_profile(unwrap_pages(spark, data_dir))


def ingest_checks(spark, data_dir):
    latest = _latest(spark, data_dir)
    return I.ingest_checks(I.flatten_orders(latest), I.flatten_order_lines(latest))


def charge_histogram(spark, data_dir):
    return I.charge_histogram(flatten_orders(spark, data_dir))


def write_order_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the flat order and line tables as headed CSV (overwriting) and
    return the order export read back as text."""
    out_dir = out_dir or output_dir(spark, "order_exports", data_dir)
    latest = _latest(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    orders_path, lines_path = f"{out_dir}/orders", f"{out_dir}/items"
    write_order_tables(I.flatten_orders(latest), I.flatten_order_lines(latest), orders_path, lines_path)
    latest.unpersist()
    return read_export_text(spark, orders_path, ORDER_CSV_HEADER)


def ingest_order_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: raw pages in; the flat order table and line table
    written as Parquet (overwriting); ingest checks and the shipping-charge
    histogram written as a JSON report.  Returns the flat order table."""
    out_dir = out_dir or output_dir(spark, "ingest", data_dir)
    latest = _latest(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        orders, lines = I.flatten_orders(latest), I.flatten_order_lines(latest)
        orders.write.mode("overwrite").parquet(f"{out_dir}/orders")
        lines.write.mode("overwrite").parquet(f"{out_dir}/lines")
    finally:
        latest.unpersist()
    written = spark.read.parquet(f"{out_dir}/orders")
    checks = I.ingest_checks(written, spark.read.parquet(f"{out_dir}/lines"))
    histogram = I.charge_histogram(written)
    report = checks.crossJoin(histogram.agg(F.sort_array(F.collect_list(F.struct(*histogram.columns)))
                                            .alias("charge_histogram")))
    write_json_report(report, f"{out_dir}/checks")
    row = spark.read.json(f"{out_dir}/checks").select("warn").first()
    if row is not None and row["warn"]:
        log.warning("no order has shipping above 0; shipping field probing probably failed")
    return written


def ingest_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Everything in the fetched replies that ingest leaves out or reads as 0
    or null, written as a table together with the text concerned."""
    out_dir = out_dir or output_dir(spark, "ingest_quarantine", data_dir)
    return write_result(Q.ingest_quarantine(pages(spark, data_dir)), out_dir).drop("text")


def export_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every value of the flat exports that typing reads as 0 or null, written
    as a table, with a report of their number per source and column."""
    out_dir = out_dir or output_dir(spark, "export_quarantine", data_dir)
    rejected = write_result(Q.export_quarantine(*read_order_exports(spark, data_dir)), f"{out_dir}/values")
    write_json_report(rejected.groupBy("source", "column_name").agg(F.count(F.lit(1)).alias("rejected")),
                      f"{out_dir}/report")
    return rejected


def land_order_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Follow each slice's cursors through the fetch log and store the pages
    reached, so that later jobs need no further calls.  Slices that stop at an
    unanswered cursor are written to a report."""
    out_dir, work = out_dir or output_dir(spark, "landed_pages", data_dir), work_dir(spark, "cursor_walk")
    steps = itertools.count()

    def store(table: DataFrame) -> DataFrame:
        return write_result(table, f"{work}/{next(steps)}")

    fetched = pages(spark, data_dir)
    answers = store(L.replies(fetched))
    reached = L.walk_cursors(answers, store)
    broken = write_result(L.broken_walks(answers, reached), f"{out_dir}/broken_slices")
    if not broken.isEmpty():
        log.warning("some slices stop at a cursor without a successful reply; see %s/broken_slices", out_dir)
    return write_result(L.landed_pages(fetched, answers, reached), f"{out_dir}/pages")
