"""Featured-magnum basket queries and the basket report job.

Window defaults: local dates 2026-08-14 to 2026-09-01 (exclusive) at a fixed
UTC-7 clock; featured vintage 2014.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.localtime import local_midnight
from cuvee.operators import basket as B
from cuvee.operators.common import with_wanted_keys
from cuvee.operators.model import coerce_orders, distinct_lines, distinct_rows, paid_near
from cuvee.session import output_dir
from cuvee.sources.reports import write_json_report, write_result
from cuvee.sources.tables import read_table


@dataclass(frozen=True)
class BasketParams:
    start: dt.date = dt.date(2026, 8, 14)
    end: dt.date = dt.date(2026, 9, 1)
    utc_offset: float = -7
    vintage: str | None = "2014"


class Basket:
    """The shared frames of one basket analysis."""

    def __init__(self, spark: SparkSession, data_dir: str, params: BasketParams = BasketParams()):
        self.spark, self.data_dir, self.p = spark, data_dir, params
        start, end = (local_midnight(day, params.utc_offset) for day in (params.start, params.end))
        lines = distinct_lines(paid_near(read_table(spark, data_dir, "order_lines"), start, end))
        self.window = B.window_lines(lines, start, end)
        self.wine = B.wine_lines(self.window)
        self.magnums = B.magnum_lines(self.window)
        self.featured = B.featured_lines(self.magnums, params.vintage)

    def featured_orders(self) -> DataFrame:
        """Only headers of featured orders are compared for repeats."""
        headers = coerce_orders(read_table(self.spark, self.data_dir, "shop_orders"))
        return B.featured_orders(self.featured, distinct_rows(with_wanted_keys(headers, "order_id", self.featured)))


def select_featured(spark, data_dir, params: BasketParams = BasketParams()):
    b = Basket(spark, data_dir, params)
    return B.select_featured(b.featured, params.vintage)


def window_summary(spark, data_dir, params: BasketParams = BasketParams()):
    return B.window_summary(Basket(spark, data_dir, params).window)


def magnum_audit(spark, data_dir, params: BasketParams = BasketParams()):
    return B.product_table(Basket(spark, data_dir, params).magnums)


def vintage_breakdown(spark, data_dir, params: BasketParams = BasketParams()):
    return B.vintage_breakdown(Basket(spark, data_dir, params).magnums)


def featured_kpis(spark, data_dir, params: BasketParams = BasketParams()):
    return B.featured_kpis(Basket(spark, data_dir, params).featured)


def attach_lines(spark, data_dir, params: BasketParams = BasketParams()):
    b = Basket(spark, data_dir, params)
    return B.attach_lines(b.wine, b.featured)


def attach_metrics(spark, data_dir, params: BasketParams = BasketParams()):
    b = Basket(spark, data_dir, params)
    return B.attach_metrics(b.wine, b.featured)


def basket_depth(spark, data_dir, params: BasketParams = BasketParams()):
    b = Basket(spark, data_dir, params)
    return B.basket_depth(b.magnums, b.featured)


def depth_distribution(spark, data_dir, params: BasketParams = BasketParams()):
    return B.depth_distribution(Basket(spark, data_dir, params).featured)


def featured_orders(spark, data_dir, params: BasketParams = BasketParams()):
    return Basket(spark, data_dir, params).featured_orders()


def featured_by_channel(spark, data_dir, params: BasketParams = BasketParams()):
    return B.featured_by_channel(Basket(spark, data_dir, params).featured_orders())


def featured_by_day(spark, data_dir, params: BasketParams = BasketParams()):
    return B.featured_by_day(Basket(spark, data_dir, params).featured, params.utc_offset)


def top_attached_products(spark, data_dir, params: BasketParams = BasketParams()):
    b = Basket(spark, data_dir, params)
    return B.top_products(B.attach_lines(b.wine, b.featured), 12)


def top_wine_products(spark, data_dir, params: BasketParams = BasketParams()):
    return B.top_products(Basket(spark, data_dir, params).wine, 15)


def top_featured_codes(spark, data_dir, params: BasketParams = BasketParams()):
    return B.top_discount_codes(Basket(spark, data_dir, params).featured_orders(), 5)


def basket_report(spark: SparkSession, data_dir: str, params: BasketParams = BasketParams(),
                  report_path: str | None = None, result_path: str | None = None) -> DataFrame:
    """Whole basket job: one summary row, plus a nested JSON report of the
    window, featured set, attach, depth and every magnum sold.

    Raises ValueError when the window has no paid lines.
    """
    b = Basket(spark, data_dir, params)
    b.window.persist(StorageLevel.MEMORY_AND_DISK)
    row = None
    try:
        summary = B.window_summary(b.window)
        featured = B.select_featured(b.featured, params.vintage)
        kpis = B.featured_kpis(b.featured)
        attach = B.attach_metrics(b.wine, b.featured)
        depth = B.basket_depth(b.magnums, b.featured)
        audit = B.product_table(b.magnums).agg(
            F.sort_array(F.collect_list(F.struct(
                (-F.col("units")).alias("_order"), "sku", "product_title", "units", "revenue", "orders"
            ))).alias("_audit"))
        window = spark.range(1).select(F.lit(params.start).alias("window_start"),
                                       F.lit(params.end).alias("window_end"))
        on = F.lit(True)
        # One-row parts; left joins keep the row when the featured set is empty.
        row = (window.crossJoin(summary.select("lines"))
               .join(featured.select(F.col("label").alias("featured_label"),
                                     F.col("skus").alias("featured_skus")), on, "left")
               .join(kpis.select(F.col("units").alias("featured_units"),
                                 F.col("orders").alias("featured_orders"),
                                 F.col("revenue").alias("featured_revenue")), on, "left")
               .join(attach.select("attach_revenue", "attach_bottles", "orders_with_attach",
                                   "total_wine_in_orders"), on, "left")
               .join(depth.select("pct_3plus_featured", "pct_3plus_any"), on, "left")
               .crossJoin(audit))
        row = row.persist(StorageLevel.MEMORY_AND_DISK)
        checked = row.select("lines").collect()
        if not checked or checked[0]["lines"] == 0:
            raise ValueError("no paid lines in the basket window")
        instants = [F.lit(f"{local_midnight(day, params.utc_offset).astimezone(dt.timezone.utc):%Y-%m-%d %H:%M:%S}+00:00")
                    for day in (params.start, params.end)]
        # Without magnums there is nothing to report on: the document is empty.
        report = row.filter("featured_label is not null").select(
            F.struct(instants[0].alias("start"), instants[1].alias("end")).alias("window"),
            F.struct(F.col("featured_label").alias("label"), F.col("featured_skus").alias("skus"),
                     F.col("featured_units").alias("units"), F.col("featured_revenue").alias("revenue"),
                     F.col("featured_orders").alias("orders")).alias("featured"),
            F.struct(F.col("attach_revenue").alias("revenue"), F.col("attach_bottles").alias("bottles"),
                     "orders_with_attach", "total_wine_in_orders").alias("attach"),
            F.create_map(F.lit("featured magnums"), "pct_3plus_featured", F.lit("any magnum"), "pct_3plus_any")
            .alias("depth_pct_3plus"),
            F.transform("_audit", lambda s: F.struct(
                s.sku.alias("sku"), s.product_title.alias("productTitle"), s.units.alias("units"),
                s.revenue.alias("revenue"), s.orders.alias("orders"))).alias("all_magnums"))
        write_json_report(report, report_path or output_dir(spark, "basket_report", data_dir))
        return write_result(row.select(
            "window_start", "window_end", "featured_label", "featured_skus",
            "featured_units", "featured_orders", "featured_revenue",
            "attach_revenue", "attach_bottles", "orders_with_attach", "total_wine_in_orders",
            "pct_3plus_featured", "pct_3plus_any"), result_path or output_dir(spark, "basket_summary", data_dir))
    finally:
        if row is not None:
            row.unpersist()
        b.window.unpersist()


REPORT_DOCUMENT = (
    "window struct<start:string,end:string>, "
    "featured struct<label:string,skus:array<string>,units:bigint,revenue:double,orders:bigint>, "
    "attach struct<revenue:double,bottles:bigint,orders_with_attach:bigint,total_wine_in_orders:double>, "
    "depth_pct_3plus map<string,double>, "
    "all_magnums array<struct<sku:string,productTitle:string,units:bigint,revenue:double,orders:bigint>>")


def basket_report_document(spark: SparkSession, data_dir: str, params: BasketParams = BasketParams(),
                           report_path: str | None = None) -> DataFrame:
    """Write the basket report and return its document read back, one column
    per top-level field."""
    report_path = report_path or output_dir(spark, "basket_report", data_dir)
    basket_report(spark, data_dir, params, report_path)
    return spark.read.schema(REPORT_DOCUMENT).json(report_path)
