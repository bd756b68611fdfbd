"""Queries over the shared order model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cuvee.functions.localtime import local_midnight
from cuvee.operators import model as M
from cuvee.sources.tables import read_table

UTC = dt.timezone.utc
PROMO_START = dt.datetime(2026, 6, 1, tzinfo=UTC)
PROMO_END = dt.datetime(2026, 9, 1, tzinfo=UTC)
WINERY_OFFSET = -7


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed orders."""
    return M.distinct_orders(read_table(spark, data_dir, "shop_orders"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed lines."""
    return M.distinct_lines(read_table(spark, data_dir, "order_lines"))


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.order_facts(orders(spark, data_dir), lines(spark, data_dir))


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_order_flags(facts(spark, data_dir))


def coerce_order_types(spark, data_dir):
    return M.coerce_orders(read_table(spark, data_dir, "shop_orders"))


def coerce_line_types(spark, data_dir):
    return M.coerce_lines(read_table(spark, data_dir, "order_lines"))


def classify_lines(spark, data_dir):
    return M.classify_lines(lines(spark, data_dir))


def order_facts(spark, data_dir):
    return facts(spark, data_dir)


def order_flags(spark, data_dir):
    return M.order_flags(facts(spark, data_dir))


def local_time_fields(spark, data_dir, utc_offset: float = WINERY_OFFSET):
    return M.local_time_fields(orders(spark, data_dir), utc_offset)


def tag_periods(spark, data_dir, start: dt.datetime = PROMO_START, end: dt.datetime = PROMO_END):
    return M.tag_periods(facts(spark, data_dir), start, end)


def paid_in_window(spark, data_dir, start: dt.date = dt.date(2026, 7, 14), end: dt.date = dt.date(2026, 7, 25),
                   utc_offset: float = WINERY_OFFSET, channels=M.OWNED_CHANNELS):
    bounds = local_midnight(start, utc_offset), local_midnight(end, utc_offset)
    near = M.distinct_orders(M.paid_near(read_table(spark, data_dir, "shop_orders"), *bounds))
    kept = M.paid_in_window(near, *bounds, utc_offset, channels)
    return kept.select("order_id", "customer_id", "channel", "paid_at", "total", "local_day")
