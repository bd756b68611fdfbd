"""Loading exported files into one table of sales.

The order and line exports come as headed CSV, the campaign audiences as one
JSON document.  The result is stored by paid month, so that an analysis of some
months opens only their files, with headers and lines already together.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.classify import is_wine
from cuvee.functions.localtime import utc_month
from cuvee.operators.campaign import assign_audience
from cuvee.operators.common import join_hot_key
from cuvee.operators.model import distinct_lines, distinct_orders
from cuvee.sources.audience import read_audience_document
from cuvee.sources.tables import read_export_csv
from cuvee.sources.versions import current_state, new_name, switch_state

SALES = ("order_id string, customer_id string, audience string, channel string, payment_status string, "
         "paid_at timestamp, paid_month date, total decimal(18,2), line_item_id string, sku string, "
         "product_title string, quantity bigint, price_total decimal(18,2), line_status string, is_wine boolean")


def sales_rows(orders: DataFrame, lines: DataFrame, audiences: DataFrame) -> DataFrame:
    """Every distinct order with each of its distinct lines.  Orders without
    lines and lines without an order stay, with nulls for the other side.

    ``audiences`` has customer_id, audience and is_member.
    """
    c = F.col
    known = assign_audience(orders, audiences, audiences.filter("is_member"))
    # Guests share one id and may hold a large part of the orders.
    headers = join_hot_key(orders, known, "customer_id", "").select(
        "order_id", "customer_id", "audience", "channel", "payment_status", "paid_at",
        utc_month(c("paid_at")).alias("paid_month"), "total")
    items = lines.select("order_id", "line_item_id", "sku", "product_title", "quantity", "price_total",
                         c("payment_status").alias("line_status"), is_wine(c("product_title")).alias("is_wine"))
    # Two joins that adaptive execution can split on a hot order, unlike a full outer one.
    alone = headers.join(items, "order_id", "left_anti")
    return items.join(headers, "order_id", "left").unionByName(alone, allowMissingColumns=True)


def load_sales(spark: SparkSession, orders_csv: str, lines_csv: str, audience_file: str, table: str,
               base64: bool = True) -> DataFrame:
    """Load the files into the table folder ``table`` and return what it holds.

    ``base64`` tells whether the audience document is encoded.  Readers see the
    earlier load until the new one is complete.
    """
    orders = distinct_orders(read_export_csv(spark, orders_csv, "orders")).persist(StorageLevel.MEMORY_AND_DISK)
    lines = distinct_lines(read_export_csv(spark, lines_csv, "lines")).persist(StorageLevel.MEMORY_AND_DISK)
    version = new_name("sales")
    try:
        rows = sales_rows(orders, lines, read_audience_document(spark, audience_file, base64))
        # Few files a month, and several for a month too large for one task.
        rows.hint("rebalance", "paid_month").write.partitionBy("paid_month").parquet(f"{table}/{version}")
    finally:
        orders.unpersist()
        lines.unpersist()
    switch_state(spark, table, [version])
    return read_sales(spark, table)


def read_sales(spark: SparkSession, table: str) -> DataFrame:
    """The sales loaded last.  A filter on ``paid_month`` skips other months."""
    loaded = current_state(spark, table)
    if not loaded:
        raise FileNotFoundError(f"no sales are loaded under {table}")
    columns = [part.split()[0] for part in SALES.split(", ")]
    return spark.read.schema(SALES).parquet(f"{table}/{loaded[0]}").select(*columns)
