"""Featured-product basket analysis.

Inputs are the distinct typed lines of the basket window (``window_lines``).
The featured set is discovered from the data: magnums of a requested vintage,
or every magnum when that vintage sold none.  The choice is made by a
one-row count joined back to the magnum lines, so the plan stays lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.numeric import pct, ratio
from cuvee.functions.parsing import MONEY
from cuvee.operators.common import top_k
from cuvee.operators.model import paid, with_line_classes

UNKNOWN_VINTAGE = "(unknown)"
NO_CODE = "(none)"


def window_lines(lines: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Paid, classified lines whose own paid time is in [start, end)."""
    return with_line_classes(paid(lines).filter(LT.in_window(F.col("paid_at"), start, end)))


def wine_lines(window: DataFrame) -> DataFrame:
    return window.filter("is_wine")


def magnum_lines(window: DataFrame) -> DataFrame:
    return window.filter(F.col("is_wine") & F.col("is_magnum"))


def featured_lines(magnums: DataFrame, vintage: str | None = "2014") -> DataFrame:
    """Magnums of ``vintage``, or every magnum if the vintage is blank or
    sold none.  Adds ``fallback`` to each row."""
    if not vintage:
        return magnums.withColumn("fallback", F.lit(True))
    match = F.col("effective_vintage") == F.lit(vintage)
    hits = magnums.agg(F.count_if(match).alias("_hits"))
    return (magnums.crossJoin(F.broadcast(hits))
            .filter(match | (F.col("_hits") == 0))
            .withColumn("fallback", F.col("_hits") == 0).drop("_hits"))


def featured_label(vintage: str | None) -> tuple[str, str]:
    return (f"{vintage} magnums" if vintage else "all magnums"), "all magnums"


def select_featured(featured: DataFrame, vintage: str | None = "2014") -> DataFrame:
    """One row describing the featured set; no row when there are no magnums."""
    label, fallback_label = featured_label(vintage)
    return (featured.agg(F.count(F.lit(1)).alias("_lines"),
                         F.bool_or("fallback").alias("fallback"),
                         F.array_sort(F.collect_set("sku")).alias("skus"),
                         F.count_distinct("order_id").alias("orders"))
            .filter(F.col("_lines") > 0)
            .select(F.when(F.col("fallback"), F.lit(fallback_label)).otherwise(F.lit(label)).alias("label"),
                    "fallback", "skus", "orders"))


def window_summary(window: DataFrame) -> DataFrame:
    return window.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("is_wine"), F.col("quantity"))), F.lit(0)).cast("bigint").alias("wine_bottles"),
        F.coalesce(F.sum(F.when(F.col("is_wine"), F.col("price_total"))), F.lit(0)).cast(MONEY).alias("wine_revenue"))


def product_table(lines: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per (sku, product_title)."""
    return (lines.groupBy("sku", "product_title")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("price_total").cast(MONEY).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


def vintage_breakdown(magnums: DataFrame) -> DataFrame:
    label = F.when(F.col("effective_vintage") == "", F.lit(UNKNOWN_VINTAGE)).otherwise(F.col("effective_vintage"))
    measures = [F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                F.coalesce(F.sum("price_total"), F.lit(0)).cast(MONEY).alias("revenue"),
                F.count_distinct("order_id").alias("orders")]
    per = magnums.groupBy(label.alias("vintage")).agg(*measures)
    overall = magnums.agg(*measures).select(F.lit("ALL").alias("vintage"), "units", "revenue", "orders")
    return per.unionByName(overall)


def featured_kpis(featured: DataFrame) -> DataFrame:
    row = featured.agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price_total").cast(MONEY).alias("revenue"),
        F.array_sort(F.collect_set("sku")).alias("skus"),
        F.sum("original_total").alias("_original"))
    return row.filter(F.col("_lines") > 0).select(
        "units", "orders", "revenue", "skus",
        ratio(F.col("units"), F.col("orders"), 0.0).alias("units_per_order"),
        ratio(F.col("revenue"), F.col("units"), 0.0).alias("avg_price"),
        F.when(F.col("_original") != 0,
               F.lit(100.0) * (F.lit(1.0) - F.col("revenue").cast("double") / F.col("_original").cast("double")))
        .otherwise(F.lit(0.0)).alias("discount_pct"))


def featured_order_ids(featured: DataFrame) -> DataFrame:
    return featured.select("order_id").distinct()


def attach_lines(wine: DataFrame, featured: DataFrame) -> DataFrame:
    """Wine lines in featured orders whose SKU is not a featured SKU."""
    skus = featured.select("sku").distinct()
    return (wine.join(featured_order_ids(featured), "order_id", "left_semi")
            .join(skus, "sku", "left_anti")
            .select("order_id", "line_item_id", "sku", "product_title", "quantity", "price_total"))


def attach_metrics(wine: DataFrame, featured: DataFrame) -> DataFrame:
    orders = featured_order_ids(featured)
    f_count = orders.agg(F.count(F.lit(1)).alias("featured_orders"))
    attach = attach_lines(wine, featured).agg(
        F.coalesce(F.sum("price_total"), F.lit(0)).cast(MONEY).alias("attach_revenue"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("attach_bottles"),
        F.count_distinct("order_id").alias("orders_with_attach"))
    in_orders = wine.join(orders, "order_id", "left_semi").agg(
        F.coalesce(F.sum("price_total"), F.lit(0)).cast(MONEY).alias("total_wine_in_orders"))
    f = F.col("featured_orders")
    return (attach.crossJoin(f_count).crossJoin(in_orders).select(
        "attach_revenue", "attach_bottles", "orders_with_attach", "featured_orders",
        pct(F.col("orders_with_attach"), f, 0.0).alias("attach_order_pct"),
        ratio(F.col("attach_revenue"), f, 0.0).alias("attach_revenue_per_order"),
        "total_wine_in_orders",
        (F.lit(100.0) * F.col("attach_revenue").cast("double")
         / F.greatest(F.col("total_wine_in_orders"), F.lit(1)).cast("double")).alias("attach_share_pct")))


def featured_units_per_order(featured: DataFrame) -> DataFrame:
    return featured.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("featured_units"))


def basket_depth(magnums: DataFrame, featured: DataFrame, threshold: int = 3) -> DataFrame:
    per_order = featured_units_per_order(featured)
    magnum_units = (magnums.join(per_order.select("order_id"), "order_id", "left_semi")
                    .groupBy("order_id").agg(F.sum("quantity").alias("magnum_units")))
    joined = per_order.join(magnum_units, "order_id", "left")
    row = joined.agg(
        F.count(F.lit(1)).alias("featured_orders"),
        F.count_if(F.col("featured_units") >= threshold).alias("orders_3plus_featured"),
        F.count_if(F.coalesce(F.col("magnum_units"), F.lit(0)) >= threshold).alias("orders_3plus_any"))
    f = F.col("featured_orders")
    return row.select(
        "featured_orders", "orders_3plus_featured",
        pct(F.col("orders_3plus_featured"), f, 0.0).alias("pct_3plus_featured"),
        "orders_3plus_any",
        pct(F.col("orders_3plus_any"), f, 0.0).alias("pct_3plus_any"))


def depth_distribution(featured: DataFrame) -> DataFrame:
    per_order = featured_units_per_order(featured)
    dist = per_order.groupBy("featured_units").agg(F.count(F.lit(1)).alias("orders"))
    total = per_order.agg(F.count(F.lit(1)).alias("_f"))
    return (dist.crossJoin(total)
            .select("featured_units", "orders",
                    (F.col("orders").cast("double") / F.col("_f").cast("double")).alias("share")))


def featured_orders(featured: DataFrame, orders: DataFrame) -> DataFrame:
    """Featured units per featured order with the order's header fields,
    whatever the header's payment status."""
    header = orders.select("order_id", "channel", "total", "discount_codes")
    return (featured_units_per_order(featured).join(header, "order_id", "left")
            .select("order_id", "featured_units", "channel", "total", "discount_codes"))


def featured_by_channel(featured_orders_df: DataFrame) -> DataFrame:
    return (featured_orders_df.filter(F.col("channel").isNotNull())
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("featured_units").cast("bigint").alias("featured_units"),
                 F.sum("total").cast(MONEY).alias("order_total")))


def featured_by_day(featured: DataFrame, utc_offset: float = -7) -> DataFrame:
    return (featured.groupBy(LT.local_date(F.col("paid_at"), utc_offset).alias("day"))
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("price_total").cast(MONEY).alias("revenue")))


def top_products(lines: DataFrame, k: int) -> DataFrame:
    table = product_table(lines)
    ranked = top_k(table, k, [F.col("units").desc(), F.col("sku").asc(), F.col("product_title").asc()])
    return ranked.select("rank", "sku", "product_title", "units", "revenue", "orders", "remaining")


def top_discount_codes(orders_with_codes: DataFrame, k: int = 5) -> DataFrame:
    """Most frequent whole discount-code strings; blank shown as '(none)',
    null not counted."""
    code = F.when(F.col("discount_codes") == "", F.lit(NO_CODE)).otherwise(F.col("discount_codes"))
    counts = (orders_with_codes.filter(F.col("discount_codes").isNotNull())
              .groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("orders")))
    return top_k(counts, k, [F.col("orders").desc(), F.col("code").asc()], remaining=False).select(
        "rank", "code", "orders")
