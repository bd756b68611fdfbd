"""Approximate history-wide summaries that stay cheap at any scale.

Distinct customers use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries; both merge map-side, so no group is ever gathered in one
task.  Best-selling SKUs need no sketch: a SKU catalogue is small, so an
exact partial aggregation is cheaper and returns exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.parsing import MONEY
from cuvee.operators.common import top_k
from cuvee.operators.model import paid

GUEST = ""


def approx_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (channel, UTC month): exact paid orders of customers and the
    estimated number of distinct customers (relative standard error ``rsd``)."""
    c = F.col
    timed = paid(orders).filter(c("paid_at").isNotNull() & (c("customer_id") != GUEST))
    return (timed.groupBy("channel", LT.utc_month(c("paid_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def approx_shipping_quantiles(shipped: DataFrame, accuracy: int = 10000,
                              full_freight_min: float = 2.00) -> DataFrame:
    """Quartiles and 90th percentile of full-freight charges per state; each
    is a charge that occurs in the group, with rank error at most n/accuracy."""
    c = F.col
    full = shipped.filter(c("shipping_total") >= F.lit(full_freight_min).cast(MONEY))
    q = F.percentile_approx("shipping_total", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = full.groupBy(c("ship_to_state_code").alias("state")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("state", "n", *[c("_q")[i].cast(MONEY).alias(name)
                                      for i, name in enumerate(("q25", "q50", "q75", "q90"))])


def approx_top_skus(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k best-selling SKUs by paid units (exact counts)."""
    units = paid(lines).groupBy("sku").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    return top_k(units, k, [F.col("est_units").desc(), F.col("sku").asc()], remaining=False).select(
        "sku", "est_units")
