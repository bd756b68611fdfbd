"""Approximate history-wide queries."""

from __future__ import annotations

from cuvee.operators import approx as A
from cuvee.operators.subsidy import shipped_orders
from cuvee.plans.model import flags, lines, orders


def approx_customers_by_month(spark, data_dir):
    return A.approx_customers_by_month(orders(spark, data_dir))


def approx_shipping_quantiles(spark, data_dir):
    return A.approx_shipping_quantiles(shipped_orders(flags(spark, data_dir)))


def approx_top_skus(spark, data_dir):
    return A.approx_top_skus(lines(spark, data_dir))
