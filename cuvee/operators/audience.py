"""Assigning customers to campaign audiences by membership and wines bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.classify import is_wine
from cuvee.operators.model import paid


def build_audience_map(orders: DataFrame, lines: DataFrame, members: DataFrame, assigned: DataFrame) -> DataFrame:
    """One audience for every known customer.

    Members: 2 any Chardonnay, 1 only Pinot, 3 the rest.  Others: 4 any Pinot,
    5 any Chardonnay, 6 no paid order yet, 7 the rest.  Guests have no identity
    and are left out.  Repeated rows change nothing, so none are removed first,
    and one aggregation brings all sources together.
    """
    c = F.col
    title = F.lower("product_title")
    pinot = title.contains("pinot")
    wines = (paid(lines).filter(is_wine(c("product_title"))).groupBy("order_id")
             .agg(F.bool_or(pinot).alias("pinot"), F.bool_or(title.contains("chardonnay")).alias("chardonnay"),
                  F.bool_and(pinot).alias("only_pinot")))
    bought = (paid(orders).filter("customer_id <> ''").select("customer_id", "order_id").join(wines, "order_id", "left")
              .select("customer_id", "pinot", "chardonnay", "only_pinot", F.lit(True).alias("ordered")))
    known = (bought.unionByName(members.select("customer_id", F.lit(True).alias("member")), allowMissingColumns=True)
             .unionByName(assigned.select("customer_id"), allowMissingColumns=True).filter("customer_id <> ''"))
    # Null, where nothing is known, passes no test below.
    customers = known.groupBy("customer_id").agg(
        *[F.bool_or(name).alias(name) for name in ("pinot", "chardonnay", "ordered", "member")],
        F.bool_and("only_pinot").alias("only_pinot"))
    audience = (F.when(c("member") & c("chardonnay"), "2").when(c("member") & c("only_pinot"), "1")
                .when(c("member"), "3").when(c("pinot"), "4").when(c("chardonnay"), "5")
                .when(c("ordered").isNull(), "6").otherwise("7"))
    return customers.select("customer_id", audience.alias("audience"), F.coalesce("member", F.lit(False)).alias("is_member"))
