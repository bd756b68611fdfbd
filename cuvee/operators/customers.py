"""What customers buy together and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.localtime import utc_month
from cuvee.functions.parsing import MONEY
from cuvee.operators.model import paid, with_line_classes


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of wine SKUs found in one paid order, with the orders
    holding both and each, confidence both ways and lift.

    An order's SKUs are made distinct before they meet, so what is gathered
    per order is bounded by the catalogue, not by its number of lines.
    """
    c = F.col
    held = (with_line_classes(paid(lines)).filter("is_wine and sku <> ''")
            .select("order_id", "sku").distinct())
    sets = held.groupBy("order_id").agg(F.array_sort(F.collect_list("sku")).alias("skus"))
    pairs = (sets.select("skus", F.posexplode("skus").alias("at", "sku_a"))
             .select("sku_a", F.explode(F.slice("skus", c("at") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both")))
    single = held.groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    baskets = sets.agg(F.count(F.lit(1)).alias("baskets"))
    return (pairs.join(single.toDF("sku_a", "orders_a"), "sku_a").join(single.toDF("sku_b", "orders_b"), "sku_b")
            .crossJoin(F.broadcast(baskets))  # one row
            .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
                    (c("orders_both") / c("orders_a")).alias("confidence_ab"),
                    (c("orders_both") / c("orders_b")).alias("confidence_ba"),
                    (c("orders_both") * c("baskets") / (c("orders_a").cast("double") * c("orders_b"))).alias("lift")))


def repeat_purchase_cohorts(facts: DataFrame) -> DataFrame:
    """For each month of first orders and each month since, the customers who
    ordered, their share of the cohort and their wine revenue.  Guests have no
    identity and are left out; months without orders are zero."""
    c = F.col
    monthly = (facts.filter("paid_at is not null and customer_id <> ''")
               .groupBy("customer_id", utc_month(c("paid_at")).cast("date").alias("month"))
               .agg(F.sum("wine_rev").alias("revenue")))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    active = (monthly.join(first, "customer_id").groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")))
    sizes = active.filter("months_since = 0").select("cohort", c("active_customers").alias("cohort_size"))
    last = active.agg(F.max(F.add_months("cohort", c("months_since"))).alias("last"))
    spine = sizes.crossJoin(F.broadcast(last)).select(  # one row
        "cohort", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))).alias("months_since"))
    return spine.join(active, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "cohort_size", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        (F.coalesce("active_customers", F.lit(0)) / c("cohort_size")).alias("retention"))
