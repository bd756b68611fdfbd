"""Customer and product queries over the whole order history."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import customers as C
from cuvee.operators import propensity as P
from cuvee.operators.audience import build_audience_map as audience_of_customers
from cuvee.operators.model import coerce_lines, coerce_orders, paid
from cuvee.plans.model import UTC, facts, lines, orders
from cuvee.session import output_dir
from cuvee.sources.reports import write_json_report, write_result
from cuvee.sources.tables import read_table

HORIZON = dt.timedelta(days=90)


def products_bought_together(spark, data_dir):
    return C.products_bought_together(lines(spark, data_dir))


def repeat_purchase_cohorts(spark, data_dir):
    return C.repeat_purchase_cohorts(facts(spark, data_dir))


def build_audience_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole audience job: the new audience map, written in place of the
    previous one together with the number of customers per audience."""
    out_dir = out_dir or output_dir(spark, "audience_map", data_dir)
    assigned = audience_of_customers(
        coerce_orders(read_table(spark, data_dir, "shop_orders")), coerce_lines(read_table(spark, data_dir, "order_lines")),
        read_table(spark, data_dir, "club_members"), read_table(spark, data_dir, "audience_map"))
    written = write_result(assigned, f"{out_dir}/customers")
    write_result(written.groupBy("audience").agg(F.count(F.lit(1)).alias("size")), f"{out_dir}/sizes")
    return written


def reorder_propensity(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2026, 7, 3, tzinfo=UTC),
                       horizon: dt.timedelta = HORIZON, out_dir: str | None = None) -> DataFrame:
    """Score every customer's chance of another order within ``horizon`` of
    ``cutoff``.

    The model learns from the last period but one before the cutoff and is
    judged on the last one, which it has not seen; the report says how well it
    ranks customers there.
    """
    out_dir = out_dir or output_dir(spark, "reorder_propensity", data_dir)
    c = F.col
    known = (paid(orders(spark, data_dir)).filter((c("customer_id") != "") & (c("paid_at") < F.lit(cutoff)))
             .select("customer_id", "paid_at").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        model = P.fit_propensity(P.with_outcome(known, cutoff - 2 * horizon, horizon))
        quality = P.ranking_quality(model, P.with_outcome(known, cutoff - horizon, horizon))
        write_json_report(spark.range(1).select(F.lit(cutoff).alias("cutoff"), F.lit(quality).cast("double").alias("ranking_quality")),
                          f"{out_dir}/report")
        return write_result(P.score_customers(model, P.customer_history(known, cutoff)), f"{out_dir}/scores")
    finally:
        known.unpersist()
