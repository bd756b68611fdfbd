"""Campaign sales as they were known after each fetch run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.numeric import whole_dollars
from cuvee.functions.parsing import MONEY
from cuvee.operators.common import broadcast_if_small
from cuvee.operators.ingest import VERSION_ORDER, flatten_order_lines
from cuvee.operators.model import distinct_rows, paid


def version_periods(docs: DataFrame) -> DataFrame:
    """The fetch runs from which and up to which each order version is the
    latest known one.  Versions that a same or earlier run had already
    replaced never are, and go."""
    later = Window.partitionBy("order_id").orderBy(*VERSION_ORDER).rowsBetween(1, Window.unboundedFollowing)
    return (docs.filter("order_id is not null").select("order_id", *VERSION_ORDER, "fetch_run")
            .withColumn("until_run", F.min("fetch_run").over(later))
            .filter("until_run is null or until_run > fetch_run")
            .select("page_id", "position", "fetch_run", "until_run"))


def campaign_restatements(docs: DataFrame, runs: DataFrame, skus: DataFrame, days: DataFrame,
                          start: dt.datetime, end: dt.datetime, utc_offset: float = -7) -> DataFrame:
    """Orders and revenue per fetch run and campaign day, with the change since
    the run before.

    Each version adds its sales in the run that brings it and takes them back
    in the run that replaces it, so the figures of all runs are running sums
    and no run's orders are merged again.
    """
    c = F.col
    # Lines carry their order's status and time; versions stand in for orders.
    keyed = docs.filter("order_id is not null").select(F.concat_ws(":", "page_id", "position").alias("order_id"), "doc")
    lines = (paid(flatten_order_lines(keyed)).filter(LT.in_window(c("paid_at"), start, end))
             .join(broadcast_if_small(skus), "sku", "left_semi"))
    sales = distinct_rows(lines).groupBy("order_id", LT.local_date(c("paid_at"), utc_offset).alias("day")).agg(
        F.sum((c("price") * c("quantity")).cast(MONEY)).alias("revenue"))
    periods = version_periods(docs).withColumn("order_id", F.concat_ws(":", "page_id", "position"))
    entries = F.array(F.struct(c("fetch_run"), F.lit(1).alias("sign")), F.struct(c("until_run").alias("fetch_run"), F.lit(-1).alias("sign")))
    changes = (sales.join(periods, "order_id").select("day", "revenue", F.inline(entries))
               .groupBy("fetch_run", "day").agg(F.sum("sign").alias("orders"), F.sum(c("revenue") * c("sign")).alias("revenue")))
    by_day = Window.partitionBy("day").orderBy("fetch_run")
    known = runs.crossJoin(days).join(changes, ["fetch_run", "day"], "left").select(  # campaign days only
        "fetch_run", "day", F.coalesce(F.sum("orders").over(by_day), F.lit(0)).cast("bigint").alias("txn"),
        whole_dollars(F.coalesce(F.sum("revenue").over(by_day), F.lit(0))).alias("rev"))
    return known.select("fetch_run", "day", "txn", "rev", *[
        (c(name) - F.lag(name, 1, 0).over(by_day)).alias(f"{name}_change") for name in ("txn", "rev")])
