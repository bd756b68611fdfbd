"""Shipping-promotion ROI: cohort funnel, counterfactual shipping from
pre-promotion medians, difference in differences and the verdict.

Inputs are flagged order facts (``model.with_order_flags``).  "Baseline
cases" are shipped case orders in the 12 months before the promotion that
were charged more than the promotional price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.numeric import ratio
from cuvee.functions.parsing import MONEY, RATE
from cuvee.operators.common import exact_median, tiered_lookup
from cuvee.operators.model import minus_months, minus_years

PROMO_MAX = 1.50
SUMMER = (6, 7, 8, 9)


def in_promo(flags: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return flags.filter(LT.in_window(F.col("paid_at"), start, end))


def promo_cohort(flags: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    c = F.col
    row = in_promo(flags, start, end).agg(
        F.count_if("is_shipped").alias("shipped"),
        F.count_if(c("is_shipped") & c("is_case")).alias("cases"),
        F.count_if("got_promo").alias("promo_orders"),
        F.coalesce(F.sum(F.when(c("got_promo"), c("wine_rev"))), F.lit(0)).cast(MONEY).alias("promo_revenue"),
        F.coalesce(F.sum(F.when(c("got_promo"), c("bottles"))), F.lit(0)).cast("bigint").alias("promo_bottles"))
    return row.select(
        "shipped", "cases",
        (F.lit(100.0) * c("cases") / F.greatest(c("shipped"), F.lit(1))).alias("case_rate_pct"),
        "promo_orders",
        (F.lit(100.0) * c("promo_orders") / F.greatest(c("cases"), F.lit(1))).alias("promo_rate_pct"),
        "promo_revenue", "promo_bottles")


def promo_orders(flags: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return in_promo(flags, start, end).filter("got_promo")


def promo_by_channel(promos: DataFrame) -> DataFrame:
    return promos.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("wine_rev").cast(MONEY).alias("wine_revenue"))


def baseline_cases(flags: DataFrame, start: dt.datetime) -> DataFrame:
    c = F.col
    return flags.filter(c("is_shipped") & c("is_case") & (c("shipping_total") > F.lit(PROMO_MAX).cast(MONEY))
                        & LT.in_window(c("paid_at"), minus_months(start, 12), start))


def promo_months(start: dt.datetime, end: dt.datetime) -> list[int]:
    """Calendar months of every day from start to end, both included."""
    months, day = [], start.date()
    while day <= end.date():
        if day.month not in months:
            months.append(day.month)
        day += dt.timedelta(days=1)
    return months


def median_rate_table(flags: DataFrame, start: dt.datetime, end: dt.datetime,
                      min_season_n: int = 30, min_state_n: int = 5) -> DataFrame:
    """Median pre-promotion case shipping by (state, bucket), bucket and
    nationally.  Narrowed to the promotion's calendar months when at least
    ``min_season_n`` baseline cases fall in them."""
    c = F.col
    in_months = F.coalesce(LT.utc_month_number(c("paid_at")).isin(*promo_months(start, end)), F.lit(False))
    charges = baseline_cases(flags, start).groupBy(
        c("ship_to_state_code").alias("state"), c("coarse_bucket").alias("bucket"), "shipping_total",
        in_months.alias("_in_months")).agg(F.count(F.lit(1)).alias("cnt"))
    # Medians of all cases and of those in season, for every tier, in one pass;
    # the national count then tells which of the two hold.
    charges = charges.withColumn("season_matched", F.explode(
        F.when(c("_in_months"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))))
    charge = [c("shipping_total"), c("season_matched")]
    tier = F.when(F.grouping("bucket") == 1, "national").when(F.grouping("state") == 1, "bucket").otherwise("state")
    hist = charges.groupingSets([[c("state"), c("bucket"), *charge], [c("bucket"), *charge], charge],
                                c("state"), c("bucket"), *charge).agg(tier.alias("tier"), F.sum("cnt").alias("cnt"))
    medians = exact_median(hist, ["tier", "state", "bucket", "season_matched"], "shipping_total", out="median_rate")
    in_season = F.max(F.when((c("tier") == "national") & c("season_matched"), c("n"))).over(Window.partitionBy())
    return (medians.withColumn("_enough", F.coalesce(in_season >= min_season_n, F.lit(False)))
            .filter((c("season_matched") == c("_enough")) & ((c("tier") != "state") | (c("n") >= min_state_n)))
            .select("tier", "state", "bucket", c("median_rate").cast(RATE).alias("median_rate"),
                    c("n").cast("bigint").alias("n"), "season_matched"))


MEDIAN_TIERS = [("state", ["state", "bucket"]), ("bucket", ["bucket"]), ("national", [])]


def price_with_medians(promos: DataFrame, rates: DataFrame) -> DataFrame:
    c = F.col
    base = promos.select("order_id", c("ship_to_state_code").alias("state"),
                         c("coarse_bucket").alias("bucket"), "shipping_total")
    priced = tiered_lookup(base, rates, MEDIAN_TIERS, "median_rate", "would_have_charged")
    forgone = F.when(c("would_have_charged").isNotNull(),
                     F.greatest(c("would_have_charged") - c("shipping_total"), F.lit(0)))
    return priced.select("order_id", "state", c("bucket").alias("coarse_bucket"), "shipping_total",
                         c("would_have_charged").cast(RATE).alias("would_have_charged"),
                         forgone.cast(RATE).alias("forgone"))


def forgone_shipping(priced: DataFrame) -> DataFrame:
    c = F.col
    row = priced.agg(F.count(F.lit(1)).alias("promo_orders"),
                     F.coalesce(F.sum("would_have_charged"), F.lit(0)).cast(RATE).alias("counterfactual_total"),
                     F.coalesce(F.sum("shipping_total"), F.lit(0)).cast(MONEY).alias("collected_total"),
                     F.coalesce(F.sum("forgone"), F.lit(0)).cast(RATE).alias("forgone_total"))
    return row.withColumn("forgone_mean", ratio(c("forgone_total"), c("promo_orders"), 0.0))


def difference_in_differences(flags: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Incremental case revenue and orders against the growth of non-case
    (control) shipped orders from the same period a year earlier."""
    c = F.col
    shipped = flags.filter("is_shipped").withColumns({
        "_now": LT.in_window(c("paid_at"), start, end),
        "_ly": LT.in_window(c("paid_at"), minus_years(start, 1), minus_years(end, 1))})
    case, ctrl = c("is_case"), ~c("is_case")

    def rev(period, group):
        return F.coalesce(F.sum(F.when(c(period) & group, c("wine_rev"))), F.lit(0)).cast("double")

    def n(period, group):
        return F.count_if(c(period) & group)

    def bottles(period):
        return F.sum(F.when(c(period) & case, c("bottles")))

    row = shipped.agg(
        rev("_now", case).alias("case_rev_now"), rev("_ly", case).alias("case_rev_ly"),
        rev("_now", ctrl).alias("ctrl_rev_now"), rev("_ly", ctrl).alias("ctrl_rev_ly"),
        n("_now", case).alias("case_orders_now"), n("_ly", case).alias("case_orders_ly"),
        n("_now", ctrl).alias("_ctrl_now"), n("_ly", ctrl).alias("_ctrl_ly"),
        bottles("_now").alias("_b_now"), bottles("_ly").alias("_b_ly"))
    growth = ratio(c("ctrl_rev_now"), c("ctrl_rev_ly"))
    order_growth = ratio(c("_ctrl_now"), c("_ctrl_ly"))
    out = row.withColumns({"ctrl_growth": growth, "ctrl_order_growth": order_growth})
    return out.select(
        "case_rev_now", "case_rev_ly", "ctrl_rev_now", "ctrl_rev_ly", "ctrl_growth",
        (c("case_rev_ly") * c("ctrl_growth")).alias("counterfactual_case_rev"),
        (c("case_rev_now") - c("case_rev_ly") * c("ctrl_growth")).alias("incremental_rev"),
        "case_orders_now", "case_orders_ly", "ctrl_order_growth",
        (c("case_orders_now") - c("case_orders_ly") * c("ctrl_order_growth")).alias("incremental_orders"),
        ratio(c("case_rev_now"), c("case_orders_now"), 0.0).alias("case_aov_now"),
        ratio(c("case_rev_ly"), c("case_orders_ly"), 0.0).alias("case_aov_ly"),
        ratio(c("_b_now"), c("case_orders_now"), 0.0).alias("case_bottles_now"),
        ratio(c("_b_ly"), c("case_orders_ly"), 0.0).alias("case_bottles_ly"))


def promo_verdict(did: DataFrame, forgone: DataFrame, margin: float = 0.70) -> DataFrame:
    c = F.col
    row = did.select("incremental_rev").crossJoin(forgone.select(c("forgone_total").cast("double")))
    profit = c("incremental_rev") * F.lit(margin)
    net = profit - c("forgone_total")
    nonzero = c("forgone_total") != 0
    return row.select(
        "incremental_rev", "forgone_total", profit.alias("profit"), net.alias("net"),
        F.when(net.isNotNull(), net > 0).alias("worth_it"),
        F.when(nonzero, c("forgone_total") / F.lit(margin)).alias("break_even_revenue"),
        F.when(nonzero, c("incremental_rev") / c("forgone_total")).alias("revenue_multiple"),
        F.when(nonzero, profit / c("forgone_total")).alias("profit_multiple"))


def seasonal_premium(flags: DataFrame, start: dt.datetime, rates: DataFrame) -> DataFrame:
    """Air (June-September) versus ground season baseline case shipping,
    without the month narrowing; a missing season takes the national median."""
    c = F.col
    cases = baseline_cases(flags, start).withColumn(
        "season", F.when(F.coalesce(LT.utc_month_number(c("paid_at")).isin(*SUMMER), F.lit(False)), "air")
        .otherwise("ground"))
    hist = cases.groupBy("season", "shipping_total").agg(F.count(F.lit(1)).alias("cnt"))
    med = exact_median(hist, ["season"], "shipping_total", out="_median")
    means = cases.groupBy("season").agg(F.avg(c("shipping_total").cast("double")).alias("mean"))
    national = rates.filter(c("tier") == "national").select(c("median_rate").alias("_national"))
    seasons = cases.sparkSession.createDataFrame([("air",), ("ground",)], "season string")
    any_cases = cases.agg(F.count(F.lit(1)).alias("_all"))
    rows = (seasons.join(med, "season", "left").join(means, "season", "left")
            .crossJoin(national).crossJoin(any_cases).filter(c("_all") > 0)
            .select("season", F.coalesce(c("_median"), c("_national")).cast(RATE).alias("median"),
                    "mean", F.coalesce(c("n"), F.lit(0)).cast("bigint").alias("n")))
    # Two rows only: a whole-table window pairs the seasons.
    two = Window.partitionBy()
    air = F.max(F.when(c("season") == "air", c("median"))).over(two)
    ground = F.max(F.when(c("season") == "ground", c("median"))).over(two)
    return rows.select("season", "median", "mean", "n", (air - ground).cast(RATE).alias("premium"))


def off_season_projection(forgone: DataFrame, premium: DataFrame, did: DataFrame,
                          days: int, margin: float = 0.70) -> DataFrame:
    c = F.col
    prem = premium.filter(c("season") == "air").select(c("premium").cast("double").alias("premium"))
    row = (forgone.filter(c("promo_orders") > 0)
           .join(prem, F.lit(True), "left").crossJoin(did.select("incremental_rev")))
    mean = c("forgone_mean")
    projected = mean - c("premium")
    run_rate = F.lit(30.0) * c("promo_orders") / F.lit(float(max(days, 1)))
    return row.select(
        mean.alias("mean_forgone"), "premium", projected.alias("projected_subsidy"),
        F.when(mean != 0, F.lit(100.0) * (F.lit(1.0) - projected / mean)).alias("pct_cheaper"),
        run_rate.alias("run_rate"), (run_rate * mean).alias("monthly_now"),
        (run_rate * projected).alias("monthly_projected"), (run_rate * c("premium")).alias("monthly_saving"),
        F.when(c("incremental_rev").isNotNull(),
               c("forgone_total").cast("double") / F.lit(margin)
               / F.greatest(c("incremental_rev"), F.lit(1.0))).alias("required_lift"))


def monthly_case_trend(flags: DataFrame, start: dt.datetime, lookback_months: int = 14) -> DataFrame:
    c = F.col
    since = minus_months(start, lookback_months)
    cases = flags.filter(c("is_shipped") & c("is_case") & (c("paid_at") >= LT.at_utc(since)))
    return (cases.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("wine_rev").cast(MONEY).alias("wine_revenue"),
        F.sum("shipping_total").cast(MONEY).alias("shipping_collected"),
        F.avg(c("shipping_total").cast("double")).alias("avg_shipping"),
        F.sum("bottles").cast("bigint").alias("bottles"))
        .withColumn("active", c("month") >= F.lit(start.date())))
