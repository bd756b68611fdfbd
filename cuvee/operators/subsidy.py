"""Shipping subsidy: a rate card recovered from full-freight history, each
order priced at it, and the subsidy compared year over year.

Inputs are flagged order facts of shipped orders.  Modes and medians are
computed from (key, charge, count) histograms: shipping charges are few
discrete list rates, so the histograms stay small however many orders
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.classify import FINE_BUCKETS
from cuvee.functions.numeric import pct, ratio
from cuvee.functions.parsing import MONEY, RATE
from cuvee.operators.common import exact_median, exact_mode, tiered_lookup

FULL_FREIGHT_MIN = 2.00
RATE_CARD_TIERS = [("state", ["season", "bucket", "state"]), ("bucket", ["season", "bucket"]),
                   ("season", ["season"]), ("overall", [])]
BANDS = ("free ($0)", "$1 promo", "partial discount", "full freight")


def shipped_orders(flags: DataFrame) -> DataFrame:
    return flags.filter("is_shipped")


def modal_rate_card(shipped: DataFrame, full_freight_min: float = FULL_FREIGHT_MIN,
                    min_state_n: int = 4) -> DataFrame:
    """Most frequent full-freight charge per (season, bucket, state) with at
    least ``min_state_n`` orders, per (season, bucket), per season and
    overall.  Ties go to the lowest charge."""
    c = F.col
    full = shipped.filter(c("shipping_total") >= F.lit(full_freight_min).cast(MONEY))
    hist = (full.groupBy("season", c("fine_bucket").alias("bucket"), c("ship_to_state_code").alias("state"),
                         "shipping_total").agg(F.count(F.lit(1)).alias("cnt")))

    def tier(name, keys):
        h = hist.groupBy(*keys, "shipping_total").agg(F.sum("cnt").alias("cnt")) if keys != [
            "season", "bucket", "state"] else hist
        m = exact_mode(h, keys, "shipping_total", out="rate")
        for k in ("season", "bucket", "state"):
            if k not in keys:
                m = m.withColumn(k, F.lit(None).cast("string"))
        return m.withColumn("tier", F.lit(name))

    state = tier("state", ["season", "bucket", "state"]).filter(c("n") >= min_state_n)
    parts = [state, tier("bucket", ["season", "bucket"]), tier("season", ["season"]), tier("overall", [])]
    cols = ["tier", "season", "bucket", "state", c("rate").cast(MONEY).alias("rate"),
            c("n").cast("bigint").alias("n")]
    out = parts[0].select(*cols)
    for p in parts[1:]:
        out = out.unionByName(p.select(*cols))
    return out.filter("n > 0")  # without orders the overall tier has no rate


def rate_card_matrix(card: DataFrame) -> DataFrame:
    c = F.col
    buckets = card.sparkSession.createDataFrame([(b, i) for i, b in enumerate(FINE_BUCKETS) if b != "0"],
                                                "bucket string, _order int")
    tier = card.filter(c("tier") == "bucket")
    winter = tier.filter(c("season") == "winter").select("bucket", c("rate").alias("winter_rate"),
                                                          c("n").alias("_wn"))
    summer = tier.filter(c("season") == "summer").select("bucket", c("rate").alias("summer_rate"),
                                                          c("n").alias("_sn"))
    return (buckets.join(winter, "bucket", "left").join(summer, "bucket", "left")
            .select("bucket", "winter_rate", "summer_rate",
                    F.coalesce("_wn", F.lit(0)).cast("bigint").alias("winter_n"),
                    F.coalesce("_sn", F.lit(0)).cast("bigint").alias("summer_n"), "_order")
            .orderBy("_order").drop("_order"))


def rate_stability(shipped: DataFrame, years=(2025, 2026), tolerance_pct: float = 10.0,
                   full_freight_min: float = FULL_FREIGHT_MIN) -> DataFrame:
    """Median, mean and count per year of full-freight summer orders of 1-11
    bottles, and the drift of the median between the two years."""
    c = F.col
    first, last = years
    probe = (shipped.filter((c("shipping_total") >= F.lit(full_freight_min).cast(MONEY))
                            & (c("season") == "summer") & (c("bottles") > 0) & (c("bottles") < 12))
             .withColumn("year", LT.utc_year(c("paid_at"))).filter(c("year").isin(*years)))
    hist = probe.groupBy("year", "shipping_total").agg(F.count(F.lit(1)).alias("cnt"))
    med = exact_median(hist, ["year"], "shipping_total", out="median").drop("n")
    stats = probe.groupBy("year").agg(F.avg(c("shipping_total").cast("double")).alias("mean"),
                                      F.count(F.lit(1)).alias("n"))
    spine = shipped.sparkSession.createDataFrame([(y,) for y in years], "year int")
    per = (spine.join(med, "year", "left").join(stats, "year", "left")
           .select("year", c("median").cast(RATE).alias("median"), "mean",
                   F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))
    # Two rows only: a whole-table window reads both years' medians without
    # joining the per-year result to itself.
    both = Window.partitionBy()
    m0 = F.max(F.when(c("year") == first, c("median"))).over(both)
    m1 = F.max(F.when(c("year") == last, c("median"))).over(both)
    drift = F.when(m0.isNotNull() & m1.isNotNull() & (m0 != 0),
                   F.lit(100.0) * (m1 - m0).cast("double") / m0.cast("double"))
    return (per.withColumn("drift_pct", drift)
            .select("year", "median", "mean", "n", "drift_pct",
                    F.when(c("drift_pct").isNotNull(), F.abs(c("drift_pct")) < tolerance_pct).alias("stable")))


def tag_comparison_periods(shipped: DataFrame, periods: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """One row per (order, period) for each named period holding its paid time."""
    c = F.col
    tags = F.array(*[F.when(LT.in_window(c("paid_at"), s, e), F.lit(name)) for name, (s, e) in periods.items()])
    return shipped.withColumn("period", F.explode(F.filter(tags, lambda x: x.isNotNull())))


def subsidy_bands(shipped: DataFrame, card: DataFrame,
                  periods: dict[str, tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """Price shipped orders of the comparison periods at the rate card and
    classify how their shipping was discounted (first match wins)."""
    c = F.col
    tagged = tag_comparison_periods(shipped, periods).select(
        "period", "order_id", "channel", "season", c("fine_bucket").alias("bucket"),
        c("ship_to_state_code").alias("state"), "bottles", "wine_rev", "shipping_total")
    priced = tiered_lookup(tagged, card, RATE_CARD_TIERS, "rate", "expected")
    subsidy = F.when(c("expected").isNotNull(), F.greatest(c("expected") - c("shipping_total"), F.lit(0)))
    band = (F.when(c("shipping_total") <= F.lit(0.005), BANDS[0])
            .when(c("shipping_total") <= F.lit(1.50), BANDS[1])
            .when(c("subsidy") > F.lit(0.50), BANDS[2]).otherwise(BANDS[3]))
    return (priced.withColumn("subsidy", subsidy.cast(MONEY)).withColumn("band", band)
            .select("period", "order_id", "channel", "season", c("bucket").alias("fine_bucket"), "state",
                    "bottles", "wine_rev", "shipping_total", c("expected").cast(MONEY).alias("expected"),
                    "subsidy", "band"))


def _sums():
    z = F.lit(0)
    return [F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("expected"), z).cast(MONEY).alias("expected"),
            F.coalesce(F.sum("shipping_total"), z).cast(MONEY).alias("collected"),
            F.coalesce(F.sum("subsidy"), z).cast(MONEY).alias("subsidy")]


def subsidy_summary(banded: DataFrame, period_names=("prior", "current")) -> DataFrame:
    c = F.col
    agg = banded.groupBy("period").agg(
        *_sums(), F.coalesce(F.sum("bottles"), F.lit(0)).cast("bigint").alias("bottles"),
        F.coalesce(F.sum("wine_rev"), F.lit(0)).cast(MONEY).alias("revenue"))
    spine = banded.sparkSession.createDataFrame([(p, i) for i, p in enumerate(period_names)],
                                                "period string, _order int")
    z = F.lit(0)
    out = spine.join(agg, "period", "left").select(
        "period", "_order", F.coalesce("orders", z).cast("bigint").alias("orders"),
        F.coalesce("bottles", z).cast("bigint").alias("bottles"),
        F.coalesce("revenue", z).cast(MONEY).alias("revenue"),
        F.coalesce("expected", z).cast(MONEY).alias("expected"),
        F.coalesce("collected", z).cast(MONEY).alias("collected"),
        F.coalesce("subsidy", z).cast(MONEY).alias("subsidy"))
    return out.select(
        "period", "orders", "bottles", "revenue", "expected", "collected", "subsidy",
        pct(c("collected"), c("expected"), 0.0).alias("recovery_pct"),
        ratio(c("subsidy"), c("orders"), 0.0).alias("subsidy_per_order"),
        ratio(c("subsidy"), c("bottles"), 0.0).alias("subsidy_per_bottle"), "_order").orderBy("_order").drop("_order")


def subsidy_by_band(banded: DataFrame) -> DataFrame:
    return banded.groupBy("period", "band").agg(*_sums())


def subsidy_by_channel(banded: DataFrame) -> DataFrame:
    c = F.col
    agg = banded.groupBy("period", "channel").agg(*_sums())
    return agg.select("period", "channel", "orders", "subsidy",
                      pct(c("collected"), c("expected"), 0.0).alias("recovery_pct"))


YOY_METRICS = ("orders", "expected", "collected", "subsidy", "subsidy_per_order", "recovery_pct")


def year_over_year(summary: DataFrame) -> DataFrame:
    c = F.col
    long = summary.select("period", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(i).alias("_order"), c(m).cast("double").alias("value"))
        for i, m in enumerate(YOY_METRICS)])).alias("m")).select("period", "m.*")
    wide = long.groupBy("metric", "_order").agg(
        F.max(F.when(c("period") == "prior", c("value"))).alias("prior"),
        F.max(F.when(c("period") == "current", c("value"))).alias("current"))
    # Six rows only: a whole-table window carries the subsidy row's values.
    six = Window.partitionBy()
    subs = wide.withColumns({
        "_sp": F.max(F.when(c("metric") == "subsidy", c("prior"))).over(six),
        "_sc": F.max(F.when(c("metric") == "subsidy", c("current"))).over(six)})
    return (subs.select(
        "metric", "prior", "current", (c("current") - c("prior")).alias("change"),
        F.when(c("prior") != 0, F.lit(100.0) * (c("current") - c("prior")) / c("prior")).alias("pct_change"),
        (c("_sc") - c("_sp")).alias("incremental_subsidy"),
        F.when(c("_sp") != 0, c("_sc") / c("_sp")).alias("subsidy_multiple"), "_order")
        .orderBy("_order").drop("_order"))
