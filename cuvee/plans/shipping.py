"""Shipping economics: promotion ROI and shipping subsidy queries and jobs.

Defaults: promotion 2026-06-01 to 2026-09-01 (UTC, exclusive), margin 0.70;
subsidy comparison 2026-06-01 to 2026-08-16 against the same dates of 2025.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import promo as P
from cuvee.operators import subsidy as S
from cuvee.operators.model import minus_years
from cuvee.plans.model import PROMO_END, PROMO_START, flags
from cuvee.session import output_dir
from cuvee.sources.reports import write_json_report, write_result

UTC = dt.timezone.utc


@dataclass(frozen=True)
class PromoParams:
    start: dt.datetime = PROMO_START
    end: dt.datetime = PROMO_END
    margin: float = 0.70


class Promo:
    def __init__(self, spark: SparkSession, data_dir: str, params: PromoParams = PromoParams(),
                 order_flags: DataFrame | None = None):
        self.p = params
        self.flags = order_flags if order_flags is not None else flags(spark, data_dir)

    def cohort(self):
        return P.promo_cohort(self.flags, self.p.start, self.p.end)

    def promos(self):
        return P.promo_orders(self.flags, self.p.start, self.p.end)

    def rates(self):
        return P.median_rate_table(self.flags, self.p.start, self.p.end)

    def priced(self):
        return P.price_with_medians(self.promos(), self.rates())

    def forgone(self):
        return P.forgone_shipping(self.priced())

    def did(self):
        return P.difference_in_differences(self.flags, self.p.start, self.p.end)

    def verdict(self):
        return P.promo_verdict(self.did(), self.forgone(), self.p.margin)

    def premium(self):
        return P.seasonal_premium(self.flags, self.p.start, self.rates())

    def projection(self):
        days = (self.p.end - self.p.start).days
        return P.off_season_projection(self.forgone(), self.premium(), self.did(), days, self.p.margin)


def _written(spark, data_dir, params, figure, name: str) -> DataFrame:
    """A figure that many aggregates of the same orders go into, as a written
    table.  The orders are computed once, kept meanwhile and then released."""
    orders = flags(spark, data_dir).filter("is_shipped").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_result(figure(Promo(spark, data_dir, params, orders)), output_dir(spark, name, data_dir))
    finally:
        orders.unpersist()


def promo_cohort(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).cohort()


def promo_by_channel(spark, data_dir, params: PromoParams = PromoParams()):
    return P.promo_by_channel(Promo(spark, data_dir, params).promos())


def top_promo_codes(spark, data_dir, params: PromoParams = PromoParams()):
    from cuvee.operators.basket import top_discount_codes
    return top_discount_codes(Promo(spark, data_dir, params).promos(), 5)


def median_rate_table(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).rates()


def price_with_medians(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).priced()


def forgone_shipping(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).forgone()


def difference_in_differences(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).did()


def promo_verdict(spark, data_dir, params: PromoParams = PromoParams()):
    return _written(spark, data_dir, params, Promo.verdict, "promo_verdict")


def seasonal_premium(spark, data_dir, params: PromoParams = PromoParams()):
    return Promo(spark, data_dir, params).premium()


def off_season_projection(spark, data_dir, params: PromoParams = PromoParams()):
    return _written(spark, data_dir, params, Promo.projection, "off_season_projection")


def monthly_case_trend(spark, data_dir, params: PromoParams = PromoParams()):
    return P.monthly_case_trend(Promo(spark, data_dir, params).flags, params.start)


def _struct_of(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.struct(*df.columns).alias(name))


def promo_roi_report(spark: SparkSession, data_dir: str, params: PromoParams = PromoParams(),
                     report_path: str | None = None, result_path: str | None = None) -> DataFrame:
    """Whole promotion ROI job.  Writes a JSON report with window, cohort,
    cost, incrementality, verdict and seasonality sections and returns the
    headline row.  Raises ValueError when there are no baseline cases."""
    fl = flags(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rates = report = None
    try:
        pr = Promo(spark, data_dir, params, fl)
        rates = pr.rates().persist(StorageLevel.MEMORY_AND_DISK)
        if not rates.filter(F.col("tier") == "national").take(1):
            raise ValueError("no baseline case orders to learn shipping rates from")
        cohort, forgone, did, verdict = pr.cohort(), pr.forgone(), pr.did(), pr.verdict()
        premium = pr.premium()
        window = spark.range(1).select(F.struct(F.lit(params.start).alias("start"),
                                                F.lit(params.end).alias("end"),
                                                F.lit((params.end - params.start).days).alias("days")).alias("window"),
                                       F.lit(params.margin).alias("gross_margin_assumed"))
        seasonality = premium.agg(F.collect_list(F.struct(*premium.columns)).alias("seasonality"))
        report = (window.crossJoin(_struct_of(cohort, "cohort")).crossJoin(_struct_of(forgone, "cost"))
                  .crossJoin(_struct_of(did, "incrementality")).crossJoin(_struct_of(verdict, "verdict"))
                  .crossJoin(seasonality))
        report = report.persist(StorageLevel.MEMORY_AND_DISK)
        write_json_report(report, report_path or output_dir(spark, "promo_roi_report", data_dir))
        c = F.col
        return write_result(report.select(
            c("cohort.shipped").alias("shipped"), c("cohort.cases").alias("cases"),
            c("cohort.promo_orders").alias("promo_orders"),
            c("cost.forgone_total").alias("forgone_total"),
            c("incrementality.ctrl_growth").alias("growth"),
            c("incrementality.incremental_rev").alias("incremental_revenue"),
            c("verdict.profit").alias("profit"), c("verdict.net").alias("net"),
            F.when(c("incrementality.ctrl_growth").isNotNull(), c("verdict.worth_it")).alias("worth_it"),
            c("verdict.break_even_revenue").alias("break_even_revenue")),
            result_path or output_dir(spark, "promo_roi_headline", data_dir))
    finally:
        for cached in (report, rates, fl):
            if cached is not None:
                cached.unpersist()


@dataclass(frozen=True)
class SubsidyParams:
    start: dt.datetime = dt.datetime(2026, 6, 1, tzinfo=UTC)
    end: dt.datetime = dt.datetime(2026, 8, 16, tzinfo=UTC)
    years: tuple = (2025, 2026)

    def periods(self) -> dict:
        return {"current": (self.start, self.end),
                "prior": (minus_years(self.start, 1), minus_years(self.end, 1))}


class Subsidy:
    def __init__(self, spark: SparkSession, data_dir: str, params: SubsidyParams = SubsidyParams(),
                 order_flags: DataFrame | None = None):
        self.p = params
        fl = order_flags if order_flags is not None else flags(spark, data_dir)
        self.shipped = S.shipped_orders(fl)

    def card(self):
        return S.modal_rate_card(self.shipped)

    def banded(self):
        return S.subsidy_bands(self.shipped, self.card(), self.p.periods())

    def summary(self):
        return S.subsidy_summary(self.banded())


def modal_rate_card(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return Subsidy(spark, data_dir, params).card()


def rate_card_matrix(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return S.rate_card_matrix(Subsidy(spark, data_dir, params).card())


def rate_stability(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return S.rate_stability(Subsidy(spark, data_dir, params).shipped, params.years)


def subsidy_bands(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return Subsidy(spark, data_dir, params).banded()


def subsidy_summary(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return Subsidy(spark, data_dir, params).summary()


def subsidy_by_band(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return S.subsidy_by_band(Subsidy(spark, data_dir, params).banded())


def subsidy_by_channel(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return S.subsidy_by_channel(Subsidy(spark, data_dir, params).banded())


def year_over_year(spark, data_dir, params: SubsidyParams = SubsidyParams()):
    return S.year_over_year(Subsidy(spark, data_dir, params).summary())


def subsidy_report(spark: SparkSession, data_dir: str, params: SubsidyParams = SubsidyParams(),
                   report_path: str | None = None, result_path: str | None = None) -> DataFrame:
    """Whole subsidy job.  Writes a JSON report with the window, rate
    stability, per-period summaries with band and channel breakdowns and the
    incremental subsidy; returns the per-period summary.  Raises ValueError
    when there are no full-freight orders to learn the rate card from."""
    fl = flags(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    sub = Subsidy(spark, data_dir, params, fl)
    card = sub.card().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not card.filter(F.col("tier") == "overall").take(1):
            raise ValueError("no full-freight orders to learn the rate card from")
        return _subsidy_report(spark, sub, card, params, report_path or output_dir(spark, "subsidy_report", data_dir),
                               result_path or output_dir(spark, "subsidy_summary", data_dir))
    finally:
        card.unpersist()
        fl.unpersist()


def _subsidy_report(spark, sub, card, params, report_path, result_path) -> DataFrame:
    """The report and summary once the rate card is known."""
    banded = S.subsidy_bands(sub.shipped, card, params.periods()).persist(StorageLevel.MEMORY_AND_DISK)
    summary = S.subsidy_summary(banded).persist(StorageLevel.MEMORY_AND_DISK)
    by_band = S.subsidy_by_band(banded)
    by_channel = S.subsidy_by_channel(banded)
    stability = S.rate_stability(sub.shipped, params.years)
    yoy = S.year_over_year(summary)
    per_period = (summary.join(by_band.groupBy("period").agg(
        F.collect_list(F.struct("band", "orders", "expected", "collected", "subsidy")).alias("by_band")),
        "period", "left")
        .join(by_channel.groupBy("period").agg(
            F.collect_list(F.struct("channel", "orders", "subsidy", "recovery_pct")).alias("by_channel")),
            "period", "left"))
    window = spark.range(1).select(F.struct(F.lit(params.start).alias("start"),
                                            F.lit(params.end).alias("end")).alias("window"))
    report = (window.crossJoin(stability.agg(F.collect_list(F.struct(*stability.columns)).alias("rate_stability")))
              .crossJoin(per_period.agg(F.collect_list(F.struct(*per_period.columns)).alias("periods")))
              .crossJoin(yoy.filter(F.col("metric") == "subsidy").select(
                  "incremental_subsidy", "subsidy_multiple")))
    try:
        write_json_report(report, report_path)
        return write_result(summary, result_path)
    finally:
        summary.unpersist()
        banded.unpersist()
