"""Campaign queries, the snapshot job and the scorecard job.

Window defaults: local dates 2026-07-14 to 2026-07-25 (exclusive) at a fixed
UTC-7 clock.  The bundles are the 'sku' keys of the goals table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.localtime import local_midnight
from cuvee.operators import campaign as K
from cuvee.operators import goals as G
from cuvee.operators import restatements as R
from cuvee.operators.common import spine
from cuvee.operators.ingest import unwrap_pages
from cuvee.operators.model import distinct_lines, distinct_orders, paid_near
from cuvee.session import output_dir
from cuvee.sources.audience import read_audience_map
from cuvee.sources.reports import publish_snapshot, read_snapshot, write_json_report, write_result
from cuvee.sources.tables import read_table


@dataclass(frozen=True)
class CampaignParams:
    start: dt.date = dt.date(2026, 7, 14)
    end: dt.date = dt.date(2026, 7, 25)
    utc_offset: float = -7
    member_default: str = "3"
    other_default: str = "7"


class Campaign:
    """The shared frames of one campaign computation."""

    def __init__(self, spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams(),
                 orders: DataFrame | None = None, lines: DataFrame | None = None):
        self.spark, self.data_dir, self.p = spark, data_dir, params
        self.t0 = local_midnight(params.start, params.utc_offset)
        self.t1 = local_midnight(params.end, params.utc_offset)
        self.orders = orders if orders is not None else distinct_orders(
            paid_near(read_table(spark, data_dir, "shop_orders"), self.t0, self.t1))
        self.all_lines = lines if lines is not None else distinct_lines(read_table(spark, data_dir, "order_lines"))
        self.goals = read_table(spark, data_dir, "campaign_goals")
        self.skus = K.bundle_skus(self.goals)
        self.lines = K.campaign_lines(self.orders, self.all_lines, self.skus, self.t0, self.t1, params.utc_offset)

    def cache(self) -> "Campaign":
        """Keep the campaign lines and the tasting count in memory for a job
        that derives every section from them."""
        self.lines = self.lines.persist(StorageLevel.MEMORY_AND_DISK)
        self._recip = K.tasting_recipients(self.orders, self.all_lines, self.t0, self.t1,
                                           self.p.utc_offset).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def uncache(self) -> None:
        self.lines.unpersist()
        if getattr(self, "_recip", None) is not None:
            self._recip.unpersist()

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def sizes(self) -> DataFrame:
        return self.table("audience_sizes")

    def audiences(self) -> DataFrame:
        return K.assign_audience(self.lines, self.table("audience_map"), self.table("club_members"),
                                 self.p.member_default, self.p.other_default)

    def audience_kpis(self) -> DataFrame:
        return K.audience_kpis(self.lines, self.audiences(), self.sizes())

    def pos_kpis(self) -> DataFrame:
        return K.pos_kpis(self.lines, self.recipients())

    def sku_kpis(self) -> DataFrame:
        return K.sku_kpis(self.lines, self.skus)

    def channel_kpis(self) -> DataFrame:
        return K.channel_kpis(self.lines, spine(self.spark, K.REPORTED_CHANNELS, "channel"))

    def daily_kpis(self) -> DataFrame:
        return K.daily_kpis(self.lines, K.day_spine(self.spark, self.p.start, self.p.end))

    def totals(self) -> DataFrame:
        return K.campaign_totals(self.lines, self.sizes())

    def recipients(self) -> DataFrame:
        recip = getattr(self, "_recip", None)
        if recip is None:
            recip = K.tasting_recipients(self.orders, self.all_lines, self.t0, self.t1, self.p.utc_offset)
        return recip

    def snapshot_rows(self) -> DataFrame:
        """All sections in one aggregation pass."""
        return K.snapshot_rows_one_pass(self.lines, self.audiences(), self.sizes(), self.skus,
                                        K.day_spine(self.spark, self.p.start, self.p.end), self.recipients())

    def snapshot_rows_by_section(self) -> DataFrame:
        """The same rows from one operator per section."""
        return K.snapshot_rows(self.audience_kpis(), self.pos_kpis(), self.sku_kpis(),
                               self.channel_kpis(), self.daily_kpis(), self.totals())


def campaign_lines(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).lines


def assign_audience(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).audiences()


def audience_kpis(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).audience_kpis()


def pos_kpis(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).pos_kpis()


def sku_kpis(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).sku_kpis()


def channel_kpis(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).channel_kpis()


def daily_kpis(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).daily_kpis()


def campaign_totals(spark, data_dir, params: CampaignParams = CampaignParams()):
    return Campaign(spark, data_dir, params).totals()


def _from_snapshot(spark, data_dir, params, figures, name: str) -> DataFrame:
    """Figures that read the snapshot rows many times, as a written table; the
    snapshot is computed once for them, and released."""
    c = Campaign(spark, data_dir, params).cache()
    try:
        rows = write_result(c.snapshot_rows(), output_dir(spark, f"{name}_snapshot", data_dir))
    finally:
        c.uncache()
    return write_result(figures(c, rows), output_dir(spark, name, data_dir))


def goal_attainment(spark, data_dir, params: CampaignParams = CampaignParams()):
    return _from_snapshot(spark, data_dir, params, lambda c, rows: G.goal_attainment(
        c.goals, G.actuals_from_snapshot(rows)), "goal_attainment")


def scorecard_totals(spark, data_dir, params: CampaignParams = CampaignParams()):
    return _from_snapshot(spark, data_dir, params, lambda c, rows: G.scorecard_totals(
        rows, c.goals, c.sizes()), "scorecard_totals")


def daily_pace(spark, data_dir, params: CampaignParams = CampaignParams()):
    c = Campaign(spark, data_dir, params)
    return G.daily_pace(c.daily_kpis(), c.goals, c.table("campaign_calendar"))


def publish_campaign_snapshot(params: CampaignParams, rows: DataFrame, sink: str, dry_run: bool = False,
                              generated_at: dt.datetime | None = None) -> None:
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    # The published window names its end as the exclusive local end date.
    doc = K.snapshot_document(rows, params.start, params.end, generated_at)
    publish_snapshot(doc, sink, dry_run)


def campaign_snapshot(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams(),
                      sink: str | None = None, dry_run: bool = False,
                      result_path: str | None = None) -> DataFrame:
    """Whole campaign job: compute every section, publish one snapshot
    document (replacing the previous one) and return the snapshot rows,
    written as a table at ``result_path``."""
    c = Campaign(spark, data_dir, params).cache()
    rows = c.snapshot_rows().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_campaign_snapshot(params, rows, sink or output_dir(spark, "campaign_snapshot", data_dir), dry_run)
        return write_result(rows, result_path or output_dir(spark, "campaign_snapshot_rows", data_dir))
    finally:
        rows.unpersist()
        c.uncache()


SNAPSHOT_DOCUMENT = (
    "audiences map<string,struct<txn:bigint,rev:bigint,aov:double,cvr:double,recip:bigint>>, "
    "sku map<string,struct<units:bigint,rev:bigint>>, channel map<string,struct<txn:bigint,rev:bigint>>, "
    "daily map<string,struct<rev:bigint,txn:bigint>>, totals struct<txn:bigint,rev:bigint,aov:double,cvr:double>, "
    "window struct<start:string,end:string>, generated_at string")


def campaign_snapshot_document(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams(),
                               sink: str | None = None) -> DataFrame:
    """Publish the campaign snapshot and return the document as viewers read
    it, one column per top-level field."""
    sink = sink or output_dir(spark, "campaign_snapshot", data_dir)
    campaign_snapshot(spark, data_dir, params, sink)
    return read_snapshot(spark, sink, SNAPSHOT_DOCUMENT)


def campaign_restatements(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams()) -> DataFrame:
    """Each campaign day's sales as known after every fetch run."""
    pages = read_table(spark, data_dir, "api_pages")
    return R.campaign_restatements(
        unwrap_pages(pages), pages.select("fetch_run").distinct(), K.bundle_skus(read_table(spark, data_dir, "campaign_goals")),
        K.day_spine(spark, params.start, params.end), local_midnight(params.start, params.utc_offset),
        local_midnight(params.end, params.utc_offset), params.utc_offset)


def campaign_scorecard(spark: SparkSession, data_dir: str, params: CampaignParams = CampaignParams(),
                       report_path: str | None = None, result_path: str | None = None) -> DataFrame:
    """Whole scorecard job: the snapshot first, then goal attainment, the
    breakdown totals and the daily pace from its values.  Returns the goal
    attainment; writes all three as one JSON report."""
    c = Campaign(spark, data_dir, params).cache()
    rows = c.snapshot_rows().persist(StorageLevel.MEMORY_AND_DISK)
    attainment = G.goal_attainment(c.goals, G.actuals_from_snapshot(rows))
    totals = G.scorecard_totals(rows, c.goals, c.sizes())
    daily = rows.filter(F.col("section") == "daily").select(F.to_date("key").alias("day"), "rev")
    pace = G.daily_pace(daily, c.goals, c.table("campaign_calendar"))
    report = (attainment.agg(F.sort_array(F.collect_list(F.struct(*attainment.columns))).alias("goals"))
              .crossJoin(totals.agg(F.collect_list(F.struct(*totals.columns)).alias("totals")))
              .crossJoin(pace.agg(F.sort_array(F.collect_list(F.struct(*pace.columns))).alias("pace"))))
    try:
        write_json_report(report, report_path or output_dir(spark, "campaign_scorecard", data_dir))
        return write_result(attainment, result_path or output_dir(spark, "campaign_scorecard_goals", data_dir))
    finally:
        rows.unpersist()
        c.uncache()


def read_audience_map_query(spark, data_dir):
    """The audience map and member list as one row per known customer."""
    return read_audience_map(read_table(spark, data_dir, "audience_map"),
                             read_table(spark, data_dir, "club_members"))
