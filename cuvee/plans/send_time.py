"""Send-time queries and the send-time report job.

Defaults: winery clock UTC-7, as-of 2026-10-01T00:00Z, target weekday
Wednesday, recent window 90 days, send window width 3 hours.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import send_time as ST
from cuvee.plans.model import facts, orders
from cuvee.session import output_dir
from cuvee.sources.reports import write_json_report, write_result
from cuvee.sources.tables import read_table


@dataclass(frozen=True)
class SendTimeParams:
    as_of: dt.datetime = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    utc_offset: float = -7
    weekday: int = 2
    recent_days: int = 90
    width: int = 3
    peaks: int = 4


def _profile(spark, data_dir, p: SendTimeParams, order_facts: DataFrame | None = None):
    f = order_facts if order_facts is not None else facts(spark, data_dir)
    return ST.hour_profile(f, p.as_of, p.weekday, p.recent_days, p.utc_offset)


def channel_mix(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.channel_mix(orders(spark, data_dir), params.utc_offset)


def hour_profile(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return _profile(spark, data_dir, params)


def best_send_window(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.best_send_window(_profile(spark, data_dir, params), params.width)


def peak_hours(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.peak_hours(_profile(spark, data_dir, params), params.peaks)


def assign_zone(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.assign_zone(orders(spark, data_dir), read_table(spark, data_dir, "state_zones"))


def zone_share(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.zone_share(assign_zone(spark, data_dir, params))


def send_hour_reach(spark, data_dir, params: SendTimeParams = SendTimeParams()):
    return ST.send_hour_reach(zone_share(spark, data_dir, params), int(params.utc_offset))


def send_time_report(spark: SparkSession, data_dir: str, params: SendTimeParams = SendTimeParams(),
                     report_path: str | None = None, result_path: str | None = None) -> DataFrame:
    """Whole send-time job: one row per non-empty segment with its best
    window and peak hours; writes a JSON report with the windows, zone
    shares, legal reach by send hour and the hour profiles of all owned
    orders and of the target weekday."""
    profile = _profile(spark, data_dir, params).persist(StorageLevel.MEMORY_AND_DISK)
    windows = ST.best_send_window(profile, params.width)
    peaks = (ST.peak_hours(profile, params.peaks).groupBy("segment")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "hour"))).alias("_peaks"))
             .select("segment", F.transform("_peaks", lambda s: s["hour"]).alias("peak_hours")))
    seg_orders = profile.groupBy("segment").agg(F.sum("orders").cast("bigint").alias("orders"))
    rows = (seg_orders.join(windows, "segment").join(peaks, "segment")
            .select("segment", "orders", "window_start", "window_end", "pct_of_orders", "peak_hours")
            .persist(StorageLevel.MEMORY_AND_DISK))
    shares = zone_share(spark, data_dir, params)
    reach = ST.send_hour_reach(shares, int(params.utc_offset))
    day = ST.WEEKDAY_NAMES[params.weekday]
    hours_of = lambda seg: profile.filter(F.col("segment") == seg).agg(
        F.sort_array(F.collect_list(F.struct("hour", "orders"))).alias("h")).select(
        F.transform("h", lambda s: s["orders"]).alias(seg.replace(" ", "_")))
    report = (rows.agg(F.map_from_entries(F.collect_list(F.struct(
        "segment", F.struct(F.col("window_start").alias("start"), F.col("window_end").alias("end"),
                            "pct_of_orders")))).alias("windows"))
        .crossJoin(shares.agg(F.collect_list(F.struct(*shares.columns)).alias("zone_share")))
        .crossJoin(reach.agg(F.array_sort(
            F.collect_list(F.struct(*reach.columns)),
            lambda a, b: (a["send_hour"] - b["send_hour"]).cast("int")).alias("legal_reach_by_hour")))
        .crossJoin(hours_of("all days").withColumnRenamed("all_days", "hour_orders_all"))
        .crossJoin(hours_of(day).withColumnRenamed(day, "hour_orders_weekday"))
        .withColumn("weekday", F.lit(day)))
    try:
        write_json_report(report, report_path or output_dir(spark, "send_time_report", data_dir))
        return write_result(rows, result_path or output_dir(spark, "send_time_segments", data_dir))
    finally:
        rows.unpersist()
        profile.unpersist()
