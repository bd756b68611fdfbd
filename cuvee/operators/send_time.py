"""Send-time analysis: when customers order, and who is reachable at each
send hour given recipients' own time zones.

Inputs are paid orders with a valid time, with wine revenue from order facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.classify import is_shipped
from cuvee.functions.parsing import MONEY
from cuvee.operators.common import broadcast_if_small
from cuvee.operators.model import OWNED_CHANNELS

WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def timed_paid(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("paid_at").isNotNull())


def channel_mix(orders: DataFrame, utc_offset: float = -7, owned=OWNED_CHANNELS) -> DataFrame:
    """Paid orders per channel value as given, with history-wide totals."""
    c = F.col
    timed = orders.filter((c("payment_status") == "Paid") & c("paid_at").isNotNull()).withColumn(
        "_day", LT.local_date(c("paid_at"), utc_offset))
    per = timed.groupBy("channel").agg(F.count(F.lit(1)).alias("orders"))
    total = timed.agg(F.count(F.lit(1)).alias("paid_orders"),
                      F.count_if(c("channel").isin(*owned)).alias("self_serve_orders"),
                      F.min("_day").alias("first_local_date"), F.max("_day").alias("last_local_date"))
    return per.crossJoin(total)


def segment_tags(as_of: dt.datetime, weekday: int = 2, recent_days: int = 90) -> tuple[list[str], F.Column]:
    """The six overlapping self-serve segments and an array column of the
    segments each order belongs to."""
    c = F.col
    day = WEEKDAY_NAMES[weekday]
    since = as_of - dt.timedelta(days=recent_days)
    tests = [("all days", F.lit(True)), ("WEB only", c("channel") == "Web"),
             ("INBOUND only", c("channel") == "Inbound"),
             (f"last {recent_days}d", c("paid_at") >= LT.at_utc(since)),
             (day, c("_weekday") == weekday),
             (f"{day} WEB", (c("_weekday") == weekday) & (c("channel") == "Web"))]
    names = [n for n, _ in tests]
    return names, F.filter(F.array(*[F.when(t, F.lit(n)) for n, t in tests]), lambda x: x.isNotNull())


def hour_profile(facts: DataFrame, as_of: dt.datetime, weekday: int = 2, recent_days: int = 90,
                 utc_offset: float = -7, owned=OWNED_CHANNELS) -> DataFrame:
    """24 zero-filled rows per non-empty segment: orders, wine revenue and
    their shares.  One scan: each order is exploded into its segments."""
    c = F.col
    base = (timed_paid(facts).filter(c("channel").isin(*owned))
            .withColumns({"hour": LT.local_hour(c("paid_at"), utc_offset),
                          "_weekday": LT.local_weekday(c("paid_at"), utc_offset)}))
    names, tags = segment_tags(as_of, weekday, recent_days)
    exploded = base.select(F.explode(tags).alias("segment"), "hour", "wine_rev")
    agg = exploded.groupBy("segment", "hour").agg(F.count(F.lit(1)).alias("orders"),
                                                   F.sum("wine_rev").alias("revenue"))
    totals = exploded.groupBy("segment").agg(F.count(F.lit(1)).alias("_seg_orders"),
                                             F.sum("wine_rev").alias("_seg_rev"))
    hours = facts.sparkSession.range(24).select(c("id").cast("int").alias("hour"))
    grid = totals.crossJoin(F.broadcast(hours))
    out = grid.join(agg, ["segment", "hour"], "left")
    orders = F.coalesce(c("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(c("revenue"), F.lit(0)).cast(MONEY)
    return out.select(
        "segment", "hour", orders.alias("orders"), revenue.alias("revenue"),
        (orders.cast("double") / c("_seg_orders").cast("double")).alias("order_share"),
        F.when(c("_seg_rev") != 0, revenue.cast("double") / c("_seg_rev").cast("double"))
        .otherwise(F.lit(0.0)).alias("revenue_share"))


def best_send_window(profile: DataFrame, width: int = 3) -> DataFrame:
    """Per segment, the block of ``width`` consecutive hours with the most
    orders; no wrap past midnight, earliest start on ties."""
    c = F.col
    by_hour = Window.partitionBy("segment").orderBy("hour")
    rolled = (profile.withColumns({
        "_block": F.sum("orders").over(by_hour.rowsBetween(0, width - 1)),
        "_seg_orders": F.sum("orders").over(Window.partitionBy("segment"))})
        .filter(c("hour") <= 24 - width))
    best = rolled.withColumn("_rank", F.row_number().over(
        Window.partitionBy("segment").orderBy(c("_block").desc(), c("hour").asc())))
    return best.filter(c("_rank") == 1).select(
        "segment", c("hour").alias("window_start"), (c("hour") + width).alias("window_end"),
        c("_block").cast("bigint").alias("orders_in_window"),
        F.when(c("_seg_orders") != 0, F.lit(100.0) * c("_block") / c("_seg_orders")).alias("pct_of_orders"))


def peak_hours(profile: DataFrame, k: int = 4) -> DataFrame:
    c = F.col
    ranked = profile.withColumn("rank", F.row_number().over(
        Window.partitionBy("segment").orderBy(c("orders").desc(), c("hour").asc())).cast("int"))
    return ranked.filter(c("rank") <= k).select("segment", "rank", "hour", "orders")


def assign_zone(orders: DataFrame, zones: DataFrame, owned=OWNED_CHANNELS) -> DataFrame:
    """Recipient UTC offset and zone of shipped self-serve orders.  The key
    is the upper-cased, untrimmed state; the zone table is a fixed
    state list and is broadcast after a size check."""
    c = F.col
    shipped = orders.filter((c("payment_status") == "Paid") & c("paid_at").isNotNull()
                            & c("channel").isin(*owned) & is_shipped(c("ship_to_state_code")))
    keyed = shipped.select("order_id", c("ship_to_state_code").alias("state"),
                           F.upper(c("ship_to_state_code")).alias("_key"))
    z = zones.select(c("state").alias("_key"), "utc_offset", "zone")
    return keyed.join(broadcast_if_small(z), "_key", "left").select("order_id", "state", "utc_offset", "zone")


def zone_share(zoned: DataFrame) -> DataFrame:
    c = F.col
    mapped = zoned.filter(c("utc_offset").isNotNull())
    per = mapped.groupBy("utc_offset").agg(F.min("zone").alias("zone"), F.count(F.lit(1)).alias("orders"))
    totals = zoned.agg(F.count_if(c("utc_offset").isNotNull()).alias("_mapped"),
                       F.count_if(c("utc_offset").isNull()).alias("unmapped"))
    return per.crossJoin(totals).select(
        "utc_offset", "zone", "orders", (c("orders") / c("_mapped")).alias("share"), "unmapped")


def send_hour_reach(shares: DataFrame, sender_offset: int = -7, hours=range(6, 21),
                    allowed: tuple[int, int] = (8, 21)) -> DataFrame:
    """Share of recipients whose local time at each send hour lies within
    [allowed start, allowed end).  Zones are few, so this is a small
    send-hour by zone product."""
    c = F.col
    lo, hi = allowed
    send = shares.sparkSession.createDataFrame([(h,) for h in hours], "send_hour int")
    local = F.pmod(c("send_hour") + c("utc_offset") - F.lit(sender_offset), F.lit(24)).cast("int")
    pairs = send.join(shares.select("utc_offset", "share"), F.lit(True), "left").withColumn(
        "_local", F.when(c("utc_offset").isNotNull(), local))
    agg = pairs.groupBy("send_hour").agg(
        F.coalesce(F.sum(F.when((c("_local") >= lo) & (c("_local") < hi), c("share"))), F.lit(0.0)).alias("_reach"),
        F.map_from_entries(F.collect_list(F.when(c("utc_offset").isNotNull(),
                                                 F.struct(c("utc_offset"), c("_local"))))).alias("local_hours"))
    reach = c("_reach") * F.lit(100.0)
    return agg.select("send_hour", reach.alias("reach_pct"), (reach > 99.9).alias("all_reached"),
                      "local_hours")
