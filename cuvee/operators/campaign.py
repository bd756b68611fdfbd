"""Campaign actuals: orders, revenue, AOV and conversion by audience, POS,
bundle, channel, day and in total.

``campaign_lines`` is the shared input: bundle lines of paid orders in the
campaign window.  Revenue is rounded half-even to whole dollars per output
row; AOV and conversion are rounded half-even to 2 places, AOV taken from the
unrounded revenue.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.numeric import decimal_ratio, whole_dollars
from cuvee.functions.parsing import MONEY
from cuvee.operators.common import broadcast_if_small, join_hot_key
from cuvee.operators.model import paid_in_window

OWNED = ("Inbound", "Web")
REPORTED_CHANNELS = ("Inbound", "Web", "POS")
POS = "POS"
TASTING = "Tasting"
GUEST = ""


def bundle_skus(goals: DataFrame) -> DataFrame:
    """Campaign bundle SKUs: keys of the goals rows of dimension 'sku'."""
    return goals.filter(F.col("dimension") == "sku").select(F.col("key").alias("sku")).distinct()


def window_orders(orders: DataFrame, start: dt.datetime, end: dt.datetime,
                  utc_offset: float = -7) -> DataFrame:
    """Paid orders of any channel in the campaign window."""
    return paid_in_window(orders, start, end, utc_offset).select(
        "order_id", "customer_id", "channel", "local_day")


def campaign_lines(orders: DataFrame, lines: DataFrame, skus: DataFrame,
                   start: dt.datetime, end: dt.datetime, utc_offset: float = -7) -> DataFrame:
    """Bundle lines of paid orders in the window, with customer, channel,
    local day and revenue = price x quantity.  The bundle list is a small
    configuration table and is broadcast after a size check."""
    bundle = (lines.select("order_id", "line_item_id", "sku", "quantity", "price")
              .join(broadcast_if_small(skus), "sku", "left_semi"))
    return (bundle.join(window_orders(orders, start, end, utc_offset), "order_id", "inner")
            .select("order_id", "line_item_id", "customer_id", "channel", "sku", "quantity",
                    (F.col("price") * F.col("quantity")).cast(MONEY).alias("revenue"),
                    "local_day"))


def tasting_recipients(orders: DataFrame, lines: DataFrame, start: dt.datetime,
                       end: dt.datetime, utc_offset: float = -7) -> DataFrame:
    """One row: quantity of 'Tasting' lines in all paid window orders."""
    tastings = lines.filter(F.col("type") == TASTING).select("order_id", "quantity")
    return (tastings.join(window_orders(orders, start, end, utc_offset).select("order_id"),
                          "order_id", "inner")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("recip")))


def assign_audience(lines: DataFrame, assignments: DataFrame, members: DataFrame,
                    member_default: str = "3", other_default: str = "7") -> DataFrame:
    """Audience of each distinct customer on the campaign lines: the mapped
    audience if not blank, else the member default for club members, else
    the catch-all default.  Ids match exactly."""
    customers = lines.select("customer_id").distinct()
    member_ids = members.select("customer_id").distinct().withColumn("_member", F.lit(True))
    mapped = assignments.select("customer_id", F.col("audience").alias("_mapped"))
    return (customers.join(mapped, "customer_id", "left").join(member_ids, "customer_id", "left")
            .select("customer_id", audience_or_default(member_default, other_default).alias("audience")))


def audience_or_default(member_default: str = "3", other_default: str = "7"):
    """A customer's audience from its ``_mapped`` one and ``_member``."""
    return (F.when(F.coalesce(F.col("_mapped"), F.lit("")) != "", F.col("_mapped"))
            .when(F.col("_member"), F.lit(member_default)).otherwise(F.lit(other_default)))


def _measures():
    return [F.count_distinct("order_id").alias("txn"), F.sum("revenue").alias("_rev")]


def _kpi_columns(txn, rev_exact):
    return [F.coalesce(txn, F.lit(0)).cast("bigint").alias("txn"),
            whole_dollars(F.coalesce(rev_exact, F.lit(0))).alias("rev"),
            F.coalesce(F.bround(decimal_ratio(rev_exact, txn), 2).cast("double"), F.lit(0.0)).alias("aov")]


def _cvr(txn, denominator):
    return F.bround(decimal_ratio(F.lit(100).cast("decimal(20,0)") * txn, denominator), 2).cast("double")


def audience_kpis(lines: DataFrame, audiences: DataFrame, sizes: DataFrame,
                  owned=OWNED) -> DataFrame:
    """Per declared audience over owned channels, zero-filled."""
    owned_lines = lines.filter(F.col("channel").isin(*owned))
    tagged = join_hot_key(owned_lines, audiences, "customer_id", GUEST)
    agg = tagged.groupBy("audience").agg(*_measures())
    out = sizes.join(agg, "audience", "left")
    txn = F.coalesce(F.col("txn"), F.lit(0))
    return out.select("audience", F.col("size").cast("bigint").alias("size"),
                      *_kpi_columns(F.col("txn"), F.col("_rev")),
                      _cvr(txn, F.col("size")).alias("cvr"))


def pos_kpis(lines: DataFrame, recipients: DataFrame) -> DataFrame:
    """Tasting-room results; conversion against tastings sold in the window."""
    agg = lines.filter(F.col("channel") == POS).agg(*_measures())
    return agg.crossJoin(recipients).select(
        *_kpi_columns(F.col("txn"), F.col("_rev")), "recip",
        _cvr(F.col("txn"), F.col("recip")).alias("cvr"))


def sku_kpis(lines: DataFrame, skus: DataFrame) -> DataFrame:
    agg = lines.groupBy("sku").agg(F.sum("quantity").alias("_units"), F.sum("revenue").alias("_rev"))
    return skus.join(agg, "sku", "left").select(
        "sku", F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"),
        whole_dollars(F.coalesce(F.col("_rev"), F.lit(0))).alias("rev"))


def channel_kpis(lines: DataFrame, channels: DataFrame) -> DataFrame:
    agg = lines.groupBy("channel").agg(*_measures())
    return channels.join(agg, "channel", "left").select(
        "channel", F.coalesce("txn", F.lit(0)).cast("bigint").alias("txn"),
        whole_dollars(F.coalesce(F.col("_rev"), F.lit(0))).alias("rev"))


def day_spine(spark, start: dt.date, end: dt.date) -> DataFrame:
    """Every local day in [start, end)."""
    last = end - dt.timedelta(days=1)
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day"))


def daily_kpis(lines: DataFrame, days: DataFrame) -> DataFrame:
    agg = lines.groupBy(F.col("local_day").alias("day")).agg(*_measures())
    return days.join(agg, "day", "left").select(
        "day", F.coalesce("txn", F.lit(0)).cast("bigint").alias("txn"),
        whole_dollars(F.coalesce(F.col("_rev"), F.lit(0))).alias("rev"))


def campaign_totals(lines: DataFrame, sizes: DataFrame, owned=OWNED) -> DataFrame:
    """Headline totals over every channel; conversion counts owned-channel
    orders against the whole list."""
    agg = lines.agg(F.count_distinct("order_id").alias("txn"), F.sum("revenue").alias("_rev"),
                    F.count_distinct(F.when(F.col("channel").isin(*owned), F.col("order_id"))).alias("_owned"))
    size = sizes.agg(F.sum("size").alias("_list"))
    return agg.crossJoin(size).select(
        *_kpi_columns(F.col("txn"), F.col("_rev")),
        _cvr(F.col("_owned"), F.col("_list")).alias("cvr"))


SNAPSHOT_COLUMNS = ("section", "key", "txn", "rev", "aov", "cvr", "units", "recip")


def snapshot_rows(audience: DataFrame, pos: DataFrame, sku: DataFrame, channel: DataFrame,
                  daily: DataFrame, totals: DataFrame) -> DataFrame:
    """All campaign figures as (section, key) rows; absent measures null."""
    def rows(df, section, key, **cols):
        out = [F.lit(section).alias("section"), key.alias("key")]
        for name in SNAPSHOT_COLUMNS[2:]:
            if name in cols:
                out.append(cols[name].alias(name))
            else:
                out.append(F.lit(None).cast("double" if name in ("aov", "cvr") else "bigint").alias(name))
        return df.select(*out)

    c = F.col
    return (rows(audience, "audiences", c("audience"), txn=c("txn"), rev=c("rev"), aov=c("aov"), cvr=c("cvr"))
            .unionByName(rows(pos, "audiences", F.lit(POS), txn=c("txn"), rev=c("rev"), aov=c("aov"),
                              cvr=c("cvr"), recip=c("recip")))
            .unionByName(rows(sku, "sku", c("sku"), units=c("units"), rev=c("rev")))
            .unionByName(rows(channel, "channel", c("channel"), txn=c("txn"), rev=c("rev")))
            .unionByName(rows(daily, "daily", F.date_format(c("day"), "yyyy-MM-dd"), txn=c("txn"), rev=c("rev")))
            .unionByName(rows(totals, "totals", F.lit(""), txn=c("txn"), rev=c("rev"), aov=c("aov"), cvr=c("cvr"))))


def snapshot_document(rows: DataFrame, window_start: dt.date, window_end: dt.date,
                      generated_at: dt.datetime) -> DataFrame:
    """Nest snapshot rows into one JSON-ready row: a map per section, the
    window and the UTC generation time."""
    c = F.col
    section = lambda name, *fields: (F.map_from_entries(F.collect_list(
        F.when(c("section") == name, F.struct(c("key"), F.struct(*[c(f) for f in fields])))))
        .alias(name))
    totals = F.first(F.when(c("section") == "totals", F.struct("txn", "rev", "aov", "cvr")), ignorenulls=True)
    doc = rows.agg(
        F.map_from_entries(F.collect_list(F.when(c("section") == "audiences", F.struct(
            c("key"), F.when(c("key") == POS, F.struct("txn", "rev", "aov", "cvr", "recip"))
            .otherwise(F.struct("txn", "rev", "aov", "cvr", F.lit(None).cast("bigint").alias("recip"))))))).alias("audiences"),
        section("sku", "units", "rev"),
        section("channel", "txn", "rev"),
        section("daily", "rev", "txn"),
        totals.alias("totals"))
    return doc.select(
        "audiences", "sku", "channel", "daily", "totals",
        F.struct(F.lit(window_start.isoformat()).alias("start"),
                 F.lit(window_end.isoformat()).alias("end")).alias("window"),
        F.lit(generated_at.strftime("%Y-%m-%dT%H:%M:%SZ")).alias("generated_at"))


def snapshot_rows_one_pass(lines: DataFrame, audiences: DataFrame, sizes: DataFrame, skus: DataFrame,
                           days: DataFrame, recipients: DataFrame, owned=OWNED,
                           channels=REPORTED_CHANNELS) -> DataFrame:
    """Every snapshot section from a single aggregation.

    Each campaign line is tagged with the (section, key) cells it counts
    in (its audience if owned, POS, its bundle, its channel, its local day,
    the totals, and owned totals), exploded once and aggregated once; a
    spine of the declared keys then zero-fills the cells.  Values equal
    those of the per-section operators.
    """
    c = F.col
    tagged = join_hot_key(lines, audiences, "customer_id", GUEST)
    tags = line_cells(c("channel"), c("audience"), c("sku"), c("local_day"), owned, channels)
    cells = tagged.select(F.explode(tags).alias("_c"), "order_id", "quantity", "revenue").select("_c.*", "order_id", "quantity", "revenue")
    agg = cells.groupBy("section", "key").agg(
        F.count_distinct("order_id").alias("_txn"), F.sum("revenue").alias("_rev"),
        F.sum("quantity").alias("_units"))
    return rows_from_cells(agg, sizes, skus, days, recipients, channels)


def line_cells(channel, audience, sku, local_day, owned=OWNED, channels=REPORTED_CHANNELS):
    """The (section, key) cells that a campaign line counts in."""
    owned_line = channel.isin(*owned)
    cell = lambda section, key: F.struct(F.lit(section).alias("section"), key.alias("key"))
    return F.array_compact(F.array(
        F.when(owned_line, cell("audiences", audience)),
        F.when(channel == POS, cell("audiences", F.lit(POS))),
        cell("sku", sku),
        F.when(channel.isin(*channels), cell("channel", channel)),
        cell("daily", F.date_format(local_day, "yyyy-MM-dd")),
        cell("totals", F.lit("")),
        F.when(owned_line, cell("owned", F.lit("")))))


def rows_from_cells(agg: DataFrame, sizes: DataFrame, skus: DataFrame, days: DataFrame, recipients: DataFrame,
                    channels=REPORTED_CHANNELS) -> DataFrame:
    """Snapshot rows of all declared keys from the cells' orders (``_txn``),
    revenue (``_rev``) and units (``_units``)."""
    c = F.col
    spark = agg.sparkSession
    owned_txn = agg.filter(c("section") == "owned").select(c("_txn").alias("_owned"))
    list_size = sizes.agg(F.sum("size").alias("_list"))
    spine = (sizes.select(F.lit("audiences").alias("section"), c("audience").alias("key"),
                          c("size").cast("bigint").alias("_size"))
             .unionByName(spark.createDataFrame([("audiences", POS)] + [("channel", ch) for ch in channels]
                                                + [("totals", "")], "section string, key string")
                          .withColumn("_size", F.lit(None).cast("bigint")))
             .unionByName(skus.select(F.lit("sku").alias("section"), c("sku").alias("key"),
                                      F.lit(None).cast("bigint").alias("_size")))
             .unionByName(days.select(F.lit("daily").alias("section"),
                                      F.date_format("day", "yyyy-MM-dd").alias("key"),
                                      F.lit(None).cast("bigint").alias("_size"))))
    out = (spine.join(agg.filter(c("section") != "owned"), ["section", "key"], "left")
           .join(F.broadcast(owned_txn), F.lit(True), "left").crossJoin(list_size)
           .crossJoin(recipients))
    txn = F.coalesce(c("_txn"), F.lit(0)).cast("bigint")
    rev = whole_dollars(F.coalesce(c("_rev"), F.lit(0)))
    aov = F.coalesce(F.bround(decimal_ratio(c("_rev"), txn), 2).cast("double"), F.lit(0.0))
    is_pos = (c("section") == "audiences") & (c("key") == POS)
    audience = (c("section") == "audiences") & ~is_pos
    has_txn = c("section").isin("audiences", "channel", "daily", "totals")
    null_long, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    cvr = (F.when(audience, _cvr(txn, c("_size")))
           .when(is_pos, _cvr(txn, c("recip")))
           .when(c("section") == "totals", _cvr(F.coalesce(c("_owned"), F.lit(0)), c("_list"))))
    return out.select(
        "section", "key",
        F.when(has_txn, txn).otherwise(null_long).alias("txn"), rev.alias("rev"),
        F.when(c("section").isin("audiences", "totals"), aov).otherwise(null_double).alias("aov"),
        cvr.alias("cvr"),
        F.when(c("section") == "sku", F.coalesce(c("_units"), F.lit(0)).cast("bigint")).otherwise(null_long)
        .alias("units"),
        F.when(is_pos, c("recip")).otherwise(null_long).alias("recip"))
