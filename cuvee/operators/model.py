"""The shared order model: typed exports, line classes, order facts and flags.

Exports arrive as text.  ``coerce_orders`` and ``coerce_lines`` type them row
by row; ``distinct_orders`` and ``distinct_lines`` drop exact repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions import classify as C
from cuvee.functions import localtime as LT
from cuvee.functions.parsing import MONEY, instant, integer, money, text
from cuvee.schemas import LINE_EXPORT_COLUMNS, LINE_MONEY, ORDER_EXPORT_COLUMNS, ORDER_MONEY

PAID = "Paid"
OWNED_CHANNELS = ("Web", "Inbound")


def coerce_orders(raw: DataFrame) -> DataFrame:
    """Type the order export: money to cents, counts to integers, times to UTC."""
    cols = []
    for name in ORDER_EXPORT_COLUMNS:
        if name == "discount_pct":
            continue
        if name in ORDER_MONEY:
            cols.append(money(name).alias(name))
        elif name == "item_qty":
            cols.append(integer(name).alias(name))
        elif name == "paid_at":
            cols.append(instant(name).alias(name))
        else:
            cols.append(text(name).alias(name))
    return raw.select(*cols)


def coerce_lines(raw: DataFrame) -> DataFrame:
    """Type the line export with the same per-row rules as the orders."""
    cols = []
    for name in LINE_EXPORT_COLUMNS:
        if name in LINE_MONEY:
            cols.append(money(name).alias(name))
        elif name == "quantity":
            cols.append(integer(name).alias(name))
        elif name == "paid_at":
            cols.append(instant(name).alias(name))
        else:
            cols.append(text(name).alias(name))
    return raw.select(*cols)


def paid_near(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a text export that may be paid in [start, end).

    ISO text sorts by date, and its date is at most a day off the UTC one, so
    this plain comparison reaches the file scan and skips row groups; the exact
    test on typed columns follows.
    """
    day = dt.timedelta(days=1)
    first, after = (start.astimezone(dt.timezone.utc) - day).date(), (end.astimezone(dt.timezone.utc) + 2 * day).date()
    return raw.filter((F.col("payment_status") == PAID) & (F.col("paid_at") >= first.isoformat())
                      & (F.col("paid_at") < after.isoformat()))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once.

    Repeats are merged map-side before the shuffle, and rows are hashed on
    all columns, so an order id holding a large share of the rows still
    spreads over many tasks.  Joins on order id shuffle the de-duplicated
    rows afterwards, where adaptive skew handling can split a hot id.
    """
    return df.distinct()


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    return distinct_rows(coerce_orders(raw_orders))


def distinct_lines(raw_lines: DataFrame) -> DataFrame:
    return distinct_rows(coerce_lines(raw_lines))


def with_line_classes(lines: DataFrame) -> DataFrame:
    """Add is_wine, is_magnum and effective_vintage to typed lines."""
    return lines.withColumns({
        "is_wine": C.is_wine(F.col("product_title")),
        "is_magnum": C.is_magnum(F.col("product_title"), F.col("format")),
        "effective_vintage": C.effective_vintage(F.col("product_title"), F.col("vintage")),
    })


def classify_lines(lines: DataFrame) -> DataFrame:
    return with_line_classes(lines).select(
        "order_id", "line_item_id", "sku", "product_title",
        "is_wine", "is_magnum", "effective_vintage")


def paid(df: DataFrame) -> DataFrame:
    """Rows whose own payment status is exactly 'Paid'."""
    return df.filter(F.col("payment_status") == PAID)


def order_facts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per paid order with bottles, wine revenue and wine list value.

    ``orders`` and ``lines`` are distinct typed rows.  Lines are summed per
    order before the join, so the join sees at most one row per order.
    """
    wine = (paid(lines).filter(C.is_wine(F.col("product_title")))
            .groupBy("order_id")
            .agg(F.sum("quantity").alias("bottles"),
                 F.sum("price_total").alias("wine_rev"),
                 F.sum("original_total").alias("wine_retail")))
    facts = paid(orders).select(
        "order_id", "customer_id", "channel", "paid_at", "total",
        "shipping_total", "ship_to_state_code", "discount_codes")
    return (facts.join(wine, "order_id", "left")
            .select("order_id", "customer_id", "channel", "paid_at", "total",
                    "shipping_total", "ship_to_state_code", "discount_codes",
                    F.coalesce("bottles", F.lit(0)).cast("bigint").alias("bottles"),
                    F.coalesce("wine_rev", F.lit(0)).cast(MONEY).alias("wine_rev"),
                    F.coalesce("wine_retail", F.lit(0)).cast(MONEY).alias("wine_retail")))


def with_order_flags(facts: DataFrame, case_size: int = 12,
                     promo_range: tuple[float, float] = (0.01, 1.50)) -> DataFrame:
    """Add shipping, case and promotion flags, buckets, season and UTC month."""
    shipped = C.is_shipped(F.col("ship_to_state_code"))
    case = F.col("bottles") >= case_size
    lo, hi = promo_range
    month_no = LT.utc_month_number(F.col("paid_at"))
    return facts.withColumns({
        "is_shipped": shipped,
        "is_case": case,
        "got_promo": shipped & case & F.col("shipping_total").between(
            F.lit(lo).cast(MONEY), F.lit(hi).cast(MONEY)),
        "coarse_bucket": C.coarse_bucket(F.col("bottles")),
        "fine_bucket": C.fine_bucket(F.col("bottles")),
        "season": F.when(F.coalesce(month_no.isin(*C.SUMMER_MONTHS), F.lit(False)),
                         "summer").otherwise("winter"),
        "month": LT.utc_month(F.col("paid_at")),
    })


def order_flags(facts: DataFrame) -> DataFrame:
    return with_order_flags(facts).select(
        "order_id", "paid_at", "bottles", "is_shipped", "is_case", "got_promo",
        "coarse_bucket", "fine_bucket", "season", "month")


def local_time_fields(orders: DataFrame, utc_offset: float = -7) -> DataFrame:
    """Local hour, weekday and date of paid orders, with the UTC month."""
    ts = F.col("paid_at")
    return (paid(orders).filter(ts.isNotNull())
            .select("order_id", "channel",
                    LT.local_hour(ts, utc_offset).alias("local_hour"),
                    LT.local_weekday(ts, utc_offset).alias("local_weekday"),
                    LT.local_date(ts, utc_offset).alias("local_date"),
                    LT.utc_month(ts).alias("utc_month")))


def minus_years(when: dt.datetime, years: int) -> dt.datetime:
    try:
        return when.replace(year=when.year - years)
    except ValueError:  # 29 February
        return when.replace(year=when.year - years, day=28)


def minus_months(when: dt.datetime, months: int) -> dt.datetime:
    import calendar

    index = when.year * 12 + (when.month - 1) - months
    year, month = divmod(index, 12)
    day = min(when.day, calendar.monthrange(year, month + 1)[1])
    return when.replace(year=year, month=month + 1, day=day)


def period_flags(start: dt.datetime, end: dt.datetime) -> dict[str, Column]:
    """Current [S, E), prior year [S-1y, E-1y) and baseline [S-12mo, S) tests."""
    ts = F.col("paid_at")
    return {
        "is_current": LT.in_window(ts, start, end),
        "is_prior_year": LT.in_window(ts, minus_years(start, 1), minus_years(end, 1)),
        "is_baseline": LT.in_window(ts, minus_months(start, 12), start),
    }


def tag_periods(facts: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return facts.withColumns(period_flags(start, end)).select(
        "order_id", "paid_at", "is_current", "is_prior_year", "is_baseline")


def paid_in_window(orders: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
                   utc_offset: float = 0, channels=None) -> DataFrame:
    """Paid orders in [start, end), optionally of the given channels.

    Bounds are instants; local-midnight bounds come from
    ``localtime.local_midnight``.  A null time fails any bound.
    """
    cond = (F.col("payment_status") == PAID) & LT.in_window(F.col("paid_at"), start, end)
    if channels is not None:
        cond = cond & F.col("channel").isin(*channels)
    return orders.filter(cond).withColumn(
        "local_day", LT.local_date(F.col("paid_at"), utc_offset))
