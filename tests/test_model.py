import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cuvee.functions import localtime as LT
from cuvee.functions.localtime import local_midnight
from cuvee.operators import model as M
from tests.helpers import as_dicts, line_rows, order_rows

UTC = dt.timezone.utc


def test_money_integer_and_instant_parsing(spark):
    raw = order_rows(spark, [
        {"order_id": "a", "total": " 45.0 ", "shipping_total": "NA", "tax": "12.345", "discount_total": "-0.005",
         "sub_total": "1,234.50", "item_qty": "12", "paid_at": "2026-08-24T21:47:19.550Z"},
        {"order_id": "b", "total": "1e3", "shipping_total": "", "tax": "0.125", "item_qty": "3.0",
         "paid_at": "2025-01-14 21:30:01+00:00"},
        {"order_id": "c", "paid_at": "2024-10-12T17:25:53-07:00", "item_qty": "-2"},
        {"order_id": "d", "paid_at": "0000-00-00T00:00:00Z"},
        {"order_id": "e", "paid_at": "2025-02-30T00:00:00Z"},
        {"order_id": "f", "paid_at": "2026-01-01"},
    ])
    out = as_dicts(M.coerce_orders(raw), "order_id")
    assert out["a"]["total"] == Decimal("45.00")
    assert out["a"]["shipping_total"] == Decimal("0.00")
    assert out["a"]["tax"] == Decimal("12.35")
    assert out["a"]["discount_total"] == Decimal("-0.01")
    assert out["a"]["sub_total"] == Decimal("0.00")
    assert out["a"]["item_qty"] == 12
    assert out["b"]["total"] == Decimal("0.00") and out["b"]["tax"] == Decimal("0.13")
    assert out["b"]["item_qty"] == 0 and out["c"]["item_qty"] == -2
    assert out["a"]["paid_at"] == dt.datetime(2026, 8, 24, 21, 47, 19, 550000)
    assert out["c"]["paid_at"] == dt.datetime(2024, 10, 13, 0, 25, 53)
    assert out["d"]["paid_at"] is None and out["e"]["paid_at"] is None and out["f"]["paid_at"] is None
    assert "discount_pct" not in M.coerce_orders(raw).columns


def test_null_text_becomes_blank(spark):
    raw = spark.createDataFrame([("x", None)], "order_id string, channel string")
    full = raw.select("order_id", *[F.lit(None).cast("string").alias(c) for c in
                                   ("order_number", "customer_id", "channel", "payment_status",
                                    "fulfillment_status", "paid_at", "total", "sub_total", "shipping_total",
                                    "tax", "discount_total", "discount_pct", "discount_codes", "item_qty",
                                    "sales_associate", "sales_associate_id", "ship_to_state_code",
                                    "ship_to_zip_code", "club_title")])
    row = M.coerce_orders(full).first()
    assert row["channel"] == "" and row["discount_codes"] == "" and row["total"] == Decimal("0.00")


def test_classification_of_lines(spark):
    raw = line_rows(spark, [
        {"order_id": "1", "line_item_id": "a", "product_title": "2014 Red 1.5 L"},
        {"order_id": "1", "line_item_id": "b", "product_title": "Seventh Hill"},
        {"order_id": "1", "line_item_id": "c", "product_title": "Cuvee", "format": "mag", "vintage": " 2015 "},
        {"order_id": "1", "line_item_id": "d", "product_title": ""},
        {"order_id": "1", "line_item_id": "e", "product_title": "Estate Tasting Flight 2019"},
        {"order_id": "1", "line_item_id": "f", "product_title": "Reserve X2014 blend", "vintage": "\t2016"},
        {"order_id": "1", "line_item_id": "g", "product_title": "Pinot 20145"},
        {"order_id": "1", "line_item_id": "h", "product_title": "Rosé (2018) magnum"},
    ])
    out = as_dicts(M.classify_lines(M.coerce_lines(raw)), "line_item_id")
    assert (out["a"]["is_wine"], out["a"]["is_magnum"], out["a"]["effective_vintage"]) == (True, True, "2014")
    assert out["b"]["is_wine"] is False
    assert (out["c"]["is_magnum"], out["c"]["effective_vintage"]) == (True, "2015")
    assert out["d"]["is_wine"] is True and out["d"]["effective_vintage"] == ""
    assert out["e"]["is_wine"] is False and out["e"]["effective_vintage"] == "2019"
    assert out["f"]["effective_vintage"] == "2016"
    assert out["g"]["effective_vintage"] == ""
    assert out["h"]["effective_vintage"] == "2018" and out["h"]["is_magnum"] is True


def test_local_window_bounds(spark):
    start, end = local_midnight(dt.date(2026, 7, 14), -7), local_midnight(dt.date(2026, 7, 25), -7)
    assert start == dt.datetime(2026, 7, 14, 7, tzinfo=UTC)
    raw = order_rows(spark, [
        {"order_id": "a", "payment_status": "Paid", "channel": "Web", "paid_at": "2026-07-14T07:00:00Z"},
        {"order_id": "b", "payment_status": "Paid", "channel": "Web", "paid_at": "2026-07-15T06:59:59Z"},
        {"order_id": "c", "payment_status": "Paid", "channel": "Web", "paid_at": "2026-07-25T07:00:00Z"},
        {"order_id": "d", "payment_status": "paid", "channel": "Web", "paid_at": "2026-07-16T07:00:00Z"},
        {"order_id": "e", "payment_status": "Paid", "channel": "Web ", "paid_at": "2026-07-16T07:00:00Z"},
        {"order_id": "f", "payment_status": "Paid", "channel": "Inbound", "paid_at": ""},
    ])
    kept = as_dicts(M.paid_in_window(M.coerce_orders(raw), start, end, -7, M.OWNED_CHANNELS), "order_id")
    assert set(kept) == {"a", "b"}
    assert kept["a"]["local_day"] == kept["b"]["local_day"] == dt.date(2026, 7, 14)


def test_local_time_fields_ignore_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 15, 6, 30, tzinfo=UTC),)], "ts timestamp")
    row = df.select(LT.local_hour(F.col("ts"), -7).alias("h"), LT.local_weekday(F.col("ts"), -7).alias("w"),
                    LT.local_date(F.col("ts"), -7).alias("d"), LT.utc_month(F.col("ts")).alias("m")).first()
    # 2026-07-14 23:30 local is a Tuesday.
    assert (row["h"], row["w"], row["d"], row["m"]) == (23, 1, dt.date(2026, 7, 14), dt.date(2026, 7, 1))


def test_order_facts_and_flags(spark):
    orders = order_rows(spark, [
        {"order_id": "1", "payment_status": "Paid", "ship_to_state_code": "CA", "shipping_total": "0",
         "paid_at": "2026-07-01T00:00:00Z"},
        {"order_id": "2", "payment_status": "Paid", "ship_to_state_code": " \t", "shipping_total": "1.00",
         "paid_at": "2026-01-01T00:00:00Z"},
        {"order_id": "3", "payment_status": "Paid", "ship_to_state_code": "NY", "shipping_total": "0.01"},
        {"order_id": "4", "payment_status": "Paid", "ship_to_state_code": "NY", "shipping_total": "1.51"},
        {"order_id": "5", "payment_status": "Refunded"},
    ])
    lines = line_rows(spark, [
        {"order_id": "1", "line_item_id": "a", "product_title": "Red", "quantity": "12", "price_total": "10",
         "payment_status": "Paid"},
        {"order_id": "2", "line_item_id": "b", "product_title": "Red", "quantity": "12", "payment_status": "Paid"},
        {"order_id": "3", "line_item_id": "c", "product_title": "Red", "quantity": "6", "payment_status": "Paid"},
        {"order_id": "3", "line_item_id": "d", "product_title": "Red", "quantity": "6", "payment_status": "Paid"},
        {"order_id": "3", "line_item_id": "d", "product_title": "Red", "quantity": "6", "payment_status": "Paid"},
        {"order_id": "3", "line_item_id": "e", "product_title": "Gift Card", "quantity": "5",
         "payment_status": "Paid"},
        {"order_id": "4", "line_item_id": "f", "product_title": "Red", "quantity": "24", "payment_status": "Paid"},
        {"order_id": "9", "line_item_id": "g", "product_title": "Red", "quantity": "1", "payment_status": "Paid"},
    ])
    facts = M.order_facts(M.distinct_orders(orders), M.distinct_lines(lines))
    flags = as_dicts(M.with_order_flags(facts), "order_id")
    assert set(flags) == {"1", "2", "3", "4"}
    assert flags["3"]["bottles"] == 12
    assert (flags["1"]["is_shipped"], flags["1"]["is_case"], flags["1"]["got_promo"]) == (True, True, False)
    assert (flags["2"]["is_shipped"], flags["2"]["got_promo"]) == (False, False)
    assert flags["3"]["got_promo"] is True and flags["4"]["got_promo"] is False
    assert flags["1"]["season"] == "summer" and flags["2"]["season"] == "winter" and flags["3"]["season"] == "winter"
    assert flags["3"]["month"] is None and flags["1"]["month"] == dt.date(2026, 7, 1)
    assert flags["4"]["coarse_bucket"] == "24+" and flags["3"]["fine_bucket"] == "12-14"


def test_period_flags_overlap(spark):
    facts = spark.createDataFrame(
        [("a", dt.datetime(2025, 7, 1, tzinfo=UTC)), ("b", dt.datetime(2026, 6, 1, tzinfo=UTC)),
         ("c", dt.datetime(2025, 5, 31, 23, tzinfo=UTC)), ("d", None)], "order_id string, paid_at timestamp")
    out = as_dicts(M.tag_periods(facts, dt.datetime(2026, 6, 1, tzinfo=UTC), dt.datetime(2026, 9, 1, tzinfo=UTC)),
                   "order_id")
    assert (out["a"]["is_prior_year"], out["a"]["is_baseline"], out["a"]["is_current"]) == (True, True, False)
    assert (out["b"]["is_current"], out["b"]["is_baseline"]) == (True, False)
    assert not any(out["c"][k] for k in ("is_current", "is_prior_year", "is_baseline"))
    assert not any(out["d"][k] for k in ("is_current", "is_prior_year", "is_baseline"))


def test_broadcast_if_small_checks_the_row_count(spark):
    import contextlib
    import io

    from cuvee.operators.common import broadcast_if_small

    def hinted(df):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain("extended")
        return "strategy=broadcast" in out.getvalue()

    left = spark.range(100).withColumnRenamed("id", "k")
    small = broadcast_if_small(spark.range(3), 10).withColumnRenamed("id", "k")
    big = broadcast_if_small(spark.range(50), 10).withColumnRenamed("id", "k")
    assert hinted(left.join(small, "k"))
    assert not hinted(left.join(big, "k"))
    assert left.join(big, "k").count() == 50
