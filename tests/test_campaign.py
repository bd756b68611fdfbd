import datetime as dt

import pytest

from cuvee.functions.localtime import local_midnight
from cuvee.operators import campaign as K
from cuvee.operators import goals as G
from cuvee.operators.common import spine
from cuvee.operators.model import distinct_lines, distinct_orders
from tests.helpers import as_dicts, line_rows, order_rows

T0, T1 = local_midnight(dt.date(2026, 7, 14), -7), local_midnight(dt.date(2026, 7, 25), -7)
SIZES = [("1", 125), ("2", 700), ("3", 875), ("4", 1500), ("5", 200), ("6", 600), ("7", 800)]


def order(oid, cust, channel, paid_at="2026-07-15T18:00:00Z", status="Paid"):
    return {"order_id": oid, "customer_id": cust, "channel": channel, "payment_status": status, "paid_at": paid_at}


def bundle(oid, item, price, qty=1, sku="BX"):
    return {"order_id": oid, "line_item_id": item, "sku": sku, "quantity": str(qty), "price": str(price),
            "type": "Bundle"}


@pytest.fixture()
def campaign(spark):
    orders = distinct_orders(order_rows(spark, [
        order("w1", "c1", "Web"), order("i1", "m1", "Inbound"), order("p1", "", "POS"),
        order("k1", "c9", "Club"), order("late", "c1", "Web", paid_at="2026-07-25T07:00:00Z"),
        order("ref", "c1", "Web", status="Refunded")]))
    lines = distinct_lines(line_rows(spark, [
        bundle("w1", "1", "400.50"), bundle("i1", "2", "150"), bundle("p1", "3", "150"),
        {"order_id": "p1", "line_item_id": "4", "sku": "TST", "type": "Tasting", "quantity": "4", "price": "20"},
        bundle("k1", "5", "100"), bundle("late", "6", "999"), bundle("ref", "7", "999")]))
    skus = spark.createDataFrame([("BX",), ("BY",)], "sku string")
    sized = spark.createDataFrame(SIZES, "audience string, size long")
    assignments = spark.createDataFrame([("c1", "1"), ("c9", "6")], "customer_id string, audience string")
    members = spark.createDataFrame([("m1",)], "customer_id string")
    camp = K.campaign_lines(orders, lines, skus, T0, T1)
    audiences = K.assign_audience(camp, assignments, members)
    recip = K.tasting_recipients(orders, lines, T0, T1)
    return spark, camp, audiences, sized, skus, recip


def test_kpis_by_audience_pos_and_totals(campaign):
    spark, camp, audiences, sizes, skus, recip = campaign
    aud = as_dicts(K.audience_kpis(camp, audiences, sizes), "audience")
    assert (aud["1"]["rev"], aud["1"]["aov"], aud["1"]["cvr"]) == (400, 400.5, 0.8)
    assert aud["3"]["cvr"] == 0.11 and aud["2"]["txn"] == 0 and aud["2"]["aov"] == 0.0
    pos = K.pos_kpis(camp, recip).first()
    assert (pos["txn"], pos["recip"], pos["cvr"]) == (1, 4, 25.0)
    total = K.campaign_totals(camp, sizes.filter("audience != '9'")).first()
    assert (total["txn"], total["rev"], total["aov"]) == (4, 800, 200.12)
    sizes4800 = spark.createDataFrame([("all", 4800)], "audience string, size long")
    assert K.campaign_totals(camp, sizes4800).first()["cvr"] == 0.04
    sku = as_dicts(K.sku_kpis(camp, skus), "sku")
    assert sku["BY"]["units"] == 0 and sku["BX"]["units"] == 4
    ch = as_dicts(K.channel_kpis(camp, spine(spark, K.REPORTED_CHANNELS, "channel")), "channel")
    assert set(ch) == {"Inbound", "Web", "POS"}
    days = as_dicts(K.daily_kpis(camp, K.day_spine(spark, dt.date(2026, 7, 14), dt.date(2026, 7, 25))), "day")
    assert len(days) == 11 and days[dt.date(2026, 7, 15)]["txn"] == 4


def test_one_pass_snapshot_equals_sections(campaign):
    spark, camp, audiences, sizes, skus, recip = campaign
    days = K.day_spine(spark, dt.date(2026, 7, 14), dt.date(2026, 7, 25))
    by_section = K.snapshot_rows(
        K.audience_kpis(camp, audiences, sizes), K.pos_kpis(camp, recip), K.sku_kpis(camp, skus),
        K.channel_kpis(camp, spine(spark, K.REPORTED_CHANNELS, "channel")), K.daily_kpis(camp, days),
        K.campaign_totals(camp, sizes))
    one_pass = K.snapshot_rows_one_pass(camp, audiences, sizes, skus, days, recip)
    assert sorted(by_section.collect()) == sorted(one_pass.collect())


def test_audience_defaults(spark):
    lines = spark.createDataFrame([("a",), ("m",), ("x",), ("",), ("b",)], "customer_id string")
    assignments = spark.createDataFrame([("a", " 4"), ("b", "")], "customer_id string, audience string")
    members = spark.createDataFrame([("m",), ("b",), ("M",)], "customer_id string")
    out = {r["customer_id"]: r["audience"] for r in K.assign_audience(lines, assignments, members).collect()}
    assert out == {"a": " 4", "m": "3", "x": "7", "": "7", "b": "3"}


def test_goal_status_and_pace(spark):
    goals = spark.createDataFrame(
        [("audience", k, "rev", 1000.0, i) for i, k in enumerate("abcd")] + [("kpi", "rev", "rev", 33644.0, 9)],
        "dimension string, key string, metric string, goal double, position int")
    actuals = spark.createDataFrame([("audience", "a", "rev", 800.0), ("audience", "b", "rev", 799.0),
                                     ("audience", "c", "rev", 499.0)],
                                    "dimension string, key string, metric string, actual double")
    out = as_dicts(G.goal_attainment(goals, actuals), "key")
    assert [out[k]["status"] for k in "abcd"] == ["on-track", "warning", "behind", None]
    assert out["d"]["progress"] == 0.0 and out["a"]["progress"] == 80.0
    calendar = spark.createDataFrame([(dt.date(2026, 7, 14) + dt.timedelta(days=i), "", None) for i in range(11)],
                                     "day date, label string, note string")
    daily = spark.createDataFrame([(dt.date(2026, 7, 14), 3059), (dt.date(2026, 7, 15), 10)], "day date, rev long")
    pace = as_dicts(G.daily_pace(daily, goals, calendar), "day")
    assert pace[dt.date(2026, 7, 14)]["pace"] == 3059
    assert [pace[dt.date(2026, 7, 14 + i)]["state"] for i in range(3)] == ["at pace", "below", "no sales"]


def test_zero_goal_has_no_status(spark):
    goals = spark.createDataFrame([("channel", "POS", "cvr", 0.0, 1)],
                                  "dimension string, key string, metric string, goal double, position int")
    actuals = spark.createDataFrame([("channel", "POS", "cvr", 13.3)],
                                    "dimension string, key string, metric string, actual double")
    row = G.goal_attainment(goals, actuals).first()
    assert (row["pct"], row["status"], row["progress"]) == (None, None, 0.0)
