"""Summary operators against figures worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cuvee.operators import basket as B
from cuvee.operators import goals as G
from cuvee.operators import promo as P
from cuvee.operators import send_time as T
from cuvee.operators import subsidy as S
from cuvee.plans import basket, shipping
from cuvee.sources.audience import read_audience_map
from tests.helpers import as_dicts, line_rows, order_rows
from tests.test_shipping import END, START, flags, moment


def test_off_season_projection(spark):
    cases = [("a1", moment(2025, 7), 90), ("a2", moment(2025, 9), 70), ("g1", moment(2025, 12), 30), ("g2", moment(2026, 2), 51)]
    fl = flags(spark, [(name, "Web", when, "CA", D(charge), 12, D(100)) for name, when, charge in cases])
    rates = spark.createDataFrame([("national", D(60))], "tier string, median_rate decimal(18,3)")
    premium = P.seasonal_premium(fl, START, rates)
    assert {tuple(r) for r in premium.collect()} == {
        ("air", D(80), 80.0, 2, D("39.5")), ("ground", D("40.5"), 40.5, 2, D("39.5"))}
    only_air = as_dicts(P.seasonal_premium(fl.filter("order_id like 'a%'"), START, rates), "season")
    assert (only_air["ground"]["median"], only_air["ground"]["mean"], only_air["ground"]["premium"]) == (D(60), None, D(20))
    assert P.seasonal_premium(fl.limit(0), START, rates).collect() == []

    forgone = spark.createDataFrame([(46, D(3634), 79.0)], "promo_orders long, forgone_total decimal(18,3), forgone_mean double")
    grown = spark.createDataFrame([(1000.0,)], "incremental_rev double")
    row = P.off_season_projection(forgone, premium, grown, 92).first()
    # 46 orders in 92 days are 15 in 30 days.
    assert tuple(row) == pytest.approx((79, 39.5, 39.5, 50, 15, 1185, 592.5, 592.5, 3634 / 0.7 / 1000))


def test_rate_card_matrix_and_yearly_change(spark):
    card = spark.createDataFrame([("bucket", "winter", "1-3", None, D(20), 5), ("bucket", "summer", "1-3", None, D(30), 2),
                                  ("state", "winter", "4-6", "CA", D(9), 9)],
                                 "tier string, season string, bucket string, state string, rate decimal(18,2), n bigint")
    matrix = {r.bucket: tuple(r)[1:] for r in S.rate_card_matrix(card).collect()}
    assert matrix.pop("1-3") == (D(20), D(30), 5, 2)
    assert matrix.keys() == {"4-6", "7-11", "12-14", "15-23", "24+"} and set(matrix.values()) == {(None, None, 0, 0)}

    flat = spark.createDataFrame([("overall", None, None, None, D(40), 5)], card.schema)
    orders = [("p1", "Web", moment(2025, 7), 30), ("c1", "Web", moment(2026, 7), 10), ("c2", "POS", moment(2026, 7), 40)]
    shipped = S.shipped_orders(flags(spark, [(name, channel, when, "CA", D(charge), 3, D(0)) for name, channel, when, charge in orders]))
    periods = {"prior": (START.replace(year=2025), END.replace(year=2025)), "current": (START, END)}
    banded = S.subsidy_bands(shipped, flat, periods)
    assert {tuple(r) for r in S.subsidy_by_channel(banded).collect()} == {
        ("prior", "Web", 1, D(10), 75.0), ("current", "Web", 1, D(30), 25.0), ("current", "POS", 1, D(0), 100.0)}
    change = as_dicts(S.year_over_year(S.subsidy_summary(banded, ("prior", "current"))), "metric")
    assert [change["subsidy"][k] for k in ("prior", "current", "change", "pct_change")] == [10, 30, 20, 200]
    assert (change["orders"]["change"], change["recovery_pct"]["current"]) == (1, 62.5)
    assert {(r["incremental_subsidy"], r["subsidy_multiple"]) for r in change.values()} == {(20.0, 3.0)}


def test_scorecard_totals(spark):
    rows = spark.createDataFrame([("audiences", "1", 3, 300), ("audiences", "POS", 1, 100), ("sku", "X", None, 90),
                                  ("channel", "Web", 2, 500), ("daily", "2026-07-14", 9, 999)], "section string, key string, txn long, rev long")
    goals = spark.createDataFrame([("kpi", "rev", "rev", 1000.0), ("sku", "X", "rev", 60.0), ("sku", "Y", "rev", 40.0)],
                                  "dimension string, key string, metric string, goal double")
    sizes = spark.createDataFrame([("1", 50), ("2", 150)], "audience string, size long")
    assert {tuple(r) for r in G.scorecard_totals(rows, goals, sizes).collect()} == {
        ("audience", 4, 400, 100.0, 1.5, 1000.0, 40.0, "behind"), ("sku", None, 90, None, None, 100.0, 90.0, "on-track"),
        ("channel", 2, 500, None, None, 1000.0, 50.0, "warning")}


def test_days_and_channels_follow_the_local_clock(spark):
    night = dt.datetime(2026, 8, 20, 6, 59)  # the evening before, seven hours west
    sold = spark.createDataFrame([("a", night, 2, D(20)), ("a", night, 1, D(5)), ("b", night + dt.timedelta(minutes=1), 4, D(9))],
                                 "order_id string, paid_at timestamp, quantity long, price_total decimal(18,2)")
    assert {tuple(r) for r in B.featured_by_day(sold).collect()} == {
        (dt.date(2026, 8, 19), 3, 1, D(25)), (dt.date(2026, 8, 20), 4, 1, D(9))}
    orders = spark.createDataFrame([("Web", "Paid", night), ("Web ", "Paid", night + dt.timedelta(days=3)), ("Web", "Refunded", night),
                                    ("Inbound", "Paid", None)], "channel string, payment_status string, paid_at timestamp")
    totals = (2, 1, dt.date(2026, 8, 19), dt.date(2026, 8, 22))
    assert {tuple(r) for r in T.channel_mix(orders).collect()} == {("Web", 1, *totals), ("Web ", 1, *totals)}


def test_audience_map_keeps_ids_and_labels_as_given(spark):
    mapped = spark.createDataFrame([("a", " 4"), ("b", None)], "customer_id string, audience string")
    members = spark.createDataFrame([("b",), ("b",), ("A",)], "customer_id string")
    assert {tuple(r) for r in read_audience_map(mapped, members).collect()} == {("a", " 4", False), ("b", "", True), ("A", "", True)}


@pytest.mark.parametrize("job", [basket.basket_report, shipping.promo_roi_report, shipping.subsidy_report])
def test_reports_stop_without_data(spark, scratch, job):
    order_rows(spark, [{}]).limit(0).write.parquet(f"{scratch}/shop_orders.parquet")
    line_rows(spark, [{}]).limit(0).write.parquet(f"{scratch}/order_lines.parquet")
    with pytest.raises(ValueError):
        job(spark, scratch)
