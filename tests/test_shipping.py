import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cuvee.operators import promo as P
from cuvee.operators import subsidy as S
from tests.helpers import as_dicts

UTC = dt.timezone.utc
START, END = dt.datetime(2026, 6, 1, tzinfo=UTC), dt.datetime(2026, 9, 1, tzinfo=UTC)
FLAG_SCHEMA = ("order_id string, channel string, paid_at timestamp, ship_to_state_code string, "
               "shipping_total decimal(18,2), bottles bigint, wine_rev decimal(18,2), is_shipped boolean, "
               "is_case boolean, got_promo boolean, coarse_bucket string, fine_bucket string, season string")


def flags(spark, rows):
    from cuvee.functions.classify import coarse_bucket, fine_bucket
    df = spark.createDataFrame(rows, "order_id string, channel string, paid_at timestamp, ship_to_state_code string, "
                                     "shipping_total decimal(18,2), bottles bigint, wine_rev decimal(18,2)")
    return df.withColumns({
        "is_shipped": F.col("ship_to_state_code") != "", "is_case": F.col("bottles") >= 12,
        "got_promo": (F.col("ship_to_state_code") != "") & (F.col("bottles") >= 12)
        & F.col("shipping_total").between(Decimal("0.01"), Decimal("1.50")),
        "coarse_bucket": coarse_bucket(F.col("bottles")), "fine_bucket": fine_bucket(F.col("bottles")),
        "season": F.when(F.month("paid_at").isin(6, 7, 8, 9), "summer").otherwise("winter")})


def test_median_tiers(spark):
    when = dt.datetime(2025, 10, 5, tzinfo=UTC)  # baseline, outside the promotion's months
    rows = [(f"ca{i}", "Web", when, "CA", Decimal(v), 12, Decimal(0)) for i, v in enumerate([40, 42, 44, 46, 48])]
    rows += [(f"ny{i}", "Web", when, "NY", Decimal(v), 12, Decimal(0)) for i, v in enumerate([60, 60, 70, 70])]
    rows += [("tx", "Web", when, "TX", Decimal(100), 24, Decimal(0))]
    rows += [("p1", "Web", dt.datetime(2026, 7, 1, tzinfo=UTC), "CA", Decimal(1), 12, Decimal(10)),
             ("p2", "Web", dt.datetime(2026, 7, 1, tzinfo=UTC), "NY", Decimal(1), 12, Decimal(10)),
             ("p3", "Web", dt.datetime(2026, 7, 1, tzinfo=UTC), "TX", Decimal(1), 24, Decimal(10)),
             ("p4", "Web", dt.datetime(2026, 7, 1, tzinfo=UTC), "CA", Decimal(1), 18, Decimal(10))]
    fl = flags(spark, rows)
    rates = P.median_rate_table(fl, START, END)
    assert {r["season_matched"] for r in rates.collect()} == {False}
    priced = as_dicts(P.price_with_medians(P.promo_orders(fl, START, END), rates), "order_id")
    assert priced["p1"]["would_have_charged"] == Decimal("44.000")
    assert priced["p2"]["would_have_charged"] == Decimal("48.000")
    assert priced["p3"]["would_have_charged"] == Decimal("100.000")
    assert priced["p4"]["would_have_charged"] == Decimal("54.000")
    assert priced["p4"]["forgone"] == Decimal("53.000")


def test_season_narrowing_needs_thirty(spark):
    july = dt.datetime(2025, 7, 5, tzinfo=UTC)
    jan = dt.datetime(2026, 1, 5, tzinfo=UTC)
    base = [(f"j{i}", "Web", jan, "CA", Decimal(20), 12, Decimal(0)) for i in range(10)]
    for n, matched in ((29, False), (30, True)):
        rows = base + [(f"s{i}", "Web", july, "CA", Decimal(80), 12, Decimal(0)) for i in range(n)]
        rates = as_dicts(P.median_rate_table(flags(spark, rows), START, END), "tier")
        assert rates["national"]["season_matched"] is matched
        assert rates["national"]["median_rate"] == Decimal("80.000")
        assert rates["national"]["n"] == (n if matched else n + 10)


def test_difference_in_differences_and_verdict(spark):
    now, ly = dt.datetime(2026, 7, 1, tzinfo=UTC), dt.datetime(2025, 7, 1, tzinfo=UTC)
    rows = [("c1", "Web", now, "CA", Decimal(1), 12, Decimal(1500)), ("c0", "Web", ly, "CA", Decimal(50), 12, Decimal(1000)),
            ("k1", "Web", now, "CA", Decimal(20), 2, Decimal(600)), ("k0", "Web", ly, "CA", Decimal(20), 0, Decimal(500))]
    did = P.difference_in_differences(flags(spark, rows), START, END)
    row = did.first()
    assert row["ctrl_growth"] == pytest.approx(1.2) and row["incremental_rev"] == pytest.approx(300.0)
    forgone = spark.createDataFrame([(Decimal("140.000"),)], "forgone_total decimal(18,3)")
    v = P.promo_verdict(did, forgone).first()
    assert v["profit"] == pytest.approx(210.0) and v["net"] == pytest.approx(70.0)
    assert v["worth_it"] is True and v["break_even_revenue"] == pytest.approx(200.0)


def test_no_prior_control_gives_null_verdict(spark):
    now = dt.datetime(2026, 7, 1, tzinfo=UTC)
    did = P.difference_in_differences(flags(spark, [("c1", "Web", now, "CA", Decimal(1), 12, Decimal(10))]),
                                      START, END)
    assert did.first()["ctrl_growth"] is None
    forgone = spark.createDataFrame([(Decimal("5.000"),)], "forgone_total decimal(18,3)")
    v = P.promo_verdict(did, forgone).first()
    assert v["worth_it"] is None and v["profit"] is None


def test_mode_tie_goes_to_lowest_and_bands(spark):
    when = dt.datetime(2025, 1, 5, tzinfo=UTC)
    card_rows = [(f"r{i}", "Web", when, "CA", Decimal(v), 3, Decimal(0)) for i, v in enumerate([30, 30, 20, 20])]
    card = S.modal_rate_card(S.shipped_orders(flags(spark, card_rows)))
    assert as_dicts(card, "tier")["state"]["rate"] == Decimal("20.00")
    flat = spark.createDataFrame([("overall", None, None, None, Decimal(30), 5)],
                                 "tier string, season string, bucket string, state string, rate decimal(18,2), n bigint")
    cur = dt.datetime(2026, 6, 10, tzinfo=UTC)
    priced_rows = [(f"o{i}", "Web", cur, "CA", Decimal(v), 3, Decimal(0))
                   for i, v in enumerate(["0", "1", "1.75", "29.50", "35"])]
    periods = {"current": (START, dt.datetime(2026, 8, 16, tzinfo=UTC))}
    banded = S.subsidy_bands(S.shipped_orders(flags(spark, priced_rows)), flat, periods)
    bands = [r["band"] for r in banded.orderBy("order_id").collect()]
    assert bands == ["free ($0)", "$1 promo", "partial discount", "full freight", "full freight"]
    summary = as_dicts(S.subsidy_summary(banded, ("current",)), "period")["current"]
    assert (summary["subsidy"], summary["expected"], summary["collected"]) == (
        Decimal("87.75"), Decimal("150.00"), Decimal("67.25"))
    by_band = S.subsidy_by_band(banded).agg(F.sum("subsidy")).first()[0]
    assert by_band == summary["subsidy"]


def test_rate_drift(spark):
    rows = [("a", "Web", dt.datetime(2025, 7, 1, tzinfo=UTC), "CA", Decimal(20), 3, Decimal(0)),
            ("b", "Web", dt.datetime(2026, 7, 1, tzinfo=UTC), "CA", Decimal(22), 3, Decimal(0))]
    out = as_dicts(S.rate_stability(S.shipped_orders(flags(spark, rows))), "year")
    assert out[2026]["drift_pct"] == pytest.approx(10.0) and out[2025]["stable"] is False
    empty = as_dicts(S.rate_stability(S.shipped_orders(flags(spark, rows[:1]))), "year")
    assert empty[2026]["n"] == 0 and empty[2026]["median"] is None and empty[2025]["stable"] is None


def moment(year, month, day=5):
    return dt.datetime(year, month, day, tzinfo=UTC)


def test_promotion_reports_by_hand(spark):
    def order(name, when, charge, bottles=12, revenue=100, channel="Web", state="CA"):
        return name, channel, when, state, Decimal(charge), bottles, Decimal(revenue)

    fl = flags(spark, [
        order("p1", moment(2026, 7), 1, revenue=300), order("p2", moment(2026, 8), 1, revenue=200),
        order("p3", moment(2026, 7), 1, channel="Inbound", revenue=50),
        order("b1", moment(2025, 10), 40), order("b2", moment(2025, 11), 60),
        order("small", moment(2026, 7), 12, bottles=2, revenue=20), order("pickup", moment(2026, 7), 0, state=""),
    ])
    promos = P.promo_orders(fl, START, END)
    by_channel = {tuple(r) for r in P.promo_by_channel(promos).select("channel", "orders").collect()}
    assert by_channel == {("Web", 2), ("Inbound", 1)}
    total = P.forgone_shipping(P.price_with_medians(promos, P.median_rate_table(fl, START, END))).first().asDict()
    # The only baseline cases cost 40 and 60, so each of three orders would have paid 50 and paid 1.
    assert Decimal(147) in total.values() and Decimal(150) in total.values() and Decimal(3) in total.values()
    by_month = fl.withColumn("month", F.date_format("paid_at", "yyyy-MM"))
    trend = as_dicts(P.monthly_case_trend(by_month, START), "month")
    assert {m: (r["orders"], r["wine_revenue"], r["shipping_collected"], r["bottles"]) for m, r in trend.items()} == {
        "2025-10": (1, 100, 40, 12), "2025-11": (1, 100, 60, 12), "2026-07": (2, 350, 2, 24), "2026-08": (1, 200, 1, 12)}
