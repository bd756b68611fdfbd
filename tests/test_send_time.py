import datetime as dt
from decimal import Decimal

import pytest

from cuvee.operators import send_time as ST
from tests.helpers import as_dicts

UTC = dt.timezone.utc


def test_best_window_without_wrap(spark):
    rows = []
    for hour, n in ((0, 5), (22, 5), (23, 5), (10, 4), (11, 4)):
        # Local hour h at UTC-7 is UTC hour h + 7.
        ts = dt.datetime(2026, 5, 4, tzinfo=UTC) + dt.timedelta(hours=hour + 7)
        rows += [(f"{hour}-{i}", "Web", ts, Decimal(10)) for i in range(n)]
    facts = spark.createDataFrame(rows, "order_id string, channel string, paid_at timestamp, wine_rev decimal(18,2)")
    profile = ST.hour_profile(facts, dt.datetime(2026, 10, 1, tzinfo=UTC))
    best = as_dicts(ST.best_send_window(profile), "segment")["all days"]
    assert (best["window_start"], best["window_end"]) == (21, 24)
    assert best["pct_of_orders"] == pytest.approx(43.478, rel=1e-4)
    assert profile.filter("segment = 'all days'").count() == 24
    assert "INBOUND only" not in as_dicts(ST.best_send_window(profile), "segment")
    peaks = [r["hour"] for r in ST.peak_hours(profile).filter("segment = 'all days'").orderBy("rank").collect()]
    assert peaks == [0, 22, 23, 10]


def test_reach_by_send_hour(spark):
    zoned = spark.createDataFrame([(f"a{i}", "NY", -4, "Eastern") for i in range(50)]
                                  + [(f"b{i}", "CA", -7, "Pacific") for i in range(40)]
                                  + [(f"c{i}", "HI", -10, "Hawaii") for i in range(10)]
                                  + [("x", " CA", None, None)],
                                  "order_id string, state string, utc_offset int, zone string")
    shares = ST.zone_share(zoned)
    assert {r["unmapped"] for r in shares.collect()} == {1}
    reach = as_dicts(ST.send_hour_reach(shares), "send_hour")
    assert [round(reach[h]["reach_pct"], 6) for h in (6, 8, 11, 17, 18)] == [50, 90, 100, 100, 50]
    assert reach[11]["all_reached"] is True and reach[8]["local_hours"] == {-4: 11, -7: 8, -10: 5}
    assert len(reach) == 15


def test_zone_lookup_is_upper_cased_not_trimmed(spark):
    from tests.helpers import order_rows
    from cuvee.operators.model import coerce_orders
    orders = coerce_orders(order_rows(spark, [
        {"order_id": s, "payment_status": "Paid", "channel": "Web", "paid_at": "2026-01-01T00:00:00Z",
         "ship_to_state_code": s} for s in ("ca", " CA", "ON", "")]))
    zones = spark.createDataFrame([("CA", -7, "Pacific")], "state string, utc_offset int, zone string")
    out = as_dicts(ST.assign_zone(orders, zones), "order_id")
    assert set(out) == {"ca", " CA", "ON"}
    assert out["ca"]["utc_offset"] == -7 and out[" CA"]["utc_offset"] is None
