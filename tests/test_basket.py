import datetime as dt
from decimal import Decimal

import pytest

from cuvee.operators import basket as B
from cuvee.operators.model import distinct_lines, distinct_orders
from tests.helpers import as_dicts, line_rows, order_rows

UTC = dt.timezone.utc
START, END = dt.datetime(2026, 8, 14, 7, tzinfo=UTC), dt.datetime(2026, 9, 1, 7, tzinfo=UTC)
PAID_AT = "2026-08-20T18:00:00Z"


def line(order, item, sku, title, qty, price, original, fmt=""):
    return {"order_id": order, "line_item_id": item, "sku": sku, "product_title": title, "quantity": str(qty),
            "price": str(price), "original_price": str(original), "price_total": str(price * qty),
            "original_total": str(original * qty), "format": fmt, "payment_status": "Paid", "paid_at": PAID_AT}


@pytest.fixture()
def baskets(spark):
    raw = line_rows(spark, [
        line("o1", "1", "F", "2014 Estate Magnum", 3, 100, 125),
        line("o1", "2", "W", "2019 Estate Red", 2, 40, 40),
        line("o2", "3", "F", "2014 Estate Magnum", 1, 100, 125),
        line("o2", "4", "M2", "2015 Other Red", 2, 90, 90, fmt="1.5L"),
        line("o2", "5", "T", "Tasting Flight", 1, 30, 30),
        line("o3", "6", "W", "2019 Estate Red", 1, 40, 40),
        # Outside the window and not paid: ignored.
        {**line("o4", "7", "F", "2014 Estate Magnum", 9, 100, 125), "paid_at": "2026-09-02T00:00:00Z"},
        {**line("o5", "8", "F", "2014 Estate Magnum", 9, 100, 125), "payment_status": "Refunded"},
    ])
    window = B.window_lines(distinct_lines(raw), START, END)
    magnums = B.magnum_lines(window)
    return window, B.wine_lines(window), magnums, B.featured_lines(magnums, "2014")


def test_featured_kpis(baskets):
    _, _, _, featured = baskets
    row = B.featured_kpis(featured).first()
    assert (row["units"], row["orders"], row["revenue"]) == (4, 2, Decimal("400.00"))
    assert row["skus"] == ["F"] and row["discount_pct"] == pytest.approx(20.0)
    assert row["units_per_order"] == 2.0 and row["avg_price"] == 100.0


def test_attach_and_depth(baskets):
    window, wine, magnums, featured = baskets
    a = B.attach_metrics(wine, featured).first()
    assert a["attach_revenue"] == Decimal("260.00") and a["total_wine_in_orders"] == Decimal("660.00")
    assert a["attach_share_pct"] == pytest.approx(39.3939, rel=1e-4)
    assert a["orders_with_attach"] == 2 and a["attach_order_pct"] == 100.0
    d = B.basket_depth(magnums, featured).first()
    assert (d["pct_3plus_featured"], d["pct_3plus_any"]) == (50.0, 100.0)
    dist = as_dicts(B.depth_distribution(featured), "featured_units")
    assert dist[3]["share"] == 0.5 and dist[1]["orders"] == 1


def test_fallback_to_all_magnums(baskets):
    _, _, magnums, _ = baskets
    row = B.select_featured(B.featured_lines(magnums, "2013"), "2013").first()
    assert (row["label"], row["fallback"], row["skus"], row["orders"]) == ("all magnums", True, ["F", "M2"], 2)
    assert B.select_featured(B.featured_lines(magnums, "2014"), "2014").first()["label"] == "2014 magnums"


def test_no_magnums_gives_no_row(spark):
    raw = line_rows(spark, [line("o1", "1", "W", "2019 Estate Red", 2, 40, 40)])
    window = B.window_lines(distinct_lines(raw), START, END)
    featured = B.featured_lines(B.magnum_lines(window), "2014")
    assert B.select_featured(featured, "2014").count() == 0
    assert B.featured_kpis(featured).count() == 0
    assert as_dicts(B.vintage_breakdown(B.magnum_lines(window))) == [
        {"vintage": "ALL", "units": 0, "revenue": Decimal("0.00"), "orders": 0}]
    summary = B.window_summary(B.window_lines(distinct_lines(raw.limit(0)), START, END)).first()
    assert (summary["lines"], summary["orders"], summary["wine_bottles"]) == (0, 0, 0)


def test_top_products_rank_ties_and_remaining(spark):
    raw = line_rows(spark, [line(f"o{i}", str(i), sku, "2019 Red", 1, 10, 10)
                            for i, sku in enumerate(["B", "A", "C", "A"])])
    window = B.window_lines(distinct_lines(raw), START, END)
    top = as_dicts(B.top_products(window, 2), "rank")
    assert (top[1]["sku"], top[1]["units"], top[2]["sku"]) == ("A", 2, "B")
    assert top[1]["remaining"] == 1


def test_featured_orders_keep_unpaid_headers_and_codes(spark, baskets):
    _, _, _, featured = baskets
    headers = order_rows(spark, [
        {"order_id": "o1", "channel": "Web", "total": "400", "discount_codes": "", "payment_status": "Refunded"},
        {"order_id": "o1", "channel": "Web ", "total": "400", "discount_codes": "X|Y"},
    ])
    rows = B.featured_orders(featured, distinct_orders(headers))
    assert rows.count() == 3
    by_channel = as_dicts(B.featured_by_channel(rows), "channel")
    assert set(by_channel) == {"Web", "Web "}
    codes = as_dicts(B.top_discount_codes(rows), "code")
    assert codes["(none)"]["orders"] == 1 and codes["X|Y"]["orders"] == 1 and len(codes) == 2
