"""Order periods, product pairs and cohorts against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cuvee.functions.localtime import local_midnight
from cuvee.operators.model import paid_in_window, distinct_orders, paid_near, with_line_classes
from cuvee.plans import campaign, customers, ingest
from cuvee.plans.model import facts, lines
from tests.conftest import data_dir
from tests.helpers import order_rows


def test_products_bought_together_match_counting(spark):
    folder, held = data_dir("sf0.001"), defaultdict(set)
    for r in with_line_classes(lines(spark, folder)).collect():
        if r.payment_status == "Paid" and r.is_wine and r.sku:
            held[r.order_id].add(r.sku)
    pairs = Counter(p for skus in held.values() for p in combinations(sorted(skus, key=str.encode), 2))
    single = Counter(s for skus in held.values() for s in skus)
    out = customers.products_bought_together(spark, folder).collect()
    assert {(r.sku_a, r.sku_b): r.orders_both for r in out} == pairs
    for r in out:
        a, b = single[r.sku_a], single[r.sku_b]
        assert (r.orders_a, r.orders_b) == (a, b) and r.confidence_ab == r.orders_both / a
        assert r.lift == pytest.approx(r.orders_both * len(held) / (a * b))


def test_cohorts_match_counting(spark):
    folder = data_dir("sf0.001")
    orders = [r for r in facts(spark, folder).collect() if r.paid_at and r.customer_id]
    month = {id(r): r.paid_at.year * 12 + r.paid_at.month for r in orders}
    first = {}
    for r in orders:
        first[r.customer_id] = min(first.get(r.customer_id, 10**6), month[id(r)])
    active, revenue = defaultdict(set), Counter()
    for r in orders:
        key = first[r.customer_id], month[id(r)] - first[r.customer_id]
        active[key].add(r.customer_id)
        revenue[key] += r.wine_rev
    out = {(r.cohort.year * 12 + r.cohort.month, r.months_since): r
           for r in customers.repeat_purchase_cohorts(spark, folder).collect()}
    last = max(month.values())
    assert out.keys() == {(c, m) for c in set(first.values()) for m in range(last - c + 1)}
    for key, r in out.items():
        size = len(active[key[0], 0])
        assert (r.cohort_size, r.active_customers, r.revenue) == (size, len(active[key]), revenue[key])
        assert r.retention == len(active[key]) / size


def test_order_periods_end_in_the_flat_order_table(spark):
    folder = data_dir("sf0.001")
    periods = ingest.order_change_history(spark, folder).collect()
    current = {r.order_id: (r.payment_status, r.fulfillment_status, r.total) for r in periods if r.is_current}
    assert current == {r.order_id: (r.payment_status, r.fulfillment_status, r.total)
                       for r in ingest.flatten_orders(spark, folder).collect()}
    versions, by_order = Counter(), defaultdict(list)
    for r in periods:
        versions[r.order_id] += r.versions
        by_order[r.order_id].append(r)
    assert versions == {r.order_id: r.n_versions for r in ingest.latest_order_versions(spark, folder).collect()}
    for rows in by_order.values():
        rows.sort(key=lambda r: r.period)
        assert [r.period for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.valid_to == b.valid_from and a[2:5] != b[2:5] for a, b in zip(rows, rows[1:]))


def test_window_filter_reaches_the_scan_and_keeps_its_edges(spark):
    start, end = local_midnight("2026-07-14", -7), local_midnight("2026-07-25", -7)
    times = {"first": "2026-07-14T00:00:00-07:00", "far_east": "2026-07-14T21:00:00+14:00",
             "last": "2026-07-25T06:59:59.999Z", "last_east": "2026-07-25T20:59:59+14:00",
             "before": "2026-07-13T23:59:59-07:00", "after": "2026-07-25T00:00:00-07:00", "none": ""}
    raw = order_rows(spark, [{"order_id": k, "payment_status": "Paid", "paid_at": v} for k, v in times.items()])
    for table in (raw, paid_near(raw, start, end)):
        kept = {r.order_id for r in paid_in_window(distinct_orders(table), start, end).collect()}
        assert kept == {"first", "far_east", "last", "last_east"}
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = campaign.channel_kpis(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(paid_at,2026-07-13)" in plan


def test_default_jobs_replace_their_output(spark):
    folder = data_dir("sf0.001")
    first, second = (campaign.campaign_snapshot(spark, folder) for _ in range(2))
    assert sorted(first.collect()) == sorted(second.collect())  # the earlier result can still be read
    places = [result.inputFiles()[0].rsplit("/", 1)[0] for result in (first, second)]
    assert places[0] != places[1]
    third = campaign.campaign_snapshot(spark, folder)
    assert third.inputFiles()[0].rsplit("/", 1)[0] in places


def test_propensity_ranks_customers_and_ignores_the_future(spark, scratch):
    folder, cutoff = data_dir("sf0.1"), dt.datetime(2026, 7, 3)
    scored = customers.reorder_propensity(spark, folder, out_dir=f"{scratch}/all").collect()
    paid = [r for r in facts(spark, folder).select("customer_id", "paid_at").collect() if r.paid_at and r.customer_id]
    before = Counter(r.customer_id for r in paid if r.paid_at < cutoff)
    assert {r.customer_id: r.orders_before for r in scored} == before and all(0 <= r.score <= 1 for r in scored)
    again = {r.customer_id for r in paid if cutoff <= r.paid_at < cutoff + dt.timedelta(days=90)}

    def ranked_right(value):
        wins = [(value(a) > value(b)) + (value(a) == value(b)) / 2
                for a in scored[::3] if a.customer_id in again for b in scored[::3] if b.customer_id not in again]
        return sum(wins) / len(wins)
    assert ranked_right(lambda r: r.score) >= ranked_right(lambda r: r.orders_before) - 0.02


def test_propensity_without_anything_to_learn(spark, scratch):
    orders = order_rows(spark, [{"order_id": k, "customer_id": "c", "payment_status": "Paid", "paid_at": f"2026-0{k}-01T00:00:00Z"}
                                for k in "1278"])
    orders.write.parquet(f"{scratch}/shop_orders.parquet")
    assert [tuple(r) for r in customers.reorder_propensity(spark, scratch, out_dir=f"{scratch}/out").collect()] == [("c", 3, 0.75)]
    orders.limit(0).write.mode("overwrite").parquet(f"{scratch}/shop_orders.parquet")
    assert customers.reorder_propensity(spark, scratch, out_dir=f"{scratch}/none").collect() == []
