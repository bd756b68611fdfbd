"""Faulty replies, stored API walks and figures per fetch run, on replies made
up for these tests."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from cuvee.operators import ingest as I
from cuvee.operators import landing as L
from cuvee.operators import quarantine as Q
from cuvee.plans import campaign, ingest
from cuvee.schemas import API_PAGES_SCHEMA
from cuvee.sources.reports import write_result
from tests.conftest import data_dir
from tests.helpers import line_rows, order_rows

NOON = dt.datetime(2026, 7, 14, 12)


def api_pages(spark, rows):
    """Rows of (page_id, cursor_in, status_code, body), all of one slice."""
    return spark.createDataFrame([(page, 1, "2026-07-01", "2026-08-01", cursor, NOON, status, body)
                                  for page, cursor, status, body in rows], API_PAGES_SCHEMA)


def test_every_list_element_is_an_order_or_a_fault(spark):
    bodies = ["not json", "[1]", '{"orders": null}', '{"orders": []}',
              '{"orders": [{"id": "a", "total": 100}, 7, null, "{text", {"id": null}, {"total": 1}, {"id": "b", "total": "1.5"}]}',
              '{"note": "[x]", "data": [{"id": "c", "id": "c", "total": "", "shippingTotal": {}, "orderPaidDate": "soon"}]}',
              '{"orders": [{"id": "d", "totals": {"tax": 5}, "tax": "5", "total": null, "orderPaidDate": ""}]}']
    pages = api_pages(spark, [(i, "start", 200, body) for i, body in enumerate(bodies)] + [(99, "start", 429, "wait")])
    faults = Q.ingest_quarantine(pages).collect()
    assert sorted(tuple(r)[:5] for r in faults if r.reason == "page") == [
        (i, None, "page", None, None) for i in (0, 1, 2)]
    assert sorted((r.position, r.reason) for r in faults if r.page_id == 4) == [
        (1, "element"), (2, "element"), (3, "element"), (4, "id"), (5, "id"), (6, "value")]
    assert {(r.page_id, r.order_id, r.column_name) for r in faults if r.reason == "value"} == {
        (4, "b", "total"), (5, "c", "shipping_total"), (5, "c", "paid_at")}
    left_out = Counter(r.page_id for r in faults if r.reason in ("element", "id"))
    orders = Counter(r.page_id for r in I.unwrap_pages(pages).collect() if r.order_id is not None)
    assert left_out + orders == {4: 7, 5: 1, 6: 1}


def test_unreadable_export_values(spark):
    orders = order_rows(spark, [
        {"order_id": "a", "total": "NA", "tax": " 12.5 ", "paid_at": "0000-00-00T00:00:00Z"},
        {"order_id": "a", "total": "NA", "tax": " 12.5 ", "paid_at": "0000-00-00T00:00:00Z"},
        {"order_id": "a", "total": " NA", "item_qty": "-3", "tax": "  ", "discount_pct": "x"}])
    lines = line_rows(spark, [{"order_id": "b", "line_item_id": "1", "price": "1,234.50", "quantity": "1.5"}])
    assert sorted(tuple(r) for r in Q.export_quarantine(orders, lines).fillna("-").collect()) == [
        ("order_lines", "b", "1", "price", "1,234.50"), ("order_lines", "b", "1", "quantity", "1.5"),
        ("shop_orders", "a", "-", "paid_at", "0000-00-00T00:00:00Z"),
        ("shop_orders", "a", "-", "total", " NA"), ("shop_orders", "a", "-", "total", "NA")]


def test_cursor_walk_with_branches_and_loops(spark, scratch):
    def reply(cursor, orders=1):
        return json.dumps({"orders": [{"id": "x"}] * orders, "cursor": cursor})
    chain = [(i, "start" if i == 0 else f"c{i}", 200, reply(f"c{i + 1}")) for i in range(11)]
    pages = api_pages(spark, chain + [
        (11, "c11", 500, "busy"), (12, "c11", 200, reply("c3")),      # a loop back
        (20, "c2", 200, reply("c9")),                                 # a second answer, with a shortcut
        (21, "c9", 200, reply("lost")),                               # never answered
        (30, "c4", 200, reply("after", 0)), (31, "after", 200, reply(None)),  # no orders: the walk ends
        (40, "elsewhere", 200, reply(None))])
    names = iter(range(100))
    answers = L.replies(pages)
    reached = L.walk_cursors(answers, lambda t: write_result(t, f"{scratch}/{next(names)}"))
    landed = {r.page_id: r for r in L.landed_pages(pages, answers, reached).collect()}
    assert {p: r.page_no for p, r in landed.items()} == {
        0: 1, 1: 2, 2: 3, 20: 3, 3: 4, 9: 4, 21: 4, 4: 5, 30: 5, 10: 5, 5: 6, 12: 6, 6: 7, 7: 8, 8: 9}
    assert (landed[12].retries, landed[0].retries, landed[30].orders) == (1, 0, 0)
    assert [r.cursor for r in L.broken_walks(answers, reached).collect()] == ["lost"]


def test_landed_pages_hold_the_whole_fetch_log(spark):
    folder = data_dir("sf0.01")
    first, second = (ingest.land_order_pages(spark, folder).collect() for _ in range(2))
    assert sorted(first) == sorted(second)
    ok = {r.page_id: r.body for r in ingest.pages(spark, folder).filter("status_code = 200").collect()}
    assert {r.page_id: r.body for r in first} == ok


def test_restatements_equal_a_fresh_count_per_run(spark):
    folder = data_dir("sf0.01")
    rows = {(r.fetch_run, r.day): r for r in campaign.campaign_restatements(spark, folder).collect()}
    runs = sorted({run for run, _ in rows})
    docs = ingest.unwrap_pages(spark, folder)
    before = Counter()
    for run in runs:
        if run in (runs[0], runs[len(runs) // 2], runs[-1]):
            latest = I.latest_versions(docs.filter(F.col("fetch_run") <= run))
            known = campaign.Campaign(spark, folder, orders=I.flatten_orders(latest), lines=I.flatten_order_lines(latest))
            assert {(r.day, r.txn, r.rev) for r in known.daily_kpis().collect()} == {
                (r.day, r.txn, r.rev) for (at, _), r in rows.items() if at == run}
        for (at, day), r in rows.items():
            if at == run:
                before[day] += r.txn_change
                assert before[day] == r.txn
