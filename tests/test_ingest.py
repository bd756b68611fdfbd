import datetime as dt
import json
from decimal import Decimal

import pytest

from cuvee.operators import ingest as I
from cuvee.operators.quarantine import ingest_quarantine
from cuvee.operators.model import coerce_orders
from cuvee.schemas import ORDER_CSV_HEADER
from cuvee.sources.exports import read_export_text, write_order_tables
from tests.conftest import data_dir
from tests.helpers import as_dicts

UTC = dt.timezone.utc
PAGE_SCHEMA = ("page_id long, fetch_run long, slice_start string, slice_end string, cursor_in string, "
               "fetched_at timestamp, status_code int, body string")


def pages(spark, bodies, status=200, run=1, start=dt.datetime(2026, 7, 1, tzinfo=UTC)):
    rows = [(i, run, "2026-07-01", "2026-08-01", "start", start + dt.timedelta(seconds=i), status,
             b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_unwrap_list_choice(spark):
    bodies = [
        {"orders": [{"id": "a"}, 3, {"id": 7}], "cursor": None},
        {"cursor": None, "meta": {}, "data": [{"id": "b"}]},
        {"orders": [], "cursor": None, "data": [{"id": "never"}]},
        {"orders": None, "results": [{"id": None}, {"x": 1}]},
        {"message": "slow down"},
        "not json",
    ]
    docs = as_dicts(I.unwrap_pages(pages(spark, bodies)), ["page_id", "position"])
    assert {k: v["order_id"] for k, v in docs.items()} == {
        (0, 0): "a", (0, 2): "7", (1, 0): "b", (3, 0): None, (3, 1): None}
    assert json.loads(docs[(0, 0)]["doc"]) == {"id": "a"}
    throttled = I.unwrap_pages(pages(spark, [{"orders": [{"id": "z"}]}], status=429))
    assert throttled.count() == 0


def test_the_last_value_of_a_repeated_id_counts(spark):
    body = '{"orders": [{"id": "a", "channel": "Web", "id": "b"}, {"id": "a", "id": null}, {"id": null, "id": 7}, {"id": "q\\"x"}]}'
    row = [(1, 1, "2026-07-01", "2026-07-02", "start", dt.datetime(2026, 7, 1, tzinfo=UTC), 200, body)]
    one = spark.createDataFrame(row, "page_id long, fetch_run long, slice_start string, slice_end string, cursor_in string, "
                                     "fetched_at timestamp, status_code int, body string")
    assert [r.order_id for r in I.unwrap_pages(one).orderBy("position").collect()] == ["b", None, "7", 'q"x']
    lost = ingest_quarantine(one).collect()
    assert [(r.position, r.reason, r.order_id) for r in lost] == [(1, "id", None)]


def test_latest_version_wins(spark):
    early = pages(spark, [{"orders": [{"id": "a", "paymentStatus": "Paid"}, {"id": "a", "paymentStatus": "Paid"}]}])
    late = pages(spark, [{"orders": [{"id": "a", "paymentStatus": "Refunded"}, {"id": None}]}], run=2,
                 start=dt.datetime(2026, 7, 2, tzinfo=UTC))
    out = I.latest_order_versions(I.unwrap_pages(early.unionByName(late))).collect()
    assert len(out) == 1 and out[0]["payment_status"] == "Refunded" and out[0]["n_versions"] == 3


def flat(spark, doc):
    latest = I.latest_versions(I.unwrap_pages(pages(spark, [{"orders": [doc]}])))
    return I.flatten_orders(latest).first(), I.flatten_order_lines(latest).collect()


def test_field_resolution_rules(spark):
    doc = {"id": "o1", "customerId": "", "customer": {"id": "c1"}, "orderNumber": 50100079,
           "shipTotal": "500", "shippingTotal": True, "totals": {"shipTotal": 100, "total": 12345},
           "shipping": {}, "promotions": [], "discountCodes": [{"title": "", "code": "A"}, "B"],
           "shipTo": {"zip": "01234"}, "shippingAddress": {"state": "CA"},
           "salesAssociate": {"id": 17, "firstName": " Ana", "lastName": None},
           "orderPaidDate": "2026-07-15T10:00:00.000Z", "paymentStatus": "Paid",
           "items": [{"id": "l1", "sku": "S", "title": "2014 Red", "productTitle": "", "quantity": 2,
                      "price": 1999, "tax": 150}, {"id": "l2", "quantity": None, "price": "12"}]}
    row, lines = flat(spark, doc)
    assert row["customer_id"] == "" and row["order_number"] == "50100079"
    assert row["shipping_total"] == Decimal("1.00") and row["total"] == Decimal("123.45")
    assert row["discount_codes"] == "A|B"
    assert (row["ship_to_state_code"], row["ship_to_zip_code"]) == ("", "01234")
    assert (row["sales_associate"], row["sales_associate_id"]) == ("Ana", "17")
    assert row["item_qty"] == 2 and row["discount_pct"] == ""
    assert row["paid_at"] == dt.datetime(2026, 7, 15, 10)
    by_id = {r["line_item_id"]: r for r in lines}
    assert by_id["l1"]["product_title"] == "2014 Red" and by_id["l1"]["price_total"] == Decimal("39.98")
    assert by_id["l1"]["original_price"] == Decimal("19.99") and by_id["l1"]["tax_total"] == Decimal("1.50")
    assert by_id["l2"]["price"] == Decimal("0.00") and by_id["l2"]["quantity"] == 0
    assert by_id["l1"]["channel"] == "" and by_id["l1"]["payment_status"] == "Paid"


def test_label_variants(spark):
    row, lines = flat(spark, {"id": "o2", "salesAssociate": "Front Desk", "discountCodes": "SHIP1|CLUB20",
                              "shipTo": {}, "shippingAddress": {"stateCode": "NY", "state": "CA", "zip": 1234}})
    assert (row["sales_associate"], row["sales_associate_id"]) == ("Front Desk", "")
    assert row["discount_codes"] == "SHIP1|CLUB20" and row["ship_to_state_code"] == "NY"
    assert row["ship_to_zip_code"] == "1234" and lines == []
    row, _ = flat(spark, {"id": "o3", "salesAssociate": None, "promotions": [{"title": "Summer", "code": "S"}]})
    assert (row["sales_associate"], row["discount_codes"]) == ("", "Summer")


def test_profile_checks_and_histogram(spark):
    p = pages(spark, [{"orders": [{"id": "a", "x": None, "shipTotal": 0, "shipTo": {"state": "CA"}},
                                  {"id": "b", "shipTotal": 149, "shipTo": {"state": " "}},
                                  {"id": "c", "shipTotal": 150, "shipTo": {"state": "NY"}},
                                  {"id": "d", "shipTotal": -100, "shipTo": {"state": "NY"}},
                                  {"id": "e", "shipTotal": 99999}]}])
    docs = I.unwrap_pages(p)
    prof = as_dicts(I.field_profile(docs), "field")
    assert prof["x"] == {"field": "x", "docs": 1, "null_docs": 1} and prof["id"]["docs"] == 5
    latest = I.latest_versions(docs)
    orders = I.flatten_orders(latest)
    checks = I.ingest_checks(orders, I.flatten_order_lines(latest)).first()
    assert (checks["orders"], checks["orders_with_state"], checks["orders_with_shipping"], checks["warn"]) == (
        5, 4, 3, False)
    hist = as_dicts(I.charge_histogram(orders), "band")
    assert [hist[b]["orders"] for b in range(1, 9)] == [1, 1, 1, 0, 0, 0, 0, 0]


def test_csv_export_round_trip(spark, scratch):
    body = {"orders": [{"id": "o1", "channel": "Web", "clubTitle": 'Say "hi",\nfriend', "salesAssociate": "  Lead",
                        "orderPaidDate": "2026-07-15T10:00:00.123Z", "totals": {"total": 123456},
                        "shippingAddress": {"state": "CA", "zipCode": "01234"}}, {"id": "o2"}]}
    latest = I.latest_versions(I.unwrap_pages(pages(spark, [body])))
    orders = I.flatten_orders(latest)
    write_order_tables(orders, I.flatten_order_lines(latest), f"{scratch}/o", f"{scratch}/i")
    back = read_export_text(spark, f"{scratch}/o", ORDER_CSV_HEADER)
    assert tuple(back.columns) == ORDER_CSV_HEADER
    got = as_dicts(back, "id")
    assert got["o1"]["clubTitle"] == 'Say "hi",\nfriend' and got["o1"]["salesAssociate"] == "  Lead"
    assert got["o1"]["shipToZipCode"] == "01234" and got["o2"]["orderPaidDate"] == ""
    # Typed again, the text gives back the same values.
    typed = coerce_orders(back.toDF(*[c for c in ORDER_CSV_HEADER]).toDF(
        "order_id", "order_number", "customer_id", "channel", "payment_status", "fulfillment_status", "paid_at",
        "total", "sub_total", "shipping_total", "tax", "discount_total", "discount_pct", "discount_codes",
        "item_qty", "sales_associate", "sales_associate_id", "ship_to_state_code", "ship_to_zip_code",
        "club_title"))
    expected = {r["order_id"]: r for r in orders.drop("discount_pct").collect()}
    for r in typed.collect():
        assert r.asDict() == expected[r["order_id"]].asDict()


def test_charge_histogram_matches_a_count_of_the_flat_orders(spark):
    from cuvee.plans import ingest

    folder = data_dir("sf0.01")
    edges = [Decimal(e) for e in ("0", "0.001", "1.5", "25", "50", "75", "100", "150", "1000000000")]
    charges = [r["shipping_total"] for r in ingest.flatten_orders(spark, folder)
               .filter("ship_to_state_code <> ''").select("shipping_total").collect()]
    want = {b + 1: sum(1 for v in charges if edges[b] <= v < edges[b + 1]) for b in range(8)}
    got = {r["band"]: r["orders"] for r in ingest.charge_histogram(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_ingest_checks_count_the_flat_tables(spark, scale):
    from cuvee.plans import ingest

    folder = data_dir(scale)
    orders = ingest.flatten_orders(spark, folder).select("ship_to_state_code", "shipping_total").collect()
    lines = ingest.flatten_order_lines(spark, folder).count()
    with_shipping = sum(1 for r in orders if r["shipping_total"] > 0)
    got = ingest.ingest_checks(spark, folder).collect()
    assert len(got) == 1
    assert got[0].asDict() == {"orders": len(orders), "lines": lines,
                               "orders_with_state": sum(1 for r in orders if r["ship_to_state_code"] != ""),
                               "orders_with_shipping": with_shipping, "warn": with_shipping == 0}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unwrap_pages_matches_a_python_walk_of_the_bodies(spark, scale):
    import os

    from cuvee.plans import ingest

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = spark.read.parquet(f"{folder}/api_pages.parquet").select("page_id", "status_code", "body").collect()

    def id_text(v):
        if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
            return None if v is None else json.dumps(v)
        return v if isinstance(v, str) else str(v)

    want = {}
    for p in pages:
        if p["status_code"] != 200:
            continue
        try:
            body = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        found = body.get("orders")
        if not (isinstance(found, list) and found):
            found = next((v for v in body.values() if isinstance(v, list)), None)
        for i, doc in enumerate(found or []):
            if isinstance(doc, dict):
                want[(p["page_id"], i)] = (id_text(doc.get("id")), doc)
    got = {(r["page_id"], r["position"]): (r["order_id"], json.loads(r["doc"]))
           for r in ingest.unwrap_pages(spark, folder).collect()}
    assert set(got) == set(want)
    assert all(got[k][1] == want[k][1] for k in want)
    assert all(got[k][0] == want[k][0] for k in want if not isinstance(want[k][1].get("id"), (bool, dict, list)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_latest_order_versions_match_a_brute_force_pick(spark, scale):
    import os

    from cuvee.plans import ingest

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = ingest.unwrap_pages(spark, folder).filter("order_id IS NOT NULL").collect()
    best, count = {}, {}
    for d in docs:
        key = (d["fetched_at"], d["page_id"], d["position"])
        count[d["order_id"]] = count.get(d["order_id"], 0) + 1
        if d["order_id"] not in best or key > best[d["order_id"]][0]:
            best[d["order_id"]] = (key, d)
    got = {r["order_id"]: r for r in ingest.latest_order_versions(spark, folder).collect()}
    assert set(got) == set(best)
    for oid, (_, d) in best.items():
        status = json.loads(d["doc"]).get("paymentStatus")
        assert got[oid]["page_id"] == d["page_id"] and got[oid]["n_versions"] == count[oid]
        assert json.loads(got[oid]["doc"]) == json.loads(d["doc"])
        if isinstance(status, str) or status is None:
            assert got[oid]["payment_status"] == (status or "")


def _text(v):
    """A JSON value as text the way the flat tables hold it."""
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _path(doc, path):
    cur = doc
    for part in path.split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def _flat_order(doc):
    from decimal import ROUND_HALF_UP

    def first_text(*paths):
        for p in paths:
            v = _path(doc, p)
            if v is not None:
                return _text(v)
        return ""

    def money(*paths):
        for p in paths:
            v = _path(doc, p)
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                return (Decimal(str(v)) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return Decimal("0.00")

    assoc = doc.get("salesAssociate")
    if isinstance(assoc, dict):
        name = f"{assoc.get('firstName') or ''} {assoc.get('lastName') or ''}".strip()
        assoc_id = "" if assoc.get("id") is None else _text(assoc.get("id"))
    elif isinstance(assoc, str):
        name, assoc_id = assoc, ""
    else:
        name, assoc_id = "", ""
    codes = ""
    for key in ("promotions", "discountCodes"):
        v = doc.get(key)
        if v is None or v == "" or v == []:
            continue
        if isinstance(v, list):
            codes = "|".join((e.get("title") or e.get("code") or "") if isinstance(e, dict) else _text(e)
                             for e in v)
        else:
            codes = _text(v)
        break
    address = next((doc[k] for k in ("shipTo", "shippingAddress") if isinstance(doc.get(k), dict) and doc[k]), {})
    state = next((_text(address[k]) for k in ("stateCode", "state") if address.get(k) is not None), "")
    zipc = next((_text(address[k]) for k in ("zipCode", "zip") if address.get(k) is not None), "")
    items = doc.get("items") if isinstance(doc.get("items"), list) else []
    qty = sum(i["quantity"] for i in items if isinstance(i, dict) and isinstance(i.get("quantity"), int)
              and not isinstance(i.get("quantity"), bool))
    return {
        "order_number": first_text("orderNumber"), "customer_id": first_text("customerId", "customer.id"),
        "channel": first_text("channel"), "payment_status": first_text("paymentStatus"),
        "fulfillment_status": first_text("fulfillmentStatus"), "club_title": first_text("clubTitle"),
        "total": money("total", "totalAfterTip", "totals.total"), "sub_total": money("subTotal", "totals.subTotal"),
        "shipping_total": money("shipTotal", "shippingTotal", "totals.shipTotal", "totals.shipping"),
        "tax": money("taxTotal", "tax", "totals.tax"), "discount_total": money("discountTotal", "totals.discount"),
        "item_qty": qty, "sales_associate": name, "sales_associate_id": assoc_id, "discount_codes": codes,
        "ship_to_state_code": state, "ship_to_zip_code": zipc, "discount_pct": "",
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_orders_match_a_python_reading_of_the_documents(spark, scale):
    import os

    from cuvee.plans import ingest

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    latest = {r["order_id"]: json.loads(r["doc"]) for r in ingest.latest_order_versions(spark, folder).collect()}
    got = {r["order_id"]: r.asDict() for r in ingest.flatten_orders(spark, folder).collect()}
    assert set(got) == set(latest)
    wrong = []
    for oid, doc in latest.items():
        want = _flat_order(doc)
        for col, value in want.items():
            if got[oid][col] != value:
                wrong.append((oid, col, got[oid][col], value))
    assert not wrong, wrong[:10]


def _flat_lines(doc, header):
    from decimal import ROUND_HALF_UP

    def num(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    def cents(v):
        return (Decimal(str(v)) / 100).quantize(Decimal("0.01"), ROUND_HALF_UP)

    def text(item, key):
        return "" if item.get(key) is None else _text(item[key])

    out = []
    for item in doc.get("items") if isinstance(doc.get("items"), list) else []:
        if not isinstance(item, dict):
            item = {}
        q = item.get("quantity")
        qty = q if isinstance(q, int) and not isinstance(q, bool) else 0
        price = cents(item["price"]) if num(item.get("price")) else Decimal("0.00")
        original = cents(item["originalPrice"]) if num(item.get("originalPrice")) else price
        tax = next((cents(item[k]) for k in ("taxTotal", "tax") if num(item.get(k))), Decimal("0.00"))
        title = next((_text(item[k]) for k in ("productTitle", "title") if item.get(k) not in (None, "")), "")
        out.append((text(item, "id"), text(item, "sku"), title, text(item, "type"), qty, original, price,
                    (original * qty).quantize(Decimal("0.01"), ROUND_HALF_UP),
                    (price * qty).quantize(Decimal("0.01"), ROUND_HALF_UP),
                    cents(item["discountTotal"]) if num(item.get("discountTotal")) else Decimal("0.00"), tax,
                    text(item, "vintage"), text(item, "format"), header["channel"], header["sales_associate"],
                    header["ship_to_state_code"], header["payment_status"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flatten_order_lines_match_a_python_reading_of_the_documents(spark, scale):
    import os

    from cuvee.plans import ingest

    folder = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    latest = {r["order_id"]: json.loads(r["doc"]) for r in ingest.latest_order_versions(spark, folder).collect()}
    headers = {r["order_id"]: r.asDict() for r in ingest.flatten_orders(spark, folder).collect()}
    cols = ["line_item_id", "sku", "product_title", "type", "quantity", "original_price", "price", "original_total",
            "price_total", "discount_total", "tax_total", "vintage", "format", "channel", "sales_associate",
            "ship_to_state_code", "payment_status"]
    got = {}
    for r in ingest.flatten_order_lines(spark, folder).collect():
        got.setdefault(r["order_id"], []).append(tuple(r[c] for c in cols))
    want = {oid: _flat_lines(doc, headers[oid]) for oid, doc in latest.items()}
    want = {k: v for k, v in want.items() if v}
    assert set(got) == set(want)
    wrong = [(oid, sorted(got[oid]), sorted(want[oid])) for oid in want if sorted(got[oid]) != sorted(want[oid])]
    assert not wrong, wrong[:3]


ODD_PAGES = [
    # A text that starts like a list comes before the list itself.
    (1, '{"note": "[partial] page", "data": [{"id": "kept"}]}', ["kept"]),
    # A text element that starts like a document is none.
    (2, '{"orders": ["{oops", {"id": "a"}, "{\\"id\\": \\"text\\"}", 5, {"id": "b"}]}', ["a", "b"]),
    # A document repeating a key keeps the last value.
    (3, '{"orders": [{"id": "twice", "channel": "Web", "channel": "POS"}, {"id": "c"}]}', ["twice", "c"]),
    (4, '{"orders": null, "results": [{"id": "d"}]}', ["d"]),
    (7, '{"orders": [], "results": [{"id": "e"}]}', []),
    (5, '{"orders": "[{\\"id\\": \\"x\\"}]"}', []),
    (6, 'no json', []),
]


def test_no_order_is_lost_or_invented_in_odd_pages(spark):
    pages = spark.createDataFrame([(i, 1, dt.datetime(2026, 7, 14), 200, body) for i, body, _ in ODD_PAGES],
                                  "page_id long, fetch_run long, fetched_at timestamp, status_code int, body string")
    docs = I.unwrap_pages(pages)
    found = {}
    for r in docs.orderBy("page_id", "position").collect():
        found.setdefault(r.page_id, []).append(r.order_id)
    assert found == {i: ids for i, _, ids in ODD_PAGES if ids}
    orders = {r.order_id: r.channel for r in I.flatten_orders(I.latest_versions(docs)).collect()}
    assert orders["twice"] == "POS" and len(orders) == 6
    fields = {r.field: r.docs for r in I.field_profile(docs).collect()}
    assert fields == {"id": 6, "channel": 1}
