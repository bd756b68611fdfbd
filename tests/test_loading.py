import base64
import datetime as dt
import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cuvee.operators.common import with_wanted_keys
from cuvee.plans.loading import load_sales, read_sales
from cuvee.schemas import LINE_CSV_HEADER, LINE_EXPORT_COLUMNS, ORDER_CSV_HEADER, ORDER_EXPORT_COLUMNS

JUNE, JULY = "2026-06-30T23:30:00Z", "2026-07-01T00:30:00Z"


def csv(path, header, columns, rows):
    quoted = lambda values: ",".join('"' + v.replace('"', '""') + '"' for v in values)
    with open(path, "w", newline="") as out:
        out.write("\n".join([quoted(header), *[quoted([r.get(c, "") for c in columns]) for r in rows]]) + "\n")


def write_exports(folder, encoded):
    """Exports made up for the test, with awkward text."""
    orders = [{"order_id": "o1", "customer_id": "c1", "channel": "Web", "payment_status": "Paid", "paid_at": JUNE, "total": "10.005"},
              {"order_id": "o1", "customer_id": "c1", "channel": "Web", "payment_status": "Paid", "paid_at": JUNE, "total": "10.005"},
              {"order_id": "007", "customer_id": "", "channel": "NA", "payment_status": "Refunded", "paid_at": JULY, "total": "x"},
              {"order_id": "alone", "customer_id": "c2", "channel": " Web ", "paid_at": "never"}]
    lines = [{"order_id": "o1", "line_item_id": "1", "sku": "NA", "product_title": 'Rosé, "dry"\nand cold', "quantity": "2"},
             {"order_id": "o1", "line_item_id": "2", "sku": " s ", "quantity": "1"},
             {"order_id": "007", "line_item_id": "3", "sku": "0012", "price_total": "5"},
             {"order_id": "lost", "line_item_id": "4", "payment_status": "Paid"}]
    csv(f"{folder}/orders.csv", ORDER_CSV_HEADER, ORDER_EXPORT_COLUMNS, orders)
    csv(f"{folder}/lines.csv", LINE_CSV_HEADER, LINE_EXPORT_COLUMNS, lines)
    document = json.dumps({"cust2aud": {"c1": " 4", "c9": "1"}, "members": ["c2", "c2"]})
    with open(f"{folder}/audiences", "w") as out:
        out.write(base64.encodebytes(document.encode()).decode() if encoded else document)
    return f"{folder}/orders.csv", f"{folder}/lines.csv", f"{folder}/audiences"


def test_files_become_one_table(spark, scratch):
    for encoded in (True, False):
        files = write_exports(scratch, encoded)
        first = load_sales(spark, *files, f"{scratch}/sales", base64=encoded)
        rows = {(r["order_id"], r["line_item_id"]): r for r in first.collect()}
        assert len(rows) == first.count() == 5  # repeats once, and the second load changes nothing
        o1 = rows["o1", "1"]
        assert o1["product_title"] == 'Rosé, "dry"\nand cold' and o1["sku"] == "NA" and o1["quantity"] == 2
        assert o1["audience"] == " 4" and o1["paid_month"] == dt.date(2026, 6, 1) and o1["total"] == Decimal("10.01")
        assert rows["o1", "2"]["sku"] == " s "
        guest = rows["007", "3"]
        assert guest["audience"] == "7" and guest["paid_month"] == dt.date(2026, 7, 1) and guest["channel"] == "NA"
        assert rows["alone", None]["audience"] == "3" and rows["alone", None]["paid_month"] is None
        lost = rows["lost", "4"]
        assert lost["customer_id"] is None and lost["audience"] is None and lost["line_status"] == "Paid"


def test_one_month_is_read_alone(spark, scratch):
    load_sales(spark, *write_exports(scratch, True), f"{scratch}/sales")
    july = read_sales(spark, f"{scratch}/sales").filter(F.col("paid_month") == dt.date(2026, 7, 1))
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "paid_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r["order_id"] for r in july.collect()] == ["007"]


def test_reader_keeps_the_last_whole_load(spark, scratch):
    files = write_exports(scratch, True)
    load_sales(spark, *files, f"{scratch}/sales")
    os.makedirs(f"{scratch}/sales/sales-unfinished/paid_month=2026-07-01")  # as a load that stopped half way leaves it
    assert read_sales(spark, f"{scratch}/sales").count() == 5


def test_wanted_keys_all_pass_and_few_others(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"))
    wanted = rows.filter("cast(k as int) % 100 = 0").union(rows.limit(10))
    passed = with_wanted_keys(rows, "k", wanted)
    assert wanted.join(passed, "k", "left_anti").count() == 0
    assert passed.columns == ["k"] and passed.count() < 250
    assert with_wanted_keys(rows, "k", wanted, bits=8).count() >= 200  # a full table only lets more pass
    assert with_wanted_keys(rows, "k", wanted.limit(0)).count() == 0
