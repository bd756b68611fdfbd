import datetime as dt
import json

from cuvee.operators import ingest as I
from cuvee.streaming import history as H
from cuvee.streaming import snapshots as SN
from cuvee.streaming.ingest_stream import standing_tables, stream_ingest_pages
from cuvee.operators.model import distinct_rows
from cuvee.plans.campaign import Campaign
from cuvee.sources.reports import read_snapshot
from cuvee.sources.versions import current_state
from cuvee.streaming import pages as P
from cuvee.streaming.live_campaign import latest_rows, live_campaign_stream, start_live_campaign
from cuvee.streaming.pages import read_page_stream, run_stream
from tests.conftest import data_dir
from tests.helpers import as_dicts

UTC = dt.timezone.utc
PAGE_SCHEMA = ("page_id long, fetch_run long, slice_start string, slice_end string, cursor_in string, "
               "fetched_at timestamp, status_code int, body string")


def order_doc(oid, status, paid_at="2026-07-15T18:00:00Z", channel="Web", price=20000):
    return {"id": oid, "customerId": "c-test", "channel": channel, "paymentStatus": status,
            "orderPaidDate": paid_at, "items": [{"id": f"{oid}-1", "sku": "BX6-PN-24", "quantity": 1,
                                                 "price": price, "type": "Bundle"}]}


def write_run(spark, folder, run, docs, page_id):
    row = [(page_id, run, "2026-07-14", "2026-07-25", "start",
            dt.datetime(2026, 7, 14, tzinfo=UTC) + dt.timedelta(days=run), 200, json.dumps({"orders": docs}))]
    spark.createDataFrame(row, PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def totals(spark, sink):
    rows = latest_rows(spark, sink).filter("section = 'totals'").collect()
    return rows[0]["txn"]


def test_live_campaign_follows_repeats_and_refunds(spark, scratch):
    tables = data_dir("sf0.001")
    source, sink, ckpt = f"{scratch}/pages", f"{scratch}/sink", f"{scratch}/ckpt"
    seen = []
    for run, docs in enumerate([[order_doc("r1", "Paid")], [order_doc("r1", "Paid")],
                                [order_doc("r1", "Refunded")]], start=1):
        write_run(spark, source, run, docs, run)
        query = start_live_campaign(spark, read_page_stream(spark, source), tables, sink, ckpt)
        query.awaitTermination()
        seen.append(totals(spark, sink))
    assert seen == [1, 1, 0]
    doc = read_snapshot(spark, f"{sink}/snapshot").first().asDict(recursive=True)
    assert set(doc) >= {"audiences", "sku", "channel", "daily", "totals", "window", "generated_at"}
    assert doc["totals"]["txn"] == 0


def test_live_campaign_equals_the_batch_query(spark, scratch):
    tables = data_dir("sf0.001")
    latest = I.latest_versions(I.unwrap_pages(spark.read.parquet(f"{tables}/api_pages.parquet")))
    expected = Campaign(spark, tables, orders=distinct_rows(I.flatten_orders(latest).drop("discount_pct")),
                        lines=distinct_rows(I.flatten_order_lines(latest))).snapshot_rows()
    streamed = live_campaign_stream(spark, tables, scratch)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, expected.collect()))


def test_a_batch_of_one_order_touches_only_that_order(spark, scratch):
    tables, source, sink, ckpt = data_dir("sf0.001"), f"{scratch}/pages", f"{scratch}/sink", f"{scratch}/ckpt"
    write_run(spark, source, 1, [order_doc(f"o{i}", "Paid") for i in range(50)], 1)
    start_live_campaign(spark, read_page_stream(spark, source), tables, sink, ckpt).awaitTermination()
    assert totals(spark, sink) == 50
    write_run(spark, source, 2, [order_doc("o7", "Refunded")], 2)
    query = start_live_campaign(spark, read_page_stream(spark, source), tables, sink, ckpt)
    query.awaitTermination()
    state = [p.stateOperators[0] for p in query.recentProgress if p.numInputRows]
    assert [(s.numRowsUpdated, s.numRowsTotal) for s in state] == [(1, 50)]
    assert totals(spark, sink) == 49


def test_a_repeated_batch_starts_from_the_sums_before_it(spark, scratch):
    from cuvee.plans.campaign import CampaignParams
    from cuvee.streaming.live_campaign import SUMS, _published

    change = spark.createDataFrame([("totals", "", 1, 500, 1)], SUMS)
    for batch in (0, 1, 1, 1):
        _published(change, batch, scratch, data_dir("sf0.001"), CampaignParams())
    assert totals(spark, scratch) == 2


def test_ingest_stream_restart_and_late_versions(spark, scratch):
    source, tables, ckpt = f"{scratch}/pages", f"{scratch}/tables", f"{scratch}/ckpt"
    # A later version arrives first; the earlier one must not replace it.
    write_run(spark, source, 5, [order_doc("a", "Refunded"), order_doc("b", "Paid")], 10)
    run_stream(read_page_stream(spark, source), tables, ckpt).awaitTermination()
    write_run(spark, source, 1, [order_doc("a", "Paid", price=1)], 11)
    run_stream(read_page_stream(spark, source), tables, ckpt).awaitTermination()
    orders, lines = standing_tables(spark, tables)
    orders = as_dicts(orders, "order_id")
    assert orders["a"]["payment_status"] == "Refunded" and set(orders) == {"a", "b"}
    assert lines.filter("order_id = 'a'").first()["price"] == 200


def test_history_merge_laws(spark, scratch):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet")
    expected = I.flatten_orders(I.latest_versions(I.unwrap_pages(pages)))
    full = H.upsert_order_history(spark, data_dir("sf0.001"), f"{scratch}/all")
    assert sorted(full.collect()) == sorted(expected.collect())
    # Stop after three merges, restart, and end with the same table.
    part = f"{scratch}/part"
    H.upsert_runs(spark, pages, part, stop_after=3)
    assert len(H.merged_runs(spark, part)) == 3
    H.upsert_runs(spark, pages, part)
    assert sorted(H.order_table(spark, part).collect()) == sorted(expected.collect())
    # Merging a run a second time changes nothing.
    H.merge_run(pages, H.merged_runs(spark, part)[-1], part)
    assert sorted(H.order_table(spark, part).collect()) == sorted(expected.collect())


def test_late_runs_are_merged(spark, scratch):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet")
    table = f"{scratch}/late"
    H.upsert_runs(spark, pages.filter("fetch_run in (1, 3)"), table)
    H.upsert_runs(spark, pages.filter("fetch_run <= 3"), table)
    assert H.merged_runs(spark, table) == [1, 2, 3]
    expected = I.flatten_orders(I.latest_versions(I.unwrap_pages(pages.filter("fetch_run <= 3"))))
    assert sorted(H.order_table(spark, table).collect()) == sorted(expected.collect())


def test_late_pages_of_a_merged_run_are_merged(spark, scratch):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet").filter("fetch_run = 1")
    assert pages.count() > 2
    table = f"{scratch}/halves"
    H.upsert_runs(spark, pages.filter("page_id % 2 = 0"), table)
    H.upsert_runs(spark, pages, table)
    expected = I.flatten_orders(I.latest_versions(I.unwrap_pages(pages)))
    assert sorted(H.order_table(spark, table).collect()) == sorted(expected.collect())
    parts = current_state(spark, table)
    H.upsert_runs(spark, pages, table)
    assert current_state(spark, table) == parts


def test_parts_are_merged_in_tiers_and_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(P, "TIER_PARTS", 3)
    source, table = f"{scratch}/pages", f"{scratch}/table"
    merge, sizes = P.merge_tiers, []

    def stopped(*_):
        raise KeyboardInterrupt

    for run in range(1, 11):
        write_run(spark, f"{source}{run}", run, [order_doc(f"o{run % 4}", "Paid", price=100 * run)], run)
        if run == 6:  # the merge of a full tier stops just before it becomes valid
            monkeypatch.setattr(P, "merge_tiers", lambda *a: None)
        P.add_part(spark.read.parquet(f"{source}{run}"), table)
        if run == 6:
            monkeypatch.setattr(P, "merge_tiers", merge)
            before, switch = current_state(spark, table), P.switch_state
            monkeypatch.setattr(P, "switch_state", stopped)
            try:
                P.merge_tiers(spark, table)
            except KeyboardInterrupt:
                pass
            monkeypatch.setattr(P, "switch_state", switch)
            assert current_state(spark, table) == before
        latest = {r.order_id: json.loads(r.doc)["items"][0]["price"] for r in P.standing_versions(spark, table).collect()}
        assert latest == {f"o{k % 4}": 100 * k for k in range(max(1, run - 3), run + 1)}
        sizes.append(len(current_state(spark, table)))
    assert max(sizes) <= 5 and sizes[-1] <= 3
    assert P.merged_pages(spark, table).count() == 10


def test_default_ingest_job_resumes_over_a_folder_table(spark, scratch):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/api_pages.parquet")
    table = f"{scratch}/api_pages.parquet"
    pages.filter("fetch_run < 9").repartition(3).write.parquet(table)
    for more in (None, pages.filter("fetch_run >= 9")):
        if more is not None:
            more.coalesce(1).write.mode("append").parquet(table)
        expected = I.flatten_orders(I.latest_versions(I.unwrap_pages(spark.read.parquet(table))))
        for job in (stream_ingest_pages, H.upsert_order_history):
            assert sorted(job(spark, scratch).collect()) == sorted(expected.collect())


def test_snapshot_state_batch_and_stream(spark, scratch):
    bodies = [
        (1, dt.datetime(2026, 7, 14, tzinfo=UTC), {"sku": {"A": {"units": 1}}, "daily": {"d": {"rev": 1}}}),
        (2, dt.datetime(2026, 7, 15, tzinfo=UTC), {"daily": {}, "totals": None}),
    ]
    df = spark.createDataFrame([(i, t, json.dumps(b)) for i, t, b in bodies],
                               "snapshot_id long, generated_at timestamp, body string")
    state = as_dicts(SN.latest_snapshot_state(df), "section")
    assert len(state) == 5
    assert json.loads(state["sku"]["value"]) == {"A": {"units": 1}} and state["sku"]["snapshot_id"] == 1
    assert json.loads(state["daily"]["value"]) == {} and state["daily"]["snapshot_id"] == 2
    assert state["totals"]["value"] is None and state["audiences"]["snapshot_id"] is None
    for i, (sid, t, b) in enumerate(bodies):
        spark.createDataFrame([(sid, t, json.dumps(b))], "snapshot_id long, generated_at timestamp, body string") \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/snaps")
    SN.start_snapshot_state_stream(spark, f"{scratch}/snaps", f"{scratch}/ck", "snapshot_state_test") \
        .awaitTermination()
    streamed = as_dicts(spark.table("snapshot_state_test"), "section")
    for section in ("sku", "daily"):
        assert streamed[section]["value"] == state[section]["value"]


def test_ingest_stream_batch_size_does_not_change_the_tables(spark, scratch):
    source = f"{scratch}/pages"
    for run, docs in enumerate([[order_doc("a", "Paid"), order_doc("b", "Paid")],
                                [order_doc("a", "Refunded")], [order_doc("c", "Paid", price=7)]], start=1):
        write_run(spark, source, run, docs, run)
    results = []
    for per_batch in (1, 64):
        tables, ckpt = f"{scratch}/tables{per_batch}", f"{scratch}/ckpt{per_batch}"
        run_stream(read_page_stream(spark, source, max_files_per_trigger=per_batch),
                            tables, ckpt).awaitTermination()
        results.append([sorted(map(str, table.collect())) for table in standing_tables(spark, tables)])
    assert results[0] == results[1]
    assert len(results[0][0]) == 3


def test_guest_orders_are_spread_over_tasks(spark):
    """Made-up orders without a customer meet a customer table too large to broadcast."""
    from pyspark.sql import functions as F

    from cuvee.plans.campaign import CampaignParams
    from cuvee.streaming.live_campaign import version_amounts

    docs = spark.range(200).selectExpr("cast(id as string) order_id", "timestamp'2026-07-01' fetched_at", "id page_id",
                                       "1 position", "'{\"customerId\": \"\"}' doc")
    customers = spark.createDataFrame([("", "2", None), ("a", "1", True)], "customer_id string, _mapped string, _member boolean")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = version_amounts(docs, customers, ["x"], CampaignParams()).select("order_id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(out) == 200 and len({row.task for row in out}) > 4
