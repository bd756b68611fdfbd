"""Live campaign actuals from the fetch log read as a stream.

Every order has a keyed state: its latest version and what that version adds to
each figure.  A newer version takes the old amounts out of the figures and puts
its own in, so a batch reads the state of its own orders and no others.  An
order later reported with a status other than 'Paid' thus leaves every figure, a
repeated order counts once, and one first seen late counts on its own local paid
day.  The figures themselves are a few hundred running sums, republished after
each batch.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cuvee.functions import jsonpaths as J
from cuvee.functions import localtime as LT
from cuvee.functions.parsing import MONEY
from cuvee.operators import campaign as K
from cuvee.operators.ingest import VERSION_ORDER, header_columns, item_columns, unwrap_pages
from cuvee.operators.model import PAID
from cuvee.plans.campaign import CampaignParams, publish_campaign_snapshot
from cuvee.session import job_dir
from cuvee.sources.tables import read_table
from cuvee.sources.versions import current_state, new_name, switch_state
from cuvee.streaming.pages import read_page_stream

RECIPIENTS = "recipients"
SUMS = "section string, key string, orders bigint, cents bigint, units bigint"
STATE = "fetched_at bigint, page_id bigint, position int, amounts string"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def version_amounts(docs: DataFrame, customers: DataFrame, skus: list[str], params: CampaignParams) -> DataFrame:
    """What each order version would add to the campaign's figures, as JSON text:
    one entry per line and figure.  Works row by row, so also on a stream.

    ``customers`` has ``_mapped`` and ``_member`` by customer_id.  Guests share one
    id, so their orders skip that lookup and are spread over the tasks; an order
    takes along only the lines that the figures need.
    """
    c = F.col
    start, end = (LT.local_midnight(day, params.utc_offset) for day in (params.start, params.end))
    parsed = docs.filter("order_id is not null").select("order_id", *VERSION_ORDER, F.try_parse_json("doc").alias("_v"))
    header = header_columns(c("_v"))
    # Exact repeats of a line count once, as in the line table.
    lines = F.array_distinct(F.transform(J.elements(J.get(c("_v"), "items")),
                                         lambda i: F.struct(*[col.alias(name) for name, col in item_columns(i).items()])))
    orders = parsed.select("order_id", *VERSION_ORDER, *[header[n].alias(n) for n in ("customer_id", "channel", "payment_status", "paid_at")],
                           lines.alias("lines"))
    counts = (c("payment_status") == PAID) & LT.in_window(c("paid_at"), start, end)
    guest = F.coalesce("customer_id", F.lit("")) == ""
    orders = orders.withColumns({
        "lines": F.when(counts, F.filter("lines", lambda line: line["sku"].isin(*skus) | (line["type"] == K.TASTING))),
        "_spread": F.when(guest, F.xxhash64("order_id").bitwiseOR(1)).otherwise(0)})
    # One row, also where no customer has the guests' id.
    guests = customers.filter("customer_id = ''").agg(F.max("_mapped").alias("_guest_mapped"), F.max("_member").alias("_guest_member"))
    known = orders.join(customers.withColumn("_spread", F.lit(0).cast("bigint")), ["customer_id", "_spread"], "left").crossJoin(
        F.broadcast(guests)).withColumns({
            n: F.when(c("customer_id") == "", c(f"_guest{n}")).otherwise(c(n)) for n in ("_mapped", "_member")}).withColumns({
        "audience": K.audience_or_default(params.member_default, params.other_default),
        "local_day": LT.local_date(c("paid_at"), params.utc_offset)})
    amount = lambda cell, line: F.struct(
        cell["section"].alias("section"), cell["key"].alias("key"),
        (F.coalesce((line["price"] * line["quantity"]).cast(MONEY), F.lit(0)) * 100).cast("bigint").alias("cents"), line["quantity"].alias("units"))
    sold = F.flatten(F.transform(F.filter("lines", lambda line: line["sku"].isin(*skus)), lambda line: F.transform(
        K.line_cells(c("channel"), c("audience"), line["sku"], c("local_day")), lambda cell: amount(cell, line))))
    tasting = F.struct(F.lit(RECIPIENTS).alias("section"), F.lit("").alias("key"))
    tasted = F.transform(F.filter("lines", lambda line: line["type"] == K.TASTING), lambda line: amount(tasting, line))
    return known.select("order_id", F.unix_micros("fetched_at").alias("fetched_at"), "page_id", "position",
                        F.when(counts, F.to_json(F.concat(sold, tasted))).alias("amounts"))


def _sums(amounts: str | None, sign: int) -> Counter:
    """Each figure's change in orders, cents and units, by one order."""
    out = Counter()
    for cell in json.loads(amounts or "[]"):
        at = cell["section"], cell["key"]
        out[*at, "orders"] = sign
        out[*at, "cents"] += sign * cell["cents"]
        out[*at, "units"] += sign * cell["units"]
    return out


def replace_version(key: tuple, versions: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest version of an order and give the changes it brings."""
    old = state.get if state.exists else None
    new = max((row for frame in versions for row in frame[["fetched_at", "page_id", "position", "amounts"]].itertuples(index=False, name=None)),
              key=lambda row: row[:3])
    if old is not None and tuple(old[:3]) >= new[:3]:
        return
    amounts = new[3] if isinstance(new[3], str) else None
    state.update((int(new[0]), int(new[1]), int(new[2]), amounts))
    change = _sums(amounts, 1)
    if old is not None:
        change.update(_sums(old[3], -1))
    cells = sorted({at[:2] for at, value in change.items() if value})
    if cells:
        yield pd.DataFrame([(*cell, *(change[*cell, m] for m in ("orders", "cents", "units"))) for cell in cells],
                           columns=["section", "key", "orders", "cents", "units"])


def latest_rows(spark: SparkSession, sink: str) -> DataFrame:
    """The snapshot rows published last."""
    return spark.read.parquet(f"{sink}/{current_state(spark, sink)[0]}/rows")


def _published(changes: DataFrame, batch_id: int, sink: str, data_dir: str, params: CampaignParams) -> None:
    """Add a batch's changes to the running sums and publish the snapshot.

    The sink's state names the newest sums and those before them.  A batch that
    is repeated after a stop starts from the sums that it started from before.
    """
    spark, c = changes.sparkSession, F.col
    before = [name for name in current_state(spark, sink) if int(name.split("-")[1]) < batch_id][:1]
    held = spark.read.schema(SUMS).parquet(f"{sink}/{before[0]}/sums") if before else spark.createDataFrame([], SUMS)
    sums = held.unionByName(changes).groupBy("section", "key").agg(*[F.sum(n).alias(n) for n in ("orders", "cents", "units")])
    name = new_name(f"batch-{batch_id}")
    # A few hundred rows make one file, but are not computed in one task.
    sums.repartition(1).write.parquet(f"{sink}/{name}/sums")
    sums = spark.read.schema(SUMS).parquet(f"{sink}/{name}/sums")
    cells = sums.filter(c("section") != RECIPIENTS).select(
        "section", "key", c("orders").alias("_txn"), (c("cents") / 100).cast(MONEY).alias("_rev"), c("units").alias("_units"))
    recipients = sums.filter(c("section") == RECIPIENTS).agg(F.coalesce(F.sum("units"), F.lit(0)).alias("recip"))
    rows = K.rows_from_cells(cells, read_table(spark, data_dir, "audience_sizes"), K.bundle_skus(read_table(spark, data_dir, "campaign_goals")),
                             K.day_spine(spark, params.start, params.end), recipients)
    rows.repartition(1).write.parquet(f"{sink}/{name}/rows")
    publish_campaign_snapshot(params, spark.read.parquet(f"{sink}/{name}/rows"), f"{sink}/snapshot")
    switch_state(spark, sink, [name, *before])


def start_live_campaign(spark: SparkSession, page_stream: DataFrame, data_dir: str, sink: str,
                        checkpoint: str, params: CampaignParams = CampaignParams(),
                        available_now: bool = True, processing_time: str = "15 minutes"):
    """Start the stream.  ``latest_rows(spark, sink)`` gives the snapshot rows
    and ``read_snapshot(spark, f"{sink}/snapshot")`` the document, both whole
    while the next batch is written.  Audiences, sizes and goals are read from
    ``data_dir``; an order counts for the audience its customer had when the
    order's latest version came."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    skus = [row.sku for row in K.bundle_skus(read_table(spark, data_dir, "campaign_goals")).collect()]
    members = read_table(spark, data_dir, "club_members").select("customer_id").distinct().withColumn("_member", F.lit(True))
    customers = read_table(spark, data_dir, "audience_map").select("customer_id", F.col("audience").alias("_mapped")).join(
        members, "customer_id", "full")
    changes = version_amounts(unwrap_pages(page_stream), customers, skus, params).groupBy("order_id").applyInPandasWithState(
        replace_version, SUMS, STATE, "update", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _published(batch, batch_id, sink, data_dir, params))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def live_campaign_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                         params: CampaignParams = CampaignParams()) -> DataFrame:
    """Run the live campaign stream over what is new in the fetch log of
    ``data_dir`` and return the latest published snapshot rows."""
    work = work or job_dir(spark, "live_campaign", data_dir, "api_pages")
    pages = read_page_stream(spark, f"{data_dir.rstrip('/')}/api_pages.parquet")
    start_live_campaign(spark, pages, data_dir, f"{work}/sink", f"{work}/checkpoint", params).awaitTermination()
    return latest_rows(spark, f"{work}/sink")
