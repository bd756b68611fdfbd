"""Ingest of raw order-API pages: unwrap replies into order documents, keep
the latest version of each order, flatten headers and lines, and check the
result.

Documents stay JSON text between steps and are parsed once per step into a
Variant; every field lookup is a JVM expression, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions import jsonpaths as J
from cuvee.functions.classify import strip_space
from cuvee.functions.parsing import MONEY, instant

OK = 200
# A text at the start of a list element that itself starts with a brace.
TEXT_LIKE_OBJECT = r'[\[,]\s*"\s*(\{|\\u007[bB])'


def keep_repeated_keys(df: DataFrame) -> None:
    """JSON that repeats a key counts with the key's last value instead of
    being lost."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def order_list():
    """A reply's list of orders as JSON texts; null where it has none.

    The list is ``orders`` when that is a non-empty array, else the first
    array-valued top-level field in the body's own text order.  Elements are
    taken as JSON text straight from the body (``from_json`` into
    ``array<string>``), which avoids re-serialising parsed values.  Only where
    a text in a list could pass for a document are the elements written out
    again, which puts texts in quotes.
    """
    orders = F.from_json("body", "orders array<string>")["orders"]
    # The fallback needs the body's key order; CASE evaluates it only for
    # pages whose 'orders' list is missing or empty.
    top = F.try_parse_json("body")
    values = J.fields(top)
    first_array = F.get(F.filter(F.json_object_keys("body"), lambda k: J.is_array(F.try_element_at(values, k))), 0)
    fallback = F.try_element_at(values, first_array)
    in_orders = F.coalesce(F.size(orders), F.lit(0)) > 0
    written = F.transform(J.elements(F.when(in_orders, J.get(top, "orders")).otherwise(fallback)), lambda v: F.to_json(v))
    return (F.when(F.col("body").rlike(TEXT_LIKE_OBJECT), written).when(in_orders, orders)
            .otherwise(F.from_json(F.to_json(fallback), "array<string>")))


def is_document(element) -> Column:
    """Whether an element of an order list is a JSON object."""
    return F.coalesce(F.ltrim(element).startswith("{"), F.lit(False))


def document_id(doc: str = "doc") -> Column:
    """An order document's id; of a repeated key the last value counts."""
    return F.from_json(doc, "id string")["id"]


def unwrap_pages(pages: DataFrame) -> DataFrame:
    """One row per order document in successful replies, with its page,
    run, fetch time and 0-based position in the page's list."""
    c = F.col
    keep_repeated_keys(pages)
    docs = pages.filter(c("status_code") == OK).select(
        "page_id", "fetch_run", "fetched_at", F.posexplode(order_list()).alias("position", "doc"))
    return (docs.filter(is_document(c("doc")))
            .select("page_id", c("position").cast("int").alias("position"), "fetch_run", "fetched_at",
                    document_id().alias("order_id"), "doc"))


VERSION_ORDER = ("fetched_at", "page_id", "position")


def latest_versions(docs: DataFrame) -> DataFrame:
    """The latest version of each order id (greatest fetch time, then page,
    then position) and how many versions were seen."""
    c = F.col
    rank = F.struct(*[c(k) for k in VERSION_ORDER])
    kept = F.max_by(F.struct("page_id", "fetched_at", "position", "doc"), rank)
    return (docs.filter(c("order_id").isNotNull()).groupBy("order_id")
            .agg(kept.alias("_v"), F.count(F.lit(1)).alias("n_versions"))
            .select("order_id", "_v.page_id", "_v.fetched_at", "_v.position", "n_versions", "_v.doc"))


def latest_order_versions(docs: DataFrame) -> DataFrame:
    latest = latest_versions(docs)
    status = J.first_text(F.try_parse_json("doc"), ["paymentStatus"])
    return latest.select("order_id", "page_id", "fetched_at", "n_versions",
                         status.alias("payment_status"), "doc")


TEXT_PATHS = {
    "order_number": ["orderNumber"],
    "customer_id": ["customerId", "customer.id"],
    "channel": ["channel"],
    "payment_status": ["paymentStatus"],
    "fulfillment_status": ["fulfillmentStatus"],
    "club_title": ["clubTitle"],
}
MONEY_PATHS = {
    "total": ["total", "totalAfterTip", "totals.total"],
    "sub_total": ["subTotal", "totals.subTotal"],
    "shipping_total": ["shipTotal", "shippingTotal", "totals.shipTotal", "totals.shipping"],
    "tax": ["taxTotal", "tax", "totals.tax"],
    "discount_total": ["discountTotal", "totals.discount"],
}


def _money(v, paths):
    return F.coalesce(J.cents_to_dollars(J.first_number(v, paths)), F.lit(0).cast(MONEY))


def _present(v):
    """Present and not empty: not null, not JSON null, not '' and not []."""
    k = J.kind(v)
    return (v.isNotNull() & (k != "n") & ~((k == '"') & (J.as_text(v) == ""))
            & ~((k == "[") & (F.coalesce(F.size(J.elements(v)), F.lit(0)) == 0)))


def _code_text(codes):
    """A code list joined by '|' (objects give title, else code), or a
    plain string as it is."""
    def entry(e):
        return F.when(J.is_object(e), F.coalesce(F.nullif(J.as_text(J.get(e, "title")), F.lit("")),
                                                 J.as_text(J.get(e, "code")), F.lit(""))
                      ).otherwise(F.coalesce(J.as_text(e), F.lit("")))
    return (F.when(J.is_array(codes), F.array_join(F.transform(J.elements(codes), entry), "|"))
            .when(J.is_object(codes), F.lit(""))
            .otherwise(F.coalesce(J.as_text(codes), F.lit(""))))


def _parsed(latest: DataFrame, *columns: str) -> DataFrame:
    """Order documents as Variant."""
    keep_repeated_keys(latest)
    return latest.select("order_id", *columns, F.try_parse_json("doc").alias("_v"))


def label_columns(v) -> dict:
    """Sales associate, discount codes and ship-to address columns."""
    sa = J.get(v, "salesAssociate")
    name = strip_space(F.concat(F.coalesce(J.as_text(J.get(sa, "firstName")), F.lit("")), F.lit(" "),
                                F.coalesce(J.as_text(J.get(sa, "lastName")), F.lit(""))))
    associate = F.when(J.is_object(sa), name).otherwise(F.coalesce(J.as_text(sa), F.lit("")))
    associate_id = F.when(J.is_object(sa), F.coalesce(J.as_text(J.get(sa, "id")), F.lit(""))).otherwise(F.lit(""))
    promotions, discount_codes = J.get(v, "promotions"), J.get(v, "discountCodes")
    codes = (F.when(_present(promotions), _code_text(promotions))
             .when(_present(discount_codes), _code_text(discount_codes)).otherwise(F.lit("")))
    ship_to, ship_addr = J.get(v, "shipTo"), J.get(v, "shippingAddress")
    address = F.when(J.is_nonempty_object(ship_to), ship_to).when(J.is_nonempty_object(ship_addr), ship_addr)
    state = F.when(address.isNotNull(), J.first_text(address, ["stateCode", "state"])).otherwise(F.lit(""))
    zipcode = F.when(address.isNotNull(), J.first_text(address, ["zipCode", "zip"])).otherwise(F.lit(""))
    return {"sales_associate": associate, "sales_associate_id": associate_id, "discount_codes": codes,
            "ship_to_state_code": state, "ship_to_zip_code": zipcode}


def normalize_order_labels(latest: DataFrame) -> DataFrame:
    parsed = _parsed(latest)
    cols = label_columns(F.col("_v"))
    return parsed.select("order_id", *[col.alias(name) for name, col in cols.items()])


ORDER_COLUMNS = ("order_id", "order_number", "customer_id", "channel", "payment_status",
                 "fulfillment_status", "paid_at", "total", "sub_total", "shipping_total", "tax",
                 "discount_total", "discount_pct", "discount_codes", "item_qty", "sales_associate",
                 "sales_associate_id", "ship_to_state_code", "ship_to_zip_code", "club_title")


def header_columns(v) -> dict:
    cols = {name: J.first_text(v, paths) for name, paths in TEXT_PATHS.items()}
    cols["paid_at"] = instant(J.as_text(J.get(v, "orderPaidDate")))
    cols.update({name: _money(v, paths) for name, paths in MONEY_PATHS.items()})
    cols["discount_pct"] = F.lit("")
    items = F.coalesce(J.elements(J.get(v, "items")), F.array().cast("array<variant>"))
    cols["item_qty"] = F.aggregate(
        F.transform(items, lambda i: F.coalesce(J.integer(J.get(i, "quantity")), F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"), lambda acc, q: acc + q)
    cols.update(label_columns(v))
    return cols


def flatten_orders(latest: DataFrame) -> DataFrame:
    """The 20-column flat order header of each latest order version."""
    parsed = _parsed(latest)
    cols = header_columns(F.col("_v"))
    return parsed.select("order_id", *[cols[n].alias(n) for n in ORDER_COLUMNS[1:]])


LINE_COLUMNS = ("order_id", "line_item_id", "sku", "product_title", "type", "quantity", "original_price",
                "price", "original_total", "price_total", "discount_total", "tax_total", "vintage",
                "format", "channel", "sales_associate", "paid_at", "ship_to_state_code", "payment_status")
HEADER_ON_LINES = ("channel", "sales_associate", "paid_at", "ship_to_state_code", "payment_status")


def item_columns(i: Column) -> dict:
    """The columns of a line that come from its item."""
    price = F.coalesce(J.cents_to_dollars(J.number(J.get(i, "price"))), F.lit(0).cast(MONEY))
    original = F.coalesce(J.cents_to_dollars(J.number(J.get(i, "originalPrice"))), price)
    qty = F.coalesce(J.integer(J.get(i, "quantity")), F.lit(0).cast("bigint"))
    return {
        "line_item_id": J.first_text(i, ["id"]), "sku": J.first_text(i, ["sku"]),
        "product_title": J.first_nonempty_text(i, ["productTitle", "title"]),
        "type": J.first_text(i, ["type"]), "quantity": qty, "original_price": original, "price": price,
        "original_total": (original * qty).cast(MONEY), "price_total": (price * qty).cast(MONEY),
        "discount_total": F.coalesce(J.cents_to_dollars(J.first_number(i, ["discountTotal"])), F.lit(0).cast(MONEY)),
        "tax_total": F.coalesce(J.cents_to_dollars(J.first_number(i, ["taxTotal", "tax"])), F.lit(0).cast(MONEY)),
        "vintage": J.first_text(i, ["vintage"]), "format": J.first_text(i, ["format"])}


def flatten_order_lines(latest: DataFrame) -> DataFrame:
    """One row per element of ``items`` of each latest order version, with
    five header fields copied onto each line."""
    c = F.col
    parsed = _parsed(latest)
    header = header_columns(c("_v"))
    items = J.elements(J.get(c("_v"), "items"))
    exploded = parsed.select("order_id", *[header[h].alias(h) for h in HEADER_ON_LINES],
                             F.posexplode(items).alias("_pos", "_i"))
    lines = exploded.select("order_id", "_pos", *HEADER_ON_LINES, *[col.alias(name) for name, col in item_columns(c("_i")).items()])
    return lines.select(*LINE_COLUMNS)


def order_change_history(docs: DataFrame) -> DataFrame:
    """One row per order and period in which its payment status, fulfilment
    status and total stayed the same, with the period's bounds.

    A field that only moved or changed its form in the document is no change,
    as values are read by the rules of the flat order table.
    """
    c = F.col
    watched = ("payment_status", "fulfillment_status", "total")
    parsed = _parsed(docs.filter("order_id is not null"), *VERSION_ORDER)
    header = header_columns(c("_v"))
    versions = parsed.select("order_id", *VERSION_ORDER, *[header[name].alias(name) for name in watched])
    in_order = Window.partitionBy("order_id").orderBy(*VERSION_ORDER)
    state = F.struct(*watched)
    changed = F.coalesce((state != F.lag(state).over(in_order)).cast("int"), F.lit(1))
    numbered = versions.withColumn("_new", changed).withColumn("period", F.sum("_new").over(in_order).cast("int"))
    periods = numbered.groupBy("order_id", "period", *watched).agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("versions"))
    by_period = Window.partitionBy("order_id").orderBy("period")
    return periods.withColumn("_next", F.lead("period").over(by_period)).select(
        "order_id", "period", *watched, "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"),
        c("_next").isNull().alias("is_current"), "versions")


def field_profile(docs: DataFrame) -> DataFrame:
    """Documents per top-level field name, and how many hold JSON null."""
    c = F.col
    kv = _parsed(docs).select(F.explode(J.fields("_v")).alias("field", "_value"))
    return kv.groupBy("field").agg(F.count(F.lit(1)).alias("docs"),
                                   F.count_if(F.is_variant_null("_value")).alias("null_docs"))


def ingest_checks(orders: DataFrame, lines: DataFrame) -> DataFrame:
    c = F.col
    o = orders.agg(F.count(F.lit(1)).alias("orders"),
                   F.count_if(c("ship_to_state_code") != "").alias("orders_with_state"),
                   F.count_if(c("shipping_total") > 0).alias("orders_with_shipping"))
    n = lines.agg(F.count(F.lit(1)).alias("lines"))
    return o.crossJoin(n).select("orders", "lines", "orders_with_state", "orders_with_shipping",
                                 (c("orders_with_shipping") == 0).alias("warn"))


CHARGE_EDGES = (0, 0.001, 1.5, 25, 50, 75, 100, 150, 1000000000)


def charge_histogram(orders: DataFrame, edges=CHARGE_EDGES) -> DataFrame:
    """Orders with a destination state per half-open charge band; every band
    appears, negative charges fall in none."""
    c = F.col
    band = None
    for i in range(len(edges) - 1):
        cond = (c("shipping_total") >= F.lit(edges[i])) & (c("shipping_total") < F.lit(edges[i + 1]))
        band = F.when(cond, F.lit(i + 1)) if band is None else band.when(cond, F.lit(i + 1))
    counts = (orders.filter(c("ship_to_state_code") != "").select(band.alias("band"))
              .filter(c("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("orders")))
    spark = orders.sparkSession
    bands = spark.createDataFrame([(i + 1, str(edges[i]), str(edges[i + 1])) for i in range(len(edges) - 1)],
                                  "band int, lo string, hi string")
    return (bands.join(counts, "band", "left")
            .select("band", c("lo").cast("decimal(18,3)").alias("lo"), c("hi").cast("decimal(18,3)").alias("hi"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
