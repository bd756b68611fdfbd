"""Declared schemas of the inputs and the column orders of the outputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Flat order export: every column is text.
ORDER_EXPORT_COLUMNS = (
    "order_id", "order_number", "customer_id", "channel", "payment_status",
    "fulfillment_status", "paid_at", "total", "sub_total", "shipping_total",
    "tax", "discount_total", "discount_pct", "discount_codes", "item_qty",
    "sales_associate", "sales_associate_id", "ship_to_state_code",
    "ship_to_zip_code", "club_title",
)
# Flat line export: every column is text.
LINE_EXPORT_COLUMNS = (
    "order_id", "line_item_id", "sku", "product_title", "type", "quantity",
    "original_price", "price", "original_total", "price_total",
    "discount_total", "tax_total", "vintage", "format", "channel",
    "sales_associate", "paid_at", "ship_to_state_code", "payment_status",
)

ORDER_MONEY = ("total", "sub_total", "shipping_total", "tax", "discount_total")
LINE_MONEY = ("original_price", "price", "original_total", "price_total",
              "discount_total", "tax_total")


def all_text(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


ORDER_EXPORT_SCHEMA = all_text(ORDER_EXPORT_COLUMNS)
LINE_EXPORT_SCHEMA = all_text(LINE_EXPORT_COLUMNS)

API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_run", T.LongType()),
    T.StructField("slice_start", T.StringType()),
    T.StructField("slice_end", T.StringType()),
    T.StructField("cursor_in", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

AUDIENCE_MAP_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("audience", T.StringType()),
])
CLUB_MEMBERS_SCHEMA = T.StructType([T.StructField("customer_id", T.StringType())])
AUDIENCE_SIZES_SCHEMA = T.StructType([
    T.StructField("audience", T.StringType()),
    T.StructField("size", T.LongType()),
])
STATE_ZONES_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("utc_offset", T.IntegerType()),
    T.StructField("zone", T.StringType()),
])
CAMPAIGN_GOALS_SCHEMA = T.StructType([
    T.StructField("dimension", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("position", T.IntegerType()),
])
CAMPAIGN_CALENDAR_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("label", T.StringType()),
    T.StructField("note", T.StringType()),
])
SNAPSHOT_LOG_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("generated_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "shop_orders": ORDER_EXPORT_SCHEMA,
    "order_lines": LINE_EXPORT_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "audience_map": AUDIENCE_MAP_SCHEMA,
    "club_members": CLUB_MEMBERS_SCHEMA,
    "audience_sizes": AUDIENCE_SIZES_SCHEMA,
    "state_zones": STATE_ZONES_SCHEMA,
    "campaign_goals": CAMPAIGN_GOALS_SCHEMA,
    "campaign_calendar": CAMPAIGN_CALENDAR_SCHEMA,
    "snapshot_log": SNAPSHOT_LOG_SCHEMA,
}

# Header names of the CSV exports, in file order.
ORDER_CSV_HEADER = (
    "id", "orderNumber", "customerId", "channel", "paymentStatus",
    "fulfillmentStatus", "orderPaidDate", "total", "subTotal", "shippingTotal",
    "tax", "discountTotal", "discountPct", "discountCodes", "itemQty",
    "salesAssociate", "salesAssociateId", "shipToStateCode", "shipToZipCode",
    "clubTitle",
)
LINE_CSV_HEADER = (
    "orderId", "lineItemId", "sku", "productTitle", "type", "quantity",
    "originalPrice", "price", "originalTotal", "priceTotal", "discountTotal",
    "taxTotal", "vintage", "format", "channel", "salesAssociate",
    "orderPaidDate", "shipToStateCode", "paymentStatus",
)
