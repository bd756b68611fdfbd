"""What typing and ingest cannot read: values that silently become 0 or null,
and orders that are left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions import jsonpaths as J
from cuvee.functions.parsing import instant, readable_integer, readable_money
from cuvee.operators.ingest import MONEY_PATHS, OK, document_id, is_document, keep_repeated_keys, order_list
from cuvee.schemas import LINE_MONEY, ORDER_MONEY

ORDER_RULES = {**dict.fromkeys(ORDER_MONEY, readable_money), "item_qty": readable_integer, "paid_at": instant}
LINE_RULES = {**dict.fromkeys(LINE_MONEY, readable_money), "quantity": readable_integer, "paid_at": instant}


def unreadable_values(raw: DataFrame, source: str, rules: dict) -> DataFrame:
    """One row per value of a text export that is not blank and that the
    column's typing rule cannot read.

    Exact repeated rows count once.  Rows without such a value go before rows
    are compared, so only faulty ones are shuffled.
    """
    c = F.col
    faults = F.array_compact(F.array(*[
        F.when(c(name).rlike(r"\S") & rule(name).isNull(), F.struct(F.lit(name).alias("column_name"), c(name).alias("value")))
        for name, rule in rules.items()]))
    line = c("line_item_id") if "line_item_id" in raw.columns else F.lit(None).cast("string")
    return (raw.withColumn("_faults", faults).filter(F.size("_faults") > 0).distinct()
            .select(F.lit(source).alias("source"), "order_id", line.alias("line_item_id"), F.inline("_faults")))


def export_quarantine(raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    return unreadable_values(raw_orders, "shop_orders", ORDER_RULES).unionByName(
        unreadable_values(raw_lines, "order_lines", LINE_RULES))


def _holds_something(v: Column) -> Column:
    """Neither missing, JSON null nor an empty text."""
    return F.coalesce(~F.to_json(v).isin("null", '""'), F.lit(False))


def _lost_columns(v: Column) -> Column:
    """Flat order columns that stay 0 or null although the order has a value
    for them."""
    lost = {name: J.cents_to_dollars(J.first_number(v, paths)).isNull() & F.array_contains(
        F.array(*[_holds_something(J.get(v, p)) for p in paths]), True) for name, paths in MONEY_PATHS.items()}
    paid_at = J.get(v, "orderPaidDate")
    lost["paid_at"] = instant(J.as_text(paid_at)).isNull() & _holds_something(paid_at)
    return F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in lost.items()]))


def ingest_quarantine(pages: DataFrame) -> DataFrame:
    """One row per fault in successful replies, with the text concerned.

    ``page``: the body is no JSON object or holds no list.  ``element``: a list
    element is no object.  ``id``: an order has no id.  ``value``: an order is
    ingested, but the named column loses its value.
    """
    c = F.col
    keep_repeated_keys(pages)
    listed = pages.filter(c("status_code") == OK).select("page_id", "body", order_list().alias("_list"))
    elements = listed.select("page_id", F.when(c("_list").isNull(), c("body")).alias("_page"),
                             F.posexplode_outer("_list").alias("position", "doc"))
    order_id = F.when(is_document(c("doc")), document_id())
    reason = (F.when(c("_page").isNotNull(), "page").when(c("position").isNull(), None)
              .when(~is_document(c("doc")), "element").when(c("order_id").isNull(), "id").otherwise("value"))
    judged = (elements.withColumn("order_id", order_id).withColumn("reason", reason).filter("reason is not null")
              .withColumn("_v", F.when(c("reason") == "value", F.try_parse_json("doc"))))
    # Faults of whole pages and elements concern no column: one null entry.
    columns = F.when(c("reason") == "value", _lost_columns(c("_v"))).otherwise(F.array(F.lit(None).cast("string")))
    return judged.select("page_id", c("position").cast("int").alias("position"), "reason", "order_id",
                         F.explode(columns).alias("column_name"), F.coalesce("_page", "doc").alias("text"))
