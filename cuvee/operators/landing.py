"""Following an order API's cursors over recorded replies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions import jsonpaths as J
from cuvee.operators.ingest import OK, keep_repeated_keys, order_list

SLICE = ("fetch_run", "slice_start", "slice_end")
START = "start"


def replies(pages: DataFrame) -> DataFrame:
    """Each reply without its body: the request it answers, the number of
    orders and the cursor that follows, null where the walk ends."""
    c = F.col
    keep_repeated_keys(pages)
    ok = c("status_code") == OK
    cursor = F.nullif(J.as_text(J.get(F.try_parse_json("body"), "cursor")), F.lit(""))
    return (pages.select("page_id", *SLICE, "cursor_in", ok.alias("ok"), F.when(ok, cursor).alias("_next"),
                         F.when(ok, F.coalesce(F.size(order_list()), F.lit(0))).cast("bigint").alias("orders"))
            .withColumn("next_cursor", F.when(c("orders") > 0, c("_next"))).drop("_next"))


def walk_cursors(answers: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every cursor that a slice's walk from its start reaches, with the fewest
    steps to it.

    Steps are doubled: cursors known within 2^k steps and the links that span
    2^k give those within 2^(k+1), so a slice of a million pages takes twenty
    joins, and no slice is walked in one task.  ``store`` writes a table and
    reads it back, which keeps each pass from repeating the ones before.
    """
    c = F.col
    reached = answers.select(*SLICE).distinct().select(*SLICE, F.lit(START).alias("cursor"), F.lit(0).alias("steps"))
    links = answers.filter("next_cursor is not null").select(*SLICE, c("cursor_in").alias("cursor"), c("next_cursor").alias("to")).distinct()
    reached, links, span = store(reached), store(links), 1
    known = reached.count()
    while True:
        further = reached.join(links, [*SLICE, "cursor"]).select(*SLICE, c("to").alias("cursor"), (c("steps") + span).alias("steps"))
        reached = store(reached.unionByName(further).groupBy(*SLICE, "cursor").agg(F.min("steps").alias("steps")))
        found = reached.count()
        if found == known:
            return reached
        known, span = found, span * 2
        onward = links.select(*SLICE, c("cursor").alias("to"), c("to").alias("end"))
        links = store(links.join(onward, [*SLICE, "to"]).select(*SLICE, "cursor", c("end").alias("to")).distinct())


def landed_pages(pages: DataFrame, answers: DataFrame, reached: DataFrame) -> DataFrame:
    """The successful replies on the walks, with their place and the failed
    replies to the same request."""
    c = F.col
    request = [*SLICE, "cursor_in"]
    retries = answers.groupBy(*request).agg(F.count_if(~c("ok")).alias("retries"))
    places = (answers.filter("ok").join(reached.withColumnRenamed("cursor", "cursor_in"), request).join(retries, request)
              .select("page_id", (c("steps") + 1).alias("page_no"), "orders", "retries"))
    return pages.join(places, "page_id").select(
        "page_id", *request, "fetched_at", "page_no", "orders", "retries", "body")


def broken_walks(answers: DataFrame, reached: DataFrame) -> DataFrame:
    """Slices whose walk stops at a cursor that was never answered."""
    answered = answers.filter("ok").select(*SLICE, F.col("cursor_in").alias("cursor"))
    return reached.join(answered, [*SLICE, "cursor"], "left_anti").select(*SLICE, "cursor")
