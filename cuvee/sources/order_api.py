"""Reading orders straight from a paginated order API.

``OrderApiDataSource`` is a Python Data Source (``format("order_api")``).
It splits the requested paid-date range at month starts and plans one input
partition per month slice, so slices are fetched in parallel while each
slice walks its cursor chain in order.  Every page becomes one row; the
pages then go through the same unwrap and latest-version steps as the
fetch log.

The network client is injected: option ``transport`` names a class
``module:Class`` whose instances have ``fetch(slice_start, slice_end,
cursor, page_size) -> (status_code, body)``; options starting with
``transport.`` are passed to its constructor.  Throttled replies (429) are
retried with the same cursor up to ``max_retries`` times, waiting
``min(2^n, 60) * backoff_seconds``; a success resets the count.  Any other
failure raises, and so does a cursor that remains when ``max_pages`` is
reached, so a cap never truncates silently.

``fetch_pages`` stores the pages in rounds and goes on after a failure where
each slice stopped.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from cuvee.session import file_status

PAGE_SCHEMA = ("slice_start string, slice_end string, page_no int, cursor_in string, "
               "status_code int, attempts int, fetched_at timestamp, body string, cursor_out string")
ARROW_SCHEMA = pa.schema([
    ("slice_start", pa.string()), ("slice_end", pa.string()), ("page_no", pa.int32()), ("cursor_in", pa.string()),
    ("status_code", pa.int32()), ("attempts", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string()),
    ("cursor_out", pa.string())])
THROTTLED = 429


def month_slices(start: dt.date, end: dt.date) -> list[tuple[str, str]]:
    """[start, end) split at month starts, as (slice_start, slice_end) dates."""
    out, cur = [], start
    while cur < end:
        nxt = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        out.append((cur.isoformat(), min(nxt, end).isoformat()))
        cur = nxt
    return out


class SlicePartition(InputPartition):
    """A slice to read from a cursor on; ``page_no`` pages lie before it."""

    def __init__(self, slice_start: str, slice_end: str, cursor: str = "start", page_no: int = 0):
        super().__init__((slice_start, slice_end))
        self.slice_start, self.slice_end, self.cursor, self.page_no = slice_start, slice_end, cursor, page_no


def load_transport(options: dict):
    module, _, cls = options["transport"].partition(":")
    kwargs = {k[len("transport."):]: v for k, v in options.items() if k.startswith("transport.")}
    return getattr(importlib.import_module(module), cls)(**kwargs)


def next_cursor(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc.get("cursor") if isinstance(doc, dict) else None


def page_is_empty(body: str) -> bool:
    try:
        doc = json.loads(body)
    except ValueError:
        return True
    if not isinstance(doc, dict):
        return True
    orders = doc.get("orders")
    if isinstance(orders, list) and orders:
        return False
    return not any(isinstance(v, list) and v for v in doc.values())


class OrderApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start"])
        end = dt.date.fromisoformat(self.options["end"])
        progress = {(s, e): (page_no + 1, cursor) for s, e, page_no, cursor in json.loads(self.options.get("progress", "[]"))}
        places = [(s, e, *progress.get((s, e), (0, "start"))) for s, e in month_slices(start, end)]
        return [SlicePartition(s, e, cursor, page_no) for s, e, page_no, cursor in places if cursor]

    def read(self, partition: SlicePartition):
        """The slice's pages.  With ``round_pages`` it stops after so many, or
        before a request that fails, unless that is the first one."""
        limit = int(self.options["round_pages"]) if "round_pages" in self.options else None
        pages = self._pages(partition)
        done = 0
        while limit is None or done < limit:
            try:
                page = next(pages, None)
            except Exception:
                if limit is None or not done:
                    raise
                return
            if page is None:
                return
            yield page
            done += 1

    def _pages(self, partition: SlicePartition):
        opts = self.options
        transport = load_transport(opts)
        page_size = int(opts.get("page_size", 50))
        max_pages = int(opts["max_pages"]) if "max_pages" in opts else None
        max_retries = int(opts.get("max_retries", 8))
        backoff = float(opts.get("backoff_seconds", 1.0))
        cursor, page_no = partition.cursor, partition.page_no
        while True:
            if max_pages is not None and page_no >= max_pages:
                raise RuntimeError(f"page cap {max_pages} reached with cursor {cursor!r} in slice "
                                   f"{partition.slice_start}..{partition.slice_end}")
            retries = 0
            while True:
                status, body = transport.fetch(partition.slice_start, partition.slice_end, cursor, page_size)
                if status != THROTTLED:
                    break
                retries += 1
                if retries > max_retries:
                    raise RuntimeError(f"throttled {retries} times in a row at cursor {cursor!r}")
                time.sleep(min(2 ** retries, 60) * backoff)
            if status != 200:
                raise RuntimeError(f"order API answered {status} at cursor {cursor!r}")
            following = None if page_is_empty(body) else next_cursor(body) or None
            yield (partition.slice_start, partition.slice_end, page_no, cursor, status, retries + 1,
                   dt.datetime.now(dt.timezone.utc), body, following)
            page_no += 1
            if following is None:
                return
            cursor = following


class PageBatchReader(OrderApiReader):
    """Hands each page over as a batch of its own.  Of plain rows Spark gathers
    thousands in Python before it takes them, whatever their size."""

    def read(self, partition: SlicePartition):
        for page in super().read(partition):
            yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(page, ARROW_SCHEMA)],
                                             schema=ARROW_SCHEMA)


class OrderApiDataSource(DataSource):
    @classmethod
    def name(cls):
        return "order_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PageBatchReader(self.options)


def _load(spark, start: dt.date, end: dt.date, transport: str, page_size: int = 50,
          max_pages: int | None = None, **options):
    spark.dataSource.register(OrderApiDataSource)
    reader = (spark.read.format("order_api").option("start", start.isoformat()).option("end", end.isoformat())
              .option("transport", transport).option("page_size", page_size))
    if max_pages is not None:
        reader = reader.option("max_pages", max_pages)
    for key, value in options.items():
        reader = reader.option(key.replace("__", "."), str(value))
    return reader.load()


def _like_fetch_log(pages):
    return pages.select(
        F.xxhash64("slice_start", "slice_end", "page_no").alias("page_id"), F.lit(0).cast("bigint").alias("fetch_run"),
        "slice_start", "slice_end", "cursor_in", "fetched_at", "status_code", "body")


def read_paged_orders(spark, start: dt.date, end: dt.date, transport: str, **options):
    """Pages of the order API for paid dates in [start, end), one row per
    page, with columns shaped like the fetch log (``page_id``, ``fetch_run``,
    ``fetched_at``, ``status_code``, ``body``) so ``unwrap_pages`` applies.

    Every action on the result calls the API again; ``fetch_pages`` stores the
    pages first.  ``max_pages`` stops a slice that does not end, with an error.
    """
    return _like_fetch_log(_load(spark, start, end, transport, **options))


def fetch_pages(spark, start: dt.date, end: dt.date, path: str, round_pages: int = 500, **options):
    """Fetch the pages once, store them at ``path`` and return the stored
    table.  Takes the options of ``read_paged_orders``.

    Each round adds up to ``round_pages`` pages of every slice.  What is stored
    stays when a later request fails: called again with the same dates and
    path, each slice goes on with the first page that is missing, and a path
    that has all pages causes no request.  A slice's pages of a round are one
    file, so a slice has no gaps.
    """
    while True:
        progress = []
        if file_status(spark, path):
            last = spark.read.schema(PAGE_SCHEMA).parquet(path).groupBy("slice_start", "slice_end").agg(
                F.max(F.struct("page_no", "cursor_out")).alias("last"))
            progress = [list(row) for row in last.select("slice_start", "slice_end", "last.*").collect()]
        done = {(row[0], row[1]) for row in progress if row[3] is None}
        if done.issuperset(month_slices(start, end)):
            break
        _load(spark, start, end, progress=json.dumps(progress), round_pages=round_pages, **options).write.mode("append").parquet(path)
    return _like_fetch_log(spark.read.schema(PAGE_SCHEMA).parquet(path))
