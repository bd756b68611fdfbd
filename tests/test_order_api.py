import datetime as dt
import json
import os

import pytest

from cuvee.sources.order_api import OrderApiDataSource, OrderApiReader, SlicePartition, fetch_pages, month_slices


class ThrottlingTransport:
    """Made-up API replies for the test: ``throttles`` 429s, then one page."""

    def __init__(self, throttles="8"):
        self.left = int(throttles)

    def fetch(self, slice_start, slice_end, cursor, page_size):
        if self.left > 0:
            self.left -= 1
            return 429, '{"message": "slow down"}'
        return 200, json.dumps({"orders": [{"id": "a"}], "cursor": None})


class EndlessTransport:
    def __init__(self):
        pass

    def fetch(self, slice_start, slice_end, cursor, page_size):
        return 200, json.dumps({"orders": [{"id": cursor}], "cursor": cursor + "x"})


def reader(**options):
    base = {"start": "2026-01-01", "end": "2026-01-15", "backoff_seconds": "0",
            "transport": "tests.test_order_api:ThrottlingTransport"}
    base.update(options)
    return OrderApiReader(base)


def test_month_slices():
    assert month_slices(dt.date(2025, 11, 15), dt.date(2026, 1, 10)) == [
        ("2025-11-15", "2025-12-01"), ("2025-12-01", "2026-01-01"), ("2026-01-01", "2026-01-10")]


def test_eight_throttles_then_success():
    rows = list(reader().read(SlicePartition("2026-01-01", "2026-01-15")))
    assert len(rows) == 1 and rows[0][4] == 200 and rows[0][5] == 9


def test_nine_throttles_raise():
    with pytest.raises(RuntimeError):
        list(reader(**{"transport.throttles": "9"}).read(SlicePartition("2026-01-01", "2026-01-15")))


def test_page_cap_raises_instead_of_truncating():
    r = reader(transport="tests.test_order_api:EndlessTransport", max_pages="3")
    with pytest.raises(RuntimeError):
        list(r.read(SlicePartition("2026-01-01", "2026-01-15")))


def test_spark_takes_each_page_as_it_comes():
    options = {"transport": "tests.test_order_api:EndlessTransport", "round_pages": "3"}
    batches = list(OrderApiDataSource(options).reader(None).read(SlicePartition("2026-01-01", "2026-01-15")))
    assert [b.num_rows for b in batches] == [1, 1, 1]
    assert [b.to_pylist()[0]["cursor_out"] for b in batches] == ["startx", "startxx", "startxxx"]


class FailingTransport:
    """Made-up API of seven pages a month that notes each request in a folder
    and fails on one page of February until a file ``mended`` is there."""

    def __init__(self, folder):
        self.folder = folder

    def fetch(self, slice_start, slice_end, cursor, page_size):
        page = 0 if cursor == "start" else int(cursor)
        if slice_start == "2026-02-01" and page == 5 and not os.path.exists(f"{self.folder}/mended"):
            return 500, ""
        with open(f"{self.folder}/requests", "a") as log:
            log.write(f"{slice_start} {page}\n")
        return 200, json.dumps({"orders": [{"id": f"{slice_start}-{page}"}], "cursor": str(page + 1) if page < 6 else None})


def test_fetch_goes_on_where_it_failed(spark, scratch):
    options = dict(transport="tests.test_order_api:FailingTransport", transport__folder=scratch, round_pages=3)
    dates = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    with pytest.raises(Exception, match="answered 500"):
        fetch_pages(spark, *dates, f"{scratch}/pages", **options)
    open(f"{scratch}/mended", "w").close()
    before = open(f"{scratch}/requests").read().splitlines()
    pages = fetch_pages(spark, *dates, f"{scratch}/pages", **options)
    requests = open(f"{scratch}/requests").read().splitlines()
    february = [int(r.split()[1]) for r in requests if r.startswith("2026-02")]
    assert february == list(range(7))  # nothing before the failed page is asked for again
    ids = sorted(json.loads(r["body"])["orders"][0]["id"] for r in pages.collect())
    assert ids == [f"2026-0{m}-01-{p}" for m in (1, 2) for p in range(7)] and len(before) < len(requests)
    fetch_pages(spark, *dates, f"{scratch}/pages", **options)
    assert open(f"{scratch}/requests").read().splitlines() == requests  # complete: no request
