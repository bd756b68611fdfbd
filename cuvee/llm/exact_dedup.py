"""Exact deduplication by recursive hash partitioning.

Every task keeps an open-addressing table (a dict) keyed by complete texts and
bounded in bytes.  A first pass over the input as it lies leaves one
representative per text and table, so a text that makes up a third of the
corpus shrinks before anything is shuffled.  Representatives are then dealt
into buckets by text hash; buckets that outgrow their table are dealt again
with another hash until every bucket fits.
"""

from __future__ import annotations

import hashlib
import math
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import stored, text_bytes

FIELDS = {"row": pa.int64(), "doc_id": pa.int64(), "into": pa.int64(), "keep_id": pa.int64(),
          "copies": pa.int64(), "size": pa.int64(), "overflowed": pa.bool_(), "sha256": pa.string(),
          "text": pa.binary()}
SCHEMA = ("row bigint, doc_id bigint, into bigint, keep_id bigint, copies bigint, size bigint, overflowed boolean, "
          "sha256 string, text binary")


def _merge(table_bytes: int, settle: bool):
    """Point each row at the row of its text with the largest doc_id among
    those met in one table.

    ``settle`` tells whether a table that never overflowed is final, because
    its task saw every copy of its texts; only representatives of tables that
    are not final carry their text on.
    """
    def merge(batches):
        serial = count(TaskContext.get().partitionId() << 40)
        table: dict[bytes, list] = {}
        held, entries, overflowed = 0, 0, False

        def emitted():
            out = {name: [] for name in FIELDS}
            for text, members in table.items():
                # A missing id ranks below every other.
                best = max(members, key=lambda m: (m[1] is not None, m[1] or 0, m[0]))
                copies, digest = sum(m[2] for m in members), hashlib.sha256(text).hexdigest()
                for row, doc_id, _ in members:
                    carried = text if row == best[0] and (overflowed or not settle) else None
                    values = (row, doc_id, best[0], best[1], copies, len(text), overflowed or not settle, digest, carried)
                    for name, value in zip(FIELDS, values):
                        out[name].append(value)
                if len(out["row"]) >= 2000:
                    yield pa.RecordBatch.from_pydict(out, pa.schema(FIELDS))
                    out = {name: [] for name in FIELDS}
            yield pa.RecordBatch.from_pydict(out, pa.schema(FIELDS))

        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            rows = batch.column("row").to_pylist() if "row" in batch.schema.names else [None] * len(ids)
            copies = batch.column("copies").to_pylist() if "copies" in batch.schema.names else [1] * len(ids)
            for row, doc_id, n, text in zip(rows, ids, copies, texts):
                # Equal texts have to meet however large they are, so only a new
                # text finds the table full.  The first pass may part them, as
                # they meet later, when their entries alone would fill it.
                if text in table:
                    full = not settle and 60 * entries > table_bytes
                else:
                    full = table and held + 60 * entries + len(text) + 260 > table_bytes
                if full:
                    overflowed = True
                    yield from emitted()
                    table, held, entries = {}, 0, 0
                if text not in table:
                    held += len(text) + 200
                table.setdefault(text, []).append((next(serial) if row is None else row, doc_id, n))
                entries += 1
        yield from emitted()

    return merge


def _settled(rows: DataFrame, table_bytes: int, depth: int = 1) -> DataFrame:
    """(row, into, keep_id, copies, sha256) of each representative, final."""
    total = rows.agg(F.sum(F.col("size") + 260)).first()[0] or 1
    buckets = rows.repartition(math.ceil(2 * total / table_bytes), F.xxhash64("text", F.lit(depth)))
    merged = stored(buckets.select("row", "doc_id", "copies", "text")
                    .mapInArrow(_merge(table_bytes, settle=True), SCHEMA), "exact-bucket")
    final = ["row", "into", "keep_id", "copies", "sha256"]
    closed = merged.filter("not overflowed").select(*final)
    again = merged.filter("overflowed and row = into")
    if again.isEmpty():
        return closed
    deeper = _settled(again.select("row", "doc_id", "copies", "size", "text"), table_bytes, depth + 1)
    followed = merged.filter("overflowed").select("row", F.col("into").alias("via")).join(
        deeper.withColumnRenamed("row", "via"), "via")
    return closed.unionByName(followed.select(*final))


def exact_copies(docs: DataFrame, table_bytes: int = 32 << 20) -> DataFrame:
    """One row per input row: ``keep_id`` (largest doc_id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when all their bytes are; null counts as empty.  Of rows
    that share text and doc_id exactly one has ``kept`` true.  A null doc_id
    ranks below all others.  ``table_bytes`` bounds each task's table.
    """
    local = stored(docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
                   .mapInArrow(_merge(table_bytes, settle=False), SCHEMA), "exact-local")
    groups = _settled(local.filter("row = into").select("row", "doc_id", "copies", "size", "text"), table_bytes)
    named = groups.select(F.col("row").alias("via"), F.col("into").alias("best"), F.col("keep_id").alias("keep"),
                          F.col("copies").alias("group_size"), F.col("sha256").alias("text_sha256"))
    return local.select("row", "doc_id", F.col("into").alias("via")).join(named, "via").select(
        "doc_id", F.col("keep").alias("keep_id"), "group_size", (F.col("row") == F.col("best")).alias("kept"),
        "text_sha256")
