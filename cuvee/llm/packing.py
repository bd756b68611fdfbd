"""Packing documents into training sequences of fixed length.

Best fit, longest first: a document goes into the sequence whose free room it
fills most tightly.  Sequences carry bitmaps of the sources and duplicate
clusters they hold; when the tightest one already has the document's source or
a copy of it, the search goes on to the next larger room.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each piece, taken in the given order."""
    bits: dict = {}
    rooms: list[tuple[int, int]] = []  # (free room, bin), ordered
    holds, places = [], []
    for length, *labels in zip(lengths, sources, clusters):
        own = 0
        for kind, label in enumerate(labels):
            if label is not None:
                own |= 1 << bits.setdefault((kind, label), len(bits))
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and holds[rooms[at][1]] & own:
            at += 1
        if at < len(rooms):
            room, into = rooms.pop(at)
            holds[into] |= own
        else:
            room, into = capacity, len(holds)
            holds.append(own)
        places.append((into, capacity - room))
        insort(rooms, (room - length, into))
    return places


def pack(docs: DataFrame, capacity: int = 2048, group_rows: int = 4000) -> DataFrame:
    """One row per piece: doc_id and ``cluster``, ``first_word`` and
    ``n_words`` of the piece, ``sequence_id`` and the word ``offset`` inside
    the sequence.

    ``docs`` has doc_id, ``n_words``, ``source`` and ``cluster``.  Documents
    longer than ``capacity`` words are cut into pieces of that length, the
    rest last, so no word is lost.  No sequence holds two pieces of one source
    or one cluster; a null source or cluster conflicts with nothing.  Documents
    without words take no room but have a row.  Pieces are dealt at random into
    groups of about ``group_rows`` that are packed apart.
    """
    c = F.col
    words = F.coalesce(c("n_words").cast("bigint"), F.lit(0))
    pieces = docs.select(
        c("doc_id").cast("bigint"), words.alias("total"), c("source").cast("string"), c("cluster").cast("string"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(words - 1, F.lit(0)), F.lit(capacity).cast("bigint")))
        .alias("first_word"))
    groups = math.ceil((pieces.count() + 1) / group_rows)
    dealt = pieces.select(
        F.pmod(F.xxhash64("doc_id", "first_word", "cluster"), F.lit(groups)).alias("group"), "doc_id", "first_word",
        F.least(c("total") - c("first_word"), F.lit(capacity)).alias("n_words"), "source", "cluster")

    def run(key, table):
        table = table.sort_by([("n_words", "descending"), ("doc_id", "ascending"), ("first_word", "ascending")])
        places = best_fit(*(table.column(n).to_pylist() for n in ("n_words", "source", "cluster")), capacity)
        base = key[0].as_py() << 32
        return pa.table({"doc_id": table.column("doc_id"), "cluster": table.column("cluster"),
                         "first_word": table.column("first_word"),
                         "n_words": table.column("n_words"), "sequence_id": [base + b for b, _ in places],
                         "offset": [o for _, o in places]})

    return dealt.groupBy("group").applyInArrow(
        run, "doc_id bigint, cluster string, first_word bigint, n_words bigint, sequence_id bigint, offset bigint")
