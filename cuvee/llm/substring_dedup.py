"""Removal of passages that an earlier document already holds.

Windows are searched level by level, each level about twice as long as the
one before.  A window can only repeat if the shorter windows inside it do, so
a window met in one document alone ends its own extension.  Levels below the
last look at one window out of each longer one (that of the smallest hash,
so equal passages choose alike), which keeps the first level small.

Documents are dealt into groups.  A group sends each window hash once, with
its smallest doc_id, to the hash's bucket; the bucket tells the groups which
windows occur in several documents and where first.  A passage in a third of
all documents thus costs one entry per group, not one per document.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.llm.tables import text_bytes, window_hashes, word_hashes

SHORTEST = 6
ENTRY = pa.schema({"bucket": pa.int64(), "team": pa.int64(), "windows": pa.binary(), "first": pa.binary(),
                   "several": pa.binary()})
ENTRY_SQL = "bucket bigint, team bigint, windows binary, first binary, several binary"


def levels(min_words: int) -> list[int]:
    """Window lengths, each about half the next, ending at ``min_words``."""
    out = [min_words]
    while out[0] > 2 * SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def packed(values: np.ndarray) -> bytes:
    """64-bit values byte by byte in planes, which compress better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(kind).ravel()


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


class Team:
    """The words of a group's documents in one array."""

    def __init__(self, table: pa.Table, lengths: list[int]):
        self.ids = table.column("doc_id").to_numpy()
        self.words = [text.split() for text in table.column("text").to_pylist()]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.doc = np.repeat(np.arange(len(self.words)), self.sizes)
        self.hashes = np.concatenate([np.empty(0, np.uint64), *map(word_hashes, self.words)])
        self.lengths = lengths

    def windows(self, level: int):
        """Hashes of all windows of a level, and which lie in one document."""
        length = self.lengths[level]
        hashes = window_hashes(self.hashes, length)
        return hashes, self.doc[:len(hashes)] == self.doc[length - 1:]

    def chosen(self, hashes: np.ndarray, level: int) -> np.ndarray:
        """For each window of the next level, the window inside it of the
        smallest hash."""
        room = self.lengths[level + 1] - self.lengths[level] + 1
        if len(hashes) < room:
            return np.empty(0, np.int64)
        return np.lib.stride_tricks.sliding_window_view(hashes, room).argmin(axis=1) + np.arange(len(hashes) - room + 1)

    def candidates(self, level: int, repeated: np.ndarray | None):
        """Start and hash of the windows of a level that may repeat."""
        hashes, inside = self.windows(level)
        if level:
            shorter, _ = self.windows(level - 1)
            inside = inside & (find(repeated, shorter[self.chosen(shorter, level - 1)]) >= 0)
        if level + 1 < len(self.lengths):
            picked = np.zeros(len(hashes), bool)
            picks = self.chosen(hashes, level)
            picked[picks[self.doc[:len(picks)] == self.doc[self.lengths[level + 1] - 1:]]] = True
            inside = inside & picked
        at = np.flatnonzero(inside)
        return at, hashes[at]


def _entries(team: int, hashes: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """Each distinct hash with its smallest doc_id and whether this group
    has it in several documents, packed by bucket."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, np.int64)
    last = np.append(new[1:], len(hashes)) - 1 if len(new) else new
    hashes, first, several = hashes[new], ids[new], ids[new] != ids[last]
    bucket = (hashes >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    rows = {name: [] for name in ENTRY.names}
    for b in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[b]:cuts[b + 1]]
        for name, value in zip(ENTRY.names, (int(b), team, packed(hashes[part]), packed(first[part]),
                                             np.packbits(several[part]).tobytes())):
            rows[name].append(value)
    return pa.Table.from_pydict(rows, ENTRY)


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket: to each group the windows that occur in several
    documents of the corpus, with the smallest doc_id of all."""
    parts = [unpacked(d, np.uint64) for d in table.column("windows").to_pylist()]
    first = np.concatenate([unpacked(d, np.int64) for d in table.column("first").to_pylist()])
    several = np.concatenate([np.unpackbits(np.frombuffer(d, np.uint8), count=len(p)).astype(bool)
                              for d, p in zip(table.column("several").to_pylist(), parts)])
    known, index, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, index, first)
    repeated = times > 1
    repeated[index[several]] = True
    rows, at = {name: [] for name in ENTRY.names}, 0
    for team, part in zip(table.column("team").to_pylist(), parts):
        own = index[at:at + len(part)]
        at += len(part)
        own = own[repeated[own]]
        if len(own):
            for name, value in zip(ENTRY.names, (0, team, packed(known[own]), packed(least[own]), b"")):
                rows[name].append(value)
    return pa.Table.from_pydict(rows, ENTRY)


def _known(table: pa.Table):
    """A group's repeated windows, sorted, with their smallest doc_ids."""
    windows = np.concatenate([np.empty(0, np.uint64), *(unpacked(d, np.uint64) for d in table.column("windows").to_pylist())])
    first = np.concatenate([np.empty(0, np.int64), *(unpacked(d, np.int64) for d in table.column("first").to_pylist())])
    order = np.argsort(windows)
    return windows[order], first[order]


def _without(text: bytes, words: list[bytes], gone: np.ndarray) -> bytes:
    """The text without some of its words; what separates the others stays."""
    out, at = [], 0
    for word, drop in zip(words, gone.tolist()):
        start = text.index(word, at)
        out.append(text[at:start])
        at = start + len(word)
        if not drop:
            out.append(word)
        elif at < len(text):
            at += 1  # one separator goes with the word
    return b"".join(out) + text[at:]


def remove_repeats(docs: DataFrame, min_words: int = 13, group_bytes: int = 8 << 20) -> DataFrame:
    """One row per document with the words left in ``text``, ``n_words``
    before, ``n_removed``, ``kept_sha256`` (of the kept words joined by one
    space) and ``other``, a struct of the document's further columns.

    A word goes when it lies in a run of ``min_words`` words that also occurs
    in a document of smaller doc_id.  Runs are judged on the input, so the
    first holder of a passage keeps it.  Null and empty texts have no words;
    a document left without words stays as a row of empty text.  Rows that
    repeat a doc_id do not count as different documents, and rows without
    doc_id count as the last of all.  Runs are compared by 64-bit hashes.
    ``group_bytes`` is the text held by one task at a time.
    """
    spark = docs.sparkSession
    lengths = levels(min_words)
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    teams = math.ceil((total + 1) / group_bytes)
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    last = np.iinfo(np.int64).max
    id_column = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(last))
    grouped = docs.select(
        F.pmod(F.xxhash64(id_column, F.when(F.col("doc_id").isNull(), F.xxhash64("text"))), F.lit(teams)).alias("team"),
        id_column.alias("doc_id"), text_bytes().alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("other"))

    def first_level(key, table):
        team = Team(table, lengths)
        at, hashes = team.candidates(0, None)
        return _entries(key[0].as_py(), hashes, team.ids[team.doc[at]], teams)

    def longer(level):
        def run(key, table, shared):
            team = Team(table, lengths)
            at, hashes = team.candidates(level, _known(shared)[0])
            return _entries(key[0].as_py(), hashes, team.ids[team.doc[at]], teams)
        return run

    fields = [T.StructField("doc_id", T.LongType()), T.StructField("text", T.BinaryType()),
              T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
              T.StructField("kept_sha256", T.StringType()), grouped.schema["other"]]

    def cut(_, table, shared):
        team = Team(table, lengths)
        windows, first = _known(shared)
        gone = np.zeros(len(team.hashes) + 1, np.int64)
        hashes, inside = team.windows(len(lengths) - 1)
        found = find(windows, hashes)
        hit = inside & (found >= 0)
        hit[hit] = first[found[hit]] < team.ids[team.doc[:len(hashes)][hit]]
        starts = np.flatnonzero(hit)
        np.add.at(gone, starts, 1)
        np.add.at(gone, starts + min_words, -1)
        gone = np.cumsum(gone)[:-1] > 0
        removed = np.bincount(team.doc[gone], minlength=len(team.words))
        texts, digests, at = [], [], 0
        for words, text, n in zip(team.words, table.column("text").to_pylist(), removed.tolist()):
            drop = gone[at:at + len(words)]
            at += len(words)
            if n:
                text = _without(text, words, drop)
                words = text.split()
            texts.append(text)
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
        return pa.table({"doc_id": table.column("doc_id"), "text": pa.array(texts, pa.binary()),
                         "n_words": team.sizes, "n_removed": removed, "kept_sha256": pa.array(digests, pa.string()),
                         "other": table.column("other")})

    shared = grouped.groupBy("team").applyInArrow(first_level, ENTRY_SQL).groupBy("bucket").applyInArrow(_shared, ENTRY_SQL)
    for level in range(1, len(lengths)):
        shared = (grouped.groupBy("team").cogroup(shared.groupBy("team")).applyInArrow(longer(level), ENTRY_SQL)
                  .groupBy("bucket").applyInArrow(_shared, ENTRY_SQL))
    result = grouped.groupBy("team").cogroup(shared.groupBy("team")).applyInArrow(cut, T.StructType(fields))
    return result.select(F.nullif("doc_id", F.lit(last)).alias("doc_id"), F.col("text").cast("string").alias("text"),
                         "n_words", "n_removed", "kept_sha256", "other")
