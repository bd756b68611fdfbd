"""Phrases whose words occur together more often than their parts would.

Phrases are counted length by length: one of n words can only be frequent if
both phrases of n - 1 words in it are, so each length is counted among the
frequent ones of the length before.

Counting uses quotient filters.  A phrase is packed as the 64-bit ids of its
words and permuted by an invertible map.  The first bits of the result, the
quotient, say where a filter keeps the phrase; only the remaining bits are
stored, in full, so counters are exact and the ids can be read back.  Every task
fills filters of its own and deals them by quotient into shards, where filters
are merged.  A phrase of a third of the corpus so sends one entry per filter.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import bit_table, in_bit_table, stored

QUOTIENT_BITS = 18
REMAINDER_BYTES = (64 - QUOTIENT_BITS + 7) // 8
FILTER_WORDS = 1 << 21
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
FACTORS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FILTER = "shard int, runs binary, remainders binary, others binary, counts binary"


def pieces(text: bytes) -> list[list[bytes]]:
    """The words of each piece of a text between punctuation or line ends."""
    return [words for piece in text.lower().translate(BREAKS).split(b"\n") if (words := piece.split())]


def word_id(word: bytes, lang: str) -> int:
    """The same word has another id in each language."""
    return xxhash.xxh3_64_intdigest(word, xxhash.xxh3_64_intdigest(lang))


def permuted(grams: np.ndarray) -> np.ndarray:
    """Rows of word ids with the first replaced by a mix of all."""
    out = grams.copy()
    out[:, 0] = (grams * FACTORS[:grams.shape[1]]).sum(axis=1, dtype=np.uint64)
    return out


def restored(mixed: np.ndarray) -> np.ndarray:
    """The word ids that ``permuted`` made these rows of."""
    out = mixed.copy()
    rest = (mixed[:, 1:] * FACTORS[1:mixed.shape[1]]).sum(axis=1, dtype=np.uint64)
    out[:, 0] = (mixed[:, 0] - rest) * np.uint64(pow(int(FACTORS[0]), -1, 2**64))
    return out


def counted(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows, sorted by their first value, and the sum of their counts."""
    if not len(rows):
        return rows, counts
    order = np.argsort(rows[:, 0])
    tied = np.diff(rows[order, 0]) == 0
    if (rows[order[1:][tied]] != rows[order[:-1][tied]]).any():
        order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    starts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[starts], np.add.reduceat(counts[order], starts)


def filters(rows: np.ndarray, counts: np.ndarray, shard_bits: int) -> pa.RecordBatch:
    """One quotient filter per shard of sorted permuted rows."""
    quotient = (rows[:, 0] >> np.uint64(64 - QUOTIENT_BITS)).astype(np.int64)
    slots = 1 << QUOTIENT_BITS - shard_bits
    bounds = np.searchsorted(quotient, np.arange((1 << shard_bits) + 1) * slots)
    out = []
    for shard in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[shard], bounds[shard + 1])
        low = rows[part, 0].copy().view(np.uint8).reshape(-1, 8)[:, :REMAINDER_BYTES]
        # The highest stored byte may hold bits of the quotient as well.
        out.append((shard, np.bincount(quotient[part] - shard * slots, minlength=slots).astype(np.uint32).tobytes(),
                    low.tobytes(), rows[part, 1:].tobytes(), counts[part].astype(np.uint32).tobytes()))
    kinds = (pa.int32(), *[pa.binary()] * 4)
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)],
                                      names=["shard", "runs", "remainders", "others", "counts"])


def entries(shard: int, runs: bytes, remainders: bytes, others: bytes, counts: bytes, length: int):
    """The permuted rows and counts of a filter."""
    runs = np.frombuffer(runs, np.uint32)
    quotient = np.repeat(np.arange(len(runs), dtype=np.uint64) + np.uint64(shard * len(runs)), runs)
    low = np.zeros((len(quotient), 8), np.uint8)
    low[:, :REMAINDER_BYTES] = np.frombuffer(remainders, np.uint8).reshape(-1, REMAINDER_BYTES)
    shift = np.uint64(64 - QUOTIENT_BITS)
    first = low.view(np.uint64).ravel() & ((np.uint64(1) << shift) - np.uint64(1)) | quotient << shift
    rows = np.column_stack([first, np.frombuffer(others, np.uint64).reshape(-1, length - 1)])
    return rows, np.frombuffer(counts, np.uint32).astype(np.int64)


def _count_words(batches):
    """Words of each language with their counts, and the number of all words
    as the count of a null word."""
    counts: dict[str, Counter] = {}

    def emitted():
        for lang, words in counts.items():
            found = list(words)
            ids = np.array([word_id(w, lang) for w in found], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(found) + 1)), pa.array([*found, None], pa.binary()),
                 pa.array([*ids.view(np.int64).tolist(), None], pa.int64()),
                 pa.array([*permuted(ids[:, None])[:, 0].view(np.int64).tolist(), None], pa.int64()),
                 pa.array([*words.values(), words.total()], pa.int64())], names=["lang", "word", "w1", "hash", "f"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            counts.setdefault(lang, Counter()).update(chain.from_iterable(pieces(text)))
        if sum(map(len, counts.values())) > 500_000:
            yield from emitted()
    yield from emitted()


def _count_phrases(length: int, frequent, shard_bits: int):
    """Filters of the phrases of ``length`` words whose two shorter phrases are
    frequent."""
    def grams(ids, piece):
        ids, piece = np.concatenate(ids), np.concatenate(piece)
        windows = np.lib.stride_tricks.sliding_window_view
        if len(ids) < length:
            return np.empty((0, length), np.uint64)
        shorter = in_bit_table(frequent.value, permuted(windows(ids, length - 1))[:, 0])
        inside = piece[length - 1:] == piece[:len(piece) - length + 1]
        return permuted(windows(ids, length)[inside & shorter[1:] & shorter[:-1]])

    def run(batches):
        ids, piece, held, pieces_seen = [], [], 0, 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                parts = pieces(text)
                sizes = np.fromiter(map(len, parts), np.int64, len(parts))
                total = int(sizes.sum())
                seed = xxhash.xxh3_64_intdigest(lang)
                ids.append(np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(parts), repeat(seed)), np.uint64, total))
                piece.append(np.repeat(np.arange(pieces_seen, pieces_seen + len(parts)), sizes))
                held, pieces_seen = held + total, pieces_seen + len(parts)
                if held >= FILTER_WORDS:
                    rows = grams(ids, piece)
                    yield filters(*counted(rows, np.ones(len(rows), np.int64)), shard_bits)
                    ids, piece, held = [], [], 0
        if ids:
            rows = grams(ids, piece)
            yield filters(*counted(rows, np.ones(len(rows), np.int64)), shard_bits)
    return run


def _merge(length: int, min_count: int):
    """The frequent phrases of a shard's filters."""
    def run(table: pa.Table) -> pa.Table:
        read = [entries(*row.values(), length) for row in table.to_pylist()]
        rows, counts = counted(np.concatenate([r for r, _ in read]), np.concatenate([c for _, c in read]))
        kept = counts >= min_count
        ids = restored(rows[kept]).view(np.int64)
        return pa.table({**{f"w{i + 1}": np.ascontiguousarray(ids[:, i]) for i in range(length)}, "f": counts[kept],
                         "hash": np.ascontiguousarray(rows[kept, 0]).view(np.int64)})
    return run


def _words(first: int, length: int) -> list[str]:
    return [f"w{i}" for i in range(first, first + length)]


def _part(counts: DataFrame, first: int, length: int, name: str) -> DataFrame:
    """Counts of the phrases that fill the places from ``first`` on."""
    return counts.select(*[F.col(a).alias(b) for a, b in zip(_words(1, length), _words(first, length))], F.col("f").alias(name))


def _scored(counts: dict[int, DataFrame], length: int, max_share: int) -> DataFrame:
    """Phrases of one length with the score of their weakest cut, without those
    that mostly occur in a longer one."""
    found = counts[length].drop("hash")
    for cut in range(1, length):
        found = found.join(_part(counts[cut], 1, cut, f"l{cut}"), _words(1, cut)).join(
            _part(counts[length - cut], cut + 1, length - cut, f"r{cut}"), _words(cut + 1, length - cut))
    scores = [F.expr(f"struct((1000000BD * cast(f as decimal(15,0)) * cast(f as decimal(15,0))) div "
                     f"(cast(l{k} as decimal(15,0)) * cast(r{k} as decimal(15,0))) as score, {k} as cut, l{k} as l, r{k} as r)")
              for k in range(1, length)]
    found = found.withColumn("best", F.array_min(F.array(*scores)))
    for longer in range(length + 1, max(counts) + 1):
        for first in range(1, longer - length + 2):
            inside = counts[longer].groupBy(*[F.col(a).alias(b) for a, b in zip(_words(first, length), _words(1, length))]).agg(
                F.max("f").alias("around"))
            found = found.join(inside, _words(1, length), "left").filter(
                F.coalesce(100 * F.col("around") < max_share * F.col("f"), F.lit(True))).drop("around")
    return found.select(*_words(1, length), F.col("f").alias("a"), "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, max_share: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language: ``lang``,
    ``rank``, ``phrase``, ``a`` (occurrences), ``l`` and ``r`` (those of the
    parts at the weakest cut), ``n`` (the language's words) and ``score``,
    a million times a * a / (l * r).

    Phrases end at punctuation and line ends and occur ``min_count`` times at
    least.  One goes if ``max_share`` percent of its occurrences or more lie in
    one longer phrase.  A null text has no words, a null language is ``und``;
    repeated rows count each time.  Ids of words are 64-bit hashes.
    """
    c = F.col
    texts = docs.select(F.coalesce(c("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(c("text"), F.lit("")).cast("binary").alias("text"))
    words = stored(texts.mapInArrow(_count_words, "lang string, word binary, w1 bigint, hash bigint, f bigint")
                   .groupBy("lang", "word", "w1", "hash").agg(F.sum("f").alias("f")).filter(f"word is null or f >= {min_count}"), "phrase-words")
    sizes = words.filter("word is null").select("lang", c("f").alias("n"))
    words = words.filter("word is not null")
    shard_bits = min(QUOTIENT_BITS, int((sizes.agg(F.sum("n")).first()[0] or 1) // FILTER_WORDS).bit_length())
    counts = {1: words.select("w1", "f", "hash")}
    for length in range(2, max_words + 1):
        frequent = docs.sparkSession.sparkContext.broadcast(bit_table(counts[length - 1]))
        counts[length] = stored(
            texts.mapInArrow(_count_phrases(length, frequent, shard_bits), FILTER).groupBy("shard").applyInArrow(
                _merge(length, min_count), ", ".join(f"{w} bigint" for w in _words(1, length)) + ", f bigint, hash bigint"), "phrase-counts")
    named = None
    for length in range(2, max_words + 1):
        found = _scored(counts, length, max_share)
        for i in range(1, length + 1):
            found = found.join(words.select(c("w1").alias(f"w{i}"), c("word").cast("string").alias(f"t{i}"), *(["lang"] if i == 1 else [])), f"w{i}")
        found = found.select("lang", F.concat_ws(" ", *[f"t{i}" for i in range(1, length + 1)]).alias("phrase"), "a", "l", "r", "score")
        named = found if named is None else named.unionByName(found)
    best = (c("score").desc(), c("a").desc(), c("phrase"))
    # First the best of each part of a language, so that no task sorts all.
    split = named.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = split.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).filter(c("rank") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("bigint")).filter(c("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
