"""Helpers shared by the document operators: intermediate tables, word and
window hashes, connected components."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back, so a
    lost executor costs no recomputation and later steps start from files."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(name: str = "text"):
    """A text column as UTF-8 bytes; null becomes empty.  ``bytes.split()``
    then splits at exactly the ASCII white space (0x20, 0x09-0x0D)."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive word hashes."""
    n = max(0, len(hashes) - length + 1)
    factors = np.random.default_rng(length).integers(1, 2**63, length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    total = np.zeros(n, np.uint64)
    for offset, factor in enumerate(factors):
        total += hashes[offset:offset + n] * factor
    return total ^ (total >> np.uint64(29))


def bit_table(hashes: DataFrame, bits: int = 25) -> np.ndarray:
    """A table of 2^bits bits in 64-bit words, set where a value of the column
    ``hash`` falls.  It has this size whatever the number of values; in a fuller
    table ``in_bit_table`` only holds for more values that are not there."""
    slot = F.shiftrightunsigned("hash", 64 - bits)
    found = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << bits - 6, np.uint64)
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def in_bit_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - 6 - (len(table).bit_length() - 1))
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of undirected edges (a, b) of longs: one row
    (node, component) per node, component being its smallest member.

    Alternates two star steps until the edges stop changing: each node first
    links its larger neighbours to its smallest one, then its smaller ones.
    Both use grouped minima and joins, so a node of very many edges is never
    gathered in one task.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), name)
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = large.filter("a <> b")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct(F.greatest("b", "low").alias("a"), F.col("low").alias("b")),
            F.struct("a", F.col("low").alias("b")))).alias("e")).select("e.a", "e.b")
        edges = stored(small.filter("a <> b").distinct(), name)
    return edges.toDF("node", "component").union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
