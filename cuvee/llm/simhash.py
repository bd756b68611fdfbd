"""Near-duplicates by SimHash fingerprints.

Fingerprints within the allowed distance agree in some of their blocks, so
only fingerprints sharing those blocks are compared.  Within such a block
group a table of Hamming distances to fixed reference fingerprints (pivots)
is computed once; by the triangle inequality two fingerprints whose pivot
distances differ by more than the limit anywhere cannot be near, and only the
survivors' bits are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import components, stored, text_bytes

PIVOTS = np.random.default_rng(7).integers(0, 2**64, 32, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit b is set when over half of the shingles' XXH64 values have it."""
    words = text.lower().split()  # bytes.lower() changes A-Z only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "print"])
    return run


def near_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int):
    """Index pairs of rows with equal keys whose prints differ in at most
    ``max_bits`` bits.  Rows are sorted by key."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, right = [], []
    for step in range(1, len(keys)):
        i = np.flatnonzero(keys[step:] == keys[:-step])
        if not i.size:
            break
        i = i[np.abs(table[i] - table[i + step]).max(axis=1) <= max_bits]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= max_bits]
        left.append(i)
        right.append(i + step)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links(max_bits: int):
    """For each block group, a link from every print to the first row of the
    chain of near prints that it belongs to: no more links than prints."""
    def links(key, node, prints):
        a, b = near_pairs(key, prints, max_bits)
        label = np.arange(len(key))
        while a.size:
            low = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, low)
            np.minimum.at(new, b, low)
            new = new[new]
            if (new == label).all():
                break
            label = new
        linked = np.flatnonzero(label != np.arange(len(key)))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[label[linked]])], names=["a", "b"])

    def run(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            if batch.num_rows:
                held = [np.concatenate([h, batch.column(n).to_numpy()]) for h, n in zip(held, ("key", "node", "print"))]
                open_from = np.searchsorted(held[0], held[0][-1])  # the last key may go on in the next batch
                yield links(*[h[:open_from] for h in held[:2]], held[2][:open_from].view(np.uint64))
                held = [h[open_from:] for h in held]
        yield links(held[0], held[1], held[2].view(np.uint64))
    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.

    Null, empty and blank texts have fingerprint zero and link like others.
    Shorter texts than a shingle are hashed whole.  Repeated rows share a
    group.  Rows without doc_id belong to their text's group if it has ids,
    else their component is null.
    """
    prints = stored(docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
                    .mapInArrow(_fingerprints(shingle_words), "doc_id bigint, print bigint"), "simhash-prints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    # With two blocks more than the limit, near prints agree in two blocks.
    blocks = max_bits + 2
    width = 64 // blocks
    part = [F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(blocks)]
    keys = [F.xxhash64(F.lit(n), part[i], part[j]) for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    keyed = nodes.filter("node is not null").select(F.explode(F.array(*keys)).alias("key"), "node", "print")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links(max_bits), "a bigint, b bigint")
    groups = components(links, "simhash-links").withColumnRenamed("component", "linked")
    named = nodes.join(groups, "node", "left").select("print", F.coalesce("linked", "node").alias("component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
