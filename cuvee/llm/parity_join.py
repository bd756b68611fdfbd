"""Groups of documents whose sets of word shingles are similar by Jaccard.

A document's shingles are dealt into the blocks of a sketch by their hash, and
each block is the XOR of its shingles.  A shingle that only one of two documents
has changes one block at most, so the number of blocks in which two sketches
differ is at most the number of such shingles.  Similar documents have few of
them, fewer than blocks (pigeonhole), so some blocks are equal in both, and only
documents with an equal block are compared.  Sketches have more blocks than
the sizes in a band need; a document takes part in the bands of all sizes that
can be similar to its own.

If similar documents must have k + 1 equal blocks, each can leave out the k
blocks that most documents have: of the blocks equal in both, the rarest stays.
So passages that many documents share lead to few comparisons.

Candidates whose bit sketches (one flipped bit per shingle) are near enough are
verified with their whole sets.  Long documents have a wider bit sketch, too.  As the result is groups, each document is first
compared with one other per block, and then with all others of the block that
this has left in different groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import bit_table, components, in_bit_table, stored, text_bytes, window_hashes, word_hashes

BAND_GROWTH = 1.5
MORE_BLOCKS = 1.2
BUCKET_KEYS = 1 << 21
FLUSH_KEYS = 1 << 22
TILE = 1000
SKETCH_BITS = 2048
LOW = np.uint64(2**32 - 1)
HALF = np.uint64(32)
BUCKET = "bucket bigint, keys binary, holders binary, nodes binary, spare binary"


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``length`` words; a shorter text is
    one run."""
    hashes = word_hashes(text.lower().split())  # bytes.lower() changes A-Z only
    return np.unique(window_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def most_different(size: int, percent: int) -> int:
    """Most shingles that a set of this size and a similar one do not share."""
    return size * (100 - percent) // percent


def bands(size: int, percent: int) -> range:
    """The bands of all sizes from this one to that of its largest partner."""
    band = lambda n: math.ceil(math.log(n, BAND_GROWTH) - 1e-9)
    return range(band(size), band(max(size, size * 100 // percent)) + 1)


def block_keys(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """A hash of every block of a document's sketches, with its place, and how
    many of them can be left out without missing a similar document."""
    keys, spare, errors = [], [], most_different(len(hashes), percent)
    for band in bands(len(hashes), percent):
        largest = math.floor(BAND_GROWTH**band + 1e-6)
        blocks = math.ceil(MORE_BLOCKS * largest * (100 - percent) / percent) + 4
        place = (hashes >> HALF) * np.uint64(blocks) >> HALF
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        parity, place = np.bitwise_xor.reduceat(hashes, starts), place[starts]
        spare.append(max(0, len(place) - errors - 1))
        if len(place) <= errors:
            # All equal blocks may be empty ones, which otherwise do not count.
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), place)
            parity, place = np.concatenate([parity, np.zeros(len(empty), np.uint64)]), np.concatenate([place, empty])
        key = (parity ^ (place + np.uint64(band << 40)) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xFF51AFD7ED558CCD)
        keys.append((key ^ key >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53))
    return np.concatenate(keys), min(spare)


def parity_bits(hashes: np.ndarray, width: int) -> bytes:
    """A sketch of ``width`` bits, a power of two: each shingle flips one."""
    return np.packbits((np.bincount(hashes.astype(np.int64) & (width - 1), minlength=width) & 1).astype(bool)).tobytes()


def bits_apart(one: bytes, other: bytes) -> int:
    """In how many bits two sketches differ; the wider one is folded first."""
    one, other = sorted((np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    while len(other) > len(one):
        other = other[:len(other) // 2] ^ other[len(other) // 2:]
    return int(np.bitwise_count(one ^ other).sum(dtype=np.int64))


def _new_sets(batches, length: int, wanted: Broadcast | None = None):
    """(node, set) of each text with words that this task has not met yet."""
    seen = set()
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        rows = np.arange(len(nodes)) if wanted is None else np.flatnonzero(in_bit_table(wanted.value, nodes.view(np.uint64)))
        texts = batch.column("text")
        for row, node in zip(rows.tolist(), nodes[rows].tolist()):
            if node not in seen:
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
                hashes = shingle_set(texts[row].as_py(), length)
                if len(hashes):
                    yield node, hashes


def _sizes(length: int):
    """Sizes of the sets and, once per task and text, the bit sketches."""
    def run(batches):
        seen = set()
        for batch in batches:
            sizes, sketches, wide = [], [], []
            for node, text in zip(batch.column("node").to_pylist(), batch.column("text")):
                hashes = shingle_set(text.as_py(), length)
                sizes.append(len(hashes))
                if node in seen or not len(hashes):
                    sketches.append(None)
                    wide.append(None)
                    continue
                if len(seen) > 1_000_000:
                    seen.clear()
                seen.add(node)
                sketches.append(parity_bits(hashes, SKETCH_BITS))
                wide.append(parity_bits(hashes, 1 << len(hashes).bit_length()) if len(hashes) > SKETCH_BITS // 2 else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("node"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(wide, pa.binary())], names=["doc_id", "node", "n_shingles", "sketch", "wide"])
    return run


def _deal(length: int, percent: int, buckets: int):
    """Block keys by bucket: 32 bits of each key, who holds it, and how many keys
    each holder can spare."""
    def dealt(nodes, keys, spare):
        holder = np.repeat(np.arange(len(keys), dtype=np.uint16), [len(k) for k in keys])
        keys, nodes, spare = np.concatenate(keys), np.array(nodes, np.int64), np.array(spare, np.int32)
        bucket = ((keys >> HALF) * np.uint64(buckets) >> HALF).astype(np.uint32 if buckets > 1 << 16 else np.uint16)
        order = np.argsort(bucket, kind="stable")
        keys, holder, bucket = (keys & LOW).astype(np.uint32)[order], holder[order], bucket[order]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        out = {name: [] for name in ("bucket", "keys", "holders", "nodes", "spare")}
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            held, index = np.unique(holder[a:b], return_inverse=True)
            for name, value in zip(out, (int(bucket[a]), keys[a:b].tobytes(), index.astype(np.uint16).tobytes(),
                                         nodes[held].tobytes(), spare[held].tobytes())):
                out[name].append(value)
        return pa.RecordBatch.from_pydict(out, pa.schema([("bucket", pa.int64()), *[(n, pa.binary()) for n in ("keys", "holders", "nodes", "spare")]]))

    def run(batches):
        nodes, keys, spare, held = [], [], [], 0
        for node, hashes in _new_sets(batches, length):
            nodes.append(node)
            of_node, unneeded = block_keys(hashes, percent)
            keys.append(of_node)
            spare.append(unneeded)
            held += len(of_node)
            if held >= FLUSH_KEYS or len(nodes) == 1 << 16:
                yield dealt(nodes, keys, spare)
                nodes, keys, spare, held = [], [], [], 0
        if nodes:
            yield dealt(nodes, keys, spare)
    return run


def _meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The holders of keys that several texts share, each with the first one.
    Where only two share a key their comparison settles it: its name is null."""
    keys = np.concatenate([np.frombuffer(k, np.uint32) for k in table.column("keys").to_pylist()])
    nodes, spare = (np.concatenate([np.frombuffer(n, kind)[np.frombuffer(h, np.uint16)]
                                    for n, h in zip(table.column(name).to_pylist(), table.column("holders").to_pylist())])
                    for name, kind in (("nodes", np.int64), ("spare", np.int32)))
    order = np.argsort(keys)
    keys, nodes, spare = keys[order], nodes[order], spare[order]
    same = keys[1:] == keys[:-1]
    shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    keys, nodes, spare = keys[shared], nodes[shared], spare[shared]
    order = np.lexsort((nodes, keys))
    keys, nodes, spare = keys[order], nodes[order], spare[order]
    once = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[:len(keys)]
    keys, nodes, spare = keys[once], nodes[once], spare[once]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    sizes = np.diff([*starts, len(keys)])
    first, size = np.repeat(nodes[starts], sizes), np.repeat(sizes, sizes)
    pairs = np.unique(np.column_stack([nodes, first])[(size == 2) & (nodes != first)], axis=0)
    many = size > 2
    names = (np.int64(key[0].as_py()) << 32) + keys[many].astype(np.int64)
    none = np.zeros(len(pairs), np.int64)
    return pa.table({"key": pa.concat_arrays([pa.nulls(len(pairs), pa.int64()), pa.array(names)]),
                     "node": np.concatenate([pairs[:, 0], nodes[many]]), "first": np.concatenate([pairs[:, 1], first[many]]),
                     "holders": np.concatenate([none, size[many]]), "spare": np.concatenate([none, spare[many]])})


def _needed(shared: DataFrame) -> DataFrame:
    """Without the keys that a text can spare, those with most holders first."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("holders"), "key"))
    many = shared.filter("key is not null").withColumn("rank", rank).filter("rank > spare")
    return shared.filter("key is null").select("key", "node", "first").union(many.select("key", "node", "first"))


def _sets(length: int, wanted: Broadcast):
    def run(batches):
        for node, hashes in _new_sets(batches, length, wanted):
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([hashes.tobytes()])], names=["node", "hashes"])
    return run


def _bits(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def may_be_similar(sketch, other, sizes, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bits differ between sketches, and whether that leaves room for
    similar sets: at least as many shingles are in one set only."""
    apart = np.bitwise_count(sketch ^ other).sum(axis=1, dtype=np.int64)
    return apart, apart * (100 + percent) <= sizes * (100 - percent)


def _plausible(percent: int):
    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy() + batch.column("other_size").to_numpy()
            near = may_be_similar(_bits(batch.column("sketch")), _bits(batch.column("other_sketch")), sizes, percent)[1]
            yield batch.select(["a", "b"]).filter(pa.array(near))
    return run


def _plausible_long(percent: int):
    """The same with the wide sketches of long texts; other pairs stay."""
    columns = ("size", "other_size", "wide", "other_wide")

    def run(batches):
        for batch in batches:
            near = [one is None or other is None or bits_apart(one, other) * (100 + percent) <= (size + other_size) * (100 - percent)
                    for size, other_size, one, other in zip(*[batch.column(name).to_pylist() for name in columns])]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return run


def _similar(percent: int):
    def run(batches):
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("hashes").to_pylist(), batch.column("other").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))
    return run


def near_sketches(tile, node, group, size, sketch, percent: int, closest: bool) -> np.ndarray:
    """Pairs of rows of one tile, but of different groups, whose sketches allow
    them to be similar; with ``closest``, each row's best with every group."""
    found = []
    for step in range(1, len(tile)):
        i = np.flatnonzero(tile[step:] == tile[:-step])
        if not i.size:
            break
        i = i[group[i] != group[i + step]]
        apart, near = may_be_similar(sketch[i], sketch[i + step], size[i] + size[i + step], percent)
        found.append(np.column_stack([i, i + step, apart])[near])
    pairs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    if closest and len(pairs):
        both = np.concatenate([pairs, pairs[:, [1, 0, 2]]])
        both = both[np.lexsort((both[:, 2], group[both[:, 1]], both[:, 0]))]
        new = (both[1:, 0] != both[:-1, 0]) | (group[both[1:, 1]] != group[both[:-1, 1]])
        pairs = both[np.concatenate([[True], new])]
    return np.column_stack([node[pairs[:, 0]], node[pairs[:, 1]]])


def _compare(percent: int, closest: bool):
    """Candidate pairs of every tile; rows come sorted by tile."""
    names = ("tile", "node", "group", "size")

    def pairs(held: pa.Table):
        out = near_sketches(*[held.column(n).to_numpy() for n in names], _bits(held.column("sketch")), percent, closest)
        return pa.RecordBatch.from_arrays([pa.array(out[:, 0].copy()), pa.array(out[:, 1].copy())], names=["a", "b"])

    def run(batches):
        held = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
                tiles = held.column("tile").to_numpy()
                open_from = int(np.searchsorted(tiles, tiles[-1]))  # the last tile may go on in the next batch
                if open_from:
                    yield pairs(held.slice(0, open_from))
                    held = held.slice(open_from)
        if held is not None:
            yield pairs(held)
    return run


def _verified(texts: DataFrame, pairs: DataFrame, wide: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar."""
    both = pairs.join(wide.toDF("a", "size", "wide"), "a", "left").join(wide.toDF("b", "other_size", "other_wide"), "b", "left")
    pairs = stored(both.mapInArrow(_plausible_long(percent), "a bigint, b bigint"), "parity-pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("hash"))
    wanted = pairs.sparkSession.sparkContext.broadcast(bit_table(nodes))
    sets = texts.mapInArrow(_sets(length, wanted), "node bigint, hashes binary").dropDuplicates(["node"])
    both = pairs.join(sets.toDF("a", "hashes"), "a").join(sets.toDF("b", "other"), "b")
    return stored(both.mapInArrow(_similar(percent), "a bigint, b bigint"), "parity-links")


def _unsettled(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Holders of keys that are held in several groups, in tiles: where a key has
    many holders, every two of their parts meet in a tile of their own."""
    c = F.col
    held = shared.filter("key is not null").join(groups.toDF("node", "linked"), "node", "left").select(
        "key", "node", F.coalesce("linked", "node").alias("group"))
    keys = held.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n")).filter("low < high")
    parts = held.join(keys.select("key", F.ceil(c("n") / TILE).alias("parts")), "key").withColumn(
        "part", F.pmod(F.xxhash64("node"), c("parts")))
    other = F.explode(F.sequence(F.lit(0), c("parts") - 1))
    return parts.withColumn("other", other).select(
        F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "node", "group")


def jaccard_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, the number of its distinct runs of
    ``shingle_words`` words, and ``component_id``, the smallest doc_id reachable
    over links.  Two documents link when the shingles that both have are
    ``percent`` percent or more of those that either has.

    A text of fewer words is one shingle.  Documents without words, null texts
    included, link with nothing.  Rows that repeat a document share its group.
    Rows without doc_id link too; a group of such rows alone has a null id.
    Shingles are compared by 64-bit hashes.
    """
    c = F.col
    texts = docs.select(c("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")).withColumn("node", F.xxhash64("text"))
    rows = stored(texts.mapInArrow(_sizes(shingle_words), "doc_id bigint, node bigint, n_shingles bigint, sketch binary, wide binary"), "parity-sizes")
    sketches = rows.filter("sketch is not null").select("node", c("n_shingles").alias("size"), "sketch").dropDuplicates(["node"])
    wide = rows.filter("wide is not null").select("node", "n_shingles", "wide").dropDuplicates(["node"])
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = math.ceil((1 + 2 * total * (100 - percent) / percent) / BUCKET_KEYS)
    met = stored(texts.mapInArrow(_deal(shingle_words, percent, buckets), BUCKET).groupBy("bucket").applyInArrow(
        _meet, "key bigint, node bigint, first bigint, holders bigint, spare bigint"), "parity-met")
    shared = stored(_needed(met), "parity-shared")
    pairs = shared.select(c("node").alias("a"), c("first").alias("b")).filter("a <> b").distinct()
    both = pairs.join(sketches.withColumnRenamed("node", "a"), "a").join(sketches.toDF("b", "other_size", "other_sketch"), "b")
    pairs = stored(both.mapInArrow(_plausible(percent), "a bigint, b bigint"), "parity-pairs")
    links = _verified(texts, pairs, wide, shingle_words, percent)
    groups = components(links, "parity-groups")
    for closest in (True, False):
        tiles = stored(_unsettled(shared, groups), "parity-tiles")
        if tiles.isEmpty():
            break
        found = tiles.join(sketches, "node").repartition("tile").sortWithinPartitions("tile").mapInArrow(
            _compare(percent, closest), "a bigint, b bigint")
        pairs = stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "parity-pairs")
        links = links.union(_verified(texts, pairs, wide, shingle_words, percent))
        groups = components(links, "parity-groups")
    # Without words a document stands alone.
    nodes = rows.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(groups, "node", "left")
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    named = nodes.select("node", F.min("least").over(Window.partitionBy("component")).alias("group_id"))
    return rows.join(named, "node", "left").select(
        "doc_id", "n_shingles", F.when(c("n_shingles") > 0, c("group_id")).otherwise(c("doc_id")).alias("component_id"))
