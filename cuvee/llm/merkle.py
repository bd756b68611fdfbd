"""A Merkle manifest of a corpus: one root that vouches for every document.

Each source has a tree over its documents in order of doc_id, and one more tree
joins the sources.  Trees are cut into aligned subtrees of a few levels.  One
builder takes the leaves of a subtree in order and appends every node to a log
as soon as it is complete, so a parent follows its last child (postorder).  The
place of any node in such a log follows from the sizes of the subtrees before
it, which is how proofs find their siblings without storing any addresses.  The
roots of subtrees are the leaves of the next tier, so a source of any size
spreads over many builders.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import stored

FAN = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A run of siblings on the way up: which of them is our own, and their digests.
PATH = "array<struct<own: int, run: array<string>>>"
ITEM = "struct<place: bigint, digest: string, doc_id: bigint, changed: string, below_tree: string, below_block: bigint>"


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def postorder_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a subtree of ``height`` levels above its leaves, each
    written once its last child is there."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for n, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(height):
            if len(waiting[level]) < FAN and n < len(leaves):
                break
            node = digest(waiting[level])
            waiting[level].clear()
            waiting[level + 1].append(node)
            log.append(node)
    return log


def log_position(level: int, index: int, leaves: int, height: int) -> int:
    """Where the log has node ``index`` of ``level``: all nodes up to its level
    that cover the leaves up to its own end, and the higher ones that ended
    before it began, come earlier."""
    start = index * FAN**level
    end = min(start + FAN**level, leaves)
    return (sum(-(-end // FAN**k) for k in range(level + 1))
            + sum(start // FAN**k for k in range(level + 1, height + 1)) - 1)


def sibling_run(log: list[str], level: int, run: int, leaves: int, height: int) -> list[str]:
    """The children of node ``run`` of the level above ``level``, in order."""
    width = -(-leaves // FAN**level)
    return [log[log_position(level, i, leaves, height)] for i in range(run * FAN, min(run * FAN + FAN, width))]


def fold(node: str, path: list[tuple[int, list[str]]]) -> str:
    """The root that follows from a node and its siblings."""
    for own, run in path:
        node = digest([*run[:own], node, *run[own + 1:]])
    return node


def _field(name: str):
    """A value with its length in bytes; ``-`` stands for null."""
    text = F.col(name).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digests(docs: DataFrame) -> DataFrame:
    """Every document's leaf, and for the sample that is tampered with the leaf
    of its text in lower case."""
    c = F.col
    head = F.concat(*[_field(name) for name in ("doc_id", "source", "lang", "n_chars")])
    lower = F.translate("text", UPPER, LOWER)
    tampered = F.crc32(c("doc_id").cast("string")) % 5 == 0
    changed = F.coalesce(F.concat(F.octet_length(lower).cast("string"), F.lit(":"), lower), F.lit("-"))
    return docs.select(
        # A tree's name sorts like its source, a missing one first.
        F.coalesce(F.concat(F.lit("="), c("source").cast("string")), F.lit("")).alias("tree"), c("doc_id").cast("bigint").alias("doc_id"),
        F.sha2(F.concat(head, _field("text")).cast("binary"), 256).alias("digest"),
        F.when(tampered, F.sha2(F.concat(head, changed).cast("binary"), 256)).alias("changed"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes with their place in their tree and the tree's number of nodes.

    Rows are sorted over all tasks by ranges, so a tree that has most of them is
    cut into many; only the number of rows per tree and task is summed up."""
    c = F.col
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "merkle-sorted")
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - c("n") - c("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranges.join(runs, ["tree", "part"]).withColumn("place", c("at") + c("shift")).drop("part", "at", "shift")


def height_of(size: int, levels: int) -> int:
    """Levels above ``size`` leaves until one node remains, at most ``levels``."""
    return next((h for h in range(levels) if size <= FAN**h), levels)


def _write_logs(levels: int):
    def run(batches):
        for batch in batches:
            heights = [height_of(size, levels) for size in batch.column("size").to_pylist()]
            logs = [postorder_log([item["digest"] for item in items], height)
                    for items, height in zip(batch.column("items").to_pylist(), heights)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("block"), batch.column("size"), pa.array(heights, pa.int32()),
                 batch.column("items"), pa.array(logs, pa.list_(pa.string()))], names=["tree", "block", "size", "height", "items", "log"])
    return run


def _subtrees(nodes: DataFrame, levels: int) -> DataFrame:
    """One row per aligned subtree: its leaves and its log."""
    missing = {"doc_id": "bigint", "changed": "string", "below_tree": "string", "below_block": "bigint"}
    full = nodes.withColumns({n: F.lit(None).cast(t) for n, t in missing.items() if n not in nodes.columns})
    item = F.struct("place", "digest", "doc_id", "changed", "below_tree", "below_block")
    rows = full.groupBy("tree", F.floor(F.col("place") / FAN**levels).alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(item)).alias("items"))
    return stored(rows.mapInArrow(_write_logs(levels), "tree string, block bigint, size bigint, height int, "
                                                        f"items array<{ITEM}>, log array<string>"), "merkle-logs")


def _tiers(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The subtrees of every tier up to where each tree has one node left, and
    these last nodes."""
    c, tiers = F.col, []
    while True:
        tiers.append(_subtrees(nodes, levels))
        nodes = tiers[-1].select("tree", c("block").alias("place"), F.ceil(c("size") / FAN**levels).alias("size"),
                                 F.element_at("log", -1).alias("digest"), c("tree").alias("below_tree"), c("block").alias("below_block"))
        if nodes.filter("size > 1").isEmpty():
            return tiers, nodes


def _leaf_paths(row: dict):
    """Each leaf of a subtree with its siblings up to the root."""
    leaves, height, runs = len(row["items"]), row["height"], {}
    above = [(step["own"], step["run"]) for step in row["path"] or []]
    for index, item in enumerate(row["items"]):
        path = []
        for level in range(height):
            own = index // FAN**level
            key = level, own // FAN
            if key not in runs:
                runs[key] = sibling_run(row["log"], *key, leaves, height)
            path.append((own % FAN, runs[key]))
        yield item, path + above


def _pass_down(batches):
    """Gives the subtrees beneath their paths."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            for item, path in _leaf_paths(row):
                out.append({"tree": item["below_tree"], "block": item["below_block"], "root": row["root"] or row["log"][-1],
                            # Below the tree of sources, a path starts at a source's own root.
                            "subroot": row["subroot"] or (item["digest"] if row["top"] else None),
                            "path": [{"own": own, "run": run} for own, run in path]})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            ("tree", pa.string()), ("block", pa.int64()), ("root", pa.string()), ("subroot", pa.string()),
            ("path", pa.list_(pa.struct([("own", pa.int32()), ("run", pa.list_(pa.string()))])))]))


def _prove(batches):
    names = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    types = (pa.int64(), *[pa.string()] * 5, pa.bool_())
    for batch in batches:
        for row in batch.to_pylist():
            out = []
            for item, path in _leaf_paths(row):
                siblings = [node for own, run in path for node in (*run[:own], *run[own + 1:])]
                folded = fold(item["changed"] or item["digest"], path)
                out.append((item["doc_id"], item["digest"], row["subroot"], row["root"], digest(siblings), folded, folded == row["root"]))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*out), types)], names=names)


def merkle_manifest(docs: DataFrame, levels: int = 3) -> DataFrame:
    """One row per document: its ``leaf``, its source's ``subroot``, the
    corpus's ``root``, a hash of its proof, and a test of the proof.

    The test folds the proof again; for a fixed fifth of the documents with
    their text in lower case, so those that this changes fail ``verified``.

    Any column may be null.  Documents without doc_id come first in their
    source, and rows that share one follow each other by their digest.  An empty
    table gives no rows.  ``levels`` is the height of the subtrees that one
    builder writes; it changes no digest.
    """
    c = F.col
    tiers, subroots = _tiers(_placed(leaf_digests(docs), ["doc_id", "digest", "changed"]), levels)
    # The sources' roots are the leaves of one more tree.
    sources = _placed(subroots.select(F.lit("").alias("tree"), "digest", "below_tree", "below_block"), ["below_tree"])
    upper, _ = _tiers(sources, levels)
    schema = f"tree string, block bigint, root string, subroot string, path {PATH}"
    paths = None
    for number, tier in reversed(list(enumerate(tiers + upper))):
        top = F.lit(number == len(tiers))
        if paths is None:
            rows = tier.select("*", *[F.lit(None).cast(t).alias(n) for n, t in (("root", "string"), ("subroot", "string"), ("path", PATH))])
        else:
            rows = tier.join(paths, ["tree", "block"])
        if number:
            paths = stored(rows.withColumn("top", top).mapInArrow(_pass_down, schema), "merkle-paths")
    return rows.mapInArrow(_prove, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, "
                                   "folded_root string, verified boolean")
