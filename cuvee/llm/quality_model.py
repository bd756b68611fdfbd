"""Quality classifier: gradient-boosted trees over document statistics.

Trees are grown on histograms of binned statistics and kept as flat arrays, a
complete binary tree each, so a batch of documents descends all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.quality_rules import repeated_words
from cuvee.llm.tables import stored, text_bytes


def statistics(text: bytes) -> list[float]:
    """What the trees see of a text; all zero for an empty one."""
    words, size = text.split(), max(len(text), 1)
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, letters = max(len(words), 1), max(int(of[65:91].sum() + of[97:123].sum() + of[128:].sum()), 1)
    return [np.log1p(len(words)), len(text) / n, of[65:91].sum() / letters, of[48:58].sum() / size,
            of[33:48].sum() / n, of[list(b"#*$%&<>@^_~")].sum() / n, of[124] / n, of[33] / n,
            of[[44, 46]].sum() / n, of[128:].sum() / size, (len(lines) - len(set(lines))) / max(len(lines), 1),
            repeated_words(words) / n, len(set(words)) / n ** 0.9, len(lines) / n]


@dataclass
class Trees:
    """Per tree: the statistic and limit of each inner node in heap order,
    and the value of each leaf."""

    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.statistic.shape
        node = np.zeros((len(x), trees), np.int64)
        rows, columns = np.arange(len(x))[:, None], np.arange(trees)
        for _ in range((inner + 1).bit_length() - 1):
            above = x[rows, self.statistic[columns, node]] > self.limit[columns, node]
            node = 2 * node + 1 + above
        return 1 / (1 + np.exp(-self.start - self.leaf[columns, node - inner].sum(axis=1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 64,
              ridge: float = 2.0) -> Trees:
    """Boost on log loss.  Without rows of both labels the score is their
    smoothed mean everywhere."""
    mean = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(mean / (1 - mean)))
    inner, width = 2 ** depth - 1, x.shape[1]
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if len(np.unique(y)) < 2:
        return out
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    margin = np.full(len(y), start)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            nodes = 2 ** level
            # gains[node, statistic, bin]: splitting after that bin
            sums = np.stack([[np.bincount(node * bins + b, w, nodes * bins).reshape(nodes, bins) for b in binned]
                             for w in (slope, bend)]).cumsum(axis=3)
            whole = sums[..., -1:]
            gains = sum(s ** 2 / (b + ridge) for s, b in (sums, whole - sums)) - whole[0] ** 2 / (whole[1] + ridge)
            best = gains.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
            for at, (statistic, cut) in enumerate(zip(best // bins, best % bins)):
                if gains[statistic, at, cut] > 1e-6 and cut < len(edges[statistic]):
                    out.statistic[tree, nodes - 1 + at] = statistic
                    out.limit[tree, nodes - 1 + at] = edges[statistic][cut]
            own = nodes - 1 + node
            node = 2 * node + (x[np.arange(len(y)), out.statistic[tree, own]] > out.limit[tree, own])
        total, weight = (np.bincount(node, w, inner + 1) for w in (slope, bend))
        out.leaf[tree] = rate * total / (weight + ridge)
        margin += out.leaf[tree][node]
    return out


def quality_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """One row per document: doc_id and ``score``, the chance that its text
    is good.

    ``labels`` has doc_id and ``good`` (0 or 1) of the documents to learn
    from.  At most ``max_rows`` of them, picked by a hash of doc_id, are
    gathered for fitting; null labels are left out.  Null texts are scored as
    empty ones.  Repeated rows are scored one by one.
    """
    def measure(batches):
        for batch in batches:
            x = [list(map(float, statistics(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(x, pa.list_(pa.float64()))],
                                             names=["doc_id", "x"])

    measured = stored(docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
                      .mapInArrow(measure, "doc_id bigint, x array<double>"), "quality-statistics")
    labelled = measured.join(labels.select("doc_id", "good").dropna(), "doc_id")
    # Each task would send max_rows rows; a limit on the hash leaves a fifth more than that in all.
    share = min(1.0, 1.2 * max_rows / max(labelled.count(), 1))
    last = min(2**63 - 1, int(share * 2**64) - 2**63)
    sample = (labelled.filter(F.xxhash64("doc_id") <= last).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_rows).select("x", "good").collect())
    x = np.array([r.x for r in sample]).reshape(len(sample), len(statistics(b"")))
    trees = fit_trees(x, np.array([float(r.good) for r in sample]))

    def score(batches):
        for batch in batches:
            x = np.array(batch.column("x").to_pylist()).reshape(batch.num_rows, len(statistics(b"")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.scores(x))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id bigint, score double")
