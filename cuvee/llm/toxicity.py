"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Unlabelled text holds toxic documents too, so it cannot serve as the negative
class.  The risk of the negative class is instead taken from the unlabelled
documents less the toxic share expected among them (the class prior), and is
kept from falling below zero, which would reward memorising the examples.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import text_bytes

TERM = re.compile(r"[^\W\d_]+")


def terms(text: bytes) -> set[str]:
    """Distinct runs of letters, in lower case."""
    return set(TERM.findall(text.decode("utf-8", "replace").lower()))


def fit_weights(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05,
                ridge: float = 1e-6) -> np.ndarray:
    """Weights of a logistic model (the last one is the offset), by Adam on
    the non-negative positive-unlabelled risk."""
    toxic, unlabelled = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, unlabelled))
    weights = np.zeros(toxic.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        single = weights.astype(np.float32)
        at_toxic, at_unlabelled = toxic @ single, unlabelled @ single
        p_toxic, p_unlabelled = (1 / (1 + np.exp(-z)) for z in (at_toxic, at_unlabelled))
        negative_risk = np.logaddexp(0, at_unlabelled).mean() - prior * np.logaddexp(0, at_toxic).mean()
        negative = unlabelled.T @ p_unlabelled / len(unlabelled) - prior * (toxic.T @ p_toxic) / len(toxic)
        if negative_risk < 0:  # overfitted: undo that part first
            slope = -negative
        else:
            slope = prior * (toxic.T @ (p_toxic - 1)) / len(toxic) + negative
        slope += ridge * np.append(weights[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12_000,
                    vocabulary: int = 256, min_share: float = 0.01, min_lift: float = 5.0) -> DataFrame:
    """One row per document: doc_id and ``score``, the chance that its text
    is toxic.

    ``labels`` has doc_id and ``toxic`` (0, 1 or null) of the documents to
    learn from.  Those marked 1 are the examples; the unlabelled text is drawn
    from all of them without regard to labels, examples included.  The share
    marked 1 among known labels is the class prior.  At
    most ``max_toxic`` and ``max_unlabelled`` documents, picked by a hash of
    doc_id, are used for fitting.  The model looks at the ``vocabulary`` terms
    most typical of the examples, each in at least ``min_share`` of them (and in
    five) and ``min_lift`` times as frequent there as elsewhere.  Null and empty texts have no terms and get the lowest
    score.  Without examples every score is the smoothed prior.
    """
    c = F.col
    texts = docs.select(c("doc_id").cast("bigint"), text_bytes().alias("text"))
    marked = labels.select("doc_id", (F.coalesce("toxic", F.lit(0)) == 1).alias("example"))
    share = labels.agg(F.sum(c("toxic").cast("double")).alias("toxic"), F.count("toxic").alias("known")).first()
    prior = ((share.toxic or 0) + 0.5) / (share.known + 1)
    order = (F.xxhash64("doc_id"), c("doc_id"))
    sample = (marked.filter("example").orderBy(*order).limit(max_toxic)
              .union(marked.orderBy(*order).limit(max_unlabelled).withColumn("example", F.lit(False))))

    def split(batches):
        for batch in batches:
            found = [sorted(terms(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("example"), pa.array(found, pa.list_(pa.string()))],
                                             names=["example", "terms"])

    # The sample's ids are bounded by the two limits, so they are broadcast.
    chosen = texts.join(F.broadcast(sample), "doc_id").select("example", "text")
    split_sample = chosen.mapInArrow(split, "example boolean, terms array<string>").persist()
    try:
        size = {r.example: r.n for r in split_sample.groupBy("example").agg(F.count(F.lit(1)).alias("n")).collect()}
        inside, outside = (F.count_if(c("example")) / max(size.get(True, 0), 1),
                           F.count_if(~c("example")) / max(size.get(False, 0), 1))
        typical = (split_sample.select("example", F.explode("terms").alias("term")).groupBy("term")
                   .agg(inside.alias("inside"), outside.alias("outside"))
                   .filter((c("inside") >= max(min_share, 5 / max(size.get(True, 0), 1)))
                           & (c("inside") >= min_lift * c("outside")))
                   .orderBy(F.desc(c("inside") - c("outside")), "term").limit(vocabulary))
        column = {r.term: i for i, r in enumerate(typical.collect())}
        known = F.array(*map(F.lit, column)) if column else F.array().cast("array<string>")
        rows = split_sample.select("example", F.array_intersect("terms", known).alias("terms")).collect()
    finally:
        split_sample.unpersist()

    def matrix(found: list) -> np.ndarray:
        x = np.zeros((len(found), len(column)), np.float32)
        for i, own in enumerate(found):
            x[i, [column[t] for t in own]] = 1
        return x

    toxic, unlabelled = (matrix([r.terms for r in rows if r.example == e]) for e in (True, False))
    if len(toxic) and len(unlabelled):
        weights = fit_weights(toxic, unlabelled, prior)
    else:
        weights = np.append(np.zeros(len(column)), np.log(prior / (1 - prior)))
    value, offset = {t: float(weights[i]) for t, i in column.items()}, float(weights[-1])

    def score(batches):
        for batch in batches:
            sums = [sum(value[t] for t in value.keys() & terms(text)) for text in batch.column("text").to_pylist()]
            scores = 1 / (1 + np.exp(-offset - np.array(sums, np.float64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id bigint, score double")
