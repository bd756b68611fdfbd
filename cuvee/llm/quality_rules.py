"""Rule-based quality filter: fixed limits first, then robust multivariate
outliers.

Each document becomes a vector of transformed text statistics.  Per language
and source the vectors' centre and scatter are estimated by minimum covariance
determinant (the tightest share of the group), so junk does not widen the
estimate that is meant to expose it.  A document far from its group's centre
by Mahalanobis distance is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.tables import stored, text_bytes
from cuvee.operators.common import broadcast_if_small

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = list(b"#*$%&|<>")
# Statistics of the outlier vector, and for each the spread below which
# differences carry no meaning (a floor for groups where it never varies).
STATISTICS = {"word_length": 0.1, "symbols": 0.03, "dup_lines": 0.1, "repeats": 0.1, "capitals": 0.05}
SIZE = len(STATISTICS)


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words covered by runs of ``length`` words that occur twice or more."""
    n = len(words) - length + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = hashes[:n].copy()
    for offset in range(1, length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[offset:offset + n]
    order = np.argsort(runs, kind="stable")
    equal = np.flatnonzero(runs[order][1:] == runs[order][:-1])
    covered = np.zeros(len(words), bool)
    starts = np.concatenate([order[equal], order[equal + 1]])
    for offset in range(length):
        covered[starts + offset] = True
    return int(covered.sum())


def _measure(batches):
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            words = text.split()
            of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            chars = len(text) - int(of[128:192].sum() + of[9:14].sum() + of[32])
            lines = [line for line in text.split(b"\n") if line.strip()]
            symbols, repeats = int(of[SYMBOLS].sum()), repeated_words(words)
            dup_lines = len(lines) - len(set(lines))
            rows.append((len(words), chars, symbols, dup_lines, repeats,
                         [float(np.log((chars + 1) / (len(words) + 1))), (symbols / max(chars, 1)) ** 0.5,
                          (dup_lines / max(len(lines), 1)) ** 0.5, (repeats / max(len(words), 1)) ** 0.5,
                          (float(of[65:91].sum()) / max(chars, 1)) ** 0.5]))
        columns = [pa.array(c, pa.int64()) for c in zip(*(r[:5] for r in rows))] or [pa.array([], pa.int64())] * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column(n) for n in ("doc_id", "lang", "source")] + columns
            + [pa.array([r[5] for r in rows], pa.list_(pa.float64()))],
            names=["doc_id", "lang", "source", *COUNTS, "x"])


def _estimates(batches):
    """Centre and inverse scatter from each group's sums."""
    floor = np.diag(np.square(list(STATISTICS.values())))
    for batch in batches:
        centres, inverses = [], []
        for n, total, square in zip(*(batch.column(c).to_pylist() for c in ("n", "total", "square"))):
            centre = np.array(total) / n
            scatter = np.array(square).reshape(SIZE, SIZE) / n - np.outer(centre, centre)
            centres.append(centre.tolist())
            inverses.append(np.linalg.inv(scatter + floor).ravel().tolist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("family"), pa.array(centres, pa.list_(pa.float64())),
             pa.array(inverses, pa.list_(pa.float64()))], names=["family", "centre", "inverse"])


def _distance():
    """Squared Mahalanobis distance of x from its group's centre."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    return sum((F.col("inverse")[i * SIZE + j] * gap[i] * gap[j] for i in range(SIZE) for j in range(SIZE)), F.lit(0.0))


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeat_share: float = 0.5, core_share: float = 0.75,
                     min_group: int = 20, steps: int = 4, cutoff: float = 60.0) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its squared
    ``distance`` from its group and ``kept``.

    ``base_failed`` marks documents of fewer than ``min_words`` words or with
    more than ``max_repeat_share`` of their words in repeated three-word
    runs.  The others are compared with their language and source; groups of
    fewer than ``min_group`` documents, too few to tell how five statistics
    vary, are pooled by language, and what is still too small over all
    languages.  Each of ``steps`` rounds re-estimates
    centre and scatter from the ``core_share`` of the group nearest to the
    last estimate.  Documents further than ``cutoff`` are rejected.

    Null or empty texts have no words and fail.  Null languages and sources
    are groups of their own.  Repeated rows are judged one by one, alike.
    """
    c = F.col
    schema = ("doc_id bigint, lang string, source string, " + ", ".join(f"{n} bigint" for n in COUNTS)
              + ", x array<double>")
    counted = docs.select(c("doc_id").cast("bigint"), F.coalesce(c("lang").cast("string"), F.lit("")).alias("lang"),
                          F.coalesce(c("source").cast("string"), F.lit("")).alias("source"),
                          text_bytes().alias("text")).mapInArrow(_measure, schema)
    failed = (c("n_words") < min_words) | (c("n_repeat_words") > max_repeat_share * c("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "quality-counts")

    groups = counted.filter("not base_failed").groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"))
    large = c("n") >= min_group
    by_lang = groups.filter(~large).groupBy("lang").agg(F.sum("n").alias("pooled"))
    family = (F.when(large, F.concat_ws("\t", "lang", "source"))
              .when(c("pooled") >= min_group, c("lang")).otherwise(F.lit("\t\t")))
    families = groups.join(by_lang, "lang", "left").select("lang", "source", family.alias("family"))
    families = stored(families, "quality-families")
    passed = stored(counted.filter("not base_failed").join(broadcast_if_small(families), ["lang", "source"])
                    .select("doc_id", "family", "x"), "quality-vectors")

    # Start from medians and quartile ranges, which half a group of junk
    # cannot move far.
    quartiles = [F.percentile_approx(c("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(SIZE)]
    floors = list(STATISTICS.values())
    inverse = [1 / (F.pow((c(f"q{i}")[2] - c(f"q{i}")[0]) / 1.35, 2) + floors[i] ** 2) if i == j else F.lit(0.0)
               for i in range(SIZE) for j in range(SIZE)]
    fit = stored(passed.groupBy("family").agg(*quartiles).select(
        "family", F.array(*[c(f"q{i}")[1] for i in range(SIZE)]).alias("centre"), F.array(*inverse).alias("inverse")),
        "quality-fit")
    # The largest family may hold a third of all documents; with a small table
    # of fits broadcast, its rows stay spread and only sums are shuffled.
    for _ in range(steps):
        measured = passed.join(broadcast_if_small(fit), "family").select("family", "x", _distance().alias("d"))
        near = measured.groupBy("family").agg(F.percentile_approx("d", core_share, 1000).alias("edge"))
        near = stored(near, "quality-edges")
        sums = measured.join(broadcast_if_small(near), "family").filter("d <= edge").groupBy("family").agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c("x")[i]) for i in range(SIZE)]).alias("total"),
            F.array(*[F.sum(c("x")[i] * c("x")[j]) for i in range(SIZE) for j in range(SIZE)]).alias("square"))
        fit = stored(sums.mapInArrow(_estimates, "family string, centre array<double>, inverse array<double>"),
                     "quality-fit")
    judged = (counted.join(broadcast_if_small(families), ["lang", "source"], "left").join(broadcast_if_small(fit), "family", "left")
              .withColumn("distance", F.when(~c("base_failed"), _distance())))
    return judged.select("doc_id", *COUNTS, "base_failed",
                         (~c("base_failed") & F.coalesce(c("distance") <= cutoff, F.lit(True))).alias("kept"),
                         "distance")
