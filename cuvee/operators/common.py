"""Generic operators: top-k with a remainder count, spines, shares, exact
medians and modes computed from value histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(groups: DataFrame, k: int, order: list[Column], rank_col: str = "rank",
          remaining: bool = True) -> DataFrame:
    """First k rows by ``order`` with a 1-based rank and, optionally, how many
    groups remain beyond k.

    ``orderBy().limit()`` plans as a distributed take-ordered; only the k
    winners reach one partition, where they are ranked.
    """
    best = groups.orderBy(*order).limit(k)
    ranked = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    if remaining:
        total = groups.agg(F.count(F.lit(1)).alias("_groups"))
        ranked = (ranked.crossJoin(total)
                  .withColumn("remaining", F.greatest(F.col("_groups") - F.lit(k), F.lit(0)).cast("bigint"))
                  .drop("_groups"))
    return ranked


def exact_median(hist: DataFrame, keys: list[str], value: str, count: str = "cnt",
                 out: str = "median", scale: int = 3) -> DataFrame:
    """Exact median per group from a (keys, value, count) histogram.

    The mean of the two middle values for an even count.  Working from a
    histogram keeps the per-group state to the number of distinct values,
    which is small for list prices and shipping charges.
    """
    w = Window.partitionBy(*keys).orderBy(value) if keys else Window.orderBy(value)
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cum = (hist.withColumn("_cum", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum(count).over(wk)))
    p1 = F.floor((F.col("_n") + 1) / 2)
    p2 = F.floor(F.col("_n") / 2) + 1
    agg = cum.groupBy(*keys).agg(
        F.min(F.when(F.col("_cum") >= p1, F.col(value))).alias("_v1"),
        F.min(F.when(F.col("_cum") >= p2, F.col(value))).alias("_v2"),
        F.max("_n").alias("n"))
    return agg.select(*keys, ((F.col("_v1") + F.col("_v2")) / 2)
                      .cast(f"decimal(18,{scale})").alias(out), "n")


def exact_mode(hist: DataFrame, keys: list[str], value: str, count: str = "cnt",
               out: str = "mode") -> DataFrame:
    """Most frequent value per group from a histogram; ties go to the lowest."""
    best = F.max_by(F.col(value), F.struct(F.col(count), -F.col(value)))
    return hist.groupBy(*keys).agg(best.alias(out), F.sum(count).alias("n"))


def spine(spark, values, name: str, dtype: str = "string") -> DataFrame:
    """A small fixed list of keys as a one-column DataFrame."""
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


SMALL_TABLE_ROWS = 10_000


def broadcast_if_small(table: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """``table`` marked for broadcast when it holds at most ``max_rows`` rows,
    else unchanged so the join falls back to a shuffle.

    Meant for configuration tables (zones, bundle lists) that are small by
    nature but come from files a user can replace; the row count is checked
    once on the driver (``limit`` keeps the check cheap on a large table).
    """
    if table.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(table)
    return table


def with_wanted_keys(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 25) -> DataFrame:
    """The rows whose ``key`` may occur in ``wanted``, and few others, without
    a shuffle of ``rows``.

    The wanted keys set bits by their hash in a table of 2^bits bits.  It is
    broadcast as 64-bit words, 2^(bits - 6) of them at most, however many keys
    there are; beyond some millions of keys it lets more rows pass.  A join on
    the key itself has to follow.
    """
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - bits)
    bit = (F.col("_slot") % 64).cast("int")
    words = (wanted.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits")))
    return (rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6))
            .join(F.broadcast(words), "_word").filter(F.getbit("_bits", bit) == 1).drop("_slot", "_word", "_bits"))


def join_hot_key(left: DataFrame, right: DataFrame, key: str, hot: str) -> DataFrame:
    """Inner equi-join on ``key`` when one key value (``hot``) may hold a
    large share of the left rows and ``right`` is unique on ``key``.

    Rows of the hot key skip the shuffle: they meet the single matching right
    row through a one-row broadcast.  All other keys join normally.
    """
    cold = left.filter(F.col(key) != F.lit(hot)).join(
        right.filter(F.col(key) != F.lit(hot)), key, "inner")
    hot_right = right.filter(F.col(key) == F.lit(hot)).drop(key).limit(1)
    warm = left.filter(F.col(key) == F.lit(hot)).crossJoin(F.broadcast(hot_right))
    return cold.unionByName(warm)


def tiered_lookup(df: DataFrame, table: DataFrame, tiers: list[tuple[str, list[str]]],
                  value: str, out: str) -> DataFrame:
    """First hit of ``value`` over ordered fallback tiers of a small learned
    table with a ``tier`` column.  One left join per tier, then coalesce.

    Each tier table holds one row per key combination of a tier, so the
    joins never multiply rows.  Spark broadcasts the tier tables when their
    measured size is under the broadcast threshold.
    """
    hits = []
    for i, (tier, keys) in enumerate(tiers):
        name = f"_hit{i}"
        part = table.filter(F.col("tier") == tier).select(*keys, F.col(value).alias(name))
        df = df.join(part, keys, "left") if keys else df.join(part, F.lit(True), "left")
        hits.append(F.col(name))
    return df.withColumn(out, F.coalesce(*hits)).drop(*[f"_hit{i}" for i in range(len(tiers))])
