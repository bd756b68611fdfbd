"""Campaign scorecard: actuals against goals, breakdown totals, daily pace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_TRACK, WARNING = 80.0, 50.0


def status(pct_col) -> F.Column:
    return (F.when(pct_col.isNull(), F.lit(None).cast("string"))
            .when(pct_col >= ON_TRACK, "on-track").when(pct_col >= WARNING, "warning")
            .otherwise("behind"))


def _pct(actual, goal):
    return F.when(actual.isNotNull() & goal.isNotNull() & (goal != 0),
                  F.lit(100.0) * actual.cast("double") / goal.cast("double"))


def actuals_from_snapshot(rows: DataFrame) -> DataFrame:
    """(dimension, key, metric, actual) rows from snapshot rows: headline
    KPIs from the totals, revenue per audience, bundle and channel, and the
    tasting-room conversion.  One pass: each snapshot row yields the goal
    cells it feeds."""
    c = F.col
    section, key = c("section"), c("key")
    pos = (section == "audiences") & (key == "POS")

    def cell(cond, dimension, k, metric, actual):
        return F.when(cond, F.struct(F.lit(dimension).alias("dimension"), k.alias("key"),
                                     F.lit(metric).alias("metric"), actual.cast("double").alias("actual")))

    totals = section == "totals"
    cells = F.array(
        cell(totals, "kpi", F.lit("txn"), "txn", c("txn")),
        cell(totals, "kpi", F.lit("rev"), "rev", c("rev")),
        cell(totals, "kpi", F.lit("aov"), "aov", c("aov")),
        cell(totals, "kpi", F.lit("cvr"), "cvr", c("cvr")),
        cell((section == "audiences") & ~pos, "audience", key, "rev", c("rev")),
        cell(section == "sku", "sku", key, "rev", c("rev")),
        cell(section == "channel", "channel", key, "rev", c("rev")),
        cell(pos, "channel", key, "cvr", c("cvr")))
    return rows.select(F.inline(F.filter(cells, lambda x: x.isNotNull())))


def goal_attainment(goals: DataFrame, actuals: DataFrame) -> DataFrame:
    """Each goal with its actual, percent attained, status and capped progress."""
    joined = goals.join(actuals, ["dimension", "key", "metric"], "left")
    pct = _pct(F.col("actual"), F.col("goal"))
    return joined.select(
        F.col("position").cast("int").alias("position"), "dimension", "key", "metric",
        F.col("goal").cast("double").alias("goal"), "actual", pct.alias("pct"),
        status(pct).alias("status"),
        # least() skips nulls, so a missing pct is tested first.
        F.when(pct.isNull(), F.lit(0.0)).otherwise(F.least(pct, F.lit(100.0))).alias("progress"))


def scorecard_totals(rows: DataFrame, goals: DataFrame, sizes: DataFrame) -> DataFrame:
    """Total row per breakdown from the already rounded snapshot rows, in one
    aggregation over the rows and one over the goals."""
    c = F.col
    goal = goals.select("dimension", "key", "metric", "goal").distinct().agg(
        F.max(F.when((c("dimension") == "kpi") & (c("key") == "rev"), c("goal"))).alias("_rev_goal"),
        F.sum(F.when(c("dimension") == "sku", c("goal"))).alias("_sku_goal"))
    size = sizes.agg(F.sum("size").alias("_list"))
    aud, sku, chan = (c("section") == "audiences"), (c("section") == "sku"), (c("section") == "channel")
    sums = rows.agg(
        F.sum(F.when(aud, c("txn"))).alias("_a_txn"), F.sum(F.when(aud, c("rev"))).alias("_a_rev"),
        F.sum(F.when(aud & (c("key") != "POS"), c("txn"))).alias("_a_owned"),
        F.sum(F.when(sku, c("rev"))).alias("_s_rev"),
        F.sum(F.when(chan, c("txn"))).alias("_c_txn"), F.sum(F.when(chan, c("rev"))).alias("_c_rev"))
    null_d = F.lit(None).cast("double")
    breakdowns = F.array(
        F.struct(F.lit("audience").alias("breakdown"), c("_a_txn").alias("txn"), c("_a_rev").alias("rev"),
                 F.when(c("_a_txn") != 0, c("_a_rev").cast("double") / c("_a_txn").cast("double")).alias("aov"),
                 F.when(c("_list") != 0, F.lit(100.0) * c("_a_owned").cast("double")
                        / c("_list").cast("double")).alias("cvr"),
                 c("_rev_goal").alias("goal")),
        F.struct(F.lit("sku").alias("breakdown"), F.lit(None).cast("bigint").alias("txn"),
                 c("_s_rev").alias("rev"), null_d.alias("aov"), null_d.alias("cvr"), c("_sku_goal").alias("goal")),
        F.struct(F.lit("channel").alias("breakdown"), c("_c_txn").alias("txn"), c("_c_rev").alias("rev"),
                 null_d.alias("aov"), null_d.alias("cvr"), c("_rev_goal").alias("goal")))
    out = sums.crossJoin(size).crossJoin(goal).select(F.inline(breakdowns))
    pct = _pct(c("rev"), c("goal"))
    return out.select("breakdown", c("txn").cast("bigint").alias("txn"), c("rev").cast("bigint").alias("rev"),
                      "aov", "cvr", c("goal").cast("double").alias("goal"), pct.alias("pct"),
                      status(pct).alias("status"))


def daily_pace(daily_rows: DataFrame, goals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each calendar day's revenue against an even pace toward the revenue
    goal (goal / days, rounded half-up)."""
    c = F.col
    rev_goal = goals.filter((c("dimension") == "kpi") & (c("key") == "rev")).agg(
        F.max("goal").alias("_goal"))
    days = calendar.agg(F.count(F.lit(1)).alias("_days"))
    pace = rev_goal.crossJoin(days).select(
        F.round(F.when(c("_days") > 0, c("_goal").cast("decimal(38,6)") / c("_days")), 0)
        .cast("bigint").alias("pace"))
    rev = daily_rows.select("day", "rev")
    joined = calendar.join(rev, "day", "left").crossJoin(pace)
    r = F.coalesce(c("rev"), F.lit(0)).cast("bigint")
    return joined.select(
        "day", "label", "note", r.alias("rev"), "pace",
        F.when(r >= c("pace"), "at pace").when(r > 0, "below").otherwise("no sales").alias("state"))
