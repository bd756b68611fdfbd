"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept:

1. quality rules drop documents that fail fixed limits or stand out from
   their language and source;
2. exact dedup keeps one document of each text;
3. near dedup keeps one document of each SimHash group;
4. substring dedup cuts passages that an earlier document already has;
5. packing lays the documents into sequences of fixed length.

All stages but the last return the columns of their input.  Rows are judged one
by one, whether or not they have a doc_id or share it with others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import packing
from cuvee.llm.exact_dedup import exact_copies
from cuvee.llm.quality_rules import quality_verdicts
from cuvee.llm.queries import n_words
from cuvee.llm.simhash import simhash_groups
from cuvee.llm.substring_dedup import remove_repeats
from cuvee.llm.tables import stored


ROW = "_corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ROW: the file they lie in and
    their place there.  Documents that are not simply read from files are stored
    first, as their rows may come in another order each time."""
    if docs._jdf.queryExecution().analyzed().getClass().getSimpleName() != "LogicalRelation":
        docs = stored(docs, "corpus-rows")
    place = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias(ROW))
    files = sorted(row[0] for row in place.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number bigint, _file string")
    return place.join(F.broadcast(numbers), "_file").withColumn(ROW, F.shiftleft("_number", 40) + F.col(ROW)).drop("_file", "_number")


def _by_row(rows: DataFrame) -> DataFrame:
    """Numbered documents for an operator, with the number as doc_id."""
    return rows.withColumn("doc_id", F.col(ROW)).drop(ROW)


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def _one_of_each(rows: DataFrame, groups: DataFrame, best) -> DataFrame:
    """Of each group the row that ``best`` picks, and all rows without group.
    ``groups`` has ROW and ``group``."""
    groups = stored(groups.join(rows.select(ROW, "doc_id"), ROW), "corpus-groups")
    kept = groups.groupBy("group").agg(best.getField(ROW).alias(ROW))
    return _without(rows, groups.join(kept, ROW, "left_anti"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = _numbered(docs)
    return _without(rows, quality_verdicts(_by_row(rows)).filter("not kept").withColumnRenamed("doc_id", ROW))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the largest doc_id of each text; a missing one ranks lowest."""
    rows = _numbered(docs)
    groups = exact_copies(_by_row(rows)).filter("group_size > 1")
    return _one_of_each(rows, groups.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")),
                        F.max(F.struct("doc_id", ROW)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the smallest doc_id of each group; a missing one ranks last."""
    rows = _numbered(docs)
    groups = simhash_groups(_by_row(rows))
    return _one_of_each(rows, groups.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")),
                        F.min(F.struct(F.isnull("doc_id").alias("missing"), "doc_id", ROW)))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts repeated passages and drops documents of which nothing is left.

    Documents without doc_id come after the others, in the order of a hash of
    their text, so that they count as different documents."""
    missing = F.col("doc_id").isNull()
    late = F.lit(2**63 - 2) - F.shiftrightunsigned(F.xxhash64("text"), 8)
    ordered = docs.withColumns({"doc_id": F.coalesce(F.col("doc_id").cast("bigint"), late), "_missing": missing})
    left = remove_repeats(ordered).filter("n_removed < n_words or n_words = 0")
    column = {"doc_id": F.when(~F.col("other._missing"), F.col("doc_id")), "text": F.col("text"),
              "n_chars": F.length("text").cast("bigint")}
    return left.select(*[column.get(c, F.col("other").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words of every sequence, piece by piece."""
    rows = _numbered(docs).select(ROW, "doc_id", "text", "source")
    places = packing.pack(_by_row(rows).select("doc_id", n_words().alias("n_words"), "source",
                                               F.xxhash64("text").alias("cluster"))).withColumnRenamed("doc_id", ROW)
    places = places.groupBy(ROW).agg(F.collect_list(F.struct("sequence_id", "offset", "first_word", "n_words")).alias("places"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def pieces(split):
        return F.transform("places", lambda p: F.struct(
            p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"), F.col("doc_id"), p["first_word"].alias("first_word"),
            p["n_words"].alias("n_words"), F.coalesce(F.array_join(F.slice(
                split, p["first_word"].cast("int") + 1, F.greatest(p["n_words"], F.lit(1)).cast("int")), " "), F.lit("")).alias("text")))

    # The outer list of one entry has each text split once, not once per piece.
    return places.join(rows, ROW).select(F.inline(F.element_at(F.transform(F.array(words), pieces), 1)))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("substring dedup", substring_dedup),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
