"""Campaign audience map and club member list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_audience_map(assignments: DataFrame, members: DataFrame) -> DataFrame:
    """One row per customer known to the map or the member list: the mapped
    audience as given ('' when absent or null) and club membership.  Ids are
    compared exactly; repeated members count once."""
    mapped = assignments.select("customer_id", F.coalesce("audience", F.lit("")).alias("audience"))
    member_ids = members.select("customer_id").distinct().withColumn("is_member", F.lit(True))
    return (mapped.join(member_ids, "customer_id", "full")
            .select("customer_id", F.coalesce("audience", F.lit("")).alias("audience"),
                    F.coalesce("is_member", F.lit(False)).alias("is_member")))


_DOC_SCHEMA = T.StructType([
    T.StructField("cust2aud", T.MapType(T.StringType(), T.StringType())),
    T.StructField("members", T.ArrayType(T.StringType())),
])


def read_audience_document(spark: SparkSession, path: str, base64: bool = False) -> DataFrame:
    """Read an audience document ``{"cust2aud": {id: audience}, "members": [id]}``
    from JSON text files (optionally base64-encoded) into the same shape as
    ``read_audience_map``."""
    raw = spark.read.text(path, wholetext=True)
    text = F.unbase64(F.regexp_replace("value", r"\s", "")).cast("string") if base64 else F.col("value")
    doc = raw.select(F.from_json(text, _DOC_SCHEMA).alias("d"))
    assignments = doc.select(F.explode("d.cust2aud").alias("customer_id", "audience"))
    members = doc.select(F.explode("d.members").alias("customer_id"))
    return read_audience_map(assignments, members)
