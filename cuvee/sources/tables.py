"""Reading the input tables with declared schemas.

Tables are Parquet files or folders named after the table inside a data
folder.  Order and line exports can also be read from headed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.schemas import (LINE_CSV_HEADER, LINE_EXPORT_COLUMNS,
                           ORDER_CSV_HEADER, ORDER_EXPORT_COLUMNS,
                           TABLE_SCHEMAS, all_text)


def table_path(data_dir: str, name: str) -> str:
    base = data_dir.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_order_exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The flat order and line exports, every column as text."""
    return read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "order_lines")


def read_export_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a headed CSV export as text, renaming headers to snake_case.

    Blank stays '' and quotes, commas and line breaks inside values survive.
    Multi-line CSV is not splittable; convert large exports to Parquet once.
    """
    header, columns = ((ORDER_CSV_HEADER, ORDER_EXPORT_COLUMNS) if kind == "orders"
                       else (LINE_CSV_HEADER, LINE_EXPORT_COLUMNS))
    df = (spark.read.schema(all_text(header))
          .option("header", True).option("multiLine", True)
          .option("escape", '"').option("quote", '"')
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("nullValue", None).option("emptyValue", "")
          .option("encoding", "UTF-8")
          .csv(path))
    df = df.na.fill("")
    return df.toDF(*columns)

