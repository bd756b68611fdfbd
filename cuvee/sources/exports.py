"""Headed UTF-8 CSV exports of the flat order and line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.schemas import LINE_CSV_HEADER, ORDER_CSV_HEADER, all_text

# Instants are written with the session's offset, so the text always names
# the same instant whatever the session zone.
_INSTANT_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _as_text(df: DataFrame, header) -> DataFrame:
    cols = []
    for field, name in zip(df.schema.fields, header):
        col = F.col(field.name)
        if field.dataType.typeName() == "timestamp":
            col = F.date_format(col, _INSTANT_TEXT)
        cols.append(F.coalesce(col.cast("string"), F.lit("")).alias(name))
    return df.select(*cols)


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def write_order_tables(orders: DataFrame, lines: DataFrame, orders_path: str, lines_path: str) -> None:
    """Overwrite both exports in the fixed column order; extra input
    columns are ignored."""
    from cuvee.operators.ingest import LINE_COLUMNS, ORDER_COLUMNS

    _write(_as_text(orders.select(*ORDER_COLUMNS), ORDER_CSV_HEADER), orders_path)
    _write(_as_text(lines.select(*LINE_COLUMNS), LINE_CSV_HEADER), lines_path)


def read_export_text(spark: SparkSession, path: str, header) -> DataFrame:
    """Read an export back with every column as text under its header name."""
    return (spark.read.schema(all_text(header)).option("header", True).option("multiLine", True)
            .option("escape", '"').option("quote", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path).na.fill(""))
