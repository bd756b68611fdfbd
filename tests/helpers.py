"""Small builders for hand-made test tables."""

from __future__ import annotations

from cuvee.schemas import LINE_EXPORT_COLUMNS, ORDER_EXPORT_COLUMNS, all_text


def order_rows(spark, rows: list[dict]):
    """Raw order export rows (all text); unspecified columns are ''."""
    data = [tuple(r.get(c, "") for c in ORDER_EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, all_text(ORDER_EXPORT_COLUMNS))


def line_rows(spark, rows: list[dict]):
    data = [tuple(r.get(c, "") for c in LINE_EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, all_text(LINE_EXPORT_COLUMNS))


def as_dicts(df, key=None):
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if key:
        return {tuple(r[k] for k in key) if isinstance(key, (list, tuple)) else r[key]: r for r in rows}
    return rows
