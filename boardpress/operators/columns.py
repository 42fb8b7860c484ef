"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, repeating
    expensive work such as decoding or parsing a file. A generator acts as an optimization barrier.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(values)))
