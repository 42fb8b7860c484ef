"""Run extracts defined as SQL queries."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

# SQL variables are session-scoped, so only one thread may bind them at a time.
_SESSION_VARIABLES_LOCK = threading.Lock()


def run_query(
    spark: SparkSession,
    query: str,
    variables: Mapping[str, str] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run ``query`` with session variables and return a lazily evaluated DataFrame.

    ``variables`` maps names to SQL expressions. They are evaluated in order, so later ones may
    reference earlier ones; use ``session.name`` if a column has the same name. Their values are
    bound into the plan as constants, which enables predicate pushdown, and the variables are
    then dropped so that they cannot leak into the next extract. ``tables`` maps names to
    DataFrames that the query references as ``{name}``; all other braces are treated as SQL text.

    ``parameters`` are Python values that the query and variables reference as ``:name``. They are
    bound as literals and never interpolated into the SQL, so use them for all user input.
    """
    run_sql = partial(spark.sql, args=dict(parameters or {}))
    with _SESSION_VARIABLES_LOCK, ExitStack() as cleanup:
        for name, expression in (variables or {}).items():
            if not name.isidentifier():
                raise ValueError(f"Not a valid variable name: {name!r}")
            # A variable's default cannot be a subquery, so declare its type and then assign it.
            data_type = (
                run_sql(f"SELECT {expression}").schema[0].dataType.simpleString()
            )
            spark.sql(f"DECLARE VARIABLE `{name}` {data_type}")
            cleanup.callback(spark.sql, f"DROP TEMPORARY VARIABLE `{name}`")
            run_sql(f"SET VARIABLE `{name}` = {expression}")
        return (
            run_sql(_escape_braces(query, tables), **tables)
            if tables
            else run_sql(query)
        )


def _escape_braces(query: str, tables: Mapping[str, DataFrame]) -> str:
    """Escape braces for Spark's SQL formatter by doubling those outside table placeholders."""
    placeholder_pattern = "|".join(re.escape(f"{{{name}}}") for name in tables)
    return re.sub(
        f"({placeholder_pattern})|[{{}}]", lambda match: match[1] or 2 * match[0], query
    )
