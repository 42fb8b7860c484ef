"""Refresh multiple SQL-defined extracts in a single run with one overall status."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from importlib import resources

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.jobs.report import RunReport
from boardpress.operators.gates import MIN_EXTRACT_ROWS
from boardpress.operators.metrics.first_orders import HORIZON_DAYS
from boardpress.operators.skew import sized_shuffle_partitions
from boardpress.sources.csv_extracts import (
    as_csv_records,
    stage_records,
    write_csv_files,
    write_csv_parts,
)
from boardpress.sources.scratch import materialize, short_lived_scratch
from boardpress.sources.sql import run_query

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SqlExtract:
    """A SQL query, its variables in assignment order, and the ``path`` of its output CSV file.

    With ``in_parts``, the path is a new folder of self-contained part files written in parallel.
    ``parameters`` are bind values that the query and the variables reference as ``:name``.
    """

    path: str
    query: str
    variables: Mapping[str, str] = field(default_factory=dict)
    in_parts: bool = False
    parameters: Mapping[str, object] = field(default_factory=dict)


def standard_extracts(as_of: date) -> list[SqlExtract]:
    """Return the three metric board extracts and the month-to-date extract, which query ``orders`` and ``signups``."""
    variables = {
        "as_of": ":as_of",
        "d0": "trunc(as_of, 'month')",
        "cutoff": "cast(date_add(as_of, 1) AS timestamp_ntz)",
        "horizon": ":horizon",
    }
    sql_dir = resources.files(__package__) / "extract_queries"
    params = {"as_of": as_of, "horizon": HORIZON_DAYS}
    return [
        SqlExtract(
            f"{name}.csv",
            (sql_dir / f"{name}.sql").read_text(encoding="utf-8"),
            variables,
            parameters=params,
        )
        for name in ("scorecard", "month_to_date", "growth", "first_order")
    ]


def refresh_queries(
    spark: SparkSession,
    extracts: Sequence[SqlExtract],
    data_folder: str,
    tables: Mapping[str, DataFrame] | None = None,
    min_rows: int = MIN_EXTRACT_ROWS,
) -> RunReport:
    """Run the extracts in order and save each result that has at least ``min_rows`` rows, preserving row order.

    Reports one ``path, n_rows, status, error`` outcome per extract. The status is ``written``, ``refused``
    (too few rows) or ``failed`` (with an error). The last two keep the existing file and fail the run,
    but do not stop other extracts. ``tables`` is passed to ``run_query``, and the largest table that
    a query references determines its number of shuffle partitions.
    """

    @cache
    def count_rows(table_name: str) -> int:
        return tables[table_name].count()

    def run_extract(extract: SqlExtract) -> int:
        result = run_query(
            spark, extract.query, extract.variables, tables, extract.parameters
        )
        max_input_rows = max(
            (
                count_rows(name)
                for name in tables or ()
                if f"{{{name}}}" in extract.query
            ),
            default=0,
        )
        with sized_shuffle_partitions(spark, max_input_rows):
            if extract.in_parts:
                staged = materialize(result)
            else:
                staged = stage_records(
                    as_csv_records(result, F.lit(extract.path), result.columns)
                )
        if (n_rows := staged.count()) < min_rows:
            return n_rows
        if extract.in_parts:
            write_csv_parts(staged, f"{data_folder}/{extract.path}")
        else:
            write_csv_files(staged, data_folder)
        return n_rows

    outcome_rows = []
    for extract in extracts:
        try:
            with short_lived_scratch():
                n_rows = run_extract(extract)
            outcome_rows.append(
                (
                    extract.path,
                    n_rows,
                    "written" if n_rows >= min_rows else "refused",
                    None,
                )
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            log.error("The extract %s failed: %s", extract.path, error)
            outcome_rows.append(
                (extract.path, None, "failed", str(error).strip().partition("\n")[0])
            )
    outcomes = spark.createDataFrame(
        outcome_rows, "path string, n_rows long, status string, error string"
    )
    return RunReport.of("refresh", outcomes, F.col("status") != "written")
