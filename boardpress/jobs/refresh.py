"""Refresh extracts from the warehouse. A result with too few rows never overwrites an existing extract.

Results are materialized before counting, so the counts match the rows written and any query
failure occurs before data is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.periods import truncate_to_period
from boardpress.jobs.report import RunReport
from boardpress.operators.extracts.records import column_totals
from boardpress.operators.gates import MIN_EXTRACT_ROWS, count_expected
from boardpress.operators.metrics.first_orders import (
    HORIZON_DAYS,
    cohort_rates_from_order_days,
)
from boardpress.operators.metrics.growth import growth_scoreboard
from boardpress.operators.metrics.orders import daily_facts
from boardpress.operators.metrics.scorecard import scorecard_from_facts
from boardpress.sources.byte_ranges import ByteSource
from boardpress.sources.csv_extracts import (
    as_csv_records,
    stage_records,
    write_csv_files,
)
from boardpress.sources.folders import open_files
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import DatasetTable
from boardpress.sources.warehouse import Warehouse

_MARKET_KEY = ["market_id"]


@dataclass(frozen=True)
class ExtractVariables:
    """Parameters shared by all extracts in a refresh."""

    as_of: date
    horizon_days: int = HORIZON_DAYS


@dataclass(frozen=True)
class MarketExtract:
    """A metric table that is saved as one CSV file per market.

    ``compute`` takes the ``daily_facts`` of the orders, the warehouse and the variables. It returns
    rows for all markets, with a ``market_id`` column. ``control_column`` is summed from the saved
    file as a completeness check.
    """

    kind: str
    compute: Callable[[DataFrame, Warehouse, ExtractVariables], DataFrame]
    order_by: tuple[str, ...]
    control_column: str


def _compute_scorecards(facts: DataFrame, *_: object) -> DataFrame:
    return scorecard_from_facts(facts.dropna(subset=_MARKET_KEY), _MARKET_KEY)


def _compute_growth(facts: DataFrame, *_: object) -> DataFrame:
    months = F.explode(F.collect_set(truncate_to_period("order_date"))).alias(
        "ordered_at"
    )
    user_months = (
        facts.dropna(subset=_MARKET_KEY).groupBy(*_MARKET_KEY, "user_id").agg(months)
    )
    return growth_scoreboard(user_months, by=_MARKET_KEY)


def _compute_first_order_rates(
    facts: DataFrame, tables: Warehouse, variables: ExtractVariables
) -> DataFrame:
    order_days = facts.filter(F.col("order_date") <= variables.as_of).select(
        "user_id", "order_date", (F.col("n_orders") > 1).alias("has_several")
    )
    return cohort_rates_from_order_days(
        tables.signups, order_days, variables.as_of, variables.horizon_days, _MARKET_KEY
    )


STANDARD_EXTRACTS = (
    MarketExtract(
        "scorecard",
        _compute_scorecards,
        order_by=("period", "is_total", "segment"),
        control_column="n_orders",
    ),
    MarketExtract(
        "growth", _compute_growth, order_by=("period",), control_column="n_retained"
    ),
    MarketExtract(
        "first_order",
        _compute_first_order_rates,
        order_by=("cohort",),
        control_column="n_first",
    ),
)


def compute_control_totals(files: ByteSource, key: str) -> DataFrame:
    """Compute the ``control_total`` for each ``key`` by summing the CSV column named in ``control_column``."""
    totals = column_totals(
        files, [key], lambda column_name: column_name == F.col("control_column")
    )
    return totals.select(key, F.col("control_total").cast("long"))


def save_extracts(
    records: DataFrame,
    expected: DataFrame,
    data_folder: str,
    min_rows: int = MIN_EXTRACT_ROWS,
) -> RunReport:
    """Write ``as_csv_records`` rows to a CSV file for each ``expected`` path with at least ``min_rows`` rows.

    The outcomes are ``expected`` plus ``n_rows`` and a ``status`` of ``written`` or ``refused``.
    """
    staged = stage_records(records)
    status = F.when(F.col("n_rows") >= min_rows, "written").otherwise("refused")
    outcomes = materialize(
        count_expected(staged, expected, ["path"]).withColumn("status", status)
    )
    accepted = outcomes.filter(F.col("status") == "written")
    write_csv_files(staged.join(accepted, "path", "left_semi"), data_folder)
    return RunReport.of("refresh", outcomes, F.col("status") == "refused")


def _extract_path(kind: str) -> Column:
    return F.concat(
        F.lit("market-"), F.col("market_id").cast("string"), F.lit(f"/{kind}.csv")
    )


def refresh_markets(
    warehouse: Warehouse,
    data_folder: str,
    variables: ExtractVariables,
    extracts: Sequence[MarketExtract] = STANDARD_EXTRACTS,
) -> RunReport:
    """Run every extract for every listed market and save it as ``market-<id>/<kind>.csv``.

    Reports one outcome per market and ``extract_kind``. Its ``control_total`` is read back from
    the file, and is null if the extract was rejected. Any rejection fails the run. The orders are
    scanned once for all extracts.
    """
    facts = materialize(daily_facts(warehouse.orders, warehouse.markets))
    record_dfs, expected_dfs = [], []
    for extract_no, extract in enumerate(extracts):
        path = _extract_path(extract.kind)
        metrics = extract.compute(facts, warehouse, variables)
        columns = [name for name in metrics.columns if name not in _MARKET_KEY]
        # Each extract kind has different sort columns, so its sort key needs its own struct field in the union.
        sort_key = F.struct(F.col("position").alias(extract.kind))
        csv_records = as_csv_records(metrics, path, columns, extract.order_by)
        record_dfs.append(csv_records.withColumn("position", sort_key))
        expected_dfs.append(
            warehouse.markets.select(
                "market_id",
                F.lit(extract.kind).alias("extract_kind"),
                F.lit(extract_no).alias("extract_no"),
                F.lit(extract.control_column).alias("control_column"),
                path.alias("path"),
            )
        )
    report = save_extracts(
        _union_by_name(record_dfs), _union_by_name(expected_dfs), data_folder
    )
    totals = compute_control_totals(
        open_files(report.outcomes.filter("status = 'written'"), data_folder), "path"
    )
    return replace(
        report, outcomes=materialize(report.outcomes.join(totals, "path", "left"))
    )


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def refresh_table(
    table: DatasetTable,
    candidate: DataFrame,
    expected: DataFrame,
    min_rows: int = MIN_EXTRACT_ROWS,
) -> RunReport:
    """Replace every expected dataset that has at least ``min_rows`` candidate rows, in one atomic update.

    The outcomes are ``expected`` plus ``n_candidate`` and a ``status`` of ``replaced`` or ``kept``.
    Raises ``ConcurrentUpdateError`` if another writer updates the table while the candidate is being computed,
    so a slow refresh can never overwrite a newer result.
    """
    version = table.version()
    staged = materialize(candidate)
    status = F.when(F.col("n_candidate") >= min_rows, "replaced").otherwise("kept")
    row_counts = count_expected(staged, expected, table.key).withColumnRenamed(
        "n_rows", "n_candidate"
    )
    outcomes = materialize(row_counts.withColumn("status", status))
    table.upsert(
        staged.join(
            outcomes.filter(F.col("status") == "replaced"), table.key, "left_semi"
        ),
        based_on=version,
    )
    return RunReport.of("refresh", outcomes, F.col("status") == "kept")
