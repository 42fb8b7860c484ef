"""Extracts of the usual shape, ``period,segment,metric,value``, as typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.periods import month_index, truncate_to_period, add_periods
from boardpress.functions.text import byte_size, null_if_empty
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.merging import with_contents
from boardpress.operators.extracts.records import explode_records, parse_files
from boardpress.operators.skew import repartition_by_size

METRIC_COLUMNS = ("period", "segment", "metric", "value")
METRIC_KEY = ("dataset", "period", "segment", "metric")
SERIES_KEY = ("dataset", "segment", "metric")

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
# Estimated record size. A valid record is at least half this size.
_BYTES_PER_RECORD = 32


def estimate_record_count(files: DataFrame, size_bytes: Column) -> int:
    """Estimate the total record count from each file's size in bytes."""
    return files.agg(F.zeroifnull(F.sum(size_bytes))).first()[0] // _BYTES_PER_RECORD


def typed_records(files: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Return each data record with its file's ``keep`` columns and a validation ``status``.

    Columns are matched by name. ``ok`` records have the four typed columns, while ``ragged``,
    ``bad_period`` and ``bad_value`` records have their raw ``fields`` instead. A file that cannot be
    loaded yields one row with a null ``record_no`` and its error code, or ``bad_header``, as the status.
    """
    labels = F.col("labels")
    rejection_reason = F.col("rejection")
    metric_labels = F.filter(labels, lambda label: label.isin(*METRIC_COLUMNS))
    header_error = F.when(
        F.sort_array(metric_labels) != F.lit(sorted(METRIC_COLUMNS)), "bad_header"
    )
    parsed = with_columns_evaluated_once(
        parse_files(files), rejection=F.coalesce("fault", header_error)
    )
    # Give each rejected file one placeholder record, so a single scan yields both data and error rows.
    records = F.when(rejection_reason.isNull(), F.col("records")).otherwise(F.lit([""]))
    column_indices = [
        (F.array_position(labels, name) - 1).cast("int").alias(name)
        for name in METRIC_COLUMNS
    ]
    rows = explode_records(
        parsed.withColumn("records", records),
        *keep,
        "rejection",
        F.size(labels).alias("width"),
        *column_indices,
    ).filter((F.col("record_no") > 0) | rejection_reason.isNotNull())
    rows = rows.withColumns(
        {name: F.get("fields", F.col(name)) for name in METRIC_COLUMNS}
    )

    period, value = F.col("period"), F.col("value")
    rows = with_columns_evaluated_once(
        rows,
        period=F.when(period.rlike(_DATE), period.try_cast("date")),
        amount=F.when(value.rlike(_NUMBER), value.try_cast("decimal(18,2)")),
    )
    checks = {
        "ragged": F.size("fields") != F.col("width"),
        "bad_period": period.isNull(),
        "bad_value": (value != "") & F.col("amount").isNull(),
    }
    is_valid = F.col("status") == "ok"
    return rows.withColumn(
        "status", F.coalesce(rejection_reason, first_matching_code(checks, "ok"))
    ).select(
        *keep,
        F.when(rejection_reason.isNull(), F.col("record_no")).alias("record_no"),
        "status",
        F.when(is_valid, period).alias("period"),
        F.when(is_valid, null_if_empty(F.col("segment"))).alias("segment"),
        F.when(is_valid, null_if_empty(F.col("metric"))).alias("metric"),
        F.when(is_valid, F.col("amount")).alias("value"),
        F.when(~is_valid & rejection_reason.isNull(), F.col("fields")).alias("fields"),
    )


def _board_records(sources: DataFrame, files: DataFrame) -> tuple[DataFrame, int]:
    """Return each source's valid records with a non-null segment and metric, and an estimated total count."""
    source_key = ["dataset", "file_ord"]
    file_sizes = files.select("path", byte_size("content").alias("size"))
    n_records = estimate_record_count(
        sources.select("path").join(file_sizes, "path"), F.col("size")
    )
    records = typed_records(
        repartition_by_size(with_contents(sources, files), source_key, n_records),
        keep=source_key,
    )
    return (
        records.filter("status = 'ok' AND segment IS NOT NULL AND metric IS NOT NULL"),
        n_records,
    )


def merge_by_key(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate records by board, period, segment and metric, keeping the latest value.

    ``n_versions`` counts the records per key and ``conflicting`` flags keys whose values differ.
    Files that are missing or cannot be loaded are skipped.
    """
    # Pack the ordering into one long; a struct would force sort aggregation instead of hash aggregation.
    record_order = F.shiftleft(F.col("file_ord").cast("long"), 32) + F.col("record_no")
    records, n_records = _board_records(sources, files)
    return (
        repartition_by_size(records, METRIC_KEY, n_records)
        .groupBy(*METRIC_KEY)
        .agg(
            F.max_by("value", record_order).alias("value"),
            F.max("file_ord").alias("file_ord"),
            F.count("*").alias("n_versions"),
            (F.min("value") < F.max("value")).eqNullSafe(True).alias("conflicting"),
        )
    )


def find_period_gaps(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return each range of missing months between two populated months of a board's series."""
    next_month = F.lead("month").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    records, n_records = _board_records(sources, files)
    populated = records.filter(F.col("value").isNotNull()).select(
        *SERIES_KEY, truncate_to_period("period").alias("month")
    )
    months = repartition_by_size(populated, populated.columns, n_records).distinct()
    return (
        repartition_by_size(months, SERIES_KEY, n_records)
        .withColumn("following", next_month)
        .select(
            *SERIES_KEY,
            add_periods("month", 1).alias("gap_start"),
            add_periods("following", -1).alias("gap_end"),
            (month_index("following") - month_index("month") - 1).alias("n_months"),
        )
        .filter(F.col("n_months") > 0)
    )
