"""Data quality checks for the data folder. Findings are returned as rows, so one run reports every problem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.csv_text import fields_of
from boardpress.functions.findings import first_matching_code
from boardpress.functions.text import (
    drop_first_line,
    count_line_feeds,
    first_line,
    split_lines,
)
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.merging import (
    describe_entries,
    get_texts_with_offsets,
    summarize_datasets,
)
from boardpress.operators.extracts.records import parse_files
from boardpress.operators.gates import MIN_BOARD_ROWS
from boardpress.operators.skew import with_group_aggregates
from boardpress.sources.scratch import materialize


def find_source_errors(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Find ``missing``, ``undecodable`` or ``empty`` entries, and boards whose files have ``no_rows``.

    ``no_rows`` is reported on the board's first entry.
    """
    entries = materialize(describe_entries(sources, files))
    invalid_entries = entries.filter(F.col("fault").isNotNull()).select(
        "dataset", "file_ord", "path", "fault"
    )
    empty_datasets = (
        summarize_datasets(entries, path=F.min_by("path", "file_ord"))
        .filter(F.col("fault").isNull() & (F.col("n_rows") < MIN_BOARD_ROWS))
        .select("dataset", "first_ord", "path", F.lit("no_rows"))
    )
    return invalid_entries.union(empty_datasets).withColumnRenamed("fault", "code")


def _normalize_header_labels(header_col: str) -> Column:
    return F.transform(
        F.split(header_col, ","), lambda label: F.lower(F.btrim(label, F.lit(' "')))
    )


def detect_header_drift(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Find entries whose header differs from their board's first. Merging would hide this schema drift.

    ``drift`` is ``spelling`` (only case, spaces or quotes), ``reordered``, ``unrelated`` (no label
    in common) or ``columns_changed``.
    """
    header = F.when(F.col("fault").isNull(), first_line(F.col("text")))
    entries = materialize(describe_entries(sources, files, header=header))
    mismatches = with_group_aggregates(
        entries, ["dataset"], "file_ord", first=(F.min, F.struct("file_ord", "header"))
    ).filter(F.col("header") != F.col("first.header"))

    old, new = F.col("old"), F.col("new")
    drift_rules = {
        "spelling": old == new,
        "reordered": F.sort_array(old) == F.sort_array(new),
        "unrelated": ~F.arrays_overlap(old, new),
    }
    return mismatches.withColumns(
        {
            "old": _normalize_header_labels("first.header"),
            "new": _normalize_header_labels("header"),
        }
    ).select(
        "dataset",
        "file_ord",
        "path",
        first_matching_code(drift_rules, "columns_changed").alias("drift"),
        F.size(F.array_except(new, old)).cast("long").alias("n_added"),
        F.size(F.array_except(old, new)).cast("long").alias("n_removed"),
    )


def reconcile_counts(files: DataFrame) -> DataFrame:
    """Reconcile each usable file's line count with its records, empty lines and quoted line breaks.

    Builds report line counts, so the last two inflate a board's row count. Requires no shuffle.
    """
    well_quoted = F.col("fault").isNull()
    ragged_records = F.filter(
        "records", lambda record: F.size(fields_of(record)) != F.size("labels")
    )
    file_counts = with_columns_evaluated_once(
        parse_files(files).filter(well_quoted | (F.col("fault") == "badly_quoted")),
        n_lines=count_line_feeds(F.col("text")),
        n_records=F.array_size("records").cast("long") - 1,
        n_continued_lines=count_line_feeds(F.array_join("records", "")),
        n_ragged=F.array_size(ragged_records).cast("long"),
    )
    return file_counts.select(
        "path",
        "n_lines",
        well_quoted.alias("well_quoted"),
        "n_records",
        F.expr("n_lines - n_records - n_continued_lines").alias("n_empty_lines"),
        "n_continued_lines",
        "n_ragged",
    )


def find_duplicate_lines(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Find duplicate non-empty data lines within each board, which would be double-counted.

    Each entry emits all its lines followed by its distinct lines. Counting the latter gives
    ``n_files`` in the same shuffle, whereas a distinct count would need a second one.
    """
    bodies = with_columns_evaluated_once(
        get_texts_with_offsets(sources, files),
        body=split_lines(drop_first_line(F.col("text"))),
    )
    exploded = F.posexplode(F.concat("body", F.array_distinct("body"))).alias(
        "position", "line"
    )
    line_no = F.when(
        F.col("position") < F.col("n_rows"),
        F.col("rows_before") + F.col("position") + 1,
    )
    return (
        bodies.select("dataset", "rows_before", "n_rows", exploded)
        .filter(F.col("line") != "")
        .groupBy("dataset", "line")
        .agg(
            F.count(line_no).alias("n_copies"),
            F.count_if(line_no.isNull()).alias("n_files"),
            F.min(line_no).alias("first_line"),
            F.max(line_no).alias("last_line"),
        )
        .filter(F.col("n_copies") > 1)
    )
