"""Concatenate each board's files in source order, keeping only the first file's header.

Merged lines are numbered from zero, starting with the header. A board with a missing or invalid
file produces no lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.text import LF, drop_first_line, byte_size, count_line_feeds
from boardpress.operators.extracts.decoding import (
    decode_files,
    explode_lines,
    piece_offset,
)
from boardpress.operators.skew import salted_join, with_running_totals
from boardpress.sources.scratch import materialize


def describe_entries(
    sources: DataFrame, files: DataFrame, **stats: Column
) -> DataFrame:
    """Return each entry with its file's ``fault`` (possibly ``missing``), ``n_rows`` and ``n_text_bytes``.

    ``n_rows`` counts the lines after the first. ``stats`` adds extra small columns computed from
    the file's ``text``. The text itself is not shuffled. An entry whose file was read in chunks
    has one row per chunk, with its ``offset``.
    """
    file_stats = decode_files(files).select(
        "path",
        piece_offset(files),
        F.lit(True).alias("is_present"),
        "fault",
        count_line_feeds(F.col("text")).alias("n_rows"),
        byte_size("text").alias("n_text_bytes"),
        *(expr.alias(name) for name, expr in stats.items()),
    )
    return (
        sources.join(file_stats, "path", "left")
        .withColumn(
            "fault", F.when(F.col("is_present"), F.col("fault")).otherwise("missing")
        )
        .drop("is_present")
    )


def summarize_datasets(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Return ``first_ord``, ``fault``, ``n_rows``, ``n_text_bytes`` and any extra ``aggregates`` per dataset.

    A missing file takes precedence over other errors. Otherwise the first error in source order is reported.
    """
    fault = F.col("fault")
    precedence = F.when(
        fault.isNotNull(), F.struct(fault != "missing", "file_ord", fault == "empty")
    )
    return entries.groupBy("dataset").agg(
        F.min("file_ord").alias("first_ord"),
        F.min_by(fault, precedence).alias("fault"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_text_bytes").alias("n_text_bytes"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def assign_line_offsets(entries: DataFrame) -> DataFrame:
    """Assign each entry its line offset in the merged output, dropping datasets with errors.

    ``is_first`` marks the entry that supplies the header. Line ``n`` of an entry's file becomes
    merged line ``rows_before + n``, so lines are numbered without being sorted.
    """
    counts = {
        "rows": F.col("n_rows"),
        "entries": F.lit(1),
        "faults": F.col("fault").isNotNull().cast("int"),
    }
    return (
        with_running_totals(materialize(entries), "dataset", "file_ord", counts)
        .filter(F.col("faults_total") == 0)
        .select(
            *entries.columns,
            "rows_before",
            (F.col("entries_before") == 0).alias("is_first"),
        )
    )


def get_dataset_entries(datasets: DataFrame, sources: DataFrame) -> DataFrame:
    """Join source entries to their dataset summaries and add ``is_first``."""
    entries = sources.join(datasets, "dataset")
    is_first = F.col("file_ord") == F.col("first_ord")
    return materialize(entries.withColumn("is_first", is_first).drop("first_ord"))


def with_contents(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add file ``content`` to each entry, salting the join to avoid skew from widely shared files.

    Files are joined before being split into lines, which is far cheaper than shuffling lines.
    An entry with an ``offset`` is joined only to the chunk starting at that offset.
    """
    file_cols = [
        name
        for name in ("path", "offset", "is_utf8", "content")
        if name in files.columns
    ]
    if "offset" not in entries.columns:
        return salted_join(
            entries, files.select(*file_cols), "path", ["dataset", "file_ord"]
        )
    chunks = files.select(
        *file_cols, F.struct("path", piece_offset(files)).alias("piece")
    ).drop("path", "offset")
    keyed_entries = entries.withColumn("piece", F.struct("path", "offset"))
    return salted_join(keyed_entries, chunks, "piece", ["dataset", "file_ord"])


def with_texts(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add the decoded file ``text`` to each entry."""
    return decode_files(with_contents(entries, files)).drop(
        "content", "encoding", "fault"
    )


def get_texts_with_offsets(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``assign_line_offsets`` rows of all valid datasets, each with its ``text``."""
    return with_texts(
        materialize(assign_line_offsets(describe_entries(sources, files))), files
    )


def entry_csv_text() -> Column:
    """Return an entry's ``text`` as LF-terminated CSV lines, dropping the header unless ``is_first``."""
    terminated = F.concat("text", F.lit(LF))
    return F.when(F.col("is_first"), terminated).otherwise(drop_first_line(terminated))


def merge_source_lines(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``dataset, line_no, file_ord, line`` for every merged line. Columns are not aligned across files."""
    return (
        explode_lines(
            get_texts_with_offsets(sources, files),
            "dataset",
            "file_ord",
            "is_first",
            "rows_before",
        )
        .filter(F.col("is_first") | (F.col("line_no") > 0))
        .withColumn("line_no", F.col("rows_before") + F.col("line_no"))
        .select("dataset", "line_no", "file_ord", "line")
    )
