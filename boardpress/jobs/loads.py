"""Jobs that load and standardize data from a folder or an archive, and quarantine invalid input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.text import byte_size, sha256
from boardpress.operators.extracts.decoding import standardize_files
from boardpress.operators.extracts.metric_rows import (
    METRIC_KEY,
    merge_by_key,
    typed_records,
)
from boardpress.operators.gates import run_release_checks
from boardpress.operators.publishing.manifests import (
    explode_manifest_entries,
    parse_manifests,
)
from boardpress.operators.publishing.snapshots import extract_page_data
from boardpress.sources.folders import write_files
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import (
    KeyedTable,
    SplitTable,
    write_table,
    write_with_quarantine,
)


def load_metrics(files: DataFrame, folder: str) -> SplitTable:
    """Load extracts into a typed table, quarantining bad records and files with the reason."""
    loaded, quarantined = write_with_quarantine(
        typed_records(files), folder, F.col("status") == "ok"
    )
    return SplitTable(
        loaded.drop("fields"),
        quarantined.select("path", "record_no", "status", "fields"),
    )


def merge_metrics(sources: DataFrame, files: DataFrame, folder: str) -> KeyedTable:
    """Upsert board metrics into the table in ``folder``, writing only new or changed rows."""
    merged = merge_by_key(sources, files)
    table = KeyedTable(files.sparkSession, folder, merged.schema, METRIC_KEY)
    table.upsert(table.changes_in(merged))
    return table


def transcode(files: DataFrame, folder: str) -> DataFrame:
    """Transcode valid files into ``extracts/`` and copy the rest to ``quarantine/<fault>/``.

    Returns each file's ``encoding``, ``status``, input and output sizes, and the SHA-256 of its transcoded bytes.
    """
    standardized = standardize_files(files)
    subfolder = F.coalesce(F.concat(F.lit("quarantine/"), "fault"), F.lit("extracts"))
    write_files(
        standardized.select(
            F.concat_ws("/", subfolder, "path").alias("path"),
            F.coalesce("rewritten", "content").alias("content"),
        ),
        folder,
    )
    return standardized.select(
        "path",
        "encoding",
        "status",
        byte_size("content").alias("n_bytes_in"),
        byte_size("rewritten").alias("n_bytes_out"),
        sha256("rewritten").alias("content_sha256"),
    )


def recover_page_data(pages: DataFrame, folder: str) -> None:
    """Write the CSV embedded in each page to ``<dataset>.csv``, byte for byte."""
    path = F.concat("dataset", F.lit(".csv")).alias("path")
    write_files(
        extract_page_data(pages).select(path, F.col("text").alias("content")), folder
    )


def load_manifests(manifests: DataFrame, folder: str) -> SplitTable:
    """Load the entries of archived manifests, and quarantine invalid manifests."""
    loaded, quarantined = write_with_quarantine(
        parse_manifests(manifests), folder, F.col("is_valid")
    )
    return SplitTable(
        explode_manifest_entries(loaded), quarantined.select(*manifests.columns)
    )


def release(df: DataFrame, key: Sequence[str], results_folder: str) -> DataFrame:
    """Return the rows of datasets that pass both release checks, and write all check results to a new table."""
    staged = materialize(df)
    check_results = write_table(run_release_checks(staged, key), results_folder)
    return staged.join(check_results.filter("passed"), list(key), "left_semi").select(
        *df.columns
    )
