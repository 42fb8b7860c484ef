"""Plans that read, merge and validate the extracts in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.payload import format_build_id
from boardpress.functions.text import byte_size, sha256
from boardpress.jobs import loads
from boardpress.jobs.history import MetricHistory
from boardpress.jobs.ingestion import ExportTable
from boardpress.jobs.pushes import apply_push, open_file_store
from boardpress.operators.extracts import (
    checks,
    decoding,
    merging,
    metric_rows,
    records,
    uploads,
)
from boardpress.operators.metrics.orders import deduplicate_orders
from boardpress.operators.privacy.guard import scan_lines_for_pii
from boardpress.plans import schedule
from boardpress.sources.folders import open_files
from boardpress.sources.scratch import scratch_folder
from boardpress.sources.warehouse import Warehouse

ORDER_EXPORT_SCHEMA = "order_id bigint, order_date date, segment string, amount decimal(18,2), note string"


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode each file into numbered lines, normalizing line endings."""
    return decoding.file_lines(Warehouse(spark, tables_dir).files)


def read_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each file's CSV records into five string columns, with the file's detected encoding."""
    columns = [*metric_rows.METRIC_COLUMNS, "memo"]
    return records.read_by_position(Warehouse(spark, tables_dir).files, columns)


def union_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate each board's files in source order, keeping only the first file's header."""
    tables = Warehouse(spark, tables_dir)
    return merging.merge_source_lines(tables.sources, tables.files)


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing, undecodable or empty source files, and boards with no data rows."""
    tables = Warehouse(spark, tables_dir)
    return checks.find_source_errors(tables.sources, tables.files)


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files whose header differs from that of their board's first file."""
    tables = Warehouse(spark, tables_dir)
    return checks.detect_header_drift(tables.sources, tables.files)


def record_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile each file's line count with its counts of parsed and ragged CSV records."""
    return checks.reconcile_counts(Warehouse(spark, tables_dir).files)


def overlapping_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate rows that a board would count more than once."""
    tables = Warehouse(spark, tables_dir)
    return checks.find_duplicate_lines(tables.sources, tables.files)


def extract_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each file's columns for completeness, cardinality and numeric content."""
    return records.profile_columns(Warehouse(spark, tables_dir).files)


def load_metric_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the extracts into a typed table and return every record with its status."""
    files = Warehouse(spark, tables_dir).files
    loaded, quarantined = loads.load_metrics(files, scratch_folder(spark, "metrics"))
    bad_records = quarantined.filter(F.col("record_no").isNotNull()).drop("fields")
    return loaded.unionByName(bad_records, allowMissingColumns=True)


def merge_board_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each board's metrics by key, with later files overriding earlier ones."""
    tables = Warehouse(spark, tables_dir)
    return loads.merge_metrics(
        tables.sources, tables.files, scratch_folder(spark, "figures")
    ).read()


def board_period_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find missing months within each board's time series."""
    tables = Warehouse(spark, tables_dir)
    return metric_rows.find_period_gaps(tables.sources, tables.files)


def transcode_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcode the data folder to a single encoding and line ending, quarantining unreadable files."""
    return loads.transcode(
        Warehouse(spark, tables_dir).files, scratch_folder(spark, "transcoded")
    )


def upload_line_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows that the uploads add to or remove from each extract."""
    tables = Warehouse(spark, tables_dir)
    return uploads.diff_upload_lines(tables.files, tables.uploads)


def apply_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the uploads to a stored copy of the data folder and return each file's resulting state."""
    tables = Warehouse(spark, tables_dir)
    store = open_file_store(scratch_folder(spark, "files"), tables.files)
    actions = apply_push(
        store, tables.uploads, format_build_id(schedule.PUSH_BUILD_TIME)
    )
    file_metadata = store.read().select(
        "path",
        byte_size("content").alias("n_bytes"),
        sha256("content").alias("content_sha256"),
    )
    return (
        actions.drop("is_change")
        .join(file_metadata, "path", "full")
        .fillna({"action": "untouched"})
    )


def figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every version of each extract metric across pushes, with its validity interval."""
    tables = Warehouse(spark, tables_dir)
    history = MetricHistory(scratch_folder(spark, "figure-history"), tables.files)
    history.absorb(tables.uploads, "uploads")
    return history.read()
