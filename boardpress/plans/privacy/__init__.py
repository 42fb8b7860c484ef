"""Plans that scan extracts, pages and the warehouse for PII."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.text import sha256
from boardpress.jobs.withdrawal import LivePages
from boardpress.operators.privacy import exposure, guard, sweeps
from boardpress.sources.scratch import scratch_folder
from boardpress.sources.warehouse import Warehouse

BUSINESS_TABLES = ("service_orders", "signups", "pass_periods", "markets")


def pii_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find PII keywords in each board's header."""
    tables = Warehouse(spark, tables_dir)
    return guard.scan_headers_for_pii(tables.sources, tables.files)


def pii_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find mobile numbers and email addresses in each board's rows, and include a truncated sample."""
    tables = Warehouse(spark, tables_dir)
    return guard.scan_values_for_pii(tables.sources, tables.files)


def pii_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each board's data passes the PII gate for publishing."""
    tables = Warehouse(spark, tables_dir)
    return guard.evaluate_pii_gate(tables.sources, tables.files)


def publishable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the merged lines of only those boards that pass the PII gate."""
    tables = Warehouse(spark, tables_dir)
    return guard.merge_passing_lines(tables.sources, tables.files)


def pii_scan_blind_spots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find PII in lines past the scan limit, header values, dropped headers and static pages."""
    tables = Warehouse(spark, tables_dir)
    return sweeps.find_blind_spots(
        tables.boards, tables.sources, tables.templates, tables.files
    )


def pii_column_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the file columns that must be removed for a blocked board to pass the PII gate."""
    return sweeps.column_findings(Warehouse(spark, tables_dir).files)


def warehouse_pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the PII detection rules to every column of the business tables."""
    tables = Warehouse(spark, tables_dir)
    return sweeps.scan_tables(
        {name: tables.as_stored(name) for name in BUSINESS_TABLES}
    )


def published_pii_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan already published pages for PII."""
    return sweeps.scan_published_pages(Warehouse(spark, tables_dir).pages)


def exposed_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find accounts whose phone number or email address appears in the data folder."""
    tables = Warehouse(spark, tables_dir)
    return exposure.find_accounts_in_files(tables.files, tables.signups)


def person_level_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect file columns that contain account ids, regardless of the column name."""
    tables = Warehouse(spark, tables_dir)
    return exposure.detect_account_id_columns(tables.files, tables.signups)
