"""Plans that build pages and validate published output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.payload import format_build_id
from boardpress.jobs import loads
from boardpress.jobs.pushes import open_file_store, rebuild_after_push
from boardpress.jobs.releases import SiteReleases
from boardpress.operators.metrics.orders import deduplicate_orders
from boardpress.operators.publishing import manifests, previews, snapshots, templates
from boardpress.operators.publishing.catalog import Catalog
from boardpress.plans import schedule
from boardpress.sources.folders import read_folder, read_in_pieces, write_files
from boardpress.sources.scratch import scratch_folder
from boardpress.sources.template_folder import write_templates
from boardpress.sources.warehouse import Warehouse

BOARD_FILTER = "growth"


def _template_folder(tables: Warehouse) -> str:
    """Write the templates to a scratch folder as HTML files and return its path."""
    folder = scratch_folder(tables.spark, "templates")
    write_templates(tables.templates, folder)
    return folder


def _has_page() -> Column:
    return F.col("n_bytes").isNotNull()


def _n_audit_findings() -> Column:
    return F.size("audit_findings").cast("long")


def pack_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each board's merged CSV as one base64 payload, with its row count."""
    tables = Warehouse(spark, tables_dir)
    return snapshots.build_payloads(tables.sources, tables.files)


def bake_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each board's page as a DataFrame row, without screening for PII."""
    catalog = Catalog.of(Warehouse(spark, tables_dir))
    return snapshots.render_pages(
        catalog, pack_snapshots(spark, tables_dir), format_build_id(schedule.BUILD_TIME)
    )


def site_build_preflight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each site can be fully built, and report the first board that would fail the build."""
    tables = Warehouse(spark, tables_dir)
    return previews.validate_sites(Catalog.of(tables), tables.files)


def push_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview which boards the uploads would break, fix or resize, without applying them."""
    tables = Warehouse(spark, tables_dir)
    return previews.preview_push_impact(
        Catalog.of(tables), tables.files, tables.uploads
    )


def audit_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which template files are missing, unused or invalid, and how many boards depend on each."""
    tables = Warehouse(spark, tables_dir)
    return templates.validate_templates(
        tables.boards, tables.sources, read_folder(spark, _template_folder(tables))
    )


def unpack_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the CSV embedded in each published page to a folder and return its lines."""
    pages = Warehouse(spark, tables_dir).pages
    loads.recover_page_data(pages, scratch_folder(spark, "recovered"))
    return snapshots.extract_page_lines(pages)


def manifest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each board's size in every archived build, flagging sudden drops."""
    archive = Warehouse(spark, tables_dir).manifests
    return manifests.board_history(
        loads.load_manifests(archive, scratch_folder(spark, "manifests")).loaded
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each live page matches its latest manifest."""
    tables = Warehouse(spark, tables_dir)
    entries = manifests.explode_manifest_entries(
        manifests.parse_manifests(tables.manifests)
    )
    return manifests.reconcile_pages(entries, tables.pages)
