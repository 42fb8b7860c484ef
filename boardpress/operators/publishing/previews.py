"""Dry runs that report build results without writing any pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.operators.extracts.uploads import get_latest_uploads
from boardpress.operators.publishing.assembly import BUILT, vet_boards
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.skew import filter_by_keys
from boardpress.sources.scratch import materialize


def validate_sites(catalog: Catalog, files: DataFrame) -> DataFrame:
    """Check whether all of each site's boards can be built, reporting the first rejected board and the reason.

    Intended for teams that deploy a site atomically.
    """
    is_rejected = ~F.col("status").isin(*BUILT)
    first_rejection = F.min(
        F.when(is_rejected, F.struct("board_ord", "dataset", "status"))
    )
    return (
        vet_boards(catalog, files)
        .groupBy("site")
        .agg(
            F.count("*").alias("n_boards"),
            F.count_if(is_rejected).alias("n_refused"),
            first_rejection["dataset"].alias("first_refused"),
            first_rejection["status"].alias("reason"),
        )
    )


def preview_push_impact(
    catalog: Catalog, files: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return the boards whose build status or row count a push would change, with before and after values.

    ``breaks`` flags boards that currently build but would fail after the push.
    """
    pushed_paths = materialize(uploads.select("path").distinct())
    affected_datasets = (
        catalog.sources.join(pushed_paths, "path", "left_semi")
        .select("dataset")
        .distinct()
    )
    affected_catalog = catalog.restricted_to(
        materialize(catalog.boards.join(affected_datasets, "dataset", "left_semi"))
    )
    current_files = filter_by_keys(files, affected_catalog.sources, "path").select(
        "path", "content"
    )
    updated_files = current_files.join(pushed_paths, "path", "left_anti").union(
        get_latest_uploads(uploads).select("path", "content").dropna()
    )

    def get_build_results(snapshot: DataFrame, suffix: str) -> DataFrame:
        results = vet_boards(affected_catalog, snapshot).select(
            "dataset", "status", "n_rows"
        )
        return results.toDF("dataset", f"status_{suffix}", f"rows_{suffix}")

    return (
        get_build_results(current_files, "before")
        .join(get_build_results(updated_files, "after"), "dataset")
        .filter("status_before != status_after OR rows_before != rows_after")
        .withColumn("breaks", F.expr("status_before = 'ok' AND status_after != 'ok'"))
    )
