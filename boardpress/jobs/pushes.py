"""Manual refresh: upsert pushed files into the data folder and rebuild the affected boards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.jobs.build import BuildOptions, publish
from boardpress.jobs.report import RunReport
from boardpress.operators.extracts.uploads import (
    get_latest_uploads,
    classify_upload_actions,
)
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.skew import filter_by_keys
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import KeyedTable

_FILE_SCHEMA = (
    "path string, content binary, modified_at timestamp_ntz, upload_id bigint"
)


def open_file_store(folder: str, initial_files: DataFrame) -> KeyedTable:
    """Open a data folder stored as a table keyed by ``path``, seeding it with ``initial_files`` on first use.

    Unlike a plain folder of files, the table applies each push atomically and retains previous versions.
    ``upload_id`` identifies the upload that a file came from, if any.
    """
    store = KeyedTable(initial_files.sparkSession, folder, _FILE_SCHEMA, ["path"])
    store.upsert(initial_files.withColumn("upload_id", F.lit(None)), "initial")
    return store


def apply_push(store: KeyedTable, uploads: DataFrame, push_id: str) -> DataFrame:
    """Upsert the latest upload for each path without validation. Null content deletes the path.

    Returns the result of ``classify_upload_actions`` for the pushed paths. The call is idempotent:
    repeating it with the same ``push_id`` changes nothing and returns the same rows.
    """
    latest_uploads = materialize(get_latest_uploads(uploads))
    store.upsert(
        latest_uploads.withColumnRenamed("pushed_at", "modified_at"),
        push_id,
        delete_where=F.col("content").isNull(),
    )
    return classify_upload_actions(store.read(before=push_id), latest_uploads)


def rebuild_after_push(
    catalog: Catalog,
    store: KeyedTable,
    uploads: DataFrame,
    push_id: str,
    options: BuildOptions,
) -> RunReport:
    """Apply a push and rebuild only the boards whose source files changed.

    Reports the usual build outcomes, plus each board's ``n_changed_files``.
    """
    changed_paths = materialize(
        apply_push(store, uploads, push_id).filter("is_change").select("path")
    )
    affected_datasets = (
        catalog.sources.join(changed_paths, "path", "left_semi")
        .groupBy("dataset")
        .agg(F.count_distinct("path").alias("n_changed_files"))
    )
    affected_catalog = catalog.restricted_to(
        materialize(catalog.boards.join(affected_datasets, "dataset"))
    )
    return publish(
        affected_catalog,
        filter_by_keys(store.read(), affected_catalog.sources, "path"),
        options,
    )
