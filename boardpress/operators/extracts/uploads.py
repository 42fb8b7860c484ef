"""Deduplication, change detection and validation for files uploaded to the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import (
    drop_first_line,
    count_line_feeds,
    first_line,
    sha256,
)
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.decoding import (
    decode_files,
    explode_lines,
    filter_valid_files,
)
from boardpress.operators.gates import MIN_BOARD_ROWS
from boardpress.operators.skew import filter_by_keys


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path, breaking ties by the highest ``upload_id``.

    Partial aggregation keeps one row per path in each task, so frequently uploaded paths cause no skew.
    """
    latest_upload = F.max_by(
        F.struct("upload_id", "content", "pushed_at"),
        F.struct("pushed_at", "upload_id"),
    )
    return (
        uploads.groupBy("path")
        .agg(latest_upload.alias("winner"))
        .select("path", "winner.*")
    )


def classify_upload_actions(files: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Classify each path's latest upload as ``deleted``, ``added``, ``unchanged`` or ``replaced``.

    ``is_change`` is false for identical content and for deleting a nonexistent file. Contents
    are compared by SHA-256 to avoid shuffling the existing files' bytes.
    """
    old_hash, new_hash = F.col("old"), F.col("new")
    existing_hashes = filter_by_keys(files, latest_uploads, "path").select(
        "path", sha256("content").alias("old")
    )
    actions = {
        "deleted": new_hash.isNull(),
        "added": old_hash.isNull(),
        "unchanged": old_hash == new_hash,
    }
    return (
        latest_uploads.select("path", "upload_id", sha256("content").alias("new"))
        .join(existing_hashes, "path", "left")
        .select(
            "path",
            first_matching_code(actions, "replaced").alias("action"),
            "upload_id",
            (~old_hash.eqNullSafe(new_hash)).alias("is_change"),
        )
    )


def diff_upload_lines(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the lines whose occurrence count changes in the latest upload, with ``n_old`` and ``n_new``.

    Line order is ignored. Missing, deleted and invalid files are treated as empty.
    """
    existing_files = filter_by_keys(files, uploads, "path").join(
        uploads.select("path").distinct(), "path"
    )
    versions = existing_files.select(
        "path", "content", F.lit(False).alias("is_new")
    ).union(get_latest_uploads(uploads).select("path", "content", F.lit(True)))
    return (
        explode_lines(filter_valid_files(versions), "path", "is_new")
        .groupBy("path", "line")
        .agg(
            F.count_if(~F.col("is_new")).alias("n_old"),
            F.count_if("is_new").alias("n_new"),
        )
        .filter(F.col("n_old") != F.col("n_new"))
    )


def validate_uploads(uploads: DataFrame, rules: PiiRules = DEFAULT_RULES) -> DataFrame:
    """Add a ``verdict``, row count (``n_rows``) and PII finding count (``n_findings``) to each upload.

    The verdict is ``deletion``, ``undecodable``, ``empty``, ``pii``, ``no_rows`` or ``accepted``.
    Each upload is validated independently, so this also works on streaming DataFrames.
    """
    text = F.col("text")
    is_valid = F.col("fault").isNull()
    findings = F.concat(
        rules.tokens_in(first_line(text)), rules.rules_in(drop_first_line(text))
    )
    uploads_with_counts = with_columns_evaluated_once(
        decode_files(uploads),
        n_rows=F.when(is_valid, count_line_feeds(text)),
        n_findings=F.when(is_valid, F.size(findings)).cast("long"),
    )
    verdict = (
        F.when(F.col("content").isNull(), "deletion")
        .when(~is_valid, F.col("fault"))
        .when(F.col("n_findings") > 0, "pii")
        .when(F.col("n_rows") < MIN_BOARD_ROWS, "no_rows")
        .otherwise("accepted")
    )
    return uploads_with_counts.select(
        *uploads.columns, verdict.alias("verdict"), "n_rows", "n_findings"
    )
