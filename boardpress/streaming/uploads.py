"""Validate uploaded extracts on arrival, before any build can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import sha256
from boardpress.jobs.incremental import read_matching_rows
from boardpress.jobs.pushes import open_file_store
from boardpress.operators.extracts.records import parse_files
from boardpress.operators.extracts.uploads import get_latest_uploads, validate_uploads
from boardpress.operators.gates import MIN_EXTRACT_ROWS
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import AppendLog, KeyedTable
from boardpress.sources.warehouse import SCHEMAS
from boardpress.streaming.arrivals import start_stream

_SCREENED_UPLOAD_SCHEMA = f"{SCHEMAS['extract_uploads']}, verdict string"


class UploadValidator:
    """A sink that logs each upload's validation result in ``verdicts`` and routes it to one of two tables.

    ``accepted`` holds valid files and deletions, ready to be applied. ``quarantine`` holds rejected
    uploads. These may contain PII, so they have their own folder to allow separate access control.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: PiiRules = DEFAULT_RULES
    ):
        self.rules = rules
        self.accepted = AppendLog(spark, f"{folder}/accepted", _SCREENED_UPLOAD_SCHEMA)
        self.quarantine = AppendLog(
            spark, f"{folder}/quarantine", _SCREENED_UPLOAD_SCHEMA
        )
        self.verdicts = AppendLog(
            spark,
            f"{folder}/verdicts",
            "upload_id bigint, path string, verdict string, n_rows bigint, n_findings bigint",
        )

    def absorb(self, uploads: DataFrame, label: str) -> None:
        """Validate uploads not yet in ``verdicts``. That log is written last and marks them as processed."""
        if self.verdicts.has(label):
            return
        processed = read_matching_rows(self.verdicts, uploads, ["upload_id"])
        new_uploads = uploads.dropDuplicates(["upload_id"]).join(
            processed, "upload_id", "left_anti"
        )
        validated = materialize(validate_uploads(new_uploads, self.rules))
        is_accepted = F.col("verdict").isin("accepted", "deletion")
        self.accepted.append(validated.filter(is_accepted), label)
        self.quarantine.append(validated.filter(~is_accepted), label)
        self.verdicts.append(validated, label)


class LatestValidExtracts:
    """A sink that stores an upload only if it is valid, has enough records and is the latest for its path.

    ``files`` holds the stored extracts. ``refused`` lists the rejected uploads, including deletions.
    """

    def __init__(
        self, folder: str, initial_files: DataFrame, min_records: int = MIN_EXTRACT_ROWS
    ):
        self.min_records = min_records
        self.files = open_file_store(f"{folder}/files", initial_files)
        self.refused = KeyedTable(
            initial_files.sparkSession,
            f"{folder}/refused",
            "upload_id bigint, path string",
            ["upload_id"],
        )

    def absorb(self, uploads: DataFrame, label: str) -> None:
        """Upsert valid uploads that are newer than the stored version of their path, and record rejected ones."""
        if self.files.has(label):
            return
        is_valid = (F.array_size("records") > self.min_records).eqNullSafe(True)
        validated = materialize(
            parse_files(uploads).select(*uploads.columns, is_valid.alias("is_good"))
        )
        self.refused.upsert(
            validated.filter("NOT is_good").select("upload_id", "path").distinct(),
            label,
        )

        # Initial files have no upload ID, so any valid upload replaces them regardless of its timestamp.
        stored_versions = (
            read_matching_rows(self.files, validated, ["path"])
            .filter(F.col("upload_id").isNotNull())
            .select(
                "path",
                F.struct(F.col("modified_at").alias("pushed_at"), "upload_id").alias(
                    "held"
                ),
            )
        )
        updates = (
            get_latest_uploads(validated.filter("is_good"))
            .join(stored_versions, "path", "left")
            .filter(
                F.col("held").isNull()
                | (F.struct("pushed_at", "upload_id") > F.col("held"))
            )
        )
        self.files.upsert(updates.withColumnRenamed("pushed_at", "modified_at"), label)

    def summary(self) -> DataFrame:
        """Return the stored ``upload_id``, rejection count (``n_refused``) and content hash for each path."""
        stored_files = self.files.read().select(
            "path", "upload_id", sha256("content").alias("content_sha256")
        )
        rejection_counts = (
            self.refused.read().groupBy("path").agg(F.count("*").alias("n_refused"))
        )
        return stored_files.join(rejection_counts, "path", "full").select(
            "path",
            "upload_id",
            F.zeroifnull("n_refused").alias("n_refused"),
            "content_sha256",
        )


def validate_upload_stream(
    uploads: DataFrame, folder: str, trigger_interval: str | None = None
) -> tuple[UploadValidator, StreamingQuery]:
    """Validate each incoming upload and scan it for PII, writing the results to ``folder``."""
    validator = UploadValidator(uploads.sparkSession, folder)
    return validator, start_stream(
        uploads, validator, f"{folder}/checkpoint", trigger_interval
    )


def track_latest_valid_extracts(
    uploads: DataFrame,
    initial_files: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> tuple[LatestValidExtracts, StreamingQuery]:
    """Maintain the latest valid version of each extract in ``folder``, so a bad upload cannot leave a board empty."""
    sink = LatestValidExtracts(folder, initial_files)
    return sink, start_stream(uploads, sink, f"{folder}/checkpoint", trigger_interval)
