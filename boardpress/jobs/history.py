"""Track the history of every metric value in the data folder, which pushes would otherwise overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.text import byte_size
from boardpress.jobs.incremental import read_matching_rows
from boardpress.operators.extracts.metric_rows import (
    estimate_record_count,
    typed_records,
)
from boardpress.operators.skew import repartition_by_size, with_lag
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import AppendLog, DatasetTable

_METRIC_KEY = ["path", "period", "segment", "metric"]
_VERSIONS_SCHEMA = (
    "path string, upload_id bigint, content binary, valid_from timestamp_ntz"
)
_HISTORY_SCHEMA = (
    "path string, period date, segment string, metric string, from_version bigint, value decimal(18,2),"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, ended_by string"
)


class MetricHistory:
    """An SCD Type 2 table of metric values and their validity intervals.

    Version 0 of a path is its file in ``initial_files_df``, and its uploads are numbered in push
    order. Each row covers consecutive versions in which a metric has the same value, and
    ``ended_by`` records whether the next version ``revised`` or ``removed`` it. All file versions
    are also retained, because a late-arriving upload renumbers the versions after it.
    """

    def __init__(self, folder: str, initial_files_df: DataFrame):
        spark = initial_files_df.sparkSession
        self._versions = AppendLog(spark, f"{folder}/versions", _VERSIONS_SCHEMA)
        self._table = DatasetTable(
            spark, f"{folder}/figures", _HISTORY_SCHEMA, ["path"]
        )
        if not self._table.has("initial"):
            seed_df = initial_files_df.withColumns(
                {"upload_id": F.lit(None), "valid_from": F.col("modified_at")}
            )
            self._table.upsert(
                build_history_rows(self._versions.append(seed_df, "initial")), "initial"
            )

    def read(self) -> DataFrame:
        """Return the history table."""
        return self._table.read()

    def absorb(self, uploads_df: DataFrame, label: str) -> None:
        """Merge uploads, rewriting only the rows for their paths. Previously merged uploads are ignored."""
        if self._table.has(label):
            return
        existing_df = read_matching_rows(
            self._versions, uploads_df, ["upload_id"], before=label
        )
        new_uploads_df = uploads_df.dropDuplicates(["upload_id"]).join(
            existing_df, "upload_id", "left_anti"
        )
        appended_df = self._versions.append(
            new_uploads_df.withColumnRenamed("pushed_at", "valid_from"), label
        )
        self._table.upsert(
            build_history_rows(
                read_matching_rows(self._versions, appended_df, ["path"])
            ),
            label,
        )


def build_history_rows(versions_df: DataFrame) -> DataFrame:
    """Build the history rows for each path in ``versions_df``, which must contain all versions of those paths."""
    keyed_df = versions_df.withColumn("identity", F.struct("path", "upload_id"))
    numbered_df = materialize(_numbered(keyed_df.drop("content")))
    successors_df = numbered_df.select(
        "path",
        (F.col("version") - 1).alias("version"),
        F.col("version").alias("next_version"),
    )
    linked_df = numbered_df.join(
        successors_df.filter("version >= 0"), ["path", "version"], "left"
    )
    files_df = keyed_df.join(
        linked_df.select("identity", "version", "next_version"), "identity"
    )
    n_records = estimate_record_count(versions_df, byte_size("content"))
    records_df = typed_records(
        repartition_by_size(files_df, ["path", "version"], n_records),
        ["path", "version", "next_version"],
    )
    # Emit each record as the current value of its own version and the previous value of the next version, if any.
    exploded_df = records_df.filter(
        "status = 'ok' AND segment IS NOT NULL AND metric IS NOT NULL"
    ).select(
        "*",
        F.posexplode(F.array("version", "next_version")).alias("age", "from_version"),
    )
    exploded_df = repartition_by_size(
        exploded_df.dropna(subset="from_version"), ["path", "from_version"], n_records
    )
    current_record_no, previous_record_no = (
        F.when(F.col("age") == age, F.col("record_no")) for age in (0, 1)
    )
    comparison_df = exploded_df.groupBy(*_METRIC_KEY, "from_version").agg(
        F.max(current_record_no).isNotNull().alias("is_held"),
        F.max_by("value", current_record_no).alias("value"),
        F.max(previous_record_no).isNotNull().alias("was_held"),
        F.max_by("value", previous_record_no).alias("old_value"),
    )
    version_times_df = numbered_df.select(
        "path", F.col("version").alias("from_version"), "valid_from"
    )
    changes_df = materialize(
        comparison_df.filter("is_held != was_held OR NOT value <=> old_value")
        .join(version_times_df, ["path", "from_version"])
        .withColumns(
            {
                "backwards": -F.col("from_version"),
                "change": F.struct("is_held", "valid_from"),
            }
        )
    )
    intervals_df = with_lag(
        changes_df,
        _METRIC_KEY,
        "backwards",
        F.shiftright("backwards", 12),
        "change",
        "following",
    )
    ended_by = F.when(F.col("following.is_held"), "revised").when(
        ~F.col("following.is_held"), "removed"
    )
    return intervals_df.filter("is_held").withColumns(
        {"valid_to": F.col("following.valid_from"), "ended_by": ended_by}
    )


def _numbered(versions_df: DataFrame) -> DataFrame:
    """Add a ``version`` number within each path. Ranking is partitioned by hour to avoid skew on hot paths."""
    is_upload = F.col("upload_id").isNotNull()
    epoch_hour = F.unix_date(F.to_date("valid_from")) * 24 + F.hour("valid_from")
    uploads_df = versions_df.filter(is_upload).withColumn("hour", epoch_hour)
    running_count = F.sum(F.count("*")).over(Window.partitionBy("path").orderBy("hour"))
    offsets_df = uploads_df.groupBy("path", "hour").agg(
        (running_count - F.count("*")).alias("n_earlier")
    )
    rank_in_hour = F.row_number().over(
        Window.partitionBy("path", "hour").orderBy("valid_from", "upload_id")
    )
    numbered_df = uploads_df.join(offsets_df, ["path", "hour"]).withColumn(
        "version", F.col("n_earlier") + rank_in_hour
    )
    initial_df = versions_df.filter(~is_upload).withColumn(
        "version", F.lit(0).cast("long")
    )
    return initial_df.unionByName(numbered_df.select(*initial_df.columns))
