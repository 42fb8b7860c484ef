"""Helpers for building document keys, staging intermediate tables and applying filter decisions."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.operators.skew import broadcast_if_small, sparse_join
from boardpress.session import temporary_settings
from boardpress.sources.scratch import materialize

_STAGE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_FREQUENT_MAX_BYTES = 32


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def document_key() -> Column:
    """Return a composite key that distinguishes documents even when their IDs are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each document's ``key`` and sanitised ``text``."""
    return docs.select(document_key().alias("key"), sanitize_text().alias("text"))


def pack_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def staging(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which actions split skewed join partitions and clean up shuffle files on completion."""
    return temporary_settings(spark, _STAGE_SETTINGS)


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, splitting skewed join partitions and cleaning up shuffle files."""
    with staging(df.sparkSession):
        return materialize(df)


def stage_lookup(df: DataFrame) -> DataFrame:
    """Stage the smaller side of a join.

    The result is broadcast if it is small enough. Otherwise it gets its own shuffle, which lets
    adaptive query execution split partitions that are skewed on the other side of the join.
    """
    return broadcast_if_small(stage(df))


def collect_most_frequent(
    vocabulary: DataFrame, word_column: str, limit: int
) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words, using a ``uses`` histogram with 4 bins per doubling."""
    short_words = vocabulary.filter(F.octet_length(word_column) <= _FREQUENT_MAX_BYTES)
    binned = short_words.withColumn("grade", F.floor(4 * F.log2("uses")))
    min_bin, cumulative_count = float("inf"), 0
    for bin_index, count in sorted(
        binned.groupBy("grade").count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            min_bin = bin_index
    return binned.filter(F.col("grade") >= min_bin).drop("grade").toArrow()


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``decisions`` (``key, kept``, one row per input row) and deduplicate by document key."""
    per_document = decisions.groupBy("key").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicated = stage(
        per_document.filter("NOT kept OR n_rows > 1").drop("n_rows")
    )
    keyed_docs = pack_rows(docs, document_key().alias("key"))
    unique_docs = sparse_join(
        keyed_docs, dropped_or_duplicated, "key", "left_anti"
    ).select("row.*")
    if dropped_or_duplicated.filter("kept").isEmpty():
        return unique_docs
    duplicates = sparse_join(
        keyed_docs, dropped_or_duplicated.filter("kept"), "key", "left_semi"
    )
    deduplicated = duplicates.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
