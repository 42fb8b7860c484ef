"""Exact deduplication against a persistent digest index, using only DataFrame operations."""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpress.llm.tables import (
    document_key,
    select_kept_documents,
    stage,
    sanitize_text,
)
from boardpress.session import temporary_settings
from boardpress.sources import paths

# Salting spreads the duplicates of one text across at most this many tasks.
_NUM_SALTS = 1024
_BUCKET_LAYOUT_PREFIX = "buckets-"


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


class DigestIndex:
    """A persistent index that maps the SHA-256 of each text to the ID of the document kept for it.

    The index is a Parquet table under ``folder``, bucketed and sorted by digest. Each batch is checked
    against it with a sort-merge anti-join, which shuffles only the batch's digests and never the index.
    New digests are appended. The number of buckets is fixed when the folder is first used and defaults
    to the session's shuffle partition count. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        self.spark = spark
        layout_dirs = [
            name
            for name in paths.list_child_names(spark, folder)
            if name.startswith(_BUCKET_LAYOUT_PREFIX)
        ]
        requested_buckets = n_buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.n_buckets = int(
            layout_dirs[0].removeprefix(_BUCKET_LAYOUT_PREFIX)
            if layout_dirs
            else requested_buckets
        )
        location = paths.qualify_path(
            spark, f"{folder}/{_BUCKET_LAYOUT_PREFIX}{self.n_buckets}"
        )
        file_system, path = paths.resolve(spark, location)
        file_system.mkdirs(path)
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.n_buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        spark.catalog.refreshTable(self._table)

    def entries(self) -> DataFrame:
        """Return the index entries as ``digest, keep_id``."""
        return self.spark.table(self._table)

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._bucketed(digests).join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

        Texts are duplicates if they are identical after ASCII lowercasing; null and empty texts form
        one group. A text indexed in an earlier batch retains its existing ``keep_id``. For a new
        text, the row with the largest ID is kept, and a null ID ranks lowest.
        ``group_size`` counts the rows in this batch, including identical rows, and all identical copies
        of a kept row are marked as kept. Adding a batch again changes neither the index nor the result,
        so an interrupted run can safely be restarted. Texts are hashed in full regardless of length.
        """
        hex_digest = F.lower(F.hex("digest")).alias("text_sha256")
        return self._verdicts(docs).select(
            "key.doc_id", "keep_id", "group_size", "kept", hex_digest
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch as ``add`` does and return the kept rows, one per distinct text."""
        flagged = stage(self._verdicts(docs).select("key", "digest", "kept"))
        # Rows with the same ID may still differ in case. Break ties by the smallest text hash.
        min_hashes = stage(
            flagged.filter("kept")
            .groupBy("digest")
            .agg(F.min("key.text_hash").alias("winner"))
        )
        is_kept = F.col("kept") & F.col("key.text_hash").eqNullSafe(F.col("winner"))
        return select_kept_documents(
            docs, flagged.join(min_hashes, "digest", "left").withColumn("kept", is_kept)
        )

    def compacted_into(self, folder: str, n_buckets: int | None = None) -> DigestIndex:
        """Compact the index into an unused folder, with one sorted file per bucket instead of one per bucket and batch.

        Also use this to increase the bucket count as the index grows. The caller must remove the old folder.
        """
        if paths.list_child_names(self.spark, folder):
            raise ValueError(f"The folder is already in use: {folder}")
        compacted = DigestIndex(self.spark, folder, n_buckets or self.n_buckets)
        with temporary_settings(
            self.spark, {"spark.sql.sources.bucketing.enabled": "false"}
        ):
            compacted._bucketed(self.entries()).write.insertInto(compacted._table)
        return compacted

    def close(self) -> None:
        """Drop the index table from the session catalog. Its files and previously returned results remain valid."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "digest")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        digests = stage(
            docs.select(
                document_key().alias("key"),
                F.unhex(F.sha2(fold_ascii_case(sanitize_text()), 256)).alias("digest"),
                (F.spark_partition_id() % _NUM_SALTS).alias("salt"),
            )
        )
        # Materialize so that Spark cannot push the anti-join below the aggregate and join every duplicate row.
        agg_exprs = F.count("*").alias("n"), F.max("key.doc_id").alias("last")
        partial_aggs = stage(digests.groupBy("digest", "salt").agg(*agg_exprs))
        self.unseen(
            partial_aggs.groupBy("digest").agg(F.max("last").alias("keep_id"))
        ).write.insertInto(self._table)

        groups = self._bucketed(partial_aggs).withColumn(
            "group_size", F.sum("n").over(Window.partitionBy("digest"))
        )
        joined = digests.join(
            groups.join(self.entries().hint("merge"), "digest"), ["digest", "salt"]
        )
        return joined.withColumn(
            "kept", F.col("key.doc_id").eqNullSafe(F.col("keep_id"))
        )
