"""Read and write folders of individually named files on the executors.

Extracts, pages and manifests are addressed by name, which Spark's built-in file sources do not support:
they generate part-file names on write and skip zero-byte files on read. This module represents a folder
as a DataFrame of each file's relative ``path`` and its ``content``, either whole or in chunks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardpress.sources.byte_ranges import ByteSource
from boardpress.sources.large_files import OpenFile, line_piece
from boardpress.sources.paths import qualify_path
from boardpress.sources.scratch import materialize
from boardpress.sources.task_folder import TaskFolder

Reader = Callable[[OpenFile, dict[str, Any]], Iterable[dict[str, Any]]]
RangeReader = Callable[[OpenFile, int, int], bytes | None]

_BATCH_BYTES = 32 << 20
_FILES_PER_TASK = 1000
_BYTES_PER_TASK = 128 << 20
_LISTING_SCHEMA = "path string, is_folder boolean"


def foreach_batch(df: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    """Call ``action`` on each Arrow batch on the executors. A retried task calls it again."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            action(batch)
        return iter(())

    df.mapInArrow(process_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def write_files(df: DataFrame, folder: str) -> None:
    """Create or overwrite one file per ``path, content`` row, leaving other files unchanged.

    No shuffle is needed, and text is written as UTF-8. Writes are idempotent, so retrying a task
    after executor loss is safe. Use ``ordered_files`` for files too large to fit in one row.
    """
    folder_uri = qualify_path(df.sparkSession, folder)

    def write_batch(batch: pa.RecordBatch) -> None:
        target = TaskFolder(folder_uri)
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target.put(path, [content.as_buffer()])

    foreach_batch(df.select("path", "content"), write_batch)


def scan_files(
    df: DataFrame, folder: str, reader: Reader, schema: str, path_column: str = "path"
) -> DataFrame:
    """Open the file referenced by each row and add the ``schema`` columns produced by ``reader``.

    ``reader`` receives the open file and the row, and yields zero or more results. A missing file
    produces a single all-null result. The folder is never listed. ``df`` is evaluated twice.
    """
    return _scan_partitions(
        dealt_out(df, [path_column], df.count()), folder, reader, schema, path_column
    )


def _scan_partitions(
    df: DataFrame, folder: str, reader: Reader, schema: str, path_column: str
) -> DataFrame:
    folder_uri = qualify_path(df.sparkSession, folder)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)
    output_names = df.columns + result_schema.names

    def read_batch(
        source: TaskFolder, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, dict[str, Any]]]:
        for row_index, row in enumerate(batch.to_pylist()):
            with source.open(row[path_column]) as file:
                yield from (
                    (row_index, result)
                    for result in (reader(file, row) if file else [{}])
                )

    def append_columns(
        batch: pa.RecordBatch, results: list[tuple[int, dict[str, Any]]]
    ) -> pa.RecordBatch:
        row_indices, values = map(list, zip(*results))
        result_columns = pa.RecordBatch.from_pylist(values, arrow_schema).columns
        return pa.record_batch(
            batch.take(row_indices).columns + result_columns, output_names
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder_uri)
        for batch in batches:
            buffer, n_bytes = [], 0
            for row_index, result in read_batch(source, batch):
                buffer.append((row_index, result))
                n_bytes += len(result.get("content", b""))
                if n_bytes >= _BATCH_BYTES:
                    yield append_columns(batch, buffer)
                    buffer, n_bytes = [], 0
            if buffer:
                yield append_columns(batch, buffer)

    return df.mapInArrow(scan_partition, StructType([*df.schema, *result_schema]))


def dealt_out(
    df: DataFrame, partition_columns: Sequence[str], n_files: int = 0, n_bytes: int = 0
) -> DataFrame:
    """Repartition ``df``, scaling the partition count with the number and total size of its files."""
    n_partitions = math.ceil(n_files / _FILES_PER_TASK + n_bytes / _BYTES_PER_TASK)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism),
        *partition_columns,
    )


def fetch_files(df: DataFrame, folder: str) -> DataFrame:
    """Add the full ``content`` and ``modified_at`` of the file at each ``path``, or nulls if it is missing."""

    def read_file(file: OpenFile, _: dict[str, Any]) -> list[dict[str, Any]]:
        return [{"content": file.read(0, file.size), "modified_at": file.modified_at}]

    return scan_files(
        df, folder, read_file, "content binary, modified_at timestamp_ntz"
    )


def with_digests(
    df: DataFrame, folder: str, digest_column: str, path_column: str = "path"
) -> DataFrame:
    """Add each file's SHA-256 as ``digest_column``, or null if missing. One task hashes each file in chunks."""

    def compute_digest(file: OpenFile, _: dict[str, Any]) -> list[dict[str, Any]]:
        hasher = hashlib.sha256()
        for chunk in file.chunks():
            hasher.update(chunk)
        return [{digest_column: hasher.hexdigest()}]

    return scan_files(
        df, folder, compute_digest, f"{digest_column} string", path_column
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every file under a folder, or no rows if the folder does not exist.

    The top two levels are listed one at a time to distribute the subfolders across executors.
    """
    folder_uri = qualify_path(spark, folder)

    def list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            source = TaskFolder(folder_uri)
            for batch in batches:
                for path in batch["path"].to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        list(source.entries(path, recursive)), batch.schema
                    )

        return materialize(folders.mapInArrow(list_partition, _LISTING_SCHEMA))

    entries = list_entries(
        spark.range(0, 1, 1, 1).selectExpr("'' AS path", "true AS is_folder"),
        recursive=False,
    )
    for recursive in (False, True):
        if n_folders := entries.where("is_folder").count():
            child_entries = list_entries(
                dealt_out(entries.where("is_folder"), ["path"], n_folders), recursive
            )
            entries = entries.where("NOT is_folder").union(child_entries)
    return entries.where("NOT is_folder").select("path").distinct()


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot a folder as ``path, content, modified_at``, the input schema that all jobs accept."""
    return materialize(
        fetch_files(list_files(spark, folder), folder).where(
            F.col("content").isNotNull()
        )
    )


def open_files(
    paths_df: DataFrame, folder: str, range_reader: RangeReader = OpenFile.read
) -> ByteSource:
    """Return a ``ByteSource`` for the files in ``paths_df`` that exist. Each ``path`` must be unique.

    Other columns are preserved. Fetching from a file replaced after this call raises an error, so no job
    mixes two versions. ``range_reader`` returns the content of a byte range, or None to skip the range.
    """

    def read_metadata(file: OpenFile, _: dict[str, Any]) -> list[dict[str, Any]]:
        return [{"size": file.size, "version": _file_version(file)}]

    def read_range(
        file: OpenFile, byte_range: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        if _file_version(file) != byte_range["version"]:
            yield {}
        elif (
            content := range_reader(file, byte_range["start"], byte_range["stop"])
        ) is not None:
            yield {"content": content}

    files = materialize(
        scan_files(paths_df, folder, read_metadata, "size long, version string").dropna(
            subset="size"
        )
    )
    n_files, n_bytes, max_file_size = (
        files.agg(F.count("*"), F.sum("size"), F.max("size")).fillna(0).first()
    )

    def fetch_ranges(ranges_df: DataFrame) -> DataFrame:
        partitioned_df = dealt_out(ranges_df, ["path", "start"], n_files, n_bytes)
        replaced_error = F.raise_error(
            F.concat(F.lit("Replaced while it was being read: "), "path")
        )
        content_df = _scan_partitions(
            partitioned_df, folder, read_range, "content binary", "path"
        )
        return content_df.withColumn("content", F.coalesce("content", replaced_error))

    return ByteSource(files, max_file_size, fetch_ranges)


def read_in_pieces(paths_df: DataFrame, folder: str) -> DataFrame:
    """Snapshot the existing files in ``paths_df`` for a build, as ``path, offset, content, is_utf8``.

    Files of any size are read in parallel as line-aligned chunks (see ``line_piece``), and ``is_utf8``
    applies to the whole file. A build scans its files twice; the snapshot guarantees that the
    published bytes match the validated bytes even if the folder changes between scans.
    """
    source = open_files(paths_df.select("path").distinct(), folder, line_piece)
    content_df = source.fetch(source.ranges()).select(
        "path", F.col("start").alias("offset"), "content"
    )
    chunks = materialize(
        content_df.withColumn(
            "is_utf8", F.is_valid_utf8(F.col("content").cast("string"))
        )
    )
    non_utf8_files = materialize(
        chunks.where("NOT is_utf8").select("path", "is_utf8").distinct()
    )
    return (
        chunks.drop("is_utf8")
        .join(non_utf8_files, "path", "left")
        .fillna({"is_utf8": True})
    )


def _file_version(file: OpenFile) -> str:
    return f"{file.size} {file.modified_at}"
