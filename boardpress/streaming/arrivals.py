"""Stream a table's new rows from Parquet files in a landing folder."""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boardpress.sources import paths
from boardpress.sources.scratch import short_lived_scratch
from boardpress.sources.warehouse import SCHEMAS, Warehouse

# Cap the micro-batch size so retries stay cheap regardless of the backlog.
MAX_FILES_PER_BATCH = 1000

_REPLAY_FILES_PER_BATCH = 4


class IncrementalSink(Protocol):
    """An idempotent sink that applies batches incrementally, processing each batch label only once."""

    def absorb(self, batch_df: DataFrame, label: str, /) -> None: ...


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files landing in ``folder`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def replay_table(
    warehouse: Warehouse, table_name: str, folder: str, n_batches: int = 3
) -> DataFrame:
    """Copy a table to a new landing ``folder`` and read it as a stream, e.g. for a backfill.

    The stream has about ``n_batches`` micro-batches, or more if they would exceed ``MAX_FILES_PER_BATCH``.
    """
    df = warehouse.table(table_name)
    rows_per_file = math.ceil(df.count() / (n_batches * _REPLAY_FILES_PER_BATCH))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    n_files, _ = paths.get_disk_usage(warehouse.spark, folder)
    files_per_batch = min(max(math.ceil(n_files / n_batches), 1), MAX_FILES_PER_BATCH)
    return read_file_stream(warehouse.spark, folder, table_name, files_per_batch)


def start_stream(
    stream_df: DataFrame,
    sink: IncrementalSink,
    checkpoint_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to ``sink``.

    By default the query processes the available data and stops; set ``trigger_interval`` (e.g. ``"5 minutes"``)
    to keep it running. The checkpoint folder is tied to its sink: retain or delete them together.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            sink.absorb(batch_df, f"batch-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder)
        .trigger(**trigger)
        .start()
    )
