"""Helpers for running Python code in Spark tasks with bounded memory."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boardpress.llm.tables import staging

T = TypeVar("T")

SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 512
_BLOCK_VALUES = 1 << 14


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a bounded-size object that is built once per Python worker and cached across tasks."""
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "built" not in cache.value:
            _release_memory()
            cache.value["built"] = pickle.loads(cache.value["recipe"])()
        return cache.value["built"]

    return get_or_create


def _release_memory() -> None:
    """Release memory left over from earlier jobs so that models do not accumulate in a reused worker."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``column`` data each."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        starts = find_run_starts((np.cumsum(lengths) - lengths) // target_bytes)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of rows within a batch that share the same integer key."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        starts = find_run_starts(keys)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield int(keys[start]), batch.slice(start, stop - start)


def map_rows(
    df: DataFrame,
    partition_func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``partition_func`` as tuples. Intended for expensive per-row work.

    Rows are transferred as Arrow batches, and only a few are held as Python objects at a time.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _ROWS_PER_BATCH)
                    )
                )

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), arrow_schema)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_size = [], 0
        for result in partition_func(iter_rows(batches)):
            results.append(result)
            buffered_size += sum(
                len(value) for value in result if hasattr(value, "__len__")
            )
            if buffered_size >= SLICE_BYTES or len(results) >= _ROWS_PER_BATCH:
                yield to_record_batch(results)
                results, buffered_size = [], 0
        if results:
            yield to_record_batch(results)

    return df.mapInArrow(process_partition, schema)


def sum_arrays_by_key(
    df: DataFrame,
    partition_func: Callable[[Iterable[pa.RecordBatch]], dict[int, np.ndarray]],
    dtype: type,
) -> dict[int, np.ndarray]:
    """Sum by key the arrays that ``partition_func`` produces for each partition, returning flattened arrays.

    Arrays are shuffled in blocks and summed incrementally, so only the totals are collected to the driver.
    The caller must bound their size.
    """

    def split_into_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, array in partition_func(batches).items():
            starts = range(0, array.size, _BLOCK_VALUES)
            blocks = [
                array.ravel()[start : start + _BLOCK_VALUES].tobytes()
                for start in starts
            ]
            yield pa.record_batch(
                {"key": [key] * len(starts), "start": list(starts), "block": blocks}
            )

    def sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, start, block in zip(
                batch["key"].to_pylist(), batch["start"].to_pylist(), batch["block"]
            ):
                sums[key, start] = sums.get((key, start), 0) + np.frombuffer(
                    block.as_buffer(), dtype
                ).astype(float)
        for (key, start), block in sums.items():
            yield pa.record_batch(
                {
                    "key": [key],
                    "start": [start],
                    "block": [block.astype(dtype).tobytes()],
                }
            )

    schema = "key long, start long, block binary"
    buffers = {}
    with staging(df.sparkSession):
        sums = (
            df.mapInArrow(split_into_blocks, schema)
            .repartition("key", "start")
            .mapInArrow(sum_blocks, schema)
            .toArrow()
        )
    for row in sums.sort_by("start").to_pylist():
        buffers.setdefault(row["key"], bytearray()).extend(row["block"])
    return {key: np.frombuffer(buffer, dtype) for key, buffer in buffers.items()}


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``j < counts[i]``, in order, as two parallel arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )
