"""Skew-resistant joins and window operations for data with hot keys.

Adaptive query execution (AQE) splits the skewed partitions of a regular join. It cannot help with a
window, a join directly back onto an aggregate, or a join with a small input but a large output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpress.session import temporary_settings
from boardpress.sources.scratch import materialize

# Target number of narrow rows per aggregation or sort task.
ROWS_PER_TASK = 1 << 18
# Maximum number of salt buckets, and therefore tasks, per hot key.
MAX_SALTS = 1024
# Maximum number of salted keys, which bounds the broadcast key list. Every other key
# holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
# Target number of narrow rows per salt bucket of a hot key.
LOOKUPS_PER_SALT = 1 << 18
# Broadcast threshold for a table's measured size. Larger tables use a shuffle join.
MAX_BROADCAST_BYTES = 32 << 20
# Maximum size of a broadcast Bloom filter. With 16 million keys, the false positive rate is 3%.
MAX_BLOOM_WORDS = 1 << 21
# With this many keys per word, a Bloom filter's false positive rate exceeds 50%.
_KEYS_PER_FULL_WORD = 32
# Hash table overhead per row, on top of the row's text.
_BYTES_PER_ROW = 32
# Estimated sizes of a compressed narrow row in a shuffle and of a full row in a Parquet file.
_SHUFFLED_ROW_BYTES, _STORED_ROW_BYTES = 16, 32


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions needed for ``n_rows`` rows, with at least one per core."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def repartition_by_size(
    rows: DataFrame, key: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition by ``key``, sizing partitions by row count, ahead of an aggregation, join or window on it.

    By default Spark takes the partition count from the session and coalesces by compressed size, so memory per
    task would grow with the table. Input that fits in one task is returned unchanged. Omitting ``n_rows``
    triggers a count.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    return (
        rows.repartition(estimate_num_partitions(rows.sparkSession, n_rows), *key)
        if n_rows > ROWS_PER_TASK
        else rows
    )


def sized_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily tune partition settings for ``n_rows`` rows, for SQL that cannot use ``repartition_by_size``."""
    if n_rows <= ROWS_PER_TASK:
        return nullcontext()
    n_partitions = max(
        estimate_num_partitions(spark, n_rows),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    settings = {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
        ),
        "spark.sql.files.maxPartitionBytes": str(ROWS_PER_TASK * _STORED_ROW_BYTES),
    }
    return temporary_settings(spark, settings)


def salted_join(
    many: DataFrame,
    wide_rows: DataFrame,
    key: str,
    salt_by: Sequence[str],
    rows_per_salt: int = 256,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join narrow rows to wide ones, such as board sources to file contents, salting the hot keys.

    Hot keys in ``many`` are split into salt buckets by a hash of ``salt_by``, and only the
    ``wide_rows`` with those keys are replicated to each bucket. ``many`` is read twice.
    """
    salt_counts = many.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_n_salts")
    )
    hot_key_rows = (
        salt_counts.filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"))
        .head(MAX_HOT_KEYS)
    )
    if not hot_key_rows:
        return many.join(wide_rows, key, how)
    hot_keys = F.broadcast(
        many.sparkSession.createDataFrame(hot_key_rows, salt_counts.schema)
    )
    n_salts = F.least(F.coalesce("_n_salts", F.lit(1)), F.lit(MAX_SALTS))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_n_salts")
        )

    salted = add_salt(many, F.pmod(F.xxhash64(*salt_by), n_salts))
    replicated = add_salt(wide_rows, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    # Use a sort-merge join: a broadcast join would leave all replicas of a row in the task that created them.
    return salted.hint("merge").join(replicated, [key, "_salt"], how).drop("_salt")


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: str,
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join to a narrow lookup table with ``salted_join``, avoiding skew regardless of session settings."""
    return salted_join(rows, table, key, [salt_by], LOOKUPS_PER_SALT, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Measure ``rows`` and return whether it is small enough to broadcast."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough. Join results are unaffected."""
    return F.broadcast(table) if fits_broadcast(table) else table


def build_key_filter(
    filter_keys: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose ``key`` is in ``filter_keys`` and shuffles very few unmatched rows.

    A small key set is broadcast. A large one uses a shuffle join, after a Bloom filter of bounded size
    has dropped nearly all unmatched rows. Keys containing a null never match.
    """
    keys = materialize(filter_keys.select(*key).dropna().distinct())
    can_broadcast = fits_broadcast(keys)
    joins = (
        [(F.broadcast(keys), list(key))]
        if can_broadcast
        else [_build_bloom_filter(keys), (keys, list(key))]
    )
    return lambda rows: reduce(
        lambda acc, args: acc.join(*args, "left_semi"), joins, rows
    ).select(*rows.columns)


def sparse_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join wide rows to a materialized table that matches few of them, avoiding a shuffle of the rest.

    A small table is broadcast. For a larger one, a Bloom filter of bounded size is broadcast instead,
    and only the rows that pass it are shuffled; an anti-join then reads ``rows`` twice. Falls back to
    a regular join if the keys would saturate the filter.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)
    if table.count() > _KEYS_PER_FULL_WORD * MAX_BLOOM_WORDS:
        return rows.join(table, key, how)
    bloom = _build_bloom_filter(table.select(key))
    joined = rows.join(*bloom, "left_semi").join(table, key, how)
    return (
        joined.unionByName(rows.join(*bloom, "left_anti"))
        if how == "left_anti"
        else joined
    )


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """Return a Bloom filter as a table of 64-bit words and its join condition. Each key maps to a single word."""
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys.schema)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, 24), F.lit(min(keys.count(), MAX_BLOOM_WORDS))
    )
    mask = F.lit(0)
    for shift in (0, 6, 12, 18):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    words = materialize(
        keys.groupBy(word_index.alias("_word_no")).agg(F.bit_or(mask).alias("_word"))
    )
    return F.broadcast(words), (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )


def filter_by_keys(rows: DataFrame, filter_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``filter_keys``."""
    return build_key_filter(filter_keys, [key])(rows)


def build_lookup_table(rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` into a lookup table for joining to data that may be skewed on that key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and it would
    not reshuffle an aggregate by its grouping key. Returning the key as an aggregate forces that shuffle.
    """
    grouped = rows.groupBy(F.col(key).alias("_key"))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return grouped.agg(F.min(key).alias(key), *agg_exprs).drop("_key")


def with_group_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    salt_by: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, without shuffling a whole group into one partition.

    Each keyword argument is ``name=(function, column)``. The function must be able to merge its own
    partial results, as ``min``, ``max`` and ``sum`` can. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(MAX_SALTS)))
    group_window = Window.partitionBy(*key)
    group_aggregates = salted.groupBy(*key, "_salt").agg(
        *(
            agg_fn(agg_fn(value)).over(group_window).alias(name)
            for name, (agg_fn, value) in aggregates.items()
        )
    )
    return salted.join(group_aggregates, [*key, "_salt"]).drop("_salt")


def materialize_with_row_ids(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Materialize ``rows`` with a monotonically increasing, non-consecutive ``row_no``.

    Numbering follows ``order_by``, or the existing row order if it is empty.
    """
    if order_by:
        # A sort samples its input first, which would compute unmaterialized rows twice.
        rows = materialize(rows)
        if (n_rows := rows.count()) > ROWS_PER_TASK:
            rows = rows.repartitionByRange(
                estimate_num_partitions(rows.sparkSession, n_rows), *order_by
            )
            rows = rows.sortWithinPartitions(*order_by)
        else:
            rows = rows.orderBy(*order_by)
    return materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))


def with_running_totals(
    rows: DataFrame, key: str, position: str, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add ``<name>_before`` (the sum over the group's preceding rows) and ``<name>_total`` for each amount.

    ``position`` must be an integer that is unique within a group. Sums are computed within blocks of
    positions that differ only in their lowest 16 bits and then across those blocks, so with 32-bit
    positions neither window can exceed 65,536 rows. ``rows`` is read twice.
    """
    rows_with_block = rows.withColumn("_block", F.shiftright(position, 16))
    group_window = Window.partitionBy(key)
    preceding_blocks = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(key, "_block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    agg_exprs, running_totals = [], {}
    for name, amount in amounts.items():
        before_col = f"{name}_before"
        agg_exprs.append(F.sum(F.sum(amount)).over(group_window).alias(f"{name}_total"))
        agg_exprs.append(F.sum(F.sum(amount)).over(preceding_blocks).alias(before_col))
        running_totals[before_col] = F.zeroifnull(before_col) + F.zeroifnull(
            F.sum(amount).over(preceding_rows)
        )
    block_totals = rows_with_block.groupBy(key, "_block").agg(*agg_exprs)
    return (
        rows_with_block.join(block_totals, [key, "_block"])
        .withColumns(running_totals)
        .drop("_block")
    )


def with_lag(
    rows: DataFrame,
    key: Sequence[str],
    position: str,
    block: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``lag(value)`` ordered by ``position`` as ``name``, without shuffling a whole group into one partition.

    ``block`` splits a group into contiguous blocks and must be non-decreasing in ``position``. The first
    row of a block takes the last value of the previous block. Rows with a null in their key or block are
    dropped. ``rows`` is read three times.
    """
    block_key = [*key, "_block"]
    rows_with_block = rows.withColumn("_block", block).dropna(subset=block_key)
    n_rows, last_block = rows_with_block.agg(F.count("*"), F.max("_block")).first()
    # Skip the last block: it carries no value forward and is often the only block.
    earlier_rows = repartition_by_size(
        rows_with_block.filter(F.col("_block") < last_block), block_key, n_rows
    )
    last_values = repartition_by_size(
        earlier_rows.groupBy(*block_key).agg(
            F.max_by(value, position).alias("_carried")
        ),
        key,
        n_rows,
    )
    next_block = F.lead("_block").over(Window.partitionBy(*key).orderBy("_block"))
    carried_values = last_values.withColumn(
        "_block", F.coalesce(next_block, F.lit(last_block))
    )

    block_window = Window.partitionBy(*block_key).orderBy(position)
    is_first_in_block = F.row_number().over(block_window) == 1
    previous_value = F.when(is_first_in_block, F.col("_carried")).otherwise(
        F.lag(value).over(block_window)
    )
    joined = repartition_by_size(rows_with_block, block_key, n_rows).join(
        carried_values, block_key, "left"
    )
    return joined.withColumn(name, previous_value).drop("_block", "_carried")
