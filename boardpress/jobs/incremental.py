"""Incrementally maintained metric tables.

Orders may be replayed or arrive arbitrarily late, and none may be dropped. State therefore grows
with the history, so it is stored in Parquet tables sorted by period. A batch reads only the periods
it affects and shuffles only the rows matching its keys, so its cost scales with the batch size
rather than the history. Each table class has ``absorb(df, label)``, which accepts a weekly load or
a micro-batch and is a no-op if that label is already committed. An interrupted batch must be
retried with the same label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import Grain, truncate_to_period
from boardpress.operators.metrics.growth import growth_state
from boardpress.operators.metrics.orders import (
    MONEY,
    exclude_guest_orders,
    segment_label,
    total_money,
    deduplicate_orders,
)
from boardpress.operators.skew import build_key_filter
from boardpress.sources.scratch import materialize
from boardpress.sources.stores import AppendLog, DatasetTable, KeyedTable


def read_matching_rows(
    table: AppendLog,
    batch_df: DataFrame,
    key_cols: Sequence[str],
    before: str | None = None,
    predicate: Column | None = None,
) -> DataFrame:
    """Read the stored rows that match the batch on ``key_cols``. ``predicate`` lets the scan skip other rows."""
    if table.is_blank(before):
        return table.read(before)
    key_filter = build_key_filter(batch_df, key_cols)
    return table.read(
        before,
        only=lambda df: key_filter(df if predicate is None else df.filter(predicate)),
    )


class _OrderStore:
    """A deduplicated log of all orders seen so far, with only the required columns."""

    def __init__(self, spark: SparkSession, folder: str, grain: Grain):
        self.grain = grain
        self._log = AppendLog(
            spark,
            folder,
            "order_id bigint, received_at timestamp_ntz, period date, segment string, user_id bigint,"
            " amount decimal(18,2)",
        )

    def admit(self, orders_df: DataFrame, label: str) -> tuple[DataFrame, Column]:
        """Append a batch's new orders and return them with a predicate for the batch's periods.

        The batch's periods (a small set, bounded by the calendar) and its ``received_at`` range
        are inlined as literals so that scans skip the rest of the log. A replayed order has the
        same ``received_at`` as the original.
        """
        period = truncate_to_period("ordered_at", self.grain).alias("period")
        batch_df = materialize(
            deduplicate_orders(
                orders_df, "received_at", period, segment_label(), "user_id", "amount"
            )
        )
        periods, min_ts, max_ts = batch_df.agg(
            F.collect_set("period"),
            F.min("received_at").cast("string"),
            F.max("received_at").cast("string"),
        ).first()
        period_filter = F.expr(
            "period IN ({})".format(
                ", ".join(f"DATE '{day}'" for day in periods) or "NULL"
            )
        )
        received_filter = F.col("received_at").between(
            *(F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
        )
        existing_df = read_matching_rows(
            self._log, batch_df, ["order_id"], label, period_filter & received_filter
        )
        new_orders_df = batch_df.join(existing_df, "order_id", "left_anti")
        return (
            self._log.append(new_orders_df.sortWithinPartitions("period"), label),
            period_filter,
        )

    def known_customers(
        self, new_orders_df: DataFrame, label: str, period_filter: Column
    ) -> DataFrame:
        """Return the batch's ``period, segment, user_id`` keys seen in earlier batches, without deduplicating."""
        key_cols = ["period", "segment", "user_id"]
        return read_matching_rows(
            self._log, new_orders_df, key_cols, label, period_filter
        ).select(*key_cols)


class StoredScorecard:
    """The scorecard per period and segment, with the ``last_load`` that changed each row."""

    def __init__(self, spark: SparkSession, folder: str, grain: Grain = "month"):
        self._ledger = _OrderStore(spark, f"{folder}/orders", grain)
        self._table = KeyedTable(
            spark,
            f"{folder}/scorecard",
            "period date, segment string, n_customers bigint, n_orders bigint,"
            f" revenue {MONEY}, last_load string",
            ["period", "segment"],
        )

    def read(self) -> DataFrame:
        """Return the scorecard, equivalent to a full recompute over all merged orders."""
        return self._table.read()

    def absorb(self, orders_df: DataFrame, label: str) -> None:
        """Add a batch's new orders to the stored metrics, counting each customer once per period and segment."""
        if self._table.has(label):
            return
        key_cols = self._table.key
        new_orders_df, period_filter = self._ledger.admit(orders_df, label)
        known_customers_df = self._ledger.known_customers(
            new_orders_df, label, period_filter
        )
        is_new = F.col("is_new")
        increments_df = (
            new_orders_df.select(
                *key_cols, "user_id", "amount", F.lit(True).alias("is_new")
            )
            .union(
                known_customers_df.select(
                    *key_cols, "user_id", F.lit(None), F.lit(False)
                )
            )
            .groupBy(*key_cols, "user_id")
            .agg(
                (F.bool_and(is_new) & F.col("user_id").isNotNull())
                .cast("long")
                .alias("n_customers"),
                F.count_if(is_new).alias("n_orders"),
                total_money("amount").alias("revenue"),
                F.bool_or(is_new).alias("is_new"),
            )
        )
        updates_df = (
            increments_df.unionByName(
                self._table.read(only=lambda df: df.filter(period_filter)),
                allowMissingColumns=True,
            )
            .groupBy(*key_cols)
            .agg(
                *(
                    F.sum(metric).alias(metric)
                    for metric in ("n_customers", "n_orders", "revenue")
                ),
                F.bool_or(is_new).alias("is_new"),
            )
            .filter(is_new)
        )
        self._table.upsert(updates_df.withColumn("last_load", F.lit(label)), label)


class StoredGrowthStates:
    """Each customer's active months, labelled ``new``, ``retained`` or ``returning``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = _OrderStore(spark, f"{folder}/orders", "month")
        self._table = KeyedTable(
            spark,
            f"{folder}/states",
            "user_id bigint, period date, n_orders bigint, state string",
            ["user_id", "period"],
        )

    def read(self) -> DataFrame:
        """Return one row per customer and active month, with its latest growth state."""
        return self._table.read()

    def absorb(self, orders_df: DataFrame, label: str) -> None:
        """Add a batch's new orders and update the growth states of the affected months."""
        if self._table.has(label):
            return
        new_orders_df, _ = self._ledger.admit(exclude_guest_orders(orders_df), label)
        existing_df = read_matching_rows(
            self._table, new_orders_df, ["user_id"]
        ).select(
            "user_id",
            "period",
            F.col("n_orders").alias("n_stored"),
            (F.col("state") == "new").alias("was_new"),
            (F.col("state") == "retained").alias("was_retained"),
        )
        monthly_df = (
            new_orders_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("user_id", "period")
            .agg(
                F.count("order_id").alias("n_added"),
                *(
                    F.max(name).alias(name)
                    for name in ("n_stored", "was_new", "was_retained")
                ),
            )
            .withColumns(
                {
                    "n_orders": F.col("n_added") + F.zeroifnull("n_stored"),
                    "state": growth_state(),
                }
            )
        )
        is_changed = "n_added > 0 OR was_new != (state = 'new') OR was_retained != (state = 'retained')"
        self._table.upsert(monthly_df.filter(is_changed), label)


def _get_first_two_orders(events_df: DataFrame, partition_col: Column) -> DataFrame:
    """Return each account's signup and its two earliest orders per value of ``partition_col``.

    Spark also applies this window limit on the map side, so a hot account cannot overload one task.
    """
    window = Window.partitionBy("user_id", F.col("order_id").isNull(), partition_col)
    rank = F.row_number().over(window.orderBy("ordered_at", "order_id"))
    return events_df.withColumn("rank", rank).filter(F.col("rank") <= 2).drop("rank")


class StoredFirstOrders:
    """Each account's first two orders since its signup.

    Only the signup and the candidate orders are stored: the two earliest orders per day while the
    signup date is unknown, and just two in total once it is known.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = DatasetTable(
            spark,
            f"{folder}/accounts",
            "user_id bigint, signup_date date, ordered_at timestamp_ntz, order_id bigint",
            ["user_id"],
        )

    @staticmethod
    def events(signups_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        """Union signups and orders, batch or streaming, into the event schema that ``absorb`` expects."""
        signup_events_df = signups_df.select(
            "user_id", F.to_date("signup_at").alias("signup_date")
        ).dropna()
        order_events_df = exclude_guest_orders(orders_df).select(
            "user_id", "ordered_at", "order_id"
        )
        return signup_events_df.unionByName(order_events_df, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Return one row per signed-up account, with its first two orders and the days to each."""
        order = F.when(
            F.col("order_id").isNotNull(), F.struct("ordered_at", "order_id")
        )
        first_date = F.to_date("first.ordered_at")
        second_date = F.to_date("second.ordered_at")
        return (
            self._table.read()
            .groupBy("user_id")
            .agg(
                F.max("signup_date").alias("signup_date"),
                F.min(order).alias("first"),
                F.nullif(F.max(order), F.min(order)).alias("second"),
            )
            .filter(F.col("signup_date").isNotNull())
            .select(
                "user_id",
                "signup_date",
                F.col("first.order_id").alias("first_order_id"),
                F.col("second.order_id").alias("second_order_id"),
                F.datediff(first_date, "signup_date").alias("days_to_first"),
                F.datediff(second_date, first_date).alias("days_to_second"),
            )
        )

    def absorb(self, events_df: DataFrame, label: str) -> None:
        """Merge signup and order events, which may arrive out of order, and upsert the changed accounts."""
        if self._table.has(label):
            return
        user_window = Window.partitionBy("user_id")
        order_date = F.to_date("ordered_at")
        signup_date = F.col("since")
        incoming_df = materialize(
            _get_first_two_orders(events_df.distinct(), order_date)
        ).withColumn("is_new", F.lit(True))
        existing_df = read_matching_rows(
            self._table, incoming_df, ["user_id"]
        ).withColumn("is_new", F.lit(False))
        eligible_df = (
            incoming_df.unionByName(existing_df)
            .repartition("user_id")
            .groupBy(*events_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .withColumn("since", F.max("signup_date").over(user_window))
            .filter(~(order_date < signup_date).eqNullSafe(True))
        )
        candidates_df = _get_first_two_orders(
            eligible_df, F.when(signup_date.isNull(), order_date)
        )
        changed_df = candidates_df.withColumn(
            "is_changed", F.bool_or("is_new").over(user_window)
        ).filter("is_changed")
        self._table.upsert(changed_df, label)
