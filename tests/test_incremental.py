"""Tests for incrementally loaded tables: shuffle cost per batch and correctness across batches."""

from datetime import datetime

import pytest

from boardpress.jobs.history import MetricHistory
from boardpress.jobs.incremental import (
    StoredFirstOrders,
    StoredGrowthStates,
    StoredScorecard,
)
from boardpress.operators import skew
from boardpress.session import temporary_settings
from tests.support.odd_tables import HEADER
from tests.support.plan_shapes import measuring
from tests.support.tables import assert_same_rows, create_df


def orders(spark, start, stop, n_customers):
    timestamp_expr = "timestampadd(DAY, id % 50, TIMESTAMP_NTZ '2026-01-01')"
    return spark.range(start, stop, 1, 2).selectExpr(
        "id AS order_id",
        f"id % {n_customers} AS user_id",
        "'standard' AS segment",
        f"{timestamp_expr} AS ordered_at",
        f"{timestamp_expr} AS received_at",
        "cast(1 AS decimal(18,2)) AS amount",
    )


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "kind", [StoredScorecard, StoredGrowthStates, StoredFirstOrders]
)
def test_incremental_load_shuffle_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, kind, broadcast_limit
):
    def create_batch(*order_args):
        orders_df = orders(spark, *order_args)
        return (
            kind.events(create_df(spark, [], "signups"), orders_df)
            if kind is StoredFirstOrders
            else orders_df
        )

    def count_shuffled_records(n_history_rows):
        table = kind(spark, str(tmp_path / str(n_history_rows)))
        table.absorb(create_batch(0, n_history_rows, n_history_rows), "history")
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), measuring(spark) as metrics:
            table.absorb(create_batch(100_000, 100_300, 200), "batch")
        return metrics.n_shuffled

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    assert 300 < count_shuffled_records(20_000) < 1.1 * count_shuffled_records(2_000)


def test_late_upload_renumbers_versions_and_replay_is_idempotent(spark, tmp_path):
    def make_csv(value):
        return f"{HEADER}2026-01-01,a,visits,{value}\n".encode()

    def at_hour(hour):
        return datetime(2026, 9, 1, hour)

    files_df = create_df(
        spark,
        [("f", make_csv(1), at_hour(9)), ("untouched", make_csv(7), at_hour(0))],
        "extract_files",
    )
    uploads = [
        (1, "f", make_csv("1.00"), at_hour(2)),
        (2, "f", None, at_hour(3)),
        (3, "f", make_csv(5), at_hour(1)),
    ]
    history = MetricHistory(str(tmp_path), files_df)
    for batch_id, batch in (
        ("first", uploads[:2]),
        ("late", uploads[1:]),
        ("again", uploads),
    ):
        history.absorb(create_df(spark, batch, "extract_uploads"), batch_id)
    assert_same_rows(
        history.read().drop("period", "segment", "metric"),
        [
            ("f", 0, 1, at_hour(9), at_hour(1), "revised"),
            ("f", 1, 5, at_hour(1), at_hour(2), "revised"),
            ("f", 2, 1, at_hour(2), at_hour(3), "removed"),
            ("untouched", 0, 7, at_hour(0), None, None),
        ],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/figures/*").filter("path = 'untouched'").count()
        == 1
    )
