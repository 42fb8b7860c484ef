"""Tests for stored tables: upserts, idempotency, write failures and compaction."""

import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from boardpress.sources import paths, stores
from boardpress.sources.stores import (
    AppendLog,
    ConcurrentUpdateError,
    DatasetTable,
    KeyedTable,
)
from tests.support.tables import assert_same_rows, create_df, collect_tuples

SCHEMA = "k string, v int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"])


def test_new_table_is_empty(table):
    assert table.read().columns == ["k", "v"]
    assert table.read().isEmpty()


def test_upsert_and_delete_support_null_keys(spark, table):
    table.upsert(create_df(spark, [("a", 1), ("b", 1), (None, 1)], SCHEMA))
    table.upsert(
        create_df(spark, [("b", None), (None, 2), ("c", 2)], SCHEMA),
        delete_where=F.col("v").isNull(),
    )
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("c", 2)])


def test_upsert_is_idempotent_per_label_and_supports_time_travel(spark, table):
    for label, value in [("one", 1), ("two", 2), ("one", 3)]:
        table.upsert(create_df(spark, [("a", value)], SCHEMA), label)
    assert collect_tuples(table.read()) == [("a", 2)]
    assert collect_tuples(table.read(before="two")) == [("a", 1)]
    assert collect_tuples(table.read(before="one")) == []
    with pytest.raises(ValueError, match="label"):
        table.upsert(table.read(), "../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.upsert(create_df(spark, [("0", 0)], SCHEMA))
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "string(id) AS k", "if(id < 7, 1, raise_error('lost')) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, "load")
    assert collect_tuples(table.read()) == [("0", 0)]
    table.upsert(create_df(spark, [("0", 5)], SCHEMA), "load")
    assert collect_tuples(table.read()) == [("0", 5)]


def test_exactly_one_concurrent_writer_claims_each_path(spark, tmp_path):
    barrier = Barrier(6)

    def claim_all(owner):
        return [
            barrier.wait() >= 0 and paths.claim(spark, f"{tmp_path}/{i}", owner)
            for i in range(20)
        ]

    with ThreadPoolExecutor(barrier.parties) as pool:
        assert [sum(results) for results in zip(*pool.map(claim_all, "abcdef"))] == [
            1
        ] * 20


def test_one_of_two_concurrent_upserts_fails_without_orphaned_data(
    spark, table, monkeypatch
):
    barrier, original_claim = Barrier(2), paths.claim
    monkeypatch.setattr(
        paths, "claim", lambda *args: barrier.wait(60) >= 0 and original_claim(*args)
    )
    writers = {key: KeyedTable(spark, table.folder, SCHEMA, ["k"]) for key in "ab"}
    with ThreadPoolExecutor(2) as pool:
        futures = {
            key: pool.submit(writer.upsert, create_df(spark, [(key, 1)], SCHEMA))
            for key, writer in writers.items()
        }
    winner, loser = sorted(
        futures, key=lambda key: futures[key].exception() is not None
    )
    assert futures[winner].exception() is None and isinstance(
        futures[loser].exception(), ConcurrentUpdateError
    )
    assert (
        collect_tuples(table.read())
        == collect_tuples(spark.read.parquet(f"{table.folder}/v*").select("k", "v"))
        == [(winner, 1)]
    )


def test_crash_after_claim_preserves_update_and_does_not_block_writers(
    spark, table, monkeypatch
):
    original_claim = paths.claim
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(paths, "claim", lambda *args: original_claim(*args) / 0)
        table.upsert(create_df(spark, [("a", 1)], SCHEMA), "stopped")
    table.upsert(create_df(spark, [("b", 2)], SCHEMA))
    table.upsert(create_df(spark, [("a", 3)], SCHEMA), "stopped")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_dataset_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = DatasetTable(spark, str(tmp_path), SCHEMA, ["k"])
    for rows in (
        [("a", 1), ("a", 2), ("b", 1)],
        [("a", 3), ("c", 1), ("c", 1)],
        [("a", 4), ("a", 5)],
    ):
        table.upsert(create_df(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [("a", 4), ("a", 5), ("b", 1), ("c", 1), ("c", 1)])


def _count_folders_read(table):
    return len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()})


def test_compaction_preserves_rows_and_limits_folders_read(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "FOLD_AFTER", 2)
    log = AppendLog(spark, str(tmp_path / "log"), SCHEMA)
    rng, latest_by_key, history = random.Random(1), {}, []
    for batch_id in range(11):
        rows = [
            (key, rng.choice([batch_id, batch_id, None]))
            for key in rng.sample("abcdef", 3)
        ]
        table.upsert(
            create_df(spark, rows, SCHEMA),
            str(batch_id),
            delete_where=F.col("v").isNull(),
        )
        assert_same_rows(
            log.append(create_df(spark, rows, SCHEMA), str(batch_id)), rows
        )
        latest_by_key |= rows
        history += rows
    expected = [
        (key, value) for key, value in latest_by_key.items() if value is not None
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(log.read(), history)
    assert_same_rows(log.read(before="6"), history[:18])
    assert _count_folders_read(table) <= 4
    table.compact()
    assert _count_folders_read(table) == 1
    assert_same_rows(table.read(), expected)
    assert table.has("3")
