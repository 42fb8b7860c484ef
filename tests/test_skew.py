"""Test skew-resistant joins and windows against Spark built-ins, and graph algorithms on known topologies."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boardpress.operators import graph, skew
from boardpress.operators.metrics.accounts import link_accounts, trace_referrals
from boardpress.operators.privacy.exposure import find_accounts_in_files
from boardpress.session import temporary_settings
from tests.support.plan_shapes import measuring, get_physical_plan
from tests.support.tables import (
    assert_same_rows,
    create_files_df,
    create_df,
    collect_tuples,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and positions span the integer range."""
    return spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS key",
        "int(if(id < 3000, id * 20 - 30000, (id - 4500.5) * 1400000)) AS position",
        "nullif(id % 7, 0) AS value",
    )


@pytest.mark.parametrize("max_hot_keys", [1, 1000])
def test_salted_join_matches_standard_join_and_distributes_hot_key(
    spark, rows, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    payload_df = spark.range(80).selectExpr("id % 40 AS key", "id AS payload")
    with temporary_settings(spark, SHUFFLE_JOIN_CONF):
        joined = skew.salted_join(
            rows, payload_df, "key", ["position"], rows_per_salt=50
        )
        assert_same_rows(joined, collect_tuples(rows.join(payload_df, "key")))
        hot_key_counts = (
            joined.filter("key = 0").groupBy(F.spark_partition_id()).count()
        )
        assert max(count for _, count in collect_tuples(hot_key_counts)) < 2000


@pytest.mark.parametrize("limit", [1000, 10])
def test_filter_by_keys_returns_same_rows_with_and_without_broadcast(
    spark, rows, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    filtered = skew.filter_by_keys(
        rows, create_df(spark, [(1,), (1,), (None,)], "key long"), "key"
    )
    assert_same_rows(filtered, collect_tuples(rows.filter("key = 1")))


def test_salted_left_lookup_keeps_unmatched_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "LOOKUPS_PER_SALT", 50)
    lookup_df = spark.range(0, 50, 3).selectExpr("id AS key", "-id AS payload")
    with temporary_settings(spark, SHUFFLE_JOIN_CONF):
        joined = skew.salted_lookup(rows, lookup_df, "key", "position", "left")
        assert_same_rows(joined, collect_tuples(rows.join(lookup_df, "key", "left")))
        assert (
            max(
                dict(
                    collect_tuples(
                        joined.filter("key = 0").groupBy(F.spark_partition_id()).count()
                    )
                ).values()
            )
            < 2000
        )


def test_account_linking_and_referral_tracing_handle_single_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "LOOKUPS_PER_SALT", 10)
    # The email address is synthetic.
    accounts = [
        {"user_id": user_id, "email": "a@example.com", "referrer_id": 1}
        for user_id in range(2, 101)
    ]
    signups = create_df(
        spark,
        [*accounts, {"user_id": 1, "email": "A@example.com", "channel": "ads"}],
        "signups",
    )
    assert_same_rows(
        link_accounts(signups), [(user_id, 1, 100) for user_id in range(1, 101)]
    )
    referrals = trace_referrals(signups).select(
        "user_id", "root_id", "depth", "root_channel"
    )
    assert_same_rows(
        referrals, [(user_id, 1, int(user_id > 1), "ads") for user_id in range(1, 101)]
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(("n_words", "most_shuffled"), [(1000, 400), (1, 6400)])
def test_sparse_join_shuffles_only_bloom_filter_matches(
    spark, rows, monkeypatch, how, n_words, most_shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BLOOM_WORDS", n_words)
    rows = rows.withColumn("position", F.nullif("position", F.lit(20)))
    lookup_df = spark.range(100).selectExpr("int(nullif(id, 7) * 60) AS position", "id")
    with temporary_settings(spark, SHUFFLE_JOIN_CONF), measuring(spark) as stats:
        actual = collect_tuples(skew.sparse_join(rows, lookup_df, "position", how))
    assert_same_rows(rows.join(lookup_df, "position", how), actual)
    assert stats.n_shuffled < most_shuffled


def test_hot_contact_matches_are_distributed_across_partitions(spark):
    # The phone number is synthetic.
    files = create_files_df(
        spark, {f"{i}.csv": "memo\n010-1234-5678" for i in range(400)}
    )
    signups = create_df(
        spark,
        [{"user_id": user_id, "phone": "01012345678"} for user_id in range(300)],
        "signups",
    )
    with temporary_settings(spark, SHUFFLE_JOIN_CONF):
        partition_sizes = dict(
            collect_tuples(
                find_accounts_in_files(files, signups)
                .groupBy(F.spark_partition_id())
                .count()
            )
        ).values()
    assert (
        sum(partition_sizes) == 400 * 300
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_aqe_splits_skewed_partition_in_lookup_join(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with temporary_settings(spark, SHUFFLE_JOIN_CONF | skew_join_conf):
        joined = df.join(skew.build_lookup_table(df, "key", n=F.count("*")), "key")
        assert Counter(row.n for row in joined.collect()) == {
            1: 100_000,
            100_000: 100_000,
        }
        assert "skew=true" in get_physical_plan(joined)


def test_group_aggregates_match_window_functions(rows):
    key_window = Window.partitionBy("key")
    expected = rows.select(
        "*", F.min("position").over(key_window), F.sum("value").over(key_window)
    )
    actual = skew.with_group_aggregates(
        rows, ["key"], "position", low=(F.min, "position"), total=(F.sum, "value")
    )
    assert_same_rows(actual, collect_tuples(expected))


def test_running_totals_match_window_functions(rows):
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = rows.select(
        "*",
        F.sum("value").over(key_window),
        F.zeroifnull(F.sum("value").over(preceding_window)),
    )
    assert_same_rows(
        skew.with_running_totals(rows, "key", "position", {"v": F.col("value")}),
        collect_tuples(expected),
    )


def test_with_lag_matches_window_lag_including_nulls(rows):
    expected = rows.select(
        "*", F.lag("value").over(Window.partitionBy("key").orderBy("position"))
    )
    actual = skew.with_lag(
        rows, ["key"], "position", F.shiftright("position", 10), "value", "previous"
    )
    assert_same_rows(actual, collect_tuples(expected))


def test_connected_components_on_path_ring_and_star_graphs(spark):
    ids = random.Random(3).sample(range(-2000, 2000), 700)
    path = ids[:300]
    ring = ids[300:400]
    star = ids[400:]
    edges = [
        *zip(path, path[1:]),
        *zip(ring, ring[1:] + ring[:1]),
        *((max(star), node) for node in star),
    ]
    expected = [
        (node, min(component))
        for component in (path, ring, star)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graph.connected_components(create_df(spark, edges * 2, "a long, b long")),
        expected,
    )


def test_chain_roots_exclude_cycles_and_their_descendants(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [
        (-1, -1),
        (-2, -3),
        (-3, -2),
        *((node, node + 1) for node in range(-400, -3)),
    ]
    roots = graph.find_chain_roots(
        create_df(spark, chain + cycles, "node long, parent long")
    )
    assert_same_rows(roots, [(node, 0, node) for node in range(1, 300)])
