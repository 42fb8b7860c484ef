"""Tests that sketch estimates match exact results within their stated error bounds."""

import math
from collections import defaultdict
from datetime import date
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from boardpress.operators.metrics.estimates import (
    build_customer_sketches,
    estimate_customers,
    estimate_overlap,
)
from boardpress.plans import metrics
from tests.support.tables import query, collect_tuples

ORDER_MONTH_SQL = "date_trunc('month', ordered_at)::DATE"


@pytest.fixture(params=["odd_dir", "large_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, tables_dir):
    exact = query(
        tables_dir,
        """
        SELECT grain, date_trunc(grain, ordered_at)::DATE, area, count(DISTINCT user_id)
        FROM (SELECT *, unnest([coalesce(market_id::VARCHAR, 'UNKNOWN'), 'ALL']) AS area
              FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM service_orders))
        WHERE user_id IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = sorted(
        collect_tuples(metrics.approx_active_customers(spark, tables_dir))
    )
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimated, sorted(collect_tuples(exact)), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_overlap_error_is_within_three_percent_of_union_size(spark, tables_dir):
    customers = defaultdict(set)
    active_customers_sql = f"SELECT {ORDER_MONTH_SQL}, user_id FROM service_orders WHERE user_id IS NOT NULL"
    for month, user_id in collect_tuples(query(tables_dir, active_customers_sql)):
        customers[month].add(user_id)
    estimated = sorted(
        collect_tuples(metrics.approx_customer_overlap(spark, tables_dir))
    )
    assert [row[:2] for row in estimated] == list(combinations(sorted(customers), 2))
    for earlier, later, estimate in estimated:
        intersection = customers[earlier] & customers[later]
        union = customers[earlier] | customers[later]
        assert abs(estimate - len(intersection)) <= max(2, 0.03 * len(union))


def test_sketches_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(2_000_000).selectExpr(
        "if(id < 1000000, id, id - 400000) AS user_id",
        "1L AS market_id",
        "if(id < 1000000, TIMESTAMP_NTZ '2026-01-05', TIMESTAMP_NTZ '2026-02-05') AS ordered_at",
    )
    assert estimate_overlap(orders_df).first().approx_shared == pytest.approx(
        400_000, rel=0.03
    )
    yearly = (
        estimate_customers(build_customer_sketches(orders_df), ["year"])
        .filter("area = 'ALL'")
        .first()
    )
    assert (yearly.period, yearly.approx_customers) == (
        date(2026, 1, 1),
        pytest.approx(1_600_000, rel=0.03),
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, tables_dir
):
    exact = query(
        tables_dir,
        f"SELECT {ORDER_MONTH_SQL}, coalesce(segment, 'UNKNOWN'), list(amount ORDER BY amount)"
        " FROM (SELECT DISTINCT * FROM service_orders) WHERE amount IS NOT NULL GROUP BY ALL",
    )
    estimated = sorted(
        collect_tuples(metrics.approx_order_value_quantiles(spark, tables_dir))
    )
    for (period, segment, n, *quantiles), (*key, amounts) in zip(
        estimated, sorted(collect_tuples(exact)), strict=True
    ):
        assert [period, segment, n] == [*key, len(amounts)]
        for per_mille, value in zip((500, 900, 990), quantiles):
            min_rank = max(math.floor(Fraction(per_mille - 5, 1000) * n), 1)
            assert (
                value
                in amounts[min_rank - 1 : math.ceil(Fraction(per_mille + 5, 1000) * n)]
            )


def test_standard_error_matches_customer_level_bootstrap(spark, large_dir):
    customer_totals = query(
        large_dir,
        "SELECT sum(amount)::DOUBLE, count(amount) FROM (SELECT DISTINCT * FROM service_orders)"
        f" WHERE {ORDER_MONTH_SQL} = '2025-06-01' AND user_id IS NOT NULL AND amount IS NOT NULL"
        " GROUP BY user_id ORDER BY user_id",
    )
    spend, n_orders = (column.to_numpy() for column in customer_totals.columns)
    sample_indices = np.random.default_rng(0).integers(
        len(spend), size=(2000, len(spend))
    )
    bootstrap_std_error = np.std(
        spend[sample_indices].sum(axis=1) / n_orders[sample_indices].sum(axis=1)
    )
    june_row = (
        metrics.order_value_confidence(spark, large_dir)
        .filter("period = '2025-06-01'")
        .first()
    )
    assert june_row.std_error == pytest.approx(bootstrap_std_error, rel=0.1)
