"""Tests for the metric definitions of the three standard boards, using cases small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from boardpress.operators.metrics.first_orders import cohort_rates
from boardpress.operators.metrics.growth import growth_scoreboard
from boardpress.operators.metrics.scorecard import scorecard
from boardpress.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, create_df, query, collect_tuples

JANUARY = date(2025, 1, 1)
SIGNUP_AT = datetime(2025, 1, 31, 23)


def create_orders_df(spark, *rows):
    """Create orders with amount 1 from ``(user_id, ordered_at, segment)`` tuples, duplicating the first order."""
    orders = [
        (i, user_id, 1, segment, ts, ts, Decimal(1))
        for i, (user_id, ts, segment) in enumerate(rows)
    ]
    return create_df(spark, orders + orders[:1], "service_orders")


def test_customer_is_counted_in_each_segment_and_once_in_total(spark):
    orders_df = create_orders_df(
        spark, (1, SIGNUP_AT, "a"), (1, SIGNUP_AT, "ALL"), (None, SIGNUP_AT, None)
    )
    assert_same_rows(
        scorecard(orders_df),
        [
            (JANUARY, "a", False, 1, 1, 1),
            (JANUARY, "ALL", False, 1, 1, 1),
            (JANUARY, "UNKNOWN", False, 0, 1, 1),
            (JANUARY, "ALL", True, 1, 3, 3),
        ],
    )


def test_customer_transitions_through_new_retained_churned_and_returning(spark):
    orders_df = create_orders_df(
        spark, *((1, datetime(2025, month, 9), "a") for month in (1, 2, 4))
    )
    counts = [row[1:] for row in sorted(collect_tuples(growth_scoreboard(orders_df)))]
    assert counts == [
        (1, 1, 0, 0, 0),
        (1, 0, 1, 0, 0),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 1, 0),
    ]


@pytest.mark.parametrize("grain", ["day", "week", "quarter", "year"])
def test_growth_counts_reconcile_at_every_grain(spark, odd_dir, grain):
    rows = sorted(
        collect_tuples(growth_scoreboard(Warehouse(spark, odd_dir).orders, grain))
    )
    previous_active = 0
    for _, active, new, retained, returning, churned in rows:
        assert (active, previous_active) == (
            new + retained + returning,
            retained + churned,
        )
        previous_active = active
    expected_sql = f"""SELECT date_trunc('{grain}', ordered_at)::DATE, count(DISTINCT user_id)
                FROM service_orders WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    assert [row[:2] for row in rows if row[1]] == collect_tuples(
        query(odd_dir, expected_sql)
    )
    assert any(row[3] for row in rows)


def test_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        scorecard(create_orders_df(spark), "fortnight")


@pytest.mark.parametrize(
    ("days_observed", "rates"),
    [(89, (None, None)), (90, (0.5, None)), (179, (0.5, None)), (180, (0.5, 0.5))],
)
def test_cohort_rate_is_null_until_conversion_window_elapses(
    spark, days_observed, rates
):
    days_by_user = {1: [90], 2: [91], 3: [0, 0], 4: [-1]}
    signups_df = create_df(
        spark, [(user_id, SIGNUP_AT) for user_id in days_by_user], "signups"
    )
    orders = [
        (user_id, SIGNUP_AT + timedelta(day), "a")
        for user_id, days in days_by_user.items()
        for day in days
    ]
    cohorts_df = cohort_rates(
        signups_df,
        create_orders_df(spark, *orders),
        SIGNUP_AT.date() + timedelta(days_observed),
    )
    assert collect_tuples(cohorts_df) == [
        (JANUARY, 4, 1 + (days_observed >= 90), 1, *rates, None, None)
    ]


def test_year_over_year_comparison_requires_cohort_exactly_one_year_earlier(spark):
    signups = [
        (1, datetime(2023, 1, 5)),
        (2, datetime(2024, 1, 5)),
        (3, datetime(2026, 1, 5)),
    ]
    orders_df = create_orders_df(spark, (2, datetime(2024, 1, 5), "a"))
    cohorts_df = cohort_rates(
        create_df(spark, signups, "signups"), orders_df, date(2027, 1, 1)
    )
    expected = [(0.0, None, None, None), (1.0, 0.0, 1.0, None), (0.0, None, None, None)]
    assert [row[4:] for row in sorted(collect_tuples(cohorts_df))] == expected
