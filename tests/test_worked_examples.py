"""Edge-case tests for metric definitions, checked against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from boardpress.plans import metrics
from boardpress.session import temporary_settings
from tests.support.tables import assert_same_rows, collect_tuples, write_warehouse

JAN, FEB, MAR, APR, MAY, JUN = (date(2026, month, 1) for month in range(1, 7))


def parse_timestamp(text):
    """Parse an ISO timestamp, defaulting to 2026 if the year is omitted."""
    return datetime.fromisoformat(text if text[:4].isdigit() else f"2026-{text}")


def make_order(user_id, ordered_at, amount=1, **overrides):
    timestamps = {
        "ordered_at": parse_timestamp(ordered_at),
        "received_at": parse_timestamp(ordered_at),
    }
    return {
        "user_id": user_id,
        "market_id": 1,
        "segment": "s",
        "amount": amount and Decimal(amount),
        **timestamps,
        **overrides,
    }


def make_signup(user_id, signup_at, channel=None):
    return {
        "user_id": user_id,
        "signup_at": parse_timestamp(signup_at),
        "channel": channel,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a plan on the given rows. The first order is loaded twice to exercise deduplication."""

    def run_plan(plan, orders=(), **tables):
        orders_with_ids = [
            {"order_id": order_id, **row} for order_id, row in enumerate(orders)
        ]
        return plan(
            spark,
            write_warehouse(
                tmp_path, service_orders=orders_with_ids + orders_with_ids[:1], **tables
            ),
        )

    return run_plan


def test_weeks_start_monday_at_midnight_and_empty_weeks_count_as_zero(run):
    orders = [
        make_order(1, "01-04 23:59:59.999999", 10),
        make_order(1, "01-05", 3),
        make_order(None, "01-11", 4),
        make_order(2, "01-19"),
    ]
    assert_same_rows(
        run(metrics.weekly_scorecard, orders),
        [
            (date(2025, 12, 29), "s", 1, 1, 10, 1, 1, 10),
            (date(2026, 1, 5), "s", 1, 2, 7, 0, 1, -3),
            (date(2026, 1, 19), "s", 1, 1, 1, 1, 1, 1),
        ],
    )


def test_region_rollup_counts_distinct_customers_across_markets(run):
    orders = [
        make_order(1, "01-01", 1),
        make_order(1, "01-02", 2, market_id=2),
        make_order(2, "01-03", 5, market_id=9),
    ]
    assert_same_rows(
        run(
            metrics.scorecard_market_rollup,
            orders,
            markets=[(1, "a", "north"), (2, "b", "north")],
        ),
        [
            (JAN, "market", "1", 1, 1, 1, 1 / 8),
            (JAN, "market", "2", 1, 1, 2, 2 / 8),
            (JAN, "market", "UNKNOWN", 1, 1, 5, 5 / 8),
            (JAN, "region", "north", 1, 2, 3, 3 / 8),
            (JAN, "region", "UNKNOWN", 1, 1, 5, 5 / 8),
            (JAN, "all", "ALL", 2, 3, 8, 1.0),
        ],
    )


def test_period_ratios_require_exact_comparison_month_and_ytd_resets(run):
    orders = [
        make_order(1, "2025-01-31"),
        make_order(1, "2025-12-31"),
        make_order(1, "01-01"),
        make_order(2, "01-01"),
        make_order(1, "03-01"),
    ]
    assert_same_rows(
        run(metrics.scorecard_period_comparison, orders)
        .filter("metric = 'customers'")
        .drop("segment", "metric"),
        [
            (date(2025, 1, 1), 1, None, None, 1),
            (date(2025, 12, 1), 1, None, None, 1),
            (JAN, 2, 2.0, 2.0, 2),
            (MAR, 1, None, None, 2),
        ],
    )


def test_order_received_on_publication_monday_is_late(run):
    orders = [
        make_order(1, "05-31", 2, received_at=parse_timestamp("05-31 23:59:59")),
        make_order(2, "05-31", 3, received_at=parse_timestamp("06-01")),
        make_order(1, "06-30", 4, received_at=parse_timestamp("07-05 23:59:59")),
    ]
    assert_same_rows(
        run(metrics.late_order_restatement, orders),
        [(MAY, JUN, 1, 1, 2, 2, 2, 5), (JUN, date(2026, 7, 6), 1, 1, 4, 1, 1, 4)],
    )


def test_suppresses_cells_with_fewer_than_five_customers(run):
    cells = [
        ("01-01", "a", range(5)),
        ("01-01", "b", range(4)),
        ("01-01", "c", [0, None]),
    ]
    cells += [("02-01", "b", range(4)), ("02-01", "c", [4])]
    orders = [
        make_order(user_id, day, segment=segment)
        for day, segment, user_ids in cells
        for user_id in user_ids
    ]
    assert_same_rows(
        run(metrics.small_cell_suppression, orders, markets=[(1, "m")]),
        [
            (JAN, 1, "a", False, 5, 5, 5),
            (JAN, 1, "OTHER", True, None, None, None),
            (FEB, 1, "OTHER", True, 5, 5, 5),
        ],
    )


def test_order_validation_rules_at_boundary_values(run):
    orders = [
        make_order(1, "01-02", 0, segment=" "),
        make_order(None, "01-01", None, segment=""),
        make_order(1, "01-01 23:59:59", -1),
        make_order(
            7, "01-03", market_id=None, received_at=parse_timestamp("01-02 23:59:59")
        ),
    ]
    expected_codes = {
        0: "repeated",
        1: "no_amount no_segment",
        2: "before_signup negative_amount",
    }
    expected_codes[3] = "unknown_user unknown_market received_early"
    assert_same_rows(
        run(
            metrics.validate_orders,
            orders,
            signups=[make_signup(1, "01-02 12:00")],
            markets=[(1, "m")],
        ),
        [
            (order_id, code)
            for order_id, codes in expected_codes.items()
            for code in codes.split()
        ],
    )


def test_revenue_growth_accounting_includes_months_without_orders(run):
    orders = [
        make_order(1, "01-01", 10),
        make_order(2, "01-01", 5),
        make_order(3, "01-01", 2),
        make_order(None, "01-01", 99),
    ]
    orders += [
        make_order(1, "02-01", 14),
        make_order(2, "02-01", -1),
        make_order(3, "04-01", 7),
    ]
    assert_same_rows(
        run(metrics.revenue_growth_accounting, orders),
        [
            (JAN, 17, 17, 0, 0, 0, 0),
            (FEB, 13, 0, 0, 4, 6, 2),
            (MAR, 0, 0, 0, 0, 0, 13),
            (APR, 7, 0, 7, 0, 0, 0),
        ],
    )


def test_cohort_retention_includes_months_without_orders(run):
    orders = [
        make_order(1, "01-31", 3),
        make_order(2, "01-01", 4),
        make_order(1, "03-01", -2),
        make_order(3, "03-31", None),
    ]
    assert_same_rows(
        run(metrics.cohort_retention, orders),
        [
            (JAN, 0, 2, 2, 1.0, 7),
            (JAN, 1, 2, 0, 0.0, 7),
            (JAN, 2, 2, 1, 0.5, 5),
            (MAR, 0, 1, 1, 1.0, 0),
        ],
    )


def test_rolling_active_windows_span_exactly_7_and_28_days(run):
    rows = collect_tuples(
        run(
            metrics.rolling_active_customers,
            [make_order(1, "01-01"), make_order(2, "01-29"), make_order(None, "02-01")],
        )
    )
    active_by_day = {day.day: tuple(counts) for day, *counts in rows}
    assert len(rows) == 29
    assert [active_by_day[day] for day in (1, 7, 8, 28, 29)] == [
        (1, 1, 1),
        (0, 1, 1),
        (0, 0, 1),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_first_order_curve_counts_only_accounts_observed_through_each_day(run):
    signups = [
        make_signup(1, "2025-08-01"),
        make_signup(2, "08-29 18:00"),
        make_signup(3, "08-31"),
        make_signup(4, "09-01"),
    ]
    orders = [
        make_order(1, "2025-08-02"),
        make_order(2, "08-28"),
        make_order(2, "08-31"),
        make_order(3, "08-31"),
    ]
    curve_df = run(metrics.first_order_curve, orders, signups=signups).filter(
        "cohort >= '2026-01-01' AND day_no <= 3"
    )
    assert_same_rows(
        curve_df.drop("cohort"),
        [
            (0, 2, 1, 0.5, 0.0),
            (1, 1, 0, 0.0, 1.0),
            (2, 1, 1, 1.0, 1.0),
            (3, 0, 0, None, 1.0),
        ],
    )


def test_mix_and_rate_effects_include_day_90_and_exclude_day_91(run):
    signups = [make_signup(1, "2025-01-01", "ads"), make_signup(2, "2025-01-01", "ads")]
    signups += [make_signup(3, "01-01", "ads"), make_signup(4, "01-01")]
    orders = [
        make_order(1, "2025-04-01 23:00"),
        make_order(2, "2025-04-02"),
        make_order(3, "01-01"),
    ]
    assert_same_rows(
        run(metrics.first_order_yoy_by_channel, orders, signups=signups),
        [(JAN, "ads", 1, 1, 2, 1, -0.25, 0.25), (JAN, "UNKNOWN", 1, 0, 0, 0, 0.0, 0.0)],
    )


def test_customer_remains_at_risk_on_censoring_day(run):
    order_dates_by_user = {
        1: ["08-01", "08-01"],
        2: ["08-01", "08-03"],
        3: ["08-29", "09-01"],
        4: ["08-30"],
    }
    orders = [
        make_order(user_id, day)
        for user_id, order_dates in order_dates_by_user.items()
        for day in order_dates
    ]
    assert_same_rows(
        run(metrics.second_order_survival, orders),
        [(2026, 0, 4, 1, 0.75), (2026, 2, 2, 1, 0.375)],
    )


def test_pass_end_date_is_inclusive(run):
    passes = [
        (1, 1, "p", date(2026, 1, 10), date(2026, 1, 20)),
        (2, 1, "p", date(2026, 1, 10), date(2026, 1, 15)),
    ]
    orders = [
        make_order(1, "01-10", 1),
        make_order(1, "01-20 23:59:59", 2),
        make_order(1, "01-21", 4),
        make_order(1, "01-09 23:59:59", 8),
    ]
    assert_same_rows(
        run(metrics.pass_holder_scorecard, orders, pass_periods=passes),
        [(JAN, True, 1, 2, 3), (JAN, False, 1, 2, 12)],
    )


def test_control_group_excludes_month_3_adopters_and_includes_month_4_adopters(run):
    pass_start_dates = {1: date(2026, 1, 31), 2: date(2026, 5, 1), 3: date(2026, 4, 30)}
    orders = [make_order(user_id, "2025-12-01") for user_id in pass_start_dates]
    orders += [
        make_order(1, day)
        for day in (
            "2025-09-30",
            "2025-10-01",
            "01-15",
            "02-01",
            "03-01",
            "04-30",
            "05-01",
        )
    ]
    passes = [
        (user_id, user_id, "p", start_date)
        for user_id, start_date in pass_start_dates.items()
    ]
    study_df = run(metrics.pass_effect_study, orders, pass_periods=passes)
    assert_same_rows(study_df, [(JAN, 1, 1, 2.0, 3.0, 1.0, 0.0, 2.0)])


def test_confidence_intervals_do_not_depend_on_partitioning(spark, generated_dir):
    def run_with_partitions(num_partitions):
        settings = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with temporary_settings(spark, settings):
            return sorted(
                collect_tuples(metrics.order_value_confidence(spark, generated_dir))
            )

    assert run_with_partitions("3") == run_with_partitions("11")
