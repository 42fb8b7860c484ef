"""Project the current customer base with a Markov chain over monthly growth states."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import month_index, is_on_or_before
from boardpress.operators.metrics.growth import growth_state
from boardpress.operators.metrics.orders import active_periods

ACTIVE_STATES = ("new", "retained", "returning")
STATES = (*ACTIVE_STATES, "churned", "dormant")

# Maps each state to next month's state: (with an order, without an order).
_NEXT_STATE = {
    **{state: ("retained", "churned") for state in ACTIVE_STATES},
    "churned": ("returning", "dormant"),
    "dormant": ("returning", "dormant"),
}


def _count_state_transitions(orders: DataFrame, as_of: date) -> DataFrame:
    """Return one row with a struct of counts per state.

    ``now`` counts current customers, ``moves`` observed transitions, and ``ordered`` transitions with an order.
    Inactive months are not expanded into rows. They are inferred from the gap between each active
    month and the customer's next one, or the ``as_of`` month if there is none.
    """
    month = month_index("period")
    next_active = F.lead(month).over(Window.partitionBy("user_id").orderBy("period"))
    activity_gaps = active_periods(
        orders.filter(is_on_or_before("ordered_at", as_of))
    ).select(
        growth_state().alias("state"),
        (F.coalesce(next_active, month_index(F.lit(as_of))) - month).alias("gap"),
        next_active.isNotNull().alias("came_back"),
    )
    gap = F.col("gap")
    has_later_order = F.col("came_back")

    def count_state(
        is_current: Column, n_transitions: Column, precedes_order: Column
    ) -> Column:
        return F.struct(
            F.count_if(is_current & ~has_later_order).cast("double").alias("now"),
            F.zeroifnull(F.sum(n_transitions.cast("long"))).alias("moves"),
            F.count_if(precedes_order & has_later_order).alias("ordered"),
        )

    def count_active_state(state: str) -> Column:
        is_state = F.col("state") == state
        return count_state(
            is_state & (gap == 0), is_state & (gap >= 1), is_state & (gap == 1)
        )

    return activity_gaps.agg(
        *(count_active_state(state).alias(state) for state in ACTIVE_STATES),
        count_state(gap == 1, gap >= 2, gap == 2).alias("churned"),
        count_state(gap >= 2, F.greatest(gap - 2, F.lit(0)), gap >= 3).alias("dormant"),
    )


def _advance_one_month(customers: Column, _: Column) -> Column:
    inflow = {state: F.lit(0.0) for state in STATES}
    for i, state in enumerate(STATES):
        order_probability = F.try_divide(f"{state}.ordered", f"{state}.moves")
        with_order, without_order = _NEXT_STATE[state]
        inflow[with_order] += customers[i] * F.zeroifnull(order_probability)
        inflow[without_order] += customers[i] * F.zeroifnull(1 - order_probability)
        inflow[state] += F.when(order_probability.isNull(), customers[i]).otherwise(0)
    return F.array(*inflow.values())


def project_states(orders: DataFrame, as_of: date, n_months: int = 24) -> DataFrame:
    """Project ``expected_customers`` per state from the ``as_of`` month, assuming no new customers.

    Uses historical transition rates. A state with no observed transitions is treated as absorbing.
    """
    initial_counts = F.array(*(F.col(f"{state}.now") for state in STATES)).cast(
        "array<double>"
    )
    expected = F.aggregate(
        F.array_repeat(F.lit(0), F.col("months_ahead")),
        initial_counts,
        _advance_one_month,
    )
    by_state = F.map_from_arrays(F.lit(list(STATES)), expected)
    return (
        _count_state_transitions(orders, as_of)
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(0), F.lit(n_months))))
        .select(
            "months_ahead", F.explode(by_state).alias("state", "expected_customers")
        )
    )
