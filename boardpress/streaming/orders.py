"""Metric tables updated incrementally from the order and signup streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boardpress.jobs.incremental import (
    StoredFirstOrders,
    StoredGrowthStates,
    StoredScorecard,
)
from boardpress.streaming.arrivals import start_stream

# Column pruning does not cross the micro-batch boundary, so select these columns up front.
_SCORECARD_COLUMNS = (
    "order_id",
    "user_id",
    "segment",
    "ordered_at",
    "received_at",
    "amount",
)


def track_daily_scorecard(
    orders: DataFrame, folder: str, trigger_interval: str | None = None
) -> tuple[StoredScorecard, StreamingQuery]:
    """Maintain a scorecard by day and segment in ``folder``. Late-arriving orders update the day they were placed."""
    sink = StoredScorecard(orders.sparkSession, folder, grain="day")
    return sink, start_stream(
        orders.select(*_SCORECARD_COLUMNS),
        sink,
        f"{folder}/checkpoint",
        trigger_interval,
    )


def track_growth_states(
    orders: DataFrame, folder: str, trigger_interval: str | None = None
) -> tuple[StoredGrowthStates, StreamingQuery]:
    """Maintain each customer's monthly growth state in ``folder``, correcting it for late-arriving orders."""
    sink = StoredGrowthStates(orders.sparkSession, folder)
    return sink, start_stream(
        orders.select(*_SCORECARD_COLUMNS),
        sink,
        f"{folder}/checkpoint",
        trigger_interval,
    )


def track_first_orders(
    signups: DataFrame,
    orders: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> tuple[StoredFirstOrders, StreamingQuery]:
    """Maintain each account's first two orders in ``folder``, whether its signup or its orders arrive first."""
    sink = StoredFirstOrders(orders.sparkSession, folder)
    return sink, start_stream(
        sink.events(signups, orders), sink, f"{folder}/checkpoint", trigger_interval
    )
