"""Period-over-period comparisons for time series already aggregated to one row per period.

The length of a series is bounded by the number of calendar periods, regardless of the source row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardpress.functions.periods import (
    Grain,
    month_index,
    periods_between,
    add_periods,
)


def lag_by_index(
    value: Column | str, index: Column, offset: int, group_by: Sequence[str]
) -> Column:
    """Return ``value`` from the row whose ``index`` is exactly ``offset`` lower, or null if there is none.

    Unlike ``lag``, this stays correct when periods are missing.
    """
    window = Window.partitionBy(*group_by, F.pmod(index, F.lit(offset))).orderBy(index)
    return F.first(value).over(window.rangeBetween(-offset, -offset))


def lag_one_year(
    value: Column | str, month_col: str, group_by: Sequence[str] = ()
) -> Column:
    """Return ``value`` from the same month of the previous year, or null if that month has no row."""
    return lag_by_index(value, month_index(month_col), 12, group_by)


def fill_missing_periods(
    series: DataFrame,
    grain: Grain = "month",
    group_by: Sequence[str] = (),
    previous: Sequence[str] = (),
    last_where: Column | None = None,
) -> DataFrame:
    """Fill the gaps between a series' first and last ``period`` with zeros.

    Each metric column named in ``previous`` also gets ``previous_<name>``, its value one period
    earlier. If ``last_where`` is given, the series ends at the last row that satisfies it.
    """
    metric_cols = [name for name in series.columns if name not in ("period", *group_by)]
    candidate_end = (
        F.col("period") if last_where is None else F.when(last_where, F.col("period"))
    )
    aggregated = series.groupBy(*group_by).agg(
        F.map_from_entries(
            F.collect_list(F.struct("period", F.struct(*metric_cols)))
        ).alias("known"),
        periods_between(F.min("period"), F.max(candidate_end), grain).alias("periods"),
    )

    def get_metric(name: str, period: Column) -> Column:
        value = F.try_element_at("known", period)[name]
        return F.coalesce(value, F.lit(0).cast(series.schema[name].dataType))

    return aggregated.select(
        *group_by, "known", F.explode("periods").alias("period")
    ).select(
        *group_by,
        "period",
        *(get_metric(name, F.col("period")).alias(name) for name in metric_cols),
        *(
            get_metric(name, add_periods("period", -1, grain)).alias(f"previous_{name}")
            for name in previous
        ),
    )
