"""Map named checks to codes. A check that evaluates to null is treated as false."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_matching_codes(checks: Mapping[str, Column]) -> Column:
    """Return an array of the codes whose checks evaluate to true."""
    codes = F.array(*(F.when(check, code) for code, check in checks.items()))
    return F.array_compact(codes.cast("array<string>"))


def first_matching_code(
    checks: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the code of the first check that evaluates to true, or ``default`` if none does."""
    return F.coalesce(
        *(F.when(check, code) for code, check in checks.items()), F.lit(default)
    )
