"""Strict JVM-side decoding of CP949, the encoding Korean spreadsheets use for CSV exports."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from boardpress.session import temporary_settings

# Java's name for Windows code page 949; what Java calls cp949 is a different IBM charset.
_CP949 = "x-windows-949"
# These settings let `decode` accept that charset and replace invalid bytes instead of failing the job.
_LENIENT_DECODING = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
# The replacement character for invalid bytes, and the private-use characters Java maps unassigned bytes to.
_INVALID_CP949_PATTERN = r"[\x{FFFD}\x{E000}-\x{F8FF}]"


def cp949_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that enables CP949 decoding.

    ``decode_cp949`` must be added to a DataFrame inside this context. Actions can run after it exits.
    """
    return temporary_settings(spark, _LENIENT_DECODING)


def decode_cp949(content: Column) -> Column:
    """Decode bytes as CP949. Validate the result with ``is_valid_cp949``."""
    return F.decode(content, _CP949)


def is_valid_cp949(decoded: Column) -> Column:
    """Return whether a ``decode_cp949`` result was decoded entirely from valid bytes."""
    return ~decoded.rlike(_INVALID_CP949_PATTERN)
