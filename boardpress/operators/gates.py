"""Per-dataset data quality gates that determine whether a result table can be stored or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import all_matching_codes
from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import LF, column_named

# A result with fewer rows is treated as an upstream failure and does not overwrite existing data.
MIN_EXTRACT_ROWS = 10
# Minimum number of data rows required to build a board.
MIN_BOARD_ROWS = 1


def count_expected(
    rows: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each dataset's row count to ``expected`` as ``n_rows``, using zero for empty datasets."""
    counts = rows.groupBy(*key).agg(F.count("*").alias("n_rows"))
    return expected.join(counts, list(key), "left").fillna({"n_rows": 0})


def row_count_gate(
    rows: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Check each expected dataset against the minimum row counts for saving an extract and building a board."""
    return count_expected(rows, expected, key).withColumns(
        {
            "passes_extract": F.col("n_rows") >= MIN_EXTRACT_ROWS,
            "passes_build": F.col("n_rows") >= MIN_BOARD_ROWS,
        }
    )


def run_release_checks(
    rows: DataFrame,
    key: Sequence[str],
    min_rows: int = MIN_EXTRACT_ROWS,
    rules: PiiRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the row count and PII checks on each dataset in a typed table.

    ``findings`` lists the PII tokens in the table's column names and the rules that match within
    any single value of the dataset, cast to a string.
    """
    row_text = F.concat_ws(
        LF, *(column_named(name).cast("string") for name in rows.columns)
    )
    rule_matches = {
        rule.name: F.bool_or(rule.found_in(row_text)) for rule in rules.value_rules
    }
    findings = F.concat(
        rules.tokens_in(F.lit(",".join(rows.columns))), all_matching_codes(rule_matches)
    )
    return (
        rows.groupBy(*key)
        .agg(F.count("*").alias("n_rows"), findings.alias("findings"))
        .withColumn("passed", (F.col("n_rows") >= min_rows) & (F.size("findings") == 0))
    )
