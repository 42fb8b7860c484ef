"""The PII gate that a board's data must pass before publication.

It checks the header for PII tokens and the body for values that match PII rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import drop_first_line, first_line
from boardpress.operators.extracts.decoding import file_lines
from boardpress.operators.extracts.merging import (
    describe_entries,
    merge_source_lines,
    assign_line_offsets,
    summarize_datasets,
)
from boardpress.sources.byte_ranges import ByteSource
from boardpress.sources.scratch import materialize

SAMPLE_LENGTH = 6


def scan_headers_for_pii(
    sources: DataFrame, files: DataFrame, rules: PiiRules = DEFAULT_RULES
) -> DataFrame:
    """Return one ``dataset, token`` row per PII token in the header of each board's first file."""
    first_entries = sources.groupBy("dataset").agg(
        F.min_by("path", "file_ord").alias("path")
    )
    entries = describe_entries(
        first_entries, files, tokens=rules.tokens_in(first_line(F.col("text")))
    )
    return entries.select("dataset", F.explode("tokens").alias("token"))


def scan_values_for_pii(
    sources: DataFrame, files: DataFrame, rules: PiiRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize matches per board and rule as ``first_line``, ``n_lines`` and a truncated ``sample``.

    Do not publish the result: short values can still be identified from their samples.
    """
    entries = describe_entries(
        sources, files, hits=rules.hits_in(drop_first_line(F.col("text")))
    )
    hits = assign_line_offsets(entries).select(
        "dataset", "rows_before", F.inline("hits")
    )
    line_no = F.col("rows_before") + F.col("first_line")
    truncated_match = F.substring(F.min_by("first_match", line_no), 1, SAMPLE_LENGTH)
    return hits.groupBy("dataset", "rule").agg(
        F.min(line_no).alias("first_line"),
        F.sum("n_lines").alias("n_lines"),
        F.concat(truncated_match, F.lit("…")).alias("sample"),
    )


def scan_lines_for_pii(
    files: DataFrame | ByteSource, rules: PiiRules = DEFAULT_RULES
) -> DataFrame:
    """Return one ``path, line_no, rule`` row per line and matching rule, including header lines.

    This lets the owner locate PII in a blocked extract of any size. Matched values are not returned.
    """
    lines = file_lines(files).filter(rules.any_in(F.col("line")))
    return lines.select(
        "path", "line_no", F.explode(rules.rules_in(F.col("line"))).alias("rule")
    )


def scan_datasets_for_pii(
    sources: DataFrame,
    files: DataFrame,
    rules: PiiRules = DEFAULT_RULES,
    allow_pii: bool = False,
) -> DataFrame:
    """Return the ``summarize_datasets`` output with ``n_findings``, counting each matched token and rule once.

    If ``allow_pii`` is set, the scan is skipped and ``n_findings`` is zero.
    """
    if allow_pii:
        return summarize_datasets(
            describe_entries(sources, files), n_findings=F.lit(0).cast("long")
        )
    text = F.col("text")
    entries = describe_entries(
        sources,
        files,
        n_tokens=F.size(rules.tokens_in(first_line(text))),
        matched=rules.rules_in(drop_first_line(text)),
    )
    n_findings: Column = F.min_by(
        "n_tokens", F.when(F.col("offset") == 0, F.col("file_ord"))
    ).cast("long")
    for rule in rules.value_rules:
        n_findings += F.bool_or(F.array_contains("matched", rule.name)).cast("long")
    return summarize_datasets(entries, n_findings=n_findings)


def evaluate_pii_gate(
    sources: DataFrame,
    files: DataFrame,
    rules: PiiRules = DEFAULT_RULES,
    allow_pii: bool = False,
) -> DataFrame:
    """Return ``dataset, n_findings, passed`` for each board whose source files can be merged."""
    return (
        scan_datasets_for_pii(sources, files, rules, allow_pii)
        .filter(F.col("fault").isNull())
        .select("dataset", "n_findings", (F.col("n_findings") == 0).alias("passed"))
    )


def merge_passing_lines(
    sources: DataFrame,
    files: DataFrame,
    rules: PiiRules = DEFAULT_RULES,
    allow_pii: bool = False,
) -> DataFrame:
    """Merge source lines for boards that pass the PII gate. Blocked boards are filtered out before merging."""
    passed = evaluate_pii_gate(sources, files, rules, allow_pii).filter("passed")
    return merge_source_lines(
        sources.join(materialize(passed), "dataset", "left_semi"), files
    )
