"""Additional PII scans covering the gate's blind spots, upstream data and published pages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from boardpress.functions.pii import DEFAULT_RULES, PiiRules
from boardpress.functions.text import drop_first_line, column_named, first_line
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.merging import describe_entries, assign_line_offsets
from boardpress.operators.extracts.records import count_where, read_columns
from boardpress.operators.publishing.snapshots import extract_page_data

# Number of leading merged lines, including the header, that a shallow scan covers.
SHALLOW_SCAN_LINES = 6000


def find_blind_spots(
    boards: DataFrame,
    sources: DataFrame,
    templates: DataFrame,
    files: DataFrame,
    rules: PiiRules = DEFAULT_RULES,
    deep_scan_start: int = SHALLOW_SCAN_LINES,
) -> DataFrame:
    """Find PII that a shallow scan of a board's header tokens and leading lines would miss.

    ``spot`` is ``deep_line`` (a value at or after merged line ``deep_scan_start``), ``header_value``
    (a value in the header), ``dropped_header`` (a token in a later file's first line) or
    ``static_page`` (a value in the template of a board without data).
    """
    header = first_line(F.col("text"))
    body = drop_first_line(F.col("text"))
    entries = describe_entries(
        sources.join(boards, "dataset", "left_semi"),
        files,
        header_tokens=rules.tokens_in(header),
        header_rules=rules.rules_in(header),
        **{
            f"lines_{i}": rule.matching_lines(body)
            for i, rule in enumerate(rules.value_rules)
        },
    )

    def build_finding(location: str, name: Column, n_lines: Column) -> Column:
        return F.struct(
            F.lit(location).alias("spot"),
            name.alias("finding"),
            n_lines.alias("n_lines"),
        )

    def count_deep_lines(lines_col: str) -> Column:
        return F.array_size(
            F.filter(
                lines_col,
                lambda line_no: F.col("rows_before") + line_no >= deep_scan_start,
            )
        )

    header_findings = F.when(
        F.col("is_first"),
        F.transform(
            "header_rules", lambda rule: build_finding("header_value", rule, F.lit(1))
        ),
    ).otherwise(
        F.transform(
            "header_tokens",
            lambda token: build_finding("dropped_header", token, F.lit(1)),
        )
    )
    deep_findings = [
        F.array(
            build_finding("deep_line", F.lit(rule.name), count_deep_lines(f"lines_{i}"))
        )
        for i, rule in enumerate(rules.value_rules)
    ]
    data_findings = (
        assign_line_offsets(entries)
        .select("dataset", F.inline(F.concat(header_findings, *deep_findings)))
        .filter(F.col("n_lines") > 0)
        .groupBy("dataset", "spot", "finding")
        .agg(F.sum("n_lines").alias("n_lines"))
    )
    template_findings = templates.select(
        "template_name", F.inline(rules.hits_in(F.col("template")))
    )
    static_page_findings = (
        boards.join(sources.select("dataset").distinct(), "dataset", "left_anti")
        .join(template_findings, "template_name")
        .select("dataset", F.lit("static_page"), "rule", "n_lines")
    )
    return data_findings.union(static_page_findings)


def column_findings(files: DataFrame, rules: PiiRules = DEFAULT_RULES) -> DataFrame:
    """Return file columns whose label or values indicate PII, with matching record counts in ``n_<rule>``.

    The result contains no data values, so it is safe to share with the file's owner.
    """
    match_counts = {
        f"n_{rule.name}": count_where("values", rule.found_in)
        for rule in rules.value_rules
    }
    label_flagged = F.size(rules.tokens_in(F.col("label"))) > 0
    has_finding = reduce(
        or_, (F.col(name) > 0 for name in match_counts), F.col("label_flagged")
    )
    return (
        with_columns_evaluated_once(
            read_columns(files), label_flagged=label_flagged, **match_counts
        )
        .filter(has_finding)
        .drop("n_records", "values")
    )


def scan_tables(
    tables: Mapping[str, DataFrame], rules: PiiRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per table column, counting PII tokens in its name, non-null rows and rows matching each rule.

    Each table is scanned once and only its counts are shuffled. Value rules apply only to string columns.
    """

    def profile_column(field: StructField) -> Column:
        value = column_named(field.name)
        is_string = isinstance(field.dataType, StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("n_filled"),
            *(
                (
                    F.count_if(rule.found_in(value))
                    if is_string
                    else F.lit(None).cast("long")
                ).alias(f"n_{rule.name}")
                for rule in rules.value_rules
            ),
        )

    table_profiles = [
        table.agg(
            F.lit(name).alias("table_name"),
            F.array(*map(profile_column, table.schema)).alias("all"),
        )
        for name, table in tables.items()
    ]
    column_profiles = reduce(DataFrame.unionByName, table_profiles).select(
        "table_name", F.inline("all")
    )
    n_tokens = (
        F.size(rules.tokens_in(F.col("column_name"))).cast("long").alias("n_tokens")
    )
    return column_profiles.select(
        "table_name", "column_name", n_tokens, *column_profiles.columns[2:]
    )


def scan_published_pages(
    pages: DataFrame, rules: PiiRules = DEFAULT_RULES
) -> DataFrame:
    """Run the PII gate's checks on the data embedded in published pages, without a shuffle."""
    text = F.col("text")

    def build_finding(
        kind: str, name: Column, first_line_no: Column, n_lines: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            name.alias("finding"),
            first_line_no.cast("long").alias("first_line"),
            n_lines.cast("long").alias("n_lines"),
        )

    header_findings = F.transform(
        rules.tokens_in(first_line(text)),
        lambda token: build_finding("header", token, F.lit(0), F.lit(1)),
    )
    body_findings = F.transform(
        rules.hits_in(drop_first_line(text)),
        lambda hit: build_finding(
            "value", hit["rule"], hit["first_line"], hit["n_lines"]
        ),
    )
    return extract_page_data(pages).select(
        "dataset", F.inline(F.concat(header_findings, body_findings))
    )
