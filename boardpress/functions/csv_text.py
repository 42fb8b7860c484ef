"""Column expressions for parsing and formatting CSV with RFC 4180 quoting.

Spark's CSV reader silently repairs malformed quoting and needs one schema for all files. Manually
delivered extracts each have their own schema, and one with malformed quoting must be rejected entirely.
All quantifiers below are possessive, so matching takes linear time on files of any length.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardpress.functions.text import LF, count_line_feeds, split_lines

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\n]{_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def has_valid_quoting(text: Column) -> Column:
    """Return whether every quote opens a field, closes one, or is escaped by doubling inside one."""
    return ~text.contains('"') | text.rlike(_FILE_PATTERN)


def split_records(text: Column) -> Column:
    """Split validly quoted CSV text into records, preserving quotes. Empty lines outside quotes are skipped."""
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).otherwise(F.array_remove(split_lines(text), ""))


def split_records_with_line_numbers(text: Column) -> Column:
    """Split text like ``split_records``, returning ``line, record`` structs with zero-based starting line numbers."""

    def pad_to_line_count(record: Column) -> Column:
        return F.array_prepend(
            F.array_repeat(F.lit(""), count_line_feeds(record).cast("int")), record
        )

    records_and_empty_lines = F.regexp_extract_all(
        F.concat(text, F.lit(LF)), F.lit(rf"({_RECORD_PATTERN})?+\n"), 1
    )
    lines = F.flatten(F.transform(records_and_empty_lines, pad_to_line_count))
    numbered_records = F.transform(
        lines,
        lambda record, index: F.struct(index.alias("line"), record.alias("record")),
    )
    return F.filter(numbered_records, lambda entry: entry["record"] != "")


def fields_of(record: Column) -> Column:
    """Split a validly quoted record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def format_csv_record(values: Sequence[Column]) -> Column:
    """Format values as a CSV record without a line ending. Nulls and empty strings both become empty fields."""
    line = F.concat_ws(",", *(_quote_field(value.cast("string")) for value in values))
    # Quote a single empty field, because readers skip empty lines.
    return line if len(values) > 1 else F.when(line == "", '""').otherwise(line)


def _quote_field(text: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    needs_quotes = reduce(or_, map(text.contains, '",\r\n'))
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(text, F.lit("")))
