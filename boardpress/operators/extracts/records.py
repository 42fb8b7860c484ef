"""Parse extracts as CSV records without assuming a schema.

Functions that accept a ``ByteSource`` support files of any size by parsing one block per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.csv_text import (
    fields_of,
    has_valid_quoting,
    split_records,
    split_records_with_line_numbers,
)
from boardpress.functions.text import null_if_empty
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.borders import split_into_record_blocks
from boardpress.operators.extracts.decoding import (
    count_before,
    decode_blocks,
    decode_files,
)
from boardpress.sources.byte_ranges import ByteSource

NUMBER_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"


def parse_files(files: DataFrame | ByteSource) -> DataFrame:
    """Decode the files and add ``records`` (including the header) and the header's ``labels``.

    Invalid quoting sets ``fault`` to ``badly_quoted``. Files with an error have no records.
    Large files yield one row per block.
    """
    validated = _decode_and_validate(files)
    is_valid = F.col("fault").isNull()
    parsed = with_columns_evaluated_once(
        validated, records=F.when(is_valid, split_records(F.col("text")))
    )
    header = F.get("records", 0)
    if "first_record" in parsed.columns:
        header = F.when(is_valid, F.coalesce("first_record", header))
    return with_columns_evaluated_once(parsed, labels=fields_of(header))


def _decode_and_validate(files: DataFrame | ByteSource) -> DataFrame:
    text = F.col("text")

    def flag_quoting_errors(decoded: DataFrame, is_misquoted: Column) -> DataFrame:
        return with_columns_evaluated_once(
            decoded, fault=F.coalesce("fault", F.when(is_misquoted, "badly_quoted"))
        )

    def decode_whole_files(df: DataFrame) -> DataFrame:
        return flag_quoting_errors(decode_files(df), ~has_valid_quoting(text))

    def decode_in_blocks(source: ByteSource) -> DataFrame:
        counts = {
            "records": F.size(split_records(text)),
            "misquoted": (~has_valid_quoting(text)).cast("int"),
        }
        blocks = decode_blocks(
            source,
            split_into_record_blocks(source),
            counts,
            {"first_record": F.get(split_records(text), 0)},
        )
        return flag_quoting_errors(blocks, F.col("misquoted_total") > 0)

    return (
        decode_whole_files(files)
        if isinstance(files, DataFrame)
        else files.by_size(decode_whole_files, decode_in_blocks)
    )


def explode_records(parsed: DataFrame, *keep: Column | str) -> DataFrame:
    """Return one row per record with the ``keep`` columns, ``record_no`` (0 for the header) and ``fields``."""
    # Project the ``keep`` columns first; evaluating them with the generator would copy the file into each row.
    per_file = parsed.select(*keep, count_before(parsed, "records"), "records")
    records = per_file.select("*", F.posexplode("records").alias("record_no", "record"))
    return records.withColumns(
        {
            "record_no": F.col("records_before") + F.col("record_no"),
            "fields": fields_of(F.col("record")),
        }
    ).drop("records_before", "records", "record")


def read_numbered_records(files: DataFrame | ByteSource) -> DataFrame:
    """Return ``path, fault, record_no, first_line, fields`` for each record.

    The header is record 0 and line 0. Line breaks inside quotes count towards line numbers.
    An invalid file yields only error rows, with ``fault`` set and no record.
    """
    validated = _decode_and_validate(files)
    numbered_records = F.when(
        F.col("fault").isNull(), split_records_with_line_numbers(F.col("text"))
    )
    offsets = (count_before(validated, unit) for unit in ("records", "lines"))
    records = validated.select(
        "path",
        "fault",
        *offsets,
        F.posexplode_outer(numbered_records).alias("at", "found"),
    )
    records = records.filter("fault IS NOT NULL OR found IS NOT NULL")
    return with_columns_evaluated_once(
        records, fields=fields_of(F.col("found.record"))
    ).selectExpr(
        "path",
        "fault",
        "records_before + at AS record_no",
        "lines_before + found.line AS first_line",
        "fields",
    )


def read_by_position(
    files: DataFrame | ByteSource, columns: Sequence[str]
) -> DataFrame:
    """Map each data record to string ``columns`` by position, with its ``path`` and ``encoding``.

    Values are not trimmed or cast, so leading zeros are preserved. Empty and missing fields are null.
    """
    return (
        explode_records(parse_files(files), "path", "encoding")
        .filter(F.col("record_no") > 0)
        .select(
            "path",
            "encoding",
            *(
                null_if_empty(F.get("fields", index)).alias(name)
                for index, name in enumerate(columns)
            ),
        )
    )


def read_columns(files: DataFrame, **per_file_columns: Column) -> DataFrame:
    """Return one ``path, field_no, label, n_records, values`` row per header field of each file.

    ``values`` holds the column's non-empty fields. Each file is already in a single task, so it is
    transposed without a shuffle. ``per_file_columns`` adds columns computed once per file.
    """
    data_records = F.transform(F.slice("records", 2, F.size("records")), fields_of)
    parsed = with_columns_evaluated_once(
        parse_files(files), body=data_records, **per_file_columns
    )

    def build_column_struct(label: Column, index: Column) -> Column:
        fields = F.transform("body", lambda record: F.get(record, index))
        return F.struct(
            (index + 1).alias("field_no"),
            F.when(label != "", label).alias("label"),
            F.size("body").cast("long").alias("n_records"),
            F.filter(fields, lambda value: value != "").alias("values"),
        )

    return parsed.select(
        "path", F.inline(F.transform("labels", build_column_struct)), *per_file_columns
    )


def count_where(values: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Count the array elements that satisfy ``condition``."""
    return F.size(F.filter(values, condition)).cast("long")


def profile_columns(files: DataFrame) -> DataFrame:
    """Return non-empty, blank, distinct and numeric counts and the maximum length per file and column."""
    n_filled = F.size("values").cast("long")
    return read_columns(files).select(
        "path",
        "field_no",
        "label",
        n_filled.alias("n_filled"),
        (F.col("n_records") - n_filled).alias("n_blank"),
        F.size(F.array_distinct("values")).cast("long").alias("n_distinct"),
        count_where("values", lambda value: value.rlike(NUMBER_PATTERN)).alias(
            "n_numeric"
        ),
        F.zeroifnull(F.array_max(F.transform("values", F.length)))
        .cast("long")
        .alias("max_length"),
    )


def column_totals(
    files: DataFrame | ByteSource,
    key: Sequence[str],
    should_sum: Callable[[Column], Column],
) -> DataFrame:
    """Return the ``header``, ``n_records`` and ``control_total`` per ``key``.

    The control total sums all columns whose label satisfies ``should_sum``.
    """
    sum_indices = F.transform(
        "labels", lambda label, index: F.when(should_sum(label), index)
    )
    parsed = with_columns_evaluated_once(
        parse_files(files), summed=F.array_compact(sum_indices)
    )
    records = explode_records(parsed, *key, "summed").select(
        "*", F.posexplode_outer("summed").alias("turn", "at")
    )
    is_data = F.col("record_no") > 0
    numeric_value = F.get("fields", F.col("at")).try_cast("decimal(28,2)")
    # Group by the header first: aggregating a string with max() would make Spark sort all the records.
    subtotals = records.groupBy(
        *key, F.when(~is_data, F.array_join("fields", ",")).alias("header")
    ).agg(
        F.count_if(is_data & (F.zeroifnull("turn") == 0)).alias("n_records"),
        F.sum(F.when(is_data, numeric_value)).alias("total"),
    )
    return subtotals.groupBy(*key).agg(
        F.max("header").alias("header"),
        F.zeroifnull(F.sum("n_records")).alias("n_records"),
        F.zeroifnull(F.sum("total")).cast("decimal(28,2)").alias("control_total"),
    )
