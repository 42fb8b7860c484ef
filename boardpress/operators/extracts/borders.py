"""Split large text files into blocks aligned to line or CSV record boundaries.

A line feed ends a record only outside quotes, and a byte range alone does not show whether it starts
inside a quoted field. Each range is therefore scanned under both assumptions and its quotes are counted.
The parity of the prefix sum of those counts determines which assumption holds.

Quote and line feed bytes never occur within a multibyte character in UTF-8 or CP949, so splitting works
on raw bytes, before the encoding is detected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.text import LF, decode_single_byte, count_char
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.skew import with_lag, with_running_totals
from boardpress.sources.byte_ranges import ByteSource
from boardpress.sources.scratch import materialize

# Both patterns assume the text starts outside quotes. The second requires quotes to open only at the start
# of a field and close only at its end. It is lenient at range boundaries and after a BOM.
_FIRST_RECORD = r'\A(?:[^"\n]++|"[^"]*+")*+\n'
_PLAUSIBLE_QUOTING = (
    r'\A(?:[^"]++|(?<![^,\n"\xBF])"[^"]*+(?:"(?=[,\n"]|\r\n|\r?\z)|\z))*+\z'
)


def split_into_line_blocks(source: ByteSource) -> DataFrame:
    """Split files into ``part, start, stop`` blocks of about one chunk. All but a file's last end with LF."""
    return _ranges_to_blocks(source, _profile_ranges(source, cut=_line_end()))


def split_into_record_blocks(source: ByteSource) -> DataFrame:
    """Like ``split_into_line_blocks``, but never split a well-formed file inside a quoted field.

    An unmatched quote would make the rest of a file parse as a single field. Such files fall back to
    line boundaries, so at least one of their blocks also has malformed quoting.
    """
    raw = F.col("raw")

    def scan_with_prefix(prefix: str) -> Column:
        text = F.concat(F.lit(prefix), raw)
        split_offset = F.length(F.regexp_substr(text, F.lit(_FIRST_RECORD))) - len(
            prefix
        )
        return F.struct(
            split_offset.alias("cut"),
            text.rlike(_PLAUSIBLE_QUOTING).alias("is_plausible"),
        )

    profiles = _profile_ranges(
        source,
        n_quotes=count_char(raw, '"'),
        line_end=_line_end(),
        if_even=scan_with_prefix(""),
        if_odd=scan_with_prefix('"'),
    )
    quote_totals = with_running_totals(
        profiles, "path", "part", {"quotes": F.col("n_quotes")}
    )
    selected_scan = F.when(F.col("quotes_before") % 2 == 0, F.col("if_even")).otherwise(
        F.col("if_odd")
    )
    resolved = materialize(quote_totals.withColumn("actual", selected_scan))
    malformed_paths = (
        resolved.filter("NOT actual.is_plausible OR quotes_total % 2 = 1")
        .select("path")
        .distinct()
    )
    flagged = resolved.join(
        malformed_paths.withColumn("is_misquoted", F.lit(True)), "path", "left"
    )
    split_offset = F.when(F.col("is_misquoted"), F.col("line_end")).otherwise(
        F.col("actual.cut")
    )
    return _ranges_to_blocks(
        source, materialize(flagged.withColumn("cut", split_offset))
    )


def _line_end() -> Column:
    return F.nullifzero(F.instr("raw", LF))


def _profile_ranges(source: ByteSource, **stats: Column) -> DataFrame:
    """Return each byte range with small ``stats`` columns computed from its ``raw`` bytes."""
    ranges = source.ranges()
    raw_ranges = with_columns_evaluated_once(
        source.fetch(ranges), raw=decode_single_byte(F.col("content"))
    )
    return materialize(raw_ranges.withColumns(stats).select(*ranges.columns, *stats))


def _ranges_to_blocks(source: ByteSource, ranges: DataFrame) -> DataFrame:
    """Build blocks that end at each range's ``cut`` offset, where present, and at the end of the file."""
    split_points = ranges.select(
        *source.files.columns, "part", (F.col("start") + F.col("cut")).alias("stop")
    )
    file_ends = ranges.filter("stop = size").select(
        *source.files.columns, F.col("part") + 1, "stop"
    )
    block_ends = split_points.filter("stop < size").union(file_ends)
    blocks = with_lag(
        block_ends, ["path"], "part", F.shiftright("part", 16), "stop", "start"
    )
    return materialize(blocks.fillna({"start": 0}))
