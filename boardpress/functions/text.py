"""Column expressions that operate on the text of a whole file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LF = "\n"


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def without_crlf(text: Column) -> Column:
    """Convert CRLF to LF. A standalone CR is treated as data and preserved."""
    return F.replace(text, F.lit("\r\n"), F.lit(LF))


def uniform_line_ends(text: Column) -> Column:
    """Convert CRLF to LF and strip leading and trailing LFs."""
    return F.btrim(without_crlf(text), F.lit(LF))


def decode_single_byte(content: Column) -> Column:
    """Decode each byte as one character, so searches return byte offsets and tolerate invalid encodings."""
    return F.decode(content, "ISO-8859-1")


def split_lines(text: Column) -> Column:
    """Split text into an array of lines. An empty string yields one empty line."""
    return F.split(text, LF)


def first_line(text: Column) -> Column:
    """Return the text before the first LF."""
    return F.substring_index(text, LF, 1)


def drop_first_line(text: Column) -> Column:
    """Return the text after the first LF, or an empty string if there is no LF."""
    position = F.instr(text, LF)
    return F.when(position == 0, "").otherwise(F.substr(text, position + 1))


def count_char(text: Column, ascii_character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(ascii_character)))
    ).cast("long")


def count_line_feeds(text: Column) -> Column:
    """Count the LFs in the text."""
    return count_char(text, LF)


def strip_trailing_line_feed(text: Column) -> Column:
    """Remove one trailing LF, if present."""
    stripped = F.substr(text.cast("binary"), F.lit(1), F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith(LF), stripped).otherwise(text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def byte_size(content: Column | str) -> Column:
    """Return the size in bytes of binary content or UTF-8 text."""
    return F.octet_length(content).cast("long")


def sha256(content: Column | str) -> Column:
    """Return the lowercase SHA-256 hex digest of binary content or UTF-8 text."""
    return F.sha2(content, 256)
