"""Decode raw extract bytes into text and lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardpress.functions.charsets import cp949_enabled, decode_cp949, is_valid_cp949
from boardpress.functions.findings import first_matching_code
from boardpress.functions.text import (
    BOM,
    LF,
    count_line_feeds,
    first_line,
    is_blank,
    split_lines,
    uniform_line_ends,
    without_crlf,
    strip_trailing_line_feed,
)
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.borders import split_into_line_blocks
from boardpress.operators.skew import build_lookup_table, with_running_totals
from boardpress.sources.byte_ranges import ByteSource
from boardpress.sources.scratch import materialize


def decode_files(files: DataFrame) -> DataFrame:
    """Add each file's ``encoding``, its ``text`` with normalised line endings, and its ``fault`` code.

    The encoding is detected for the whole file, since a single CP949 line may also be valid UTF-8:
    ``utf8_bom`` or ``utf8`` if the file is valid UTF-8, else ``cp949``, else null. ``fault`` is
    ``undecodable``, ``empty`` when the first line is blank, or null for a valid file. Chunks of a
    large file carry the file-level detection result in ``is_utf8``.
    """
    text = F.col("text")
    error_rules = {"undecodable": text.isNull(), "empty": is_blank(first_line(text))}
    return _with_decoded_text(
        files, uniform_line_ends, may_have_bom=F.lit(True)
    ).withColumns(
        {
            "encoding": F.when(text.isNotNull(), F.col("encoding")),
            "fault": first_matching_code(error_rules),
        }
    )


def decode_blocks(
    source: ByteSource,
    blocks: DataFrame,
    counts: Mapping[str, Column] | None = None,
    first_block_cols: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like ``decode_files``, but for files split into line-aligned ``blocks``, with one row per block.

    ``encoding`` and ``fault`` are file-level. Joining the blocks' ``text`` with LF gives the file's text,
    and ``lines_before`` counts the lines in preceding blocks. ``counts`` are extra per-block counts,
    returned as ``<name>_before`` and ``<name>_total`` sums. ``first_block_cols`` are taken from the first
    block that contains more than line feeds and propagated to every block of the file.
    """
    counts, text, part = (
        {"feeds": count_line_feeds(F.col("text")), **(counts or {})},
        F.col("text"),
        F.col("part"),
    )
    first_block_cols = {
        "opens_blank": is_blank(first_line(F.ltrim(text, F.lit(LF)))),
        **(first_block_cols or {}),
    }
    n_leading = F.nullifzero(F.regexp_instr(text, F.lit(r"[^\n]"))) - 1
    block_stats = _describe_blocks(
        source, blocks, {**counts, **first_block_cols, "n_leading": n_leading}
    )
    totals = materialize(
        with_running_totals(
            block_stats, "path", "part", {name: F.col(name) for name in counts}
        )
    )

    non_empty_part = F.when(F.col("n_leading").isNotNull(), part)
    file_stats = build_lookup_table(
        totals,
        "path",
        file_encoding=F.when(F.bool_and("decodes"), F.min_by("encoding", part)),
        first_part=F.coalesce(F.min(non_empty_part), F.min(part)),
        last_part=F.coalesce(F.max(non_empty_part), F.min(part)),
        n_stripped=F.zeroifnull(F.min(F.col("feeds_before") + F.col("n_leading"))),
        **{name: F.min_by(name, non_empty_part) for name in first_block_cols},
    )
    enriched = totals.drop("encoding", *counts, *first_block_cols).join(
        file_stats, "path"
    )
    selected = enriched.filter(part.between(F.col("first_part"), F.col("last_part")))
    encoding = F.col("file_encoding")
    decoded = _read_block_texts(
        source,
        materialize(selected.withColumn("is_utf8", ~encoding.eqNullSafe("cp949"))),
    )

    ltrimmed = F.when(part == F.col("first_part"), F.ltrim(text, F.lit(LF))).otherwise(
        text
    )
    trimmed = F.when(
        part == F.col("last_part"), F.rtrim(ltrimmed, F.lit(LF))
    ).otherwise(strip_trailing_line_feed(ltrimmed))
    error_rules = {
        "undecodable": encoding.isNull(),
        "empty": F.coalesce("opens_blank", F.lit(True)),
    }
    return with_columns_evaluated_once(
        decoded,
        encoding=encoding,
        fault=first_matching_code(error_rules),
        text=F.when(encoding.isNotNull(), trimmed),
        lines_before=F.greatest(F.col("feeds_before") - F.col("n_stripped"), F.lit(0)),
    )


def _describe_blocks(
    source: ByteSource, blocks: DataFrame, stats: Mapping[str, Column]
) -> DataFrame:
    """Return each block with its ``encoding``, a ``decodes`` flag and ``stats`` computed from its text.

    Blocks are first decoded independently. UTF-8 blocks are re-read as CP949 if their file has a non-UTF-8 block.
    """

    def compute_stats(spans: DataFrame) -> DataFrame:
        decoded = _read_block_texts(source, spans).withColumns(
            {**stats, "decodes": F.col("text").isNotNull()}
        )
        return materialize(
            decoded.select(*blocks.columns, "encoding", "decodes", *stats)
        )

    first_pass = compute_stats(blocks)
    cp949_blocks = first_pass.filter("encoding = 'cp949'")
    if cp949_blocks.isEmpty():
        return first_pass
    cp949_paths = cp949_blocks.select("path").distinct()
    misdetected = first_pass.filter("encoding != 'cp949'").join(
        cp949_paths, "path", "left_semi"
    )
    second_pass = compute_stats(
        misdetected.select(*blocks.columns, F.lit(False).alias("is_utf8"))
    )
    return materialize(
        first_pass.join(cp949_paths, "path", "left_anti")
        .unionByName(cp949_blocks)
        .unionByName(second_pass)
    )


def _read_block_texts(source: ByteSource, spans: DataFrame) -> DataFrame:
    return _with_decoded_text(
        source.fetch(spans), without_crlf, may_have_bom=F.col("start") == 0
    )


def _with_decoded_text(
    files: DataFrame, normalize: Callable[[Column], Column], may_have_bom: Column
) -> DataFrame:
    """Add the candidate ``encoding`` and the normalised ``text``, which is null if decoding fails."""
    content = F.col("content")
    as_utf8 = content.cast("string")
    is_utf8 = (
        F.col("is_utf8") if "is_utf8" in files.columns else F.is_valid_utf8(as_utf8)
    )
    candidate_encoding = F.when(~is_utf8, "cp949").when(
        may_have_bom & as_utf8.startswith(BOM), "utf8_bom"
    )
    files = with_columns_evaluated_once(
        files, encoding=candidate_encoding.otherwise("utf8")
    )

    encoding, text = F.col("encoding"), F.col("text")
    raw_text = (
        F.when(encoding == "cp949", decode_cp949(content))
        .when(
            encoding == "utf8_bom",
            F.substr(content, F.lit(len(BOM.encode()) + 1)).cast("string"),
        )
        .otherwise(as_utf8)
    )
    with cp949_enabled(files.sparkSession):
        files = with_columns_evaluated_once(files, text=raw_text)
    return with_columns_evaluated_once(
        files,
        text=F.when((encoding != "cp949") | is_valid_cp949(text), normalize(text)),
    )


def count_before(texts: DataFrame, unit: str) -> Column:
    """Return the number of ``lines`` or ``records`` preceding each block in its file, or zero for whole files."""
    name = f"{unit}_before"
    return (
        (F.zeroifnull(name) if name in texts.columns else F.lit(0))
        .cast("long")
        .alias(name)
    )


def piece_offset(files: DataFrame) -> Column:
    """Return each chunk's offset within its file, or zero for whole files."""
    return (
        F.col("offset") if "offset" in files.columns else F.lit(0).cast("long")
    ).alias("offset")


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Decode files and keep those with a null ``fault``."""
    return decode_files(files).filter(F.col("fault").isNull())


def explode_lines(texts: DataFrame, *keep: Column | str) -> DataFrame:
    """Explode ``text`` into rows with the ``keep`` columns, ``line_no`` (zero-based per file) and ``line``."""
    exploded = F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    lines = texts.select(*keep, count_before(texts, "lines"), exploded)
    return lines.withColumn("line_no", F.col("lines_before") + F.col("line_no")).drop(
        "lines_before"
    )


def file_lines(files: DataFrame | ByteSource) -> DataFrame:
    """Return ``path, line_no, line`` for every decodable file, without shuffling text.

    ``files`` is a DataFrame of whole files, or the result of ``open_files`` for files of any size.
    """
    if isinstance(files, DataFrame):
        return explode_lines(decode_files(files), "path")
    return explode_lines(
        files.by_size(
            decode_files,
            lambda source: decode_blocks(source, split_into_line_blocks(source)),
        ),
        "path",
    )


def standardize_files(files: DataFrame) -> DataFrame:
    """Add a ``status`` and, for valid files, the content in canonical format as ``rewritten``.

    The canonical format is UTF-8 with a BOM and LF-terminated lines. The status is the file's
    ``fault`` code, ``unchanged`` or ``converted``.
    """
    canonical_bytes = F.concat(F.lit(BOM), "text", F.lit(LF)).cast("binary")
    is_unchanged = F.col("rewritten") == F.col("content")
    return (
        decode_files(files)
        .withColumn("rewritten", F.when(F.col("fault").isNull(), canonical_bytes))
        .withColumn(
            "status",
            F.coalesce("fault", F.when(is_unchanged, "unchanged"), F.lit("converted")),
        )
    )
