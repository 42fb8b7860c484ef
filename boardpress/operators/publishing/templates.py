"""Validate templates before pages are rendered from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.payload import (
    BUILD_ID_MARKER,
    DATA_MARKER,
    PAYLOAD_CLOSING,
    PAYLOAD_OPENING,
    SCRIPT_TAG,
    find_markers,
)
from boardpress.functions.text import byte_size, sha256
from boardpress.operators.publishing.catalog import mark_static


def validate_templates(
    boards: DataFrame, sources: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one validation result per template that is referenced by a board or present in ``files``.

    ``files`` is the template folder as ``path, content``. Each result has the file's ``n_bytes`` and
    ``content_sha256``, the usage counts ``n_data_boards`` and ``n_static_boards``, and the first
    matching ``status``:

    - ``missing``: the file does not exist;
    - ``unused``: no board references it;
    - ``undecodable``: it is not valid UTF-8;
    - ``no_marker``: data boards use it, but it has no data marker;
    - ``marker_left``: static boards would publish an unreplaced marker;
    - ``no_script``: it lacks the script tag that the page audit expects;
    - ``marker_misplaced``: the data marker is not where the page audit expects the payload;
    - ``ok``.
    """
    html = F.col("content").cast("string")
    template_metadata = files.select(
        F.col("path").alias("template_name"),
        byte_size("content").alias("n_bytes"),
        sha256("content").alias("content_sha256"),
        F.is_valid_utf8(html).alias("is_utf8"),
        find_markers(html).alias("marks"),
        html.contains(PAYLOAD_OPENING + DATA_MARKER + PAYLOAD_CLOSING).alias(
            "is_placed"
        ),
    )
    usage = mark_static(boards, sources).groupBy("template_name")
    usage = usage.agg(
        F.count_if(~F.col("is_static")).alias("n_data_boards"),
        F.count_if("is_static").alias("n_static_boards"),
    )
    has_data_boards = F.col("n_data_boards") > 0
    has_static_boards = F.col("n_static_boards") > 0
    status_conditions = {
        "missing": F.col("n_bytes").isNull(),
        "unused": ~has_data_boards & ~has_static_boards,
        "undecodable": ~F.col("is_utf8"),
        "no_marker": has_data_boards & ~F.array_contains("marks", DATA_MARKER),
        "marker_left": has_static_boards
        & F.arrays_overlap("marks", F.lit([DATA_MARKER, BUILD_ID_MARKER])),
        "no_script": ~F.array_contains("marks", SCRIPT_TAG),
        "marker_misplaced": has_data_boards & ~F.col("is_placed"),
    }
    count_cols = ["n_data_boards", "n_static_boards"]
    return (
        usage.join(template_metadata, "template_name", "full")
        .fillna(0, count_cols)
        .withColumn("status", first_matching_code(status_conditions, "ok"))
        .select("template_name", "status", *count_cols, "n_bytes", "content_sha256")
    )
