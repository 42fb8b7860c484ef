"""Build payloads and pages as DataFrame rows, and extract the embedded data from pages.

Each row holds an entire payload, so these functions only suit boards that fit in a single Spark
value (2 GiB). The build job writes the same pages as files, with no size limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.payload import (
    DATA_MARKER,
    render_template,
    decode_payload,
    extract_payload,
    encode_payload,
)
from boardpress.functions.text import byte_size, strip_trailing_line_feed
from boardpress.operators.columns import with_columns_evaluated_once
from boardpress.operators.extracts.decoding import explode_lines
from boardpress.operators.extracts.merging import (
    entry_csv_text,
    describe_entries,
    get_dataset_entries,
    summarize_datasets,
    with_texts,
)
from boardpress.operators.gates import MIN_BOARD_ROWS
from boardpress.operators.publishing.catalog import Catalog, mark_static
from boardpress.sources.scratch import materialize


def build_payloads(sources: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``dataset, n_rows, payload_b64`` for every board with data, without screening for PII.

    Boards are validated on their summaries first, so only text that ends up in a payload is
    aggregated, and it is shuffled as whole files rather than as lines.
    """
    datasets = summarize_datasets(describe_entries(sources, files))
    valid_datasets = materialize(
        datasets.filter(F.col("fault").isNull() & (F.col("n_rows") >= MIN_BOARD_ROWS))
    )
    sorted_files = F.sort_array(
        F.collect_list(F.struct("file_ord", entry_csv_text().alias("csv")))
    )
    return (
        with_texts(get_dataset_entries(valid_datasets, sources), files)
        .groupBy("dataset", "n_rows")
        .agg(encode_payload(F.array_join(sorted_files["csv"], "")).alias("payload_b64"))
    )


def render_pages(catalog: Catalog, payloads: DataFrame, build_id: str) -> DataFrame:
    """Render each board's template with its payload and the build id.

    ``status`` is ``no_template``, ``static`` (the template is used unchanged), ``no_marker``,
    ``no_data`` or ``ok``. ``html`` is null for boards that cannot be rendered.
    """
    template = F.col("template")
    status = F.col("status")
    status_conditions = {
        "no_template": template.isNull(),
        "static": F.col("is_static"),
        "no_marker": ~template.contains(DATA_MARKER),
        "no_data": F.col("payload_b64").isNull(),
    }
    rendered = render_template(template, F.col("payload_b64"), F.lit(build_id))
    html = F.when(status == "static", template).when(status == "ok", rendered)
    return (
        mark_static(catalog.boards, catalog.sources)
        .join(payloads, "dataset", "left")
        .join(catalog.templates, "template_name", "left")
        .withColumn("status", first_matching_code(status_conditions, "ok"))
        .select(
            "dataset",
            F.lit(build_id).alias("build_id"),
            "status",
            html.alias("html"),
            F.when(status == "ok", F.col("n_rows")).alias("n_rows"),
        )
        .withColumn("n_bytes", byte_size("html"))
    )


def with_page_data(pages: DataFrame) -> DataFrame:
    """Add ``has_payload`` and the decoded payload as ``text``, which is null if it cannot be decoded."""
    extracted = with_columns_evaluated_once(
        pages, payload=extract_payload(F.col("html"))
    )
    decoded = with_columns_evaluated_once(
        extracted, text=decode_payload(F.col("payload"))
    )
    return decoded.withColumn("has_payload", F.col("payload") != "").drop("payload")


def extract_page_data(pages: DataFrame) -> DataFrame:
    """Return the CSV shown to viewers as ``dataset, text``, for each page with a decodable payload."""
    return (
        with_page_data(pages)
        .filter(F.col("text").isNotNull())
        .select("dataset", "text")
    )


def extract_page_lines(pages: DataFrame) -> DataFrame:
    """Return the exact lines of each page's embedded data as ``dataset, line_no, line``."""
    return explode_lines(
        extract_page_data(pages).withColumn(
            "text", strip_trailing_line_feed(F.col("text"))
        ),
        "dataset",
    )
