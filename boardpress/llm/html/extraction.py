"""Train the content model and apply it to a DataFrame of pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.llm.html.layouts import generate_labelled_pages
from boardpress.llm.html.tree_model import ContentModel
from boardpress.llm.tables import sanitize_text
from boardpress.llm.tasks import slice_batches

_NUM_SYNTHETIC_PAGES = 2500


@cache
def stock_content_model() -> ContentModel:
    """Return the default model, trained only on synthetic pages, for corpora without labelled pages."""
    return ContentModel.fit(generate_labelled_pages(_NUM_SYNTHETIC_PAGES))


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 1000,
    max_page_bytes: int = 1 << 18,
    epochs: int = 20,
) -> ContentModel:
    """Train on ``html, text`` rows, where ``text`` is the main text with one block per line.

    Samples at most ``max_pages`` pages by hash, each no larger than ``max_page_bytes``.
    Rows with a null in either column are ignored. Falls back to the default model if no rows remain.
    """
    valid_df = labelled_df.filter(
        F.octet_length("html") + F.octet_length("text") <= max_page_bytes
    )
    sample = (
        valid_df.orderBy(F.xxhash64("html", "text"))
        .select(sanitize_text("html"), sanitize_text())
        .head(max_pages)
    )
    return ContentModel.fit(sample, epochs) if sample else stock_content_model()


def extract_main_text(pages_df: DataFrame, model: ContentModel) -> DataFrame:
    """Return ``page_id, url, text`` for each ``page_id, url, html`` row, without a shuffle.

    ``text`` is the article, without menus, headers, footers, sidebars, notices, adverts, forms and
    comments. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined by newlines; ``<br>`` also ends a block. Pages of any length and depth are parsed in
    full, with missing end tags inferred. Null or empty HTML and pages without an article produce
    an empty string. Null IDs, null URLs and duplicate rows are preserved.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = pa.array(model.extract(batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("html"),
    )
    return html_df.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
