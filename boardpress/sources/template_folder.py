"""Read and write a template folder, where each template is stored verbatim in a UTF-8 file of the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.sources.folders import fetch_files, write_files
from boardpress.sources.scratch import materialize


def read_templates(boards: DataFrame, folder: str) -> DataFrame:
    """Return a ``template_name, template`` snapshot of the templates referenced by ``boards``.

    Line endings and BOMs are preserved. Files that are missing or not valid UTF-8 are skipped.
    """
    files = fetch_files(
        boards.select(F.col("template_name").alias("path")).distinct(), folder
    )
    template = F.try_validate_utf8(F.col("content").cast("string"))
    return materialize(
        files.select(
            F.col("path").alias("template_name"), template.alias("template")
        ).dropna()
    )


def write_templates(templates: DataFrame, folder: str) -> None:
    """Write ``template_name, template`` rows to ``folder`` as editable files."""
    write_files(
        templates.select(
            F.col("template_name").alias("path"), F.col("template").alias("content")
        ),
        folder,
    )
