"""Catalog of the boards to publish, with their sources and templates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardpress.sources.scratch import materialize
from boardpress.sources.template_folder import read_templates
from boardpress.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Catalog:
    """Board definitions, source lists and templates for any number of sites.

    ``boards``: ``dataset, site, board_ord, template_name``; ``dataset`` is the page name.
    ``sources``: ``dataset, file_ord, path``. A board with no sources is a static page.
    ``templates``: ``template_name, template``.
    """

    boards: DataFrame
    sources: DataFrame
    templates: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, template_folder: str | None = None) -> Catalog:
        """Load the catalog from warehouse tables, reading HTML templates from ``template_folder`` if given."""
        templates = (
            read_templates(warehouse.boards, template_folder)
            if template_folder
            else warehouse.templates
        )
        return cls(warehouse.boards, warehouse.sources, templates)

    def restricted_to(self, boards: DataFrame) -> Catalog:
        """Return a catalog filtered to the given boards."""
        sources = materialize(self.sources.join(boards, "dataset", "left_semi"))
        return Catalog(boards, sources, self.templates)


def mark_static(boards: DataFrame, sources: DataFrame) -> DataFrame:
    """Add an ``is_static`` column that is true for boards with no sources."""
    boards_with_sources = sources.select(
        "dataset", F.lit(False).alias("is_static")
    ).distinct()
    return boards.join(boards_with_sources, "dataset", "left").fillna(
        {"is_static": True}
    )
