"""Atomic site releases: either all of a site's pages switch to the new version or none do."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardpress.functions.findings import first_matching_code
from boardpress.functions.payload import format_build_id
from boardpress.jobs.build import BuildOptions, publish
from boardpress.jobs.report import RunReport
from boardpress.operators.publishing.assembly import BUILT
from boardpress.operators.publishing.catalog import Catalog
from boardpress.operators.skew import salted_lookup
from boardpress.sources.folders import read_folder, with_digests, write_files
from boardpress.sources.output_folder import list_pages
from boardpress.sources.scratch import materialize

RELEASED = "released"

_CONTENTS_SCHEMA = "dataset string, site string"


class SiteReleases:
    """Manages releases for multiple sites and tracks the live release of each.

    Each run builds into a new, immutable folder, ``releases/<release>/pages``. The pointer file
    ``live/<site>`` identifies the release that a site is served from. It is replaced atomically, so
    viewers never see a mix of old and new pages. A site that has never been released is
    still served from ``output_folder``, where regular builds write their pages. Previous releases are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, output_folder: str):
        self.spark = spark
        self.folder = folder
        self.output_folder = output_folder

    def release(
        self,
        catalog: Catalog,
        files: DataFrame,
        built_at: datetime,
        allow_pii: bool = False,
    ) -> RunReport:
        """Build and audit every board in a new release folder, then promote the sites that pass all checks.

        Reports the usual build outcomes, plus the ``outcome`` of each board's site: ``build_failed`` if
        any of its boards produced no page, ``audit_failed`` if any page has an audit finding, or ``released``.
        Any outcome other than ``released`` fails the run. An interrupted run can safely be restarted.
        """
        release_id = f"{format_build_id(built_at)}-{uuid.uuid4().hex[:8]}"
        builds = publish(
            catalog,
            files,
            BuildOptions(self.pages_folder(release_id), built_at, allow_pii),
        ).outcomes
        failure_checks = {
            "build_failed": F.bool_or(~F.col("status").isin(*BUILT)),
            "audit_failed": F.bool_or(F.size("audit_findings") > 0),
        }
        sites = materialize(
            builds.groupBy("site").agg(
                first_matching_code(failure_checks, RELEASED).alias("outcome")
            )
        )
        outcomes = materialize(salted_lookup(builds, sites, "site", "dataset"))

        is_released = F.col("outcome") == RELEASED
        outcomes.filter(is_released).select("dataset", "site").write.parquet(
            self._contents_folder(release_id)
        )
        pointers = sites.filter(is_released).select(
            F.col("site").alias("path"), F.lit(release_id).alias("content")
        )
        write_files(pointers, f"{self.folder}/live")
        return RunReport.of("release", outcomes, ~is_released)

    def pages_folder(self, release_id: str) -> str:
        """Return the folder for a release's pages and manifests, which uses the standard output folder layout."""
        return f"{self.folder}/releases/{release_id}/pages"

    def live_releases(self) -> DataFrame:
        """Return ``site, release`` for each site that has been released."""
        return read_folder(self.spark, f"{self.folder}/live").selectExpr(
            "path AS site", "string(content) AS release"
        )

    def earlier_pages(self, boards: DataFrame) -> DataFrame:
        """Return ``dataset, site`` for each page in the output folder.

        A page with no matching board is assigned to the site named before its first slash, if that site exists.
        """
        prefix = F.when(
            F.col("dataset").contains("/"), F.substring_index("dataset", "/", 1)
        )
        pages = list_pages(self.spark, self.output_folder).withColumn("prefix", prefix)
        sites = boards.selectExpr("site AS prefix", "site AS named_site").distinct()
        with_prefix_site = salted_lookup(pages, sites, "prefix", "dataset", "left")
        with_board_site = with_prefix_site.join(
            boards.select("dataset", "site"), "dataset", "left"
        )
        return materialize(
            with_board_site.select(
                "dataset", F.coalesce("site", "named_site").alias("site")
            )
        )

    def live_pages(self, earlier_pages: DataFrame) -> DataFrame:
        """Return ``dataset, site, page_sha256`` for the pages currently served, hashed from their files."""
        live_releases = self.live_releases()
        pages_by_folder = {
            self.output_folder: earlier_pages.join(live_releases, "site", "left_anti")
        }
        for (release_id,) in live_releases.select("release").distinct().collect():
            contents = self.spark.read.schema(_CONTENTS_SCHEMA).parquet(
                self._contents_folder(release_id)
            )
            live_sites = live_releases.filter(F.col("release") == release_id)
            pages_by_folder[self.pages_folder(release_id)] = contents.join(
                live_sites, "site", "left_semi"
            )
        hashed = (
            with_digests(pages, folder, "page_sha256", "dataset")
            for folder, pages in pages_by_folder.items()
        )
        return reduce(DataFrame.unionByName, hashed).select(
            "dataset", "site", "page_sha256"
        )

    def _contents_folder(self, release_id: str) -> str:
        return f"{self.folder}/releases/{release_id}/contents"
