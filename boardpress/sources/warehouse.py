"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boardpress.sources import paths

SCHEMAS = {
    "service_orders": (
        "order_id bigint, user_id bigint, market_id bigint, segment string,"
        " ordered_at timestamp_ntz, received_at timestamp_ntz, amount decimal(18,2), note string"
    ),
    "signups": (
        "user_id bigint, signup_at timestamp_ntz, market_id bigint, channel string,"
        " platform string, referrer_id bigint, name string, phone string, email string,"
        " address string, birth_date date, advertising_id string"
    ),
    "pass_periods": (
        "pass_id bigint, user_id bigint, plan_code string, starts_on date, ends_on date,"
        " fee decimal(18,2)"
    ),
    "markets": "market_id bigint, label string, region string, opened_on date, closed_on date",
    "boards": "dataset string, site string, board_ord int, template_name string",
    "board_sources": "dataset string, file_ord int, path string",
    "board_templates": "template_name string, template string",
    "extract_files": "path string, content binary, modified_at timestamp_ntz",
    "extract_uploads": "upload_id bigint, path string, content binary, pushed_at timestamp_ntz",
    "published_reports": "dataset string, build_id string, html string, written_at timestamp_ntz",
    "build_manifests": "manifest_id bigint, site string, archived_at timestamp_ntz, body string",
}

_SMALL_BYTES_PER_CORE = 32 << 20


@dataclass(frozen=True)
class Warehouse:
    """A folder that stores each table in ``SCHEMAS`` as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def as_stored(self, name: str) -> DataFrame:
        """Read a table using its Parquet schema, including any undeclared columns."""
        return self.spark.read.parquet(self._path(name))

    def register_views(self) -> None:
        """Register each table in the folder as a temporary view of the same name."""
        for child in paths.list_child_names(self.spark, self.folder):
            name = child.removesuffix(".parquet")
            if name != child and name.isidentifier():
                self.as_stored(name).createOrReplaceTempView(name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def dealt_out(self, name: str, partition_key: str) -> DataFrame:
        """Read a table whose rows are whole documents, which are expensive to decode and search.

        A small table with few Parquet files would leave most cores idle, so it is repartitioned
        across all cores. Tables whose scan already has enough parallelism are not shuffled.
        """
        df = self.table(name) if name in SCHEMAS else self.as_stored(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        n_files, n_bytes = paths.get_disk_usage(self.spark, self._path(name))
        if 2 * n_files <= n_cores and n_bytes <= n_cores * _SMALL_BYTES_PER_CORE:
            return df.repartition(n_cores, partition_key)
        return df

    @property
    def orders(self) -> DataFrame:
        """Raw orders. Rows sharing an ``order_id`` are exact duplicates caused by replays."""
        return self.table("service_orders")

    @property
    def signups(self) -> DataFrame:
        """One row per account."""
        return self.table("signups")

    @property
    def passes(self) -> DataFrame:
        """Paid periods of the membership pass."""
        return self.table("pass_periods")

    @property
    def markets(self) -> DataFrame:
        """One row per service area."""
        return self.table("markets")

    @property
    def boards(self) -> DataFrame:
        """The pages to build; ``dataset`` is a page's output name."""
        return self.table("boards")

    @property
    def sources(self) -> DataFrame:
        """Each board's ordered list of extract files."""
        return self.table("board_sources")

    @property
    def templates(self) -> DataFrame:
        """Unrendered page templates."""
        return self.table("board_templates")

    @property
    def files(self) -> DataFrame:
        """Contents of the data folder, one row per extract file."""
        return self.dealt_out("extract_files", "path")

    @property
    def uploads(self) -> DataFrame:
        """Files uploaded to the data folder; null ``content`` marks a deletion."""
        return self.table("extract_uploads")

    @property
    def pages(self) -> DataFrame:
        """Pages published to the output folder by previous builds, one row per page."""
        return self.dealt_out("published_reports", "dataset")

    @property
    def manifests(self) -> DataFrame:
        """Archived JSON manifests from previous builds."""
        return self.dealt_out("build_manifests", "manifest_id")
