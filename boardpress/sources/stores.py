"""Versioned tables with atomic updates, stored as plain Parquet.

Each update is written to a new subfolder and committed by adding a ``_SUCCESS`` marker.
Nothing is overwritten, so a failed write leaves the table unchanged. Each update has a label,
such as a micro-batch ID, and is skipped if that label is already committed, which makes
retries idempotent.

Updates use optimistic concurrency control. A writer claims a version number after writing its data and
before adding the marker. Only one claim can succeed, so one of two conflicting updates fails. No lock is
held: if a writer crashes right after its claim, its data is complete and the next writer adds the marker.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardpress.functions.text import column_named
from boardpress.sources import paths

# Compact this many parts into one when each spans the same number of versions. This keeps the
# number of subfolders scanned per read logarithmic in the number of updates.
FOLD_AFTER = 16

RowFilter = Callable[[DataFrame], DataFrame]

_LABEL = r"[A-Za-z0-9_.-]+"
_PART_NAME = re.compile(rf"v(\d+)-(\d+)-({_LABEL})-[0-9a-f]{{8}}")


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer commits first. No data from the failed update is stored."""


class _Part(NamedTuple):
    """A subfolder containing versions ``first`` through ``last``."""

    first: int
    last: int
    label: str
    path: str


class AppendLog:
    """An append-only table."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._finished: set[str] = set()

    def has(self, label: str) -> bool:
        """Return whether an update with this label has been committed."""
        return self._update(label) is not None

    def version(self) -> int:
        """Return the latest version for a writer to base its update on, completing any claimed commits."""
        parts = self._live_parts()
        latest_version = parts[-1].last if parts else 0
        while part_name := paths.get_owner(
            self.spark, self._claim_of(latest_version + 1)
        ):
            paths.touch(self.spark, f"{self.folder}/{part_name}/_SUCCESS")
            latest_version += 1
        return latest_version

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return the rows stored under it."""
        self._commit(rows, label, deleted=F.lit(False))
        return self.update(label)

    def update(self, label: str) -> DataFrame:
        """Return the rows committed under ``label``, which must exist (see ``has``)."""
        return self._scan([self._update(label)]).drop("_version", "_deleted")

    def is_blank(self, before: str | None = None) -> bool:
        """Return whether the table has no commits, or none preceding the update labelled ``before``."""
        return not self._live_parts(before)

    def read(
        self, before: str | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the update labelled ``before``.

        ``only`` filters each update before the merge, so excluded rows are never shuffled.
        For a table with keys, it must keep or drop all rows of a given key together.
        """
        return self._current(self._live_parts(before), only).select(
            *map(column_named, self.schema.names)
        )

    def compact(self) -> None:
        """Compact the table into one subfolder so that subsequent reads are plain scans."""
        parts = self._live_parts()
        if len(parts) > 1:
            self._write(self._current(parts), 1, parts[-1].last, "folded")

    def _current(
        self, parts: Sequence[_Part], only: RowFilter | None = None
    ) -> DataFrame:
        """Return the snapshot visible to readers, given all live parts."""
        return self._scan(parts, only)

    def _combined(
        self, parts: Sequence[_Part], only: RowFilter | None = None
    ) -> DataFrame:
        """Merge consecutive updates into a single equivalent update."""
        return self._scan(parts, only)

    def _scan(self, parts: Sequence[_Part], only: RowFilter | None = None) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        if not parts:
            return self.spark.createDataFrame([], schema).limit(0)
        rows = self.spark.read.schema(schema).parquet(*(part.path for part in parts))
        return only(rows) if only else rows

    def _parts(self) -> list[_Part]:
        parts = []
        for name in paths.list_child_names(self.spark, self.folder):
            match = _PART_NAME.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and (
                name in self._finished or paths.exists(self.spark, f"{path}/_SUCCESS")
            ):
                self._finished.add(name)
                parts.append(_Part(int(match[1]), int(match[2]), match[3], path))
        return parts

    def _update(self, label: str) -> _Part | None:
        return next(
            (p for p in self._parts() if p.label == label and p.first == p.last), None
        )

    def _live_parts(self, before: str | None = None) -> list[_Part]:
        """Return the minimal set of parts that covers every update, oldest first."""
        cutoff_part = self._update(before) if before else None
        version_bound = cutoff_part.first if cutoff_part else float("inf")
        live_parts = []
        for part in sorted(self._parts(), key=lambda part: (-part.last, part.first)):
            if part.last < version_bound:
                live_parts.append(part)
                version_bound = part.first
        return live_parts[::-1]

    def _commit(
        self, rows: DataFrame, label: str, deleted: Column, based_on: int | None = None
    ) -> None:
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        latest_version = self.version()
        if self.has(label):
            return
        version = 1 + (latest_version if based_on is None else based_on)
        self._fold(self._live_parts()[1:][-FOLD_AFTER:])
        versioned_rows = rows.select(
            *(column_named(field.name).cast(field.dataType) for field in self.schema),
            F.lit(version).cast("long").alias("_version"),
            deleted.alias("_deleted"),
        )
        self._write(versioned_rows, version, version, label)

    def _fold(self, latest_parts: Sequence[_Part]) -> None:
        if (
            len(latest_parts) == FOLD_AFTER
            and len({part.last - part.first for part in latest_parts}) == 1
        ):
            self._write(
                self._combined(latest_parts),
                latest_parts[0].first,
                latest_parts[-1].last,
                "folded",
            )
            self._fold(self._live_parts()[1:][-FOLD_AFTER:])

    def _write(self, rows: DataFrame, first: int, last: int, label: str) -> None:
        name = f"v{first:08d}-{last:08d}-{label}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{name}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        # Compaction needs no claim, since any writer compacting the same versions produces the same rows.
        if first == last and not paths.claim(self.spark, self._claim_of(last), name):
            file_system, hadoop_path = paths.resolve(self.spark, path)
            file_system.delete(hadoop_path, True)
            raise ConcurrentUpdateError(
                f"Another writer made update {last} of {self.folder} first; run this one again."
            )
        paths.touch(self.spark, f"{path}/_SUCCESS")

    def _claim_of(self, version: int) -> str:
        return f"{self.folder}/_claims/_{version:08d}"


class DatasetTable(AppendLog):
    """A table in which an upsert replaces all existing rows for each key it contains."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        super().__init__(spark, folder, schema)
        self.key = list(key)

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        *,
        delete_where: Column | None = None,
        based_on: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key, marking those that match ``delete_where`` as deleted.

        Only ``rows`` is written, regardless of table size. Raises ``ConcurrentUpdateError`` if another
        update was committed after version ``based_on``, which defaults to the current ``version``.
        """
        deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        self._commit(rows, label or uuid.uuid4().hex, deleted, based_on)

    def _current(
        self, parts: Sequence[_Part], only: RowFilter | None = None
    ) -> DataFrame:
        # The first part is usually by far the largest, so it is only filtered and never aggregated.
        rows = self._scan(parts[:1], only)
        if len(parts) > 1:
            unchanged = _null_safe_filter_join(
                rows, self._keys(self._scan(parts[1:], only)), self.key, "left_anti"
            )
            rows = unchanged.unionByName(self._combined(parts[1:], only))
        return rows.filter(~F.col("_deleted"))

    def _combined(
        self, parts: Sequence[_Part], only: RowFilter | None = None
    ) -> DataFrame:
        rows = self._scan(parts, only)
        return self._newest(rows) if len(parts) > 1 else rows

    def _keys(self, updates: DataFrame) -> DataFrame:
        return updates.select(*self.key).distinct()

    def _newest(self, updates: DataFrame) -> DataFrame:
        latest_versions = updates.groupBy(*self.key).agg(
            F.max("_version").alias("_version")
        )
        return _null_safe_filter_join(
            updates, latest_versions, [*self.key, "_version"], "left_semi"
        )


class KeyedTable(DatasetTable):
    """A table with one row per key. Keys must be unique within each update."""

    def changes_in(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are new or differ from the stored rows."""
        return _null_safe_filter_join(rows, self.read(), self.schema.names, "left_anti")

    def _keys(self, updates: DataFrame) -> DataFrame:
        return updates.select(*self.key)

    def _newest(self, updates: DataFrame) -> DataFrame:
        # Aggregate each column separately so that Spark can prune unused columns.
        latest_values = (
            F.max_by(name, "_version").alias(name)
            for name in updates.columns
            if name not in self.key
        )
        return updates.groupBy(*self.key).agg(*latest_values)


def _null_safe_filter_join(
    rows: DataFrame, other_rows: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    join_conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"others.{name}")) for name in key
    ]
    return rows.alias("rows").join(other_rows.alias("others"), join_conditions, how)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class SplitTable(NamedTuple):
    """The valid and quarantined rows of a load."""

    loaded: DataFrame
    quarantined: DataFrame


def write_with_quarantine(rows: DataFrame, folder: str, is_valid: Column) -> SplitTable:
    """Write valid rows to the ``outcome=loaded`` partition and the rest to ``outcome=quarantined``.

    The input is read once. ``folder`` must not already exist.
    """
    outcome = F.when(is_valid, "loaded").otherwise("quarantined")
    labelled_rows = rows.withColumn("outcome", outcome)
    labelled_rows.write.partitionBy("outcome").parquet(folder)
    stored_rows = rows.sparkSession.read.schema(labelled_rows.schema).parquet(folder)
    return SplitTable(
        *(
            stored_rows.filter(F.col("outcome") == partition).drop("outcome")
            for partition in SplitTable._fields
        )
    )
