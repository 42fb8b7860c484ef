"""Scratch space on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boardpress.sources import paths
from boardpress.sources.stores import write_table

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardpress-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, inside the session's ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark).rstrip('/')}/boardpress/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a ``scratch_folder`` that is deleted when the Spark application exits."""
    folder = scratch_folder(spark, prefix)
    file_system, hadoop_path = paths.resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    if cleanup := _CLEANUP.get():
        cleanup.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in a ``temporary_folder`` and return a DataFrame that reads it back.

    This truncates the lineage, gives downstream readers a consistent snapshot, and gives the optimizer
    accurate size statistics, so that it only broadcasts data that is actually small.
    """
    return write_table(df, f"{temporary_folder(df.sparkSession, 'stage')}/rows")


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete temporary folders created inside the ``with`` block when it exits.

    A long-running stream would otherwise accumulate temporary folders from every micro-batch.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield
