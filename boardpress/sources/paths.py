"""Path utilities for any Hadoop-compatible file system, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes at or under ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path).close()


def rename_overwrite(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    (file_system, source), (_, target) = resolve(spark, draft), resolve(spark, path)
    file_system.mkdirs(target.getParent())
    if file_system.isDirectory(target):
        raise ValueError(f"A folder has this name: {path}")
    # Some file systems need an explicit overwrite option, which requires Hadoop's newer FileContext API.
    if not file_system.rename(source, target):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        ).rename(source, target, options)


def claim(spark: SparkSession, place: str, owner: str) -> bool:
    """Try to permanently claim the path ``place`` for ``owner``. Exactly one competing writer succeeds.

    A staging folder containing an owner marker file is renamed to ``place``. The rename is atomic on HDFS and
    on local and hierarchical file systems, and a later rename can only create a subfolder of the first.
    Object stores that implement rename as a copy have a brief race window.
    """
    staging_folder = f"{place}-{uuid.uuid4().hex}"
    touch(spark, f"{staging_folder}/{owner}")
    file_system, source = resolve(spark, staging_folder)
    file_system.rename(source, resolve(spark, place)[1])
    return get_owner(spark, place) == owner


def get_owner(spark: SparkSession, place: str) -> str | None:
    """Return the owner of the path ``place``, or None if it is unclaimed."""
    file_system, hadoop_path = resolve(spark, place)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return min(
        (entry.getPath().getName() for entry in entries if entry.isFile()), default=None
    )
