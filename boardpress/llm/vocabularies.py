"""Helpers for locating and reading public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return f"{directory.rstrip('/')}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a driver-local path or a Spark-readable URL. Executors need no local copy."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    return Path(path).read_bytes()
