"""Tokenizer file loading. Contents are serialized with tasks, so executors need no local copy."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcast.sources.files import Location


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return f"{directory}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a local path or from a URL on any file system that Spark supports."""
    return (
        Location(spark, path).read_bytes() if "://" in path else Path(path).read_bytes()
    )
