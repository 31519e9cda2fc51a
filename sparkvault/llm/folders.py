"""Folders for files that tasks write and read themselves."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from sparkvault.plans.store import new_run_root


def new_shared_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the session's shared root, as a URI that pyarrow can open."""
    folder = new_run_root(spark, job)
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.replace("file:/", "file:///", 1)
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return folder
