"""Read a staged Parquet table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _single_file_glob(path: str) -> str:
    # A file stream needs a directory or a glob; bracketing the last character
    # makes a glob that matches exactly this one file.
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder of files, or one file).

    The schema is taken from the table as it stands, so the stream never
    infers it again; new files dropped into the folder arrive as new batches.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    parent = path.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).parquet(_single_file_glob(path.rstrip("/")))
