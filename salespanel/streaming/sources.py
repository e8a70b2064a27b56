"""Streaming readers for the collection tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salespanel.sources.tables import SCHEMAS, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, base_path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A collection table read as a stream of new Parquet files, with its fixed schema.

    A table stored as a folder streams the files landing in it. A table stored
    as a single file is addressed through a one-file glob, which the file
    stream source accepts (it needs a folder or a pattern).
    """
    path = table_path(base_path, name)
    if not _is_dir(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
