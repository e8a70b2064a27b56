"""Choosing which landed file a report reads.

A source's *current* file is its valid file with the latest ``collected_at``;
ties go to the later ``landed_at``, then the larger ``file_id``. The choice is
an aggregate (``max`` over a struct ordered by those three fields) rather than
a ranked window, so it partially aggregates and never funnels a source's whole
history through one sorted task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salespanel.operators import validation

RECENCY = "struct<collected_at: timestamp_ntz, landed_at: timestamp_ntz, file_id: long>"


def recency_key() -> Column:
    """Struct ordering files by collected_at, then landed_at, then file_id."""
    return F.struct("collected_at", "landed_at", "file_id")


def newest_per_source(files: DataFrame) -> DataFrame:
    """One row per source: the file with the largest recency key.

    Returns the columns of ``files``.
    """
    cols = files.columns
    best = files.groupBy("source").agg(F.max(F.struct(recency_key().alias("k"), *cols)).alias("best"))
    return best.select(*[F.col("best." + c).alias(c) for c in cols])


def current_files(checked: DataFrame, grain: str | None = None) -> DataFrame:
    """The current (newest valid) file of each source, optionally of one grain."""
    valid = checked.where(F.col("ok"))
    if grain is not None:
        valid = valid.where(F.col("grain") == grain)
    return newest_per_source(valid)


def newest_valid_files(files: DataFrame, lines: DataFrame, grain: str) -> DataFrame:
    """As :func:`current_files` for files not checked yet, reading as few lines as possible.

    Headers are judged from the manifest ``files``. Then the newest file of
    each source has its ``lines`` checked. Sources whose files fail go on with
    their next older ones, twice as many at once each time, so a long run of
    bad files takes few rounds. The result is a local relation with at most
    one row per source.
    """
    spark = files.sparkSession
    headed = validation.with_header_checks(files.where(F.col("grain") == grain))
    older = headed.where("id_header_ok AND period_header_ok").select(*files.columns)
    newest_first = Window.partitionBy("source").orderBy(recency_key().desc())
    valid, at_once = {}, 1
    while True:
        ranked = older.withColumn("place", F.row_number().over(newest_first)).where(F.col("place") <= at_once)
        tried = ranked.drop("place").collect()
        theirs = lines.where(F.col("file_id").isin([r["file_id"] for r in tried])).withColumn("grain", F.lit(grain))
        checked = validation.apply_file_rules(spark.createDataFrame(tried, files.schema), validation.line_stats(theirs))
        valid |= {r["source"]: r for r in newest_per_source(checked.where("ok")).collect()}
        oldest = {}
        for r in tried:
            recency = r["collected_at"], r["landed_at"], r["file_id"]
            if r["source"] not in valid:
                oldest[r["source"]] = min(recency, oldest.get(r["source"], recency))
        if not oldest:
            return spark.createDataFrame(list(valid.values()), checked.schema)
        bounds = spark.createDataFrame([*oldest.items()], f"source string, oldest {RECENCY}")
        older = older.join(F.broadcast(bounds), "source").where(recency_key() < F.col("oldest")).select(*files.columns)
        at_once *= 2


def pin_lines(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restrict ``lines`` to ``files``, which hold at most one file per source; returns (lines, files).

    The ids become ``file_id IN (...)``, which Parquet turns into row-group
    skipping: a scan over years of history then reads only the row groups of
    these files. The returned ``files`` are a local relation to broadcast.
    """
    rows = files.collect()
    ids = sorted({r["file_id"] for r in rows})
    local = files.sparkSession.createDataFrame(rows, files.schema)
    return lines.where(F.col("file_id").isin(ids)), F.broadcast(local)
