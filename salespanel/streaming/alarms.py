"""Alarms for collectors that have had no successful run for too long.

The run log is read as a stream. Its state is small: per source and day the
first and last run and the first and last successful one, since a silence of
more than a day can only begin and end there. Every batch derives the alarms
from that state anew. So a source that sends nothing is noticed as soon as the
runs of others show that its time has passed, and a late record takes back or
splits the alarm that it disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespanel.functions.numbers import wall_clock
from salespanel.session import new_state_dir, path_exists
from salespanel.sources.tables import read_table
from salespanel.streaming.sources import stream_table

ALARMS = "source string, silent_since timestamp_ntz, alarm_at timestamp_ntz, resumed_at timestamp_ntz"
DAY_US = 86_400_000_000


def daily_bounds(runs: DataFrame) -> DataFrame:
    """Per source and day of ``started_at``: first and last run, first and last successful run."""
    ok = F.when(F.col("exit_code") == 0, F.col("started_at"))
    return runs.groupBy("source", F.to_date("started_at").alias("day")).agg(
        F.min("started_at").alias("first"), F.max("started_at").alias("last"), F.min(ok).alias("first_ok"), F.max(ok).alias("last_ok")
    )


def silences(days: DataFrame, sources: DataFrame, max_days: int) -> DataFrame:
    """Times of more than ``max_days`` days without a successful run, for every enabled source.

    Time begins with the first run of any source and has come to the last one.
    ``resumed_at`` is null while a silence lasts.
    """
    span = days.agg(F.min("first").alias("first"), F.max("last").alias("last")).first()
    if span["first"] is None:
        return days.sparkSession.createDataFrame([], ALARMS)
    enabled = sources.where("enabled").select("source")
    successes = days.select("source", F.explode(F.array("first_ok", "last_ok")).alias("silent_since")).where("silent_since IS NOT NULL")
    marks = enabled.withColumn("silent_since", wall_clock(span["first"])).unionByName(successes.join(enabled, "source", "left_semi"))
    following = F.lead("silent_since").over(Window.partitionBy("source").orderBy("silent_since"))  # two rows a day at most
    until = F.coalesce("resumed_at", wall_clock(span["last"]))
    return (
        marks.distinct()
        .withColumn("resumed_at", following)
        .where(F.timestamp_diff("MICROSECOND", F.col("silent_since"), until) > max_days * DAY_US)
        .select("source", "silent_since", (F.col("silent_since") + F.make_dt_interval(F.lit(max_days))).alias("alarm_at"), "resumed_at")
    )


def watch_collectors(spark: SparkSession, base_path: str, max_days: int = 31, state_path: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all run records that have arrived and return the alarms as they stand now.

    Called again with the same ``state_path``, the stream goes on from its
    checkpoint. Each batch writes the whole list of alarms to a folder of its
    own, so a batch repeated after a stop neither loses nor repeats one.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    state = state_path or new_state_dir(spark, "silent_collectors")
    out = f"{state}/alarms"

    def write(days: DataFrame, batch_id: int) -> None:
        alarms = silences(days, read_table(days.sparkSession, base_path, "sources"), max_days)
        alarms.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (
        daily_bounds(stream_table(spark, base_path, "collector_runs", max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, out):
        return spark.createDataFrame([], ALARMS)
    written = spark.read.schema(f"{ALARMS}, batch long").parquet(out)
    last = max(int(name.rsplit("=", 1)[1]) for name in _folders(spark, out))
    return written.where(F.col("batch") == last).drop("batch")


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the batch folders in ``path``; a batch without alarms has no rows to tell its number."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return [f.getPath().getName() for f in found if f.getPath().getName().startswith("batch=")]


def silent_collector_alarms(spark: SparkSession, base_path: str, max_days: int = 31) -> DataFrame:
    """Every silence of an enabled collector longer than ``max_days`` days, from the streamed run log."""
    return watch_collectors(spark, base_path, max_days)
