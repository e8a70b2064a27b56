"""Collector run health maintained from the run log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.operators.runs import is_failed
from salespanel.session import new_state_dir
from salespanel.streaming.sources import stream_table


def run_health_stream(runs: DataFrame) -> DataFrame:
    """Daily runs and failures per source over a stream of run records.

    Repeated records of a run are dropped by run_id (the key is kept in the
    state store, so a copy arriving much later is still recognised), then
    runs are counted per (source, calendar date of started_at as stored).
    """
    distinct = runs.dropDuplicates(["run_id"])
    return distinct.groupBy("source", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(is_failed(F.col("exit_code"))).alias("n_failed"),
    )


def run_health(spark: SparkSession, base_path: str, state_path: str | None = None,
               max_files_per_trigger: int | None = None) -> str:
    """Run the health stream over everything available; returns the result folder.

    The aggregate is emitted in complete mode and each batch overwrites the
    result table, so a replayed batch writes the same table again.
    """
    state = state_path or new_state_dir(spark, "run_health")
    out = f"{state}/health"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        run_health_stream(stream_table(spark, base_path, "collector_runs", max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return out


def streaming_run_health(spark: SparkSession, base_path: str) -> DataFrame:
    """Daily run and failure counts per source, maintained from the streamed run log."""
    out = run_health(spark, base_path)
    schema = "source string, day date, n_runs bigint, n_failed bigint"
    return spark.read.schema(schema).parquet(out)



