"""Long facts of each source's current valid file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salespanel.plans.data import SalesData
from salespanel.session import new_state_dir


def monthly_facts(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """One row per line and month of each monthly source's current valid file.

    Columns: source, file_id, period, brand, model, sales. Blank cells and
    missing-value tokens give 0.0; ids are copied exactly (no trimming).
    """
    return (data or SalesData(spark, base_path)).monthly_facts


def weekly_facts(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """One row per line and week of each weekly source's current valid file, with price and ISO week."""
    return (data or SalesData(spark, base_path)).weekly_facts


def materialize_facts(spark: SparkSession, base_path: str, path: str | None = None,
                      data: SalesData | None = None) -> DataFrame:
    """Write the monthly facts once, partitioned by period, and read them back.

    Reports that filter on a period range then prune whole partitions instead
    of re-checking and re-unpivoting the landed files. ``path`` defaults to a
    fresh folder under the session's checkpoint directory.
    """
    target = path or new_state_dir(spark, "monthly_facts")
    facts = (data or SalesData(spark, base_path)).monthly_facts
    facts.write.mode("overwrite").partitionBy("period").parquet(target)
    return spark.read.parquet(target).select(*facts.columns)
