"""Results kept as tables of their own, for readers that should not run the checks again.

Each job writes its table to ``path`` and returns it read back; by default to a
fresh folder under the session's checkpoint folder. A job run again after a
stop, with the same ``path``, ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salespanel.plans import facts, history, ingest
from salespanel.plans.data import SalesData
from salespanel.session import new_state_dir


def stored(rows: DataFrame, name: str, path: str | None) -> DataFrame:
    """``rows`` written as a table, replacing an earlier one, and read back."""
    spark = rows.sparkSession
    path = path or new_state_dir(spark, name)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ingest_report(spark: SparkSession, base_path: str, path: str | None = None) -> DataFrame:
    """The outcome of every landed file."""
    return stored(ingest.ingest_report(spark, base_path), "ingest_report", path)


def bad_cell_quarantine(spark: SparkSession, base_path: str, path: str | None = None) -> DataFrame:
    """Every cell that breaks the cell rule, set apart to be mended or sent again."""
    return stored(ingest.bad_cell_quarantine(spark, base_path), "bad_cell_quarantine", path)


def monthly_facts(spark: SparkSession, base_path: str, path: str | None = None) -> DataFrame:
    """The long facts of each monthly source's current file."""
    return stored(facts.monthly_facts(spark, base_path), "monthly_facts", path)


def weekly_facts(spark: SparkSession, base_path: str, path: str | None = None) -> DataFrame:
    """The long facts of each weekly source's current file."""
    return stored(facts.weekly_facts(spark, base_path), "weekly_facts", path)


def fact_history(spark: SparkSession, base_path: str, path: str | None = None) -> DataFrame:
    """The facts of all snapshots; a later run with the same ``path`` appends only new ones."""
    return history.append_history(SalesData(spark, base_path), path or new_state_dir(spark, "fact_history"), with_totals=False)
