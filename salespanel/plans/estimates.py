"""Where provisional figures will settle, learned from how a source restated such figures before.

A source publishes its newest months early and corrects them in later files.
Figures are compared by age: the whole months between a period and the
collection of the file that lists it. For each source and age, a development
factor tells how figures of that age moved until the source's current file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.constants import MONTHLY
from salespanel.functions.cells import cell_sales
from salespanel.functions.periods import month_index
from salespanel.operators.duplicates import line_ids
from salespanel.plans import history
from salespanel.plans.data import SalesData


def _age(collected_month: Column, period: Column) -> Column:
    return (collected_month - month_index(period)).cast("int")


def settled_figures(data: SalesData) -> DataFrame:
    """Per source and line id: the current file's figures by period, and its month of collection.

    ``settled`` maps each period to the sum over the lines of that id, so one
    row stands for all cells of a line and history lines can be joined whole.
    """
    facts = data.facts_for(data.current_monthly, MONTHLY, keep=["source", "collected_at"])
    sums = facts.groupBy("source", "collected_at", line_ids().alias("ids"), "period").agg(F.sum("sales").alias("sales"))
    return sums.groupBy("source", "ids", month_index(F.col("collected_at")).alias("settled_month")).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "sales"))).alias("settled")
    )


def development_factors(data: SalesData) -> DataFrame:
    """Per source and age: settled figures divided by the figures first published at that age.

    Columns: source, age, factor. Only figures that have grown older since, and
    whose (brand, model, price) the current file still lists for the period,
    count. A figure counts once per snapshot even where its line is repeated,
    so published sums come from all lines and settled ones from distinct ids.
    Both sides move one row per line, never one per cell, and a frequent id
    can be split over tasks.
    """
    settled = settled_figures(data)
    files = history.history_files(data).select(
        "file_id", "source", month_index(F.col("collected_at")).alias("month"), "periods"
    )
    lines = data.tables.monthly_lines.withColumn("ids", line_ids())
    older = (F.col("settled_month") > F.col("month")) & F.col("figure").isNotNull()
    age = _age(F.col("month"), F.col("period")).alias("age")

    published = (
        lines.select("file_id", "ids", "cells").join(files, "file_id").join(settled, ["source", "ids"])
        .select("source", "month", "settled_month", "settled", "periods", F.posexplode("cells").alias("pos", "cell"))
        .withColumn("period", F.get("periods", F.col("pos")))
        .withColumn("figure", F.try_element_at("settled", F.col("period")))
        .where(older)
        .groupBy("source", age)
        .agg(F.sum(cell_sales(F.col("cell"))).alias("published"))
    )
    final = (
        lines.select("file_id", "ids").distinct().join(files, "file_id").join(settled, ["source", "ids"])
        .select("source", "month", "settled_month", "settled", F.explode("periods").alias("period"))
        .withColumn("figure", F.try_element_at("settled", F.col("period")))
        .where(older)
        .groupBy("source", age)
        .agg(F.sum("figure").alias("final"))
    )
    factor = F.when(F.col("published") != 0, F.try_divide("final", "published"))
    return published.join(final, ["source", "age"]).select("source", "age", factor.alias("factor"))


def provisional_sales_estimate(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Brand monthly totals with the figure each is expected to settle at.

    ``age`` is the period's age in the source's current file; ``factor`` and
    ``estimate`` are null where no earlier snapshot shows how figures of that
    age develop.
    """
    data = data or SalesData(spark, base_path)
    current = data.current_monthly.select("source", month_index(F.col("collected_at")).alias("month"))
    totals = data.brand_totals.join(F.broadcast(current), "source").withColumn(
        "age", _age(F.col("month"), F.col("period"))
    )
    return totals.join(development_factors(data), ["source", "age"], "left").select(
        "source", "brand", "period", "sales", "age", "factor", (F.col("sales") * F.col("factor")).alias("estimate")
    )
