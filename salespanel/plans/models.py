"""Models set side by side: matched across sources, and chosen models of one brand compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.constants import MONTHLY
from salespanel.functions.numbers import plus_zero, round_half_even
from salespanel.functions.text import brand_key
from salespanel.operators import growth, matching
from salespanel.plans.data import SalesData
from salespanel.plans.monthly import model_totals_of


def match_models_across_sources(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Models that monthly sources spell differently, matched one to one within each brand.

    Columns: source, other_source (later in code-point order), brand_key,
    model, other_model, similarity.
    """
    lines = (data or SalesData(spark, base_path)).current_lines(MONTHLY)
    cars = lines.select("source", brand_key(F.col("brand")).alias("brand_key"), "model").dropna().distinct()
    return matching.best_matches(matching.similar_names(cars))


def model_compare_table(spark: SparkSession, base_path: str, brand: str | None = None,
                        models: list[str] | None = None, data: SalesData | None = None) -> DataFrame:
    """Monthly sales and growth of two or more models of one brand, one row per source, model and period.

    ``position`` numbers the models in the order given. By default the first
    brand in code-point order that has two models, and its first two. Fewer
    than two distinct models raise ``ValueError``.
    """
    data = data or SalesData(spark, base_path)
    if brand is None or models is None:
        named = data.current_lines(MONTHLY).dropna(subset=["brand", "model"])
        if brand is None:
            counts = named.groupBy("brand").agg(F.count_distinct("model").alias("n")).where("n > 1")
            brand = counts.agg(F.min("brand")).first()[0]
        if models is None:
            listed = named.where(F.col("brand") == F.lit(brand)).select("model").distinct()
            models = [r.model for r in listed.orderBy("model").limit(2).collect()]
    models = list(dict.fromkeys(models))
    if len(models) < 2:
        raise ValueError("a comparison needs at least two distinct models")
    chosen = data.monthly_facts.where((F.col("brand") == F.lit(brand)) & F.col("model").isin(models))
    rows = growth.with_yoy(model_totals_of(chosen), ["source", "brand", "model"])
    position = F.array_position(F.array(*map(F.lit, models)), F.col("model")).cast("int")
    return rows.select("source", "brand", "model", position.alias("position"), "period",
                       *[plus_zero(round_half_even(F.col(c), 1)).alias(c) for c in ("sales", "yoy_pct")])


def model_compare_grid(spark: SparkSession, base_path: str, source: str, brand: str, models: list[str],
                       data: SalesData | None = None) -> DataFrame:
    """The comparison for one source as a grid: a sales and a growth column per model, newest month first."""
    rows = model_compare_table(spark, base_path, brand, models, data).where(F.col("source") == source)
    models = list(dict.fromkeys(models))
    wide = rows.groupBy("period").pivot("model", models).agg(F.first("sales").alias("sales"), F.first("yoy_pct").alias("yoy_pct"))
    return wide.orderBy(F.desc("period"))
