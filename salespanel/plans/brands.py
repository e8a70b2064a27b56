"""One spelling per brand, for reports that should not split a brand over stray white space or case."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.functions.text import brand_key, trim_unicode
from salespanel.operators.validation import tagged_lines
from salespanel.plans.data import SalesData
from salespanel.plans.tables import stored
from salespanel.session import new_state_dir


def spellings_of(per_brand: DataFrame) -> DataFrame:
    """The spelling chosen for every raw brand, from ``brand`` and ``n_lines`` counts.

    Brands that differ only by case or surrounding white space share a
    spelling: the trimmed text on the most lines, ties to the first in
    code-point order. Columns: raw_brand, brand_key, brand.
    """
    counted = per_brand.where(F.col("brand").isNotNull()).groupBy(F.col("brand").alias("raw_brand")).agg(
        F.sum("n_lines").alias("n_lines")
    )
    keyed = counted.withColumns({"brand_key": brand_key(F.col("raw_brand")), "text": trim_unicode(F.col("raw_brand"))})
    texts = keyed.groupBy("brand_key", "text").agg(F.sum("n_lines").alias("n_lines"))
    chosen = texts.groupBy("brand_key").agg(F.min(F.struct(-F.col("n_lines"), "text")).getField("text").alias("brand"))
    return keyed.join(chosen, "brand_key").select("raw_brand", "brand_key", "brand")


def respelled(facts: DataFrame, spellings: DataFrame) -> DataFrame:
    """``facts`` under one spelling per brand, with the landed text kept as ``raw_brand``."""
    return facts.withColumnRenamed("brand", "raw_brand").join(spellings.select("raw_brand", "brand"), "raw_brand", "left")


def unify_brand_names(spark: SparkSession, base_path: str, out_dir: str | None = None,
                      data: SalesData | None = None) -> DataFrame:
    """The monthly and weekly facts with one spelling per brand, the same in all sources.

    Spellings are chosen by their lines in every landed file. The map goes to
    ``<out_dir>/brand_spellings`` and the facts to ``<out_dir>/unified_facts``;
    ``out_dir`` defaults to a fresh folder under the checkpoint directory.
    """
    data = data or SalesData(spark, base_path)
    out_dir = (out_dir or new_state_dir(spark, "unified_brands")).rstrip("/")
    lines = tagged_lines(data.tables.monthly_lines, data.tables.weekly_lines)
    counts = lines.groupBy("brand").agg(F.count(F.lit(1)).alias("n_lines"))
    spellings = stored(spellings_of(counts), "brand_spellings", f"{out_dir}/brand_spellings")
    columns = ["source", "file_id", "period", "brand", "model", "sales"]
    facts = data.monthly_facts.select(columns).unionByName(data.weekly_facts.select(columns))
    rows = respelled(facts, spellings).select("source", "file_id", "period", "raw_brand", "brand", "model", "sales")
    return stored(rows, "unified_facts", f"{out_dir}/unified_facts")
