"""Monthly reports: brand totals, growth, shares, cross-tabs and brand lists.

Every report starts from the long monthly facts of each source's current
file and aggregates before any window, so window partitions hold one
entity's periods, never raw fact rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespanel.constants import MONTHLY, WEEKLY
from salespanel.functions.numbers import format_pct, format_units, plus_zero, round_half_even, wall_clock
from salespanel.operators import crosstab, growth, shares
from salespanel.operators.breaks import level_breaks
from salespanel.plans.data import SalesData

YOY_COLUMNS = ["source", "brand", "period", "sales", "prior_sales", "yoy_pct"]


# ---------------------------------------------------------------- building blocks


def selected_totals(data: SalesData, brands: list[str] | None) -> DataFrame:
    """Brand totals of the chosen brands, matched exactly; all of them for None, no rows for an empty list."""
    return data.brand_totals if brands is None else data.brand_totals.where(F.col("brand").isin(brands))


def brand_yoy_of(totals: DataFrame, align: str = "rows", on_zero: str = "inf") -> DataFrame:
    return growth.with_yoy(totals, ["source", "brand"], align=align, on_zero=on_zero).select(*YOY_COLUMNS)


def market_totals_of(totals: DataFrame) -> DataFrame:
    """Sum of all (non-null) brands per source and period."""
    return totals.groupBy("source", "period").agg(F.sum("sales").alias("sales"))


def market_yoy_of(totals: DataFrame, align: str = "rows", on_zero: str = "inf") -> DataFrame:
    return growth.with_yoy(market_totals_of(totals), ["source"], align=align, on_zero=on_zero).select(
        "source", "period", "sales", "prior_sales", "yoy_pct"
    )


def named_model_rows(facts: DataFrame) -> DataFrame:
    """Facts with a brand and a model (tables and shares leave the others out)."""
    return facts.where(F.col("brand").isNotNull() & F.col("model").isNotNull())


def model_totals_of(facts: DataFrame) -> DataFrame:
    return (
        named_model_rows(facts)
        .groupBy("source", "brand", "model", "period")
        .agg(F.sum("sales").alias("sales"))
    )


def brand_positions(rows: DataFrame) -> DataFrame:
    """Distinct non-null brands per source numbered in code-point order."""
    distinct = rows.where(F.col("brand").isNotNull()).select("source", "brand").distinct()
    w = Window.partitionBy("source").orderBy("brand")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- reports


def brand_monthly_totals(spark: SparkSession, base_path: str, data: SalesData | None = None,
                         brands: list[str] | None = None) -> DataFrame:
    """Monthly sales per source and brand, models rolled up (null brands left out)."""
    return selected_totals(data or SalesData(spark, base_path), brands).select("source", "brand", "period", "sales")


def brand_yoy(spark: SparkSession, base_path: str, data: SalesData | None = None,
              brands: list[str] | None = None) -> DataFrame:
    """Monthly sales per brand with the value twelve periods earlier and the growth in percent."""
    return brand_yoy_of(selected_totals(data or SalesData(spark, base_path), brands))


def brand_yoy_zero_as_null(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """As brand_yoy, but a zero prior year gives a null growth instead of an infinity."""
    return brand_yoy_of((data or SalesData(spark, base_path)).brand_totals, on_zero="null")


def brand_yoy_calendar(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Brand growth against the same calendar month a year earlier; right also for gapped files."""
    return brand_yoy_of((data or SalesData(spark, base_path)).brand_totals, align="calendar")


def market_yoy(spark: SparkSession, base_path: str, data: SalesData | None = None,
               brands: list[str] | None = None) -> DataFrame:
    """Total sales of all (or the chosen) brands per source and month with growth over twelve periods earlier."""
    return market_yoy_of(selected_totals(data or SalesData(spark, base_path), brands))


def market_yoy_calendar(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Market growth against the same calendar month a year earlier."""
    return market_yoy_of((data or SalesData(spark, base_path)).brand_totals, align="calendar")


def formatted_brand_yoy(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Display strings of brand_yoy: '1,234' units and '6.2%' growth ('' when missing)."""
    yoy = brand_yoy_of((data or SalesData(spark, base_path)).brand_totals)
    return yoy.select(
        "source",
        "brand",
        "period",
        format_units(F.col("sales")).alias("sales_text"),
        format_pct(F.col("yoy_pct")).alias("yoy_text"),
    )


def brand_market_share(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Each brand's share of its source's monthly market, in percent with one decimal."""
    totals = (data or SalesData(spark, base_path)).brand_totals
    return shares.with_share(totals, ["source", "period"]).select("source", "brand", "period", "sales", "share_pct")


def brand_stack_with_yoy(spark: SparkSession, base_path: str, data: SalesData | None = None,
                         brands: list[str] | None = None) -> DataFrame:
    """Each brand's band [stack_lo, stack_hi] in the monthly total, beside the market growth.

    Brands stack in code-point order. The market series has one row per
    source and month, so its join is small on both sides.
    """
    totals = selected_totals(data or SalesData(spark, base_path), brands)
    below = Window.partitionBy("source", "period").orderBy("brand").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stacked = totals.withColumn("stack_lo", plus_zero(F.coalesce(F.sum("sales").over(below), F.lit(0.0)))).withColumn(
        "stack_hi", F.col("stack_lo") + F.col("sales")
    )
    market = market_yoy_of(totals).select("source", "period", F.col("yoy_pct").alias("market_yoy_pct"))
    return stacked.join(market, ["source", "period"], "left").select(
        "source", "brand", "period", "sales", "stack_lo", "stack_hi", "market_yoy_pct"
    )


def brand_monthly_table(spark: SparkSession, base_path: str, data: SalesData | None = None,
                        brands: list[str] | None = None) -> DataFrame:
    """Brand x month cross-tab per source in long form: rounded cells plus a total row."""
    totals = selected_totals(data or SalesData(spark, base_path), brands)
    return crosstab.long_table(totals, ["source"], "brand").select(
        "source", "brand", "is_total", "period", "sales"
    )


def brand_selection_report(spark: SparkSession, base_path: str, data: SalesData | None = None,
                           brands: list[str] | None = None) -> DataFrame:
    """The monthly table of the chosen brands, with their combined growth on the total rows.

    Cells are whole units and a total adds up its cells; growth compares the
    unrounded sums with those twelve periods earlier.
    """
    totals = selected_totals(data or SalesData(spark, base_path), brands)
    table = crosstab.long_table(totals, ["source"], "brand")
    combined = market_yoy_of(totals).select("source", "period", F.lit(True).alias("is_total"), "yoy_pct")
    return table.join(combined, ["source", "period", "is_total"], "left").select(
        "source", "brand", "is_total", "period", "sales", "yoy_pct"
    )


def model_monthly_table(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Model x month cross-tab of every brand in long form: rounded cells plus a total row per brand."""
    facts = named_model_rows((data or SalesData(spark, base_path)).monthly_facts)
    return crosstab.long_table(facts, ["source", "brand"], "model").select(
        "source", "brand", "model", "is_total", "period", "sales"
    )


def model_month_matrix(spark: SparkSession, base_path: str, brand: str | None = None, source: str | None = None,
                       formatted: bool = False, data: SalesData | None = None) -> DataFrame:
    """The model x month grid of one brand in one source: one column per month, total row last.

    Defaults pick the first monthly source and its first brand in code-point
    order, the selection a reader starts from. The month list comes from the
    source's current file header, so no discovery job runs.
    """
    data = (data or SalesData(spark, base_path))
    facts = named_model_rows(data.monthly_facts)
    current = data.current_monthly
    if source is None:
        source = current.agg(F.min("source")).first()[0]
    if brand is None:
        brand = facts.where(F.col("source") == source).agg(F.min("brand")).first()[0]
    periods_row = current.where(F.col("source") == source).select("periods").first()
    periods = sorted(set(periods_row[0])) if periods_row else []
    one = facts.where((F.col("source") == source) & (F.col("brand") == brand))
    table = crosstab.long_table(one, ["source", "brand"], "model")
    wide = crosstab.pivot_wide(table, ["source", "brand", "model", "is_total"], periods, formatted=formatted)
    return wide.orderBy("is_total", "model")


def model_monthly_trend(spark: SparkSession, base_path: str, brand: str | None = None,
                        data: SalesData | None = None) -> DataFrame:
    """One brand's monthly points per model in every source, not aggregated.

    The brand is matched exactly; by default it is the first brand in
    code-point order over all monthly facts, the selection a reader starts from.
    """
    data = data or SalesData(spark, base_path)
    if brand is None:
        brand = data.current_lines(MONTHLY).agg(F.min("brand")).first()[0]
    return data.monthly_facts.where(F.col("brand") == F.lit(brand)).select("source", "period", "model", "sales")


def model_yoy(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Monthly sales per model with the value twelve periods earlier and the growth in percent."""
    totals = model_totals_of((data or SalesData(spark, base_path)).monthly_facts)
    return growth.with_yoy(totals, ["source", "brand", "model"]).select(
        "source", "brand", "model", "period", "sales", "prior_sales", "yoy_pct"
    )


def model_sales_ranking(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Monthly best-seller ranking of every source's models, with each model's place the period before.

    Equal sales share a place and the places after them are skipped. Models
    are ranked within one source and period, and every line of a file lists
    all of its periods, so the place before is the previous row of the model.
    """
    totals = model_totals_of((data or SalesData(spark, base_path)).monthly_facts)
    by_sales = Window.partitionBy("source", "period").orderBy(F.desc(plus_zero(F.col("sales"))))
    by_period = Window.partitionBy("source", "brand", "model").orderBy("period")
    placed = totals.withColumn("place", F.rank().over(by_sales).cast("long"))
    return placed.withColumn("prior_place", F.lag("place").over(by_period)).select(
        "source", "brand", "model", "period", "sales", "place", "prior_place",
        (F.col("prior_place") - F.col("place")).alias("places_gained"),
    )


def model_share_by_month(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Each model's share of its brand in every month."""
    totals = model_totals_of((data or SalesData(spark, base_path)).monthly_facts)
    return shares.with_share(totals, ["source", "brand", "period"]).select(
        "source", "brand", "model", "period", "sales", "share_pct"
    )


def models_per_brand(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Per source and brand: distinct models listed and models selling in the source's latest month."""
    facts = (data or SalesData(spark, base_path)).monthly_facts.where(F.col("brand").isNotNull())
    per_model = facts.groupBy("source", "brand", "model", "period").agg(F.sum("sales").alias("sales"))
    # one row per source: its latest period
    latest = facts.groupBy("source").agg(F.max("period").alias("latest"))
    flagged = per_model.join(F.broadcast(latest), "source")
    return flagged.groupBy("source", "brand").agg(
        F.count_distinct("model").alias("n_models"),
        F.count_distinct(
            F.when((F.col("period") == F.col("latest")) & (F.col("sales") > 0), F.col("model"))
        ).alias("n_selling"),
    )


def distinct_brands(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """The brand list per source in code-point order, as offered for selection."""
    data = (data or SalesData(spark, base_path))
    lines = data.current_lines(MONTHLY).unionByName(data.current_lines(WEEKLY))
    return brand_positions(lines).select("source", "brand", "position")


def default_compare_brands(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """The first two brands of each monthly source: the default comparison selection."""
    lines = (data or SalesData(spark, base_path)).current_lines(MONTHLY)
    return brand_positions(lines).where(F.col("position") <= 2).select("source", "brand", "position")


def brand_compare_table(spark: SparkSession, base_path: str, brands: list[str] | None = None,
                        source: str | None = None, formatted: bool = False,
                        data: SalesData | None = None) -> DataFrame:
    """Sales and growth of two or more brands side by side, newest month first.

    One column pair ``<brand>_sales``, ``<brand>_yoy_pct`` per brand, in the
    order given, rounded to one decimal. By default: the first monthly source and its first two brands
    in code-point order. Fewer than two distinct brands raise ``ValueError``.
    """
    data = (data or SalesData(spark, base_path))
    totals = data.brand_totals
    if source is None:
        source = data.current_monthly.agg(F.min("source")).first()[0]
    if brands is None:
        brands = [r[0] for r in totals.where(F.col("source") == source).select("brand").distinct()
                  .orderBy("brand").limit(2).collect()]
    brands = list(dict.fromkeys(brands))
    if len(brands) < 2:
        raise ValueError("a comparison needs at least two distinct brands")
    yoy = brand_yoy_of(totals.where(F.col("source") == source))
    chosen = yoy.where(F.col("brand").isin(brands))
    wide = (
        chosen.groupBy("period")
        .pivot("brand", brands)
        .agg(F.sum("sales").alias("sales"), F.first("yoy_pct", ignorenulls=True).alias("yoy_pct"))
    )
    cols = [F.col("period")]
    for b in brands:
        s = F.col(f"`{b}_sales`")
        g = F.col(f"`{b}_yoy_pct`")
        if formatted:
            cols += [format_units(s).alias(f"{b}_sales"), format_pct(g).alias(f"{b}_yoy_pct")]
        else:
            cols += [round_half_even(s, 1).alias(f"{b}_sales"), round_half_even(g, 1).alias(f"{b}_yoy_pct")]
    return wide.select(*cols).orderBy(F.desc("period"))


def brand_level_breaks(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """Months in which a brand moved to a lastingly higher or lower share of its source's market.

    The share takes out the season. Levels before and after are means of the
    stretches on either side, in percent of all brands' sales. Each task holds
    single brands' periods only.
    """
    totals = (data or SalesData(spark, base_path)).brand_totals
    market = market_totals_of(totals).where("sales > 0").withColumnRenamed("sales", "market")
    levels = totals.join(market, ["source", "period"]).select(
        "source", "brand", "period", (F.col("sales") / F.col("market") * 100).alias("level")
    )

    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period", ignore_index=True)
        cuts = level_breaks(series["level"].to_numpy())
        means = [series["level"][i:j].mean() for i, j in zip([0, *cuts], [*cuts, len(series)])]
        return series.loc[cuts, ["source", "brand", "period"]].assign(level_before=means[:-1], level_after=means[1:])

    return levels.groupBy("source", "brand").applyInPandas(
        find, "source string, brand string, period date, level_before double, level_after double"
    )


def source_brand_spread(spark: SparkSession, base_path: str, data: SalesData | None = None) -> DataFrame:
    """How far monthly sources disagree on the same brand and month (never merged, only compared)."""
    totals = (data or SalesData(spark, base_path)).brand_totals
    agg = totals.groupBy("brand", "period").agg(
        F.count_distinct("source").alias("n_sources"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
    )
    spread = F.when(
        F.col("max_sales") > 0,
        F.try_divide(F.col("max_sales") - F.col("min_sales"), F.col("max_sales")) * F.lit(100.0),
    )
    return agg.where(F.col("n_sources") >= 2).select(
        "brand", "period", "n_sources", "min_sales", "max_sales", spread.alias("spread_pct")
    )


def brand_totals_as_of(spark: SparkSession, base_path: str, as_of=None, data: SalesData | None = None) -> DataFrame:
    """Brand monthly totals per source from the snapshot that was current at ``as_of``.

    By default ``as_of`` is the latest landing time, where the result equals
    the current brand totals.
    """
    data = (data or SalesData(spark, base_path))
    if as_of is None:
        as_of = data.tables.landed_files.agg(F.max("landed_at")).first()[0]
    facts = data.facts_for(data.current("monthly", landed_by=wall_clock(as_of)), "monthly")
    return (
        facts.where(F.col("brand").isNotNull())
        .groupBy("source", "file_id", "brand", "period")
        .agg(F.sum("sales").alias("sales"))
        .select("source", "file_id", "brand", "period", "sales")
    )
