"""Shared building blocks of the reports for one landing area.

:class:`SalesData` wires the tables to the checks and facts once, so a job
that needs several of them (the refresh job, a test) builds each plan a
single time. Nothing here is cached in memory: every property is a lazy
DataFrame, except for the current files (at most one per source), which are
found once and pinned into the line scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.constants import MONTHLY, WEEKLY
from salespanel.operators import selection, unpivot, validation
from salespanel.sources.tables import Tables


class SalesData:
    """Checks, current files and long facts of one landing area."""

    def __init__(self, spark: SparkSession, base_path: str | None = None, tables: Tables | None = None,
                 checked: DataFrame | None = None, monthly_facts: DataFrame | None = None,
                 weekly_facts: DataFrame | None = None):
        """Any of ``checked``, ``monthly_facts`` and ``weekly_facts`` may be given
        already built (for example read back from maintained tables); the rest
        are derived from the tables."""
        self.spark = spark
        self.tables = tables or Tables(spark, base_path)
        for name, value in [("checked", checked), ("monthly_facts", monthly_facts), ("weekly_facts", weekly_facts)]:
            if value is not None:
                self.__dict__[name] = value

    @cached_property
    def checked(self) -> DataFrame:
        """Manifest rows with parsed periods, counts and the ok / error verdict."""
        t = self.tables
        return validation.check_files(t.landed_files, t.monthly_lines, t.weekly_lines)

    @cached_property
    def ingest_report(self) -> DataFrame:
        return validation.ingest_report(self.checked)

    def checked_for(self, grain: str, stats: DataFrame | None = None) -> DataFrame:
        """Check results of one grain's files (reads only that grain's lines, or none if their ``stats`` are given)."""
        if "checked" in self.__dict__:
            return self.checked.where(F.col("grain") == grain)
        cache = self.__dict__.setdefault("_checked_by_grain", {})
        if grain not in cache or stats is not None:
            t = self.tables
            cache[grain] = validation.check_files(t.landed_files, t.monthly_lines, t.weekly_lines, grain=grain, stats=stats)
        return cache[grain]

    def current(self, grain: str, landed_by: Column | None = None) -> DataFrame:
        """Each source's newest valid file, of those landed up to ``landed_by`` if given.

        Verdicts already at hand are used; otherwise only the newest files are checked.
        """
        landed = F.lit(True) if landed_by is None else F.col("landed_at") <= landed_by
        if "checked" not in self.__dict__:
            files = self.tables.landed_files.where(landed)
            return selection.newest_valid_files(files, self.tables.lines(grain), grain)
        current = selection.current_files(self.checked.where(landed), grain)
        return self.spark.createDataFrame(current.collect(), current.schema)  # at most one row per source

    @cached_property
    def current_monthly(self) -> DataFrame:
        return self.current(MONTHLY)

    @cached_property
    def current_weekly(self) -> DataFrame:
        return self.current(WEEKLY)

    def current_lines(self, grain: str) -> DataFrame:
        """Source, brand and model of every line of the current files, without their cells."""
        files = self.current_monthly if grain == MONTHLY else self.current_weekly
        lines, files = selection.pin_lines(self.tables.lines(grain), files.select("file_id", "source"))
        return lines.select("file_id", "brand", "model").join(files, "file_id").select("source", "brand", "model")

    def facts_for(self, files: DataFrame, grain: str, keep: list[str] | None = None) -> DataFrame:
        """Long facts of the given files, at most one per source (read from the grain's line table)."""
        keep = keep or ["source"]
        files = files.select("file_id", "periods", *keep)
        lines, files = selection.pin_lines(self.tables.lines(grain), files)
        return unpivot.unpivot_lines(lines, files, keep=keep)

    @cached_property
    def monthly_facts(self) -> DataFrame:
        return unpivot.monthly_fact_rows(self.facts_for(self.current_monthly, MONTHLY))

    @cached_property
    def weekly_facts(self) -> DataFrame:
        return unpivot.weekly_fact_rows(self.facts_for(self.current_weekly, WEEKLY))

    @cached_property
    def brand_totals(self) -> DataFrame:
        """Monthly sales per (source, brand, period); null brands left out."""
        return (
            self.monthly_facts.where(F.col("brand").isNotNull())
            .groupBy("source", "brand", "period")
            .agg(F.sum("sales").alias("sales"))
        )

    @cached_property
    def weekly_brand_totals(self) -> DataFrame:
        return (
            self.weekly_facts.where(F.col("brand").isNotNull())
            .groupBy("source", "brand", "period", "iso_week")
            .agg(F.sum("sales").alias("sales"))
            .select("source", "brand", "period", "iso_week", "sales")
        )
