"""Wide lines -> long facts.

Each line holds its cells in header order; the file's parsed header array
(dates) is joined on ``file_id`` and zipped position by position with the
cells. Dates are parsed once per file, never per cell.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespanel.functions.cells import cell_sales
from salespanel.functions.periods import iso_week


def unpivot_lines(lines: DataFrame, files: DataFrame, keep: list[str] | None = None,
                  sales: Callable[[Column], Column] = cell_sales) -> DataFrame:
    """One row per line and header position: ``period`` and ``sales``.

    ``files`` must hold ``file_id``, ``periods`` and any manifest columns named
    in ``keep``; lines keep ``brand``, ``model`` and ``price``. Repeated lines
    give repeated rows; cells beyond the header are not emitted. ``sales``
    reads the units sold from a cell.
    """
    keep = keep or ["source"]
    manifest = files.select("file_id", "periods", *keep)
    joined = lines.join(manifest, "file_id")
    exploded = joined.select(
        "file_id",
        *keep,
        "brand",
        "model",
        "price",
        "periods",
        F.posexplode("cells").alias("pos", "cell"),
    ).where(F.col("pos") < F.size("periods"))
    return exploded.select(
        "file_id",
        *keep,
        F.get(F.col("periods"), F.col("pos")).alias("period"),
        "brand",
        "model",
        "price",
        sales(F.col("cell")).alias("sales"),
    )


MONTHLY_FACT_COLUMNS = ["source", "file_id", "period", "brand", "model", "sales"]
WEEKLY_FACT_COLUMNS = ["source", "file_id", "period", "brand", "model", "price", "iso_week", "sales"]


def monthly_fact_rows(long: DataFrame) -> DataFrame:
    return long.select(*MONTHLY_FACT_COLUMNS)


def weekly_fact_rows(long: DataFrame) -> DataFrame:
    return long.withColumn("iso_week", iso_week(F.col("period"))).select(*WEEKLY_FACT_COLUMNS)
