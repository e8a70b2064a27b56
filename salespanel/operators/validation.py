"""File checks: decide for every landed file whether its facts may be used.

The checks run in two halves that never shuffle individual lines:

* line half: each line is summarised where it is read (cell count, bad cells
  counted with an array filter, null ids), then partially aggregated per
  ``file_id`` before the exchange, so the shuffle carries about one row per
  file and partition, whatever the skew between brands;
* header half: the manifest row of each file is checked on its own, with the
  period headers parsed once per file as an array.

Rules, in order (the first failing one names the error):
``no_lines``, ``bad_id_header``, ``bad_period_header``, ``ragged_line``,
``bad_cell``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salespanel.constants import (
    BAD_CELL,
    BAD_ID_HEADER,
    BAD_PERIOD_HEADER,
    BYTE_ORDER_MARK,
    ID_HEADER,
    MONTHLY,
    NO_LINES,
    RAGGED_LINE,
    WEEKLY,
)
from salespanel.functions.cells import BAD, cell_kind, count_bad_cells, is_bad_cell
from salespanel.functions.periods import parse_period_header, parse_period_headers

REPORT_COLUMNS = [
    "file_id",
    "source",
    "grain",
    "n_lines",
    "n_cells",
    "n_bad_cells",
    "n_null_brand",
    "n_null_model",
    "ok",
    "error",
]


def tagged_lines(monthly_lines: DataFrame, weekly_lines: DataFrame) -> DataFrame:
    """Both line tables stacked, each line tagged with the grain of its table."""
    return monthly_lines.withColumn("grain", F.lit(MONTHLY)).unionByName(
        weekly_lines.withColumn("grain", F.lit(WEEKLY))
    )


def of_both_tables(summary: Callable[[DataFrame], DataFrame], monthly_lines: DataFrame, weekly_lines: DataFrame) -> DataFrame:
    """``summary`` of each line table, stacked; for summaries that keep the files apart.

    It gives the same rows as the summary of :func:`tagged_lines`, but stacks
    only these, where that copies every line with all its cells first.
    """
    monthly, weekly = monthly_lines.withColumn("grain", F.lit(MONTHLY)), weekly_lines.withColumn("grain", F.lit(WEEKLY))
    return summary(monthly).unionByName(summary(weekly))


def line_stats(lines: DataFrame, kinds: DataFrame | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """Per (grain, file_id): line and cell counts, bad cells, null ids, cell-count range.

    ``lines`` carries a ``grain`` column (see :func:`tagged_lines`). Only
    ``file_id``, ``brand``, ``model`` and ``cells`` are read from the scan.
    ``kinds`` may hold the :func:`file_kind_counts` of the same lines, which
    count the bad cells too, so that no cell is judged twice. ``more``
    aggregates are taken from the same reading of the lines.
    """
    n_cells = F.size("cells")
    stats = lines.groupBy("grain", "file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(n_cells).alias("n_cells"),
        F.sum(count_bad_cells(F.col("cells")) if kinds is None else F.lit(0)).alias("n_bad_cells"),
        F.count_if(F.col("brand").isNull()).alias("n_null_brand"),
        F.count_if(F.col("model").isNull()).alias("n_null_model"),
        F.min(n_cells).alias("min_cells"),
        F.max(n_cells).alias("max_cells"),
        *more,
    )
    if kinds is None:
        return stats
    bad = kinds.where(F.col("kind") == BAD).select("grain", "file_id", F.col("n_cells").alias("n_bad"))
    with_bad = stats.join(bad, ["grain", "file_id"], "left").withColumn("n_bad_cells", F.coalesce("n_bad", "n_bad_cells"))
    return with_bad.select(*stats.columns)


def id_header_ok(id_header: Column) -> Column:
    """True when the id header is brand, model and price in some order, each once.

    Only a leading byte-order mark on the first entry is ignored; spaces count.
    """
    cleaned = F.transform(
        id_header,
        lambda h, i: F.when(
            (i == 0) & h.startswith(BYTE_ORDER_MARK), F.substring(h, 2, 1 << 30)
        ).otherwise(h),
    )
    expected = F.array(*[F.lit(v) for v in sorted(ID_HEADER)])
    return F.coalesce(
        (F.size(id_header) == len(ID_HEADER)) & (F.array_sort(cleaned) == expected), F.lit(False)
    )


def period_header_ok(periods: Column) -> Column:
    """True when the header is non-empty, every entry parsed and no period repeats."""
    return F.coalesce(
        (F.size(periods) > 0)
        & ~F.exists(periods, lambda p: p.isNull())
        & (F.size(F.array_distinct(periods)) == F.size(periods)),
        F.lit(False),
    )


def with_header_checks(files: DataFrame) -> DataFrame:
    """Add ``periods`` (parsed header array) and the two header verdicts to the manifest."""
    periods = parse_period_headers(F.col("grain"), F.col("period_header"))
    return (
        files.withColumn("periods", periods)
        .withColumn("id_header_ok", id_header_ok(F.col("id_header")))
        .withColumn("period_header_ok", period_header_ok(F.col("periods")))
    )


def check_files(files: DataFrame, monthly_lines: DataFrame, weekly_lines: DataFrame,
                grain: str | None = None, stats: DataFrame | None = None) -> DataFrame:
    """Every manifest row with its check results.

    Returns the manifest columns plus ``periods`` (array of dates), the counts
    and ``ok`` / ``error``. Both sides of the join hold one row per file. With
    ``grain`` set, only that grain's files are checked and only its line table
    is read. ``stats`` may hold the :func:`line_stats` of these lines; then no
    line is read.
    """
    if grain is None:
        lines = tagged_lines(monthly_lines, weekly_lines)
    else:
        files = files.where(F.col("grain") == grain)
        lines = (monthly_lines if grain == MONTHLY else weekly_lines).withColumn("grain", F.lit(grain))
    return apply_file_rules(files, line_stats(lines) if stats is None else stats)


def merge_stats(stats: DataFrame) -> DataFrame:
    """Combine partial line statistics of the same file (e.g. from several stream batches)."""
    return stats.groupBy("grain", "file_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("n_bad_cells").alias("n_bad_cells"),
        F.sum("n_null_brand").alias("n_null_brand"),
        F.sum("n_null_model").alias("n_null_model"),
        F.min("min_cells").alias("min_cells"),
        F.max("max_cells").alias("max_cells"),
    )


def apply_file_rules(files: DataFrame, stats: DataFrame) -> DataFrame:
    """Apply the rules to manifest rows given their per-file line statistics."""
    checked = with_header_checks(files).join(stats, ["grain", "file_id"], "left")
    zero = F.lit(0).cast("long")
    n_lines = F.coalesce(F.col("n_lines"), zero)
    header_size = F.size("period_header")
    ragged = (F.col("min_cells") != header_size) | (F.col("max_cells") != header_size)
    error = (
        F.when(n_lines == 0, F.lit(NO_LINES))
        .when(~F.col("id_header_ok"), F.lit(BAD_ID_HEADER))
        .when(~F.col("period_header_ok"), F.lit(BAD_PERIOD_HEADER))
        .when(F.coalesce(ragged, F.lit(False)), F.lit(RAGGED_LINE))
        .when(F.coalesce(F.col("n_bad_cells"), zero) > 0, F.lit(BAD_CELL))
    )
    return (
        checked.withColumn("n_lines", n_lines)
        .withColumn("n_cells", F.coalesce(F.col("n_cells"), zero))
        .withColumn("n_bad_cells", F.coalesce(F.col("n_bad_cells"), zero))
        .withColumn("n_null_brand", F.coalesce(F.col("n_null_brand"), zero))
        .withColumn("n_null_model", F.coalesce(F.col("n_null_model"), zero))
        .withColumn("error", error)
        .withColumn("ok", F.col("error").isNull())
    )


def ingest_report(checked: DataFrame) -> DataFrame:
    """The report columns of :func:`check_files`: one row per landed file."""
    return checked.select(*REPORT_COLUMNS)


def period_header_audit(files: DataFrame) -> DataFrame:
    """One row per file and header position: raw header, parsed period, status.

    Status is ``bad`` when the header does not parse, ``repeated`` when its
    period occurs at more than one position of the file, else ``ok``. Works on
    the manifest only; a file has a few dozen headers.
    """
    exploded = files.select(
        "file_id",
        "source",
        "grain",
        F.posexplode("period_header").alias("position", "header"),
    ).withColumn("period", parse_period_header(F.col("grain"), F.col("header")))
    repeats = exploded.groupBy("file_id", "period").agg(F.count(F.lit(1)).alias("n_at_period"))
    return (
        exploded.join(repeats, ["file_id", "period"], "left")
        .withColumn(
            "status",
            F.when(F.col("period").isNull(), F.lit("bad"))
            .when(F.col("n_at_period") > 1, F.lit("repeated"))
            .otherwise(F.lit("ok")),
        )
        .select(
            "file_id",
            "source",
            "grain",
            F.col("position").cast("int").alias("position"),
            "header",
            "period",
            "status",
        )
    )


def bad_cells(files: DataFrame, monthly_lines: DataFrame, weekly_lines: DataFrame) -> DataFrame:
    """Every cell failing the cell rule, with file, position, header and line ids.

    Lines without a bad cell are dropped where they are read, so only the
    offending lines are exploded and joined to the manifest.
    """
    lines = tagged_lines(monthly_lines, weekly_lines).where(count_bad_cells(F.col("cells")) > 0)
    cells = lines.select(
        "grain",
        "file_id",
        "brand",
        "model",
        F.posexplode("cells").alias("position", "cell"),
    ).where(is_bad_cell(F.col("cell")))
    manifest = files.select("file_id", "grain", "source", "period_header")
    return cells.join(manifest, ["file_id", "grain"]).select(
        "file_id",
        "source",
        F.col("position").cast("int").alias("position"),
        F.get(F.col("period_header"), F.col("position")).alias("header"),
        "brand",
        "model",
        "cell",
    )


def file_kind_counts(lines: DataFrame) -> DataFrame:
    """Cells per (grain, file_id, kind); ``lines`` carry a ``grain`` column.

    Cells are exploded inside one code-generated stage and counted with a
    partial aggregation, so the shuffle carries a handful of rows per file.
    """
    cells = lines.select("grain", "file_id", F.explode("cells").alias("cell"))
    return cells.groupBy("grain", "file_id", cell_kind(F.col("cell")).alias("kind")).agg(
        F.count(F.lit(1)).alias("n_cells")
    )


def profile_from_counts(files: DataFrame, counts: DataFrame) -> DataFrame:
    """Roll per-file kind counts up to each file's source and grain."""
    return (
        counts.join(files.select("file_id", "grain", "source"), ["file_id", "grain"])
        .groupBy("source", "grain", "kind")
        .agg(F.sum("n_cells").alias("n_cells"))
    )


def cell_profile(files: DataFrame, monthly_lines: DataFrame, weekly_lines: DataFrame) -> DataFrame:
    """Cells per (source, grain, kind) over every line of every landed file."""
    return profile_from_counts(files, file_kind_counts(tagged_lines(monthly_lines, weekly_lines)))


def period_gaps(checked: DataFrame) -> DataFrame:
    """Periods missing inside each valid file's range.

    Monthly: calendar months strictly between the first and last period that
    the file lacks. Weekly: dates first + 7k days (k >= 1) before the last
    period that the file lacks. Built per file from its parsed header array.
    """
    valid = checked.where(F.col("ok")).select("file_id", "source", "grain", "periods")
    first = F.array_min("periods")
    last = F.array_max("periods")
    monthly_range = F.sequence(F.add_months(first, 1), F.add_months(last, -1), F.expr("INTERVAL 1 MONTH"))
    weekly_range = F.sequence(F.date_add(first, 7), F.date_sub(last, 1), F.expr("INTERVAL 7 DAY"))
    expected = (
        F.when((F.col("grain") == MONTHLY) & (F.months_between(last, first) >= 2), monthly_range)
        .when((F.col("grain") == WEEKLY) & (F.datediff(last, first) > 7), weekly_range)
        .otherwise(F.array().cast("array<date>"))
    )
    missing = F.array_except(expected, F.col("periods"))
    return valid.select(
        "file_id", "source", "grain", F.explode(missing).alias("missing_period")
    )
