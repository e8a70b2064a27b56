"""Wide CSV files as written by the collectors, turned into manifest and line tables.

A wide file has a header row naming the id columns (brand ``汽车品牌``, model
``车型``, price ``售价``; the first may carry a byte-order mark) followed by one
column per period, and one line per (brand, model, price). This reader keeps
the raw text so the regular file checks treat it exactly as a landed file:

* the header row is read raw, once per file, before Spark parses the body,
  so a repeated period header is seen as written (Spark's own header handling
  would rename ``2024/1/1`` to ``2024/1/10`` and ``2024/1/11``);
* files are read in groups of identical raw header, never one read across
  different layouts (which would file values under the wrong periods);
* a line with fewer or more fields than the header is also read raw. Its
  fields are counted there, and its ``cells`` get that many entries (those
  beyond the header null), so the checks reject it as ragged.

The output feeds :class:`salespanel.sources.tables.Tables` through its
overrides, so every report runs unchanged on CSV landings.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salespanel.constants import BYTE_ORDER_MARK, ID_HEADER
from salespanel.sources.tables import LANDED_FILES_SCHEMA, LINES_SCHEMA

QUOTED = '"([^"]|"")*"'

@dataclass(frozen=True)
class WideFile:
    """One landed wide CSV file and its manifest attributes."""

    path: str
    file_id: int
    source: str
    grain: str
    collected_at: dt.datetime
    landed_at: dt.datetime
    run_id: int | None = None


def read_raw_header(spark: SparkSession, path: str) -> list[str] | None:
    """The first row of a CSV file, split as CSV, with nothing renamed or trimmed.

    None when the file does not exist.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        first = reader.readLine() or ""
    finally:
        stream.close()
    return next(csv.reader(io.StringIO(first)), [])


def split_header(header: list[str]) -> tuple[list[str], list[str]]:
    """Leading id columns (matched after dropping a BOM and spaces) and the period columns."""
    names = set(ID_HEADER)
    n_ids = 0
    for name in header:
        if name.replace(BYTE_ORDER_MARK, "").strip(" ") in names and n_ids < len(ID_HEADER):
            n_ids += 1
        else:
            break
    return header[:n_ids], header[n_ids:]


def id_role(raw: str) -> str | None:
    clean = raw.replace(BYTE_ORDER_MARK, "").strip(" ")
    return {ID_HEADER[0]: "brand", ID_HEADER[1]: "model", ID_HEADER[2]: "price"}.get(clean)


def read_wide_csv(spark: SparkSession, files: Iterable[WideFile]) -> tuple[DataFrame, DataFrame]:
    """Manifest rows and lines (``landed_files`` / ``*_lines`` layout) of wide CSV files.

    A file that is missing still gets its manifest row (with empty headers and
    no lines), so the checks report it and the other files load as usual.
    """
    files = list(files)
    manifest_rows = []
    layouts: dict[tuple[str, ...], list[WideFile]] = {}
    for f in files:
        header = read_raw_header(spark, f.path)
        if header is None:
            manifest_rows.append((f.file_id, f.run_id, f.source, f.grain, f.path, [], [], f.collected_at, f.landed_at))
            continue
        ids, periods = split_header(header)
        manifest_rows.append(
            (f.file_id, f.run_id, f.source, f.grain, f.path, ids, periods, f.collected_at, f.landed_at)
        )
        layouts.setdefault(tuple(header), []).append(f)
    manifest = spark.createDataFrame(manifest_rows, LANDED_FILES_SCHEMA)

    parts = []
    for header, group in layouts.items():
        ids, periods = split_header(list(header))
        names = [f"c{i}" for i in range(len(header))]
        schema = StructType([StructField(name, StringType()) for name in [*names, "odd_line"]])
        body = (
            spark.read.schema(schema)
            .option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("encoding", "UTF-8")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "odd_line")
            .option("columnPruning", False)  # pruned lines are not checked for their number of fields
            .csv([f.path for f in group])
            .withColumn("uri", one_slash(F.col("_metadata.file_path")))
        )
        roles = {id_role(h): i for i, h in enumerate(ids)}
        id_cols = {role: (F.col(f"c{roles[role]}") if role in roles else F.lit(None).cast("string"))
                   for role in ("brand", "model", "price")}
        period_cells = F.array(*[F.col(name) for name in names[len(ids):]]).cast("array<string>")
        commas = F.regexp_replace(F.regexp_replace("odd_line", QUOTED, ""), "[^,]", "")
        n_cells = F.greatest(F.length(commas) + 1 - len(ids), F.lit(0))
        beyond = F.array_repeat(F.lit(None).cast("string"), F.greatest(n_cells - len(periods), F.lit(0)))
        cells = F.when(F.col("odd_line").isNull(), period_cells).otherwise(
            F.slice(F.concat(period_cells, beyond), F.lit(1), n_cells)
        )
        ids_by_uri = spark.createDataFrame([(file_uri(spark, f.path), f.file_id) for f in group], "uri string, file_id long")
        parts.append(
            body.select(
                "uri",
                *[F.when(c != "", c).alias(role) for role, c in id_cols.items()],
                cells.alias("cells"),
            )
            .join(ids_by_uri.withColumn("uri", one_slash(F.col("uri"))), "uri")
            .select(*[f.name for f in LINES_SCHEMA.fields])
        )
    lines = parts[0] if parts else spark.createDataFrame([], LINES_SCHEMA)
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return manifest, lines


def file_uri(spark: SparkSession, path: str) -> str:
    """The path as its file system names it, encoded like the paths that the file source reports."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri().toString()


def one_slash(uri: Column) -> Column:
    """``file:///a`` and ``file:/a`` are the same file."""
    return F.regexp_replace(uri, "^file:/+", "file:/")
