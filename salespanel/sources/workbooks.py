"""Excel workbooks in the layout of the wide files, turned into manifest and line tables.

The first row of a sheet names the id columns and the periods; every further
row is a line. Lines may go on in further sheets with the same first row. Spark
reads and distributes the workbooks as binary files; each task unpacks the
sheets of its workbooks piece by piece, so only the packed file and its list of
shared texts are held in memory.

The result feeds :class:`salespanel.sources.tables.Tables` like wide CSV files
do, so the usual checks decide whether a workbook is used.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.session import path_exists
from salespanel.sources.tables import LANDED_FILES_SCHEMA, LINES_SCHEMA
from salespanel.sources.wide_csv import WideFile, file_uri, id_role, one_slash, split_header

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
#: characters that XML can't hold are written as _x, four hexadecimal digits and _
ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
BATCH_LINES = 2000

Row = list[str | None]


def _text(element: ElementTree.Element) -> str:
    """The text of a string item, its formatted runs joined and reading aids left out."""
    parts = [t.text or "" for run in element if run.tag in (MAIN + "t", MAIN + "r") for t in run.iter(MAIN + "t")]
    text = ESCAPED.sub(lambda m: chr(int(m[1], 16)), "".join(parts))
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _number(text: str) -> str:
    """A stored number in plain digits: 202401.0 and 2.02401E5 are 202401."""
    value = Decimal(text)
    return str(int(value)) if value == value.to_integral_value() else format(value, "f")


def _column(reference: str) -> int:
    """The position that a cell reference such as AB12 names, from 0."""
    n = 0
    for c in reference.rstrip("0123456789"):
        n = n * 26 + ord(c) - 64
    return n - 1


def _cell(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t", "n"), cell.findtext(MAIN + "v")
    if kind == "inlineStr":
        inline = cell.find(MAIN + "is")
        return None if inline is None else _text(inline)
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)]
    if kind == "str":
        return ESCAPED.sub(lambda m: chr(int(m[1], 16)), value)
    return _number(value) if kind == "n" else value


def _elements(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """Elements of one part of the workbook, each forgotten after use."""
    with book.open(name) as stream:
        parents: list[ElementTree.Element] = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == MAIN + tag:
                yield element
                parents[-1].remove(element)


def sheets(content: bytes) -> Iterator[Iterator[Row]]:
    """The rows of every sheet of a workbook, in the order of its tabs; a cell left out is None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        relations = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): posixpath.normpath(posixpath.join("/xl", r.get("Target")))[1:] for r in relations}
        shared = [_text(e) for e in _elements(book, "xl/sharedStrings.xml", "si")] if "xl/sharedStrings.xml" in names else []

        def rows(part: str) -> Iterator[Row]:
            for element in _elements(book, part, "row"):
                row: Row = []
                for cell in element.iter(MAIN + "c"):
                    at = _column(cell.get("r")) if cell.get("r") else len(row)
                    row += [None] * (at - len(row))
                    row.append(_cell(cell, shared))
                yield row

        for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter(MAIN + "sheet"):
            yield rows(targets[sheet.get(RELATION)])


def _trimmed(row: Row) -> Row:
    """``row`` without the empty cells at its end."""
    while row and row[-1] is None:
        row = row[:-1]
    return row


def header_of(content: bytes) -> list[str]:
    """The first row of the first sheet that has one; empty for a file that is no workbook."""
    try:
        for rows in sheets(content):
            for row in rows:
                return [c or "" for c in _trimmed(row)]
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError):
        pass
    return []


def lines_of(content: bytes) -> Iterator[tuple[str | None, str | None, str | None, Row]]:
    """Brand, model, price and period cells of every line.

    A line has a cell for each period, more if it holds values beyond them.
    Lines of a sheet with another first row get a cell too many, and so do
    those before a damaged place, so that the checks reject the workbook.
    """
    header = header_of(content)
    ids, periods = split_header(header)
    roles = {id_role(name): i for i, name in enumerate(ids)}
    places = [roles.get(role) for role in ("brand", "model", "price")]

    def line(row: Row, extra: int = 0) -> tuple[str | None, str | None, str | None, Row]:
        row = _trimmed(row)
        row = row + [None] * (len(header) + extra - len(row))
        return *(None if p is None else row[p] for p in places), row[len(ids) :]

    try:
        for rows in sheets(content) if header else ():
            first = next(rows, None)
            if first is None:
                continue
            extra = int([c or "" for c in _trimmed(first)] != header)
            for row in rows:
                yield line(row, extra)
    except (zipfile.BadZipFile, KeyError, ValueError, ArithmeticError, ElementTree.ParseError):
        yield line([], 1)


def read_workbooks(spark: SparkSession, files: Iterable[WideFile]) -> tuple[DataFrame, DataFrame]:
    """Manifest rows and lines (``landed_files`` / ``*_lines`` layout) of Excel workbooks.

    Texts are kept as they are, and an empty text is not null. A missing or
    unreadable file has a manifest row with empty headers and fails the checks;
    the others load as usual.
    """
    files = list(files)
    described = spark.createDataFrame(
        [(file_uri(spark, f.path), f.file_id, f.run_id, f.source, f.grain, f.path, f.collected_at, f.landed_at) for f in files],
        "uri string, file_id long, run_id long, source string, grain string, file_name string, "
        "collected_at timestamp_ntz, landed_at timestamp_ntz",
    ).withColumn("uri", one_slash(F.col("uri")))
    present = [f.path for f in files if path_exists(spark, f.path)]
    if not present:
        books = spark.createDataFrame([], "path string, content binary")
    else:
        books = spark.read.format("binaryFile").load(present).select("path", "content")

    def headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_header(header_of(content.as_py())) for content in batch.column(1)]
            columns = [batch.column(0), *(pa.array([f[i] for f in found], pa.list_(pa.string())) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["uri", "id_header", "period_header"])

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def record(path: str, rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows)] or [()] * 4
            types = [pa.string()] * 3 + [pa.list_(pa.string())]
            arrays = [pa.array([path] * len(rows), pa.string()), *(pa.array(c, t) for c, t in zip(columns, types))]
            return pa.RecordBatch.from_arrays(arrays, ["uri", "brand", "model", "price", "cells"])

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = []
                for row in lines_of(content.as_py()):
                    rows.append(row)
                    if len(rows) == BATCH_LINES:
                        yield record(path, rows)
                        rows = []
                yield record(path, rows)

    def by_uri(rows: DataFrame) -> DataFrame:
        return rows.withColumn("uri", one_slash(F.col("uri")))

    none = F.array().cast("array<string>")
    found = by_uri(books.mapInArrow(headers, "uri string, id_header array<string>, period_header array<string>"))
    manifest = described.join(found, "uri", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("id_header", "period_header")}).select(*LANDED_FILES_SCHEMA.names)
    body = by_uri(books.mapInArrow(lines, "uri string, brand string, model string, price string, cells array<string>"))
    return manifest, body.join(F.broadcast(described.select("uri", "file_id")), "uri").select(*LINES_SCHEMA.names)
