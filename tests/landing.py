"""Build small landing areas (manifest + lines tables) from wide CSV text for tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

from pyspark.sql import SparkSession

from salespanel.sources.tables import SCHEMAS

DEFAULT_SOURCES = [
    ("m_src", "monthly", "m.example", "collect_m.py", True),
    ("w_src", "weekly", "w.example", "collect_w.py", True),
]


def parse_wide(text: str):
    """(id_header, period_header, lines) of a wide CSV text; empty fields are None."""
    reader = csv.reader(io.StringIO(text.strip("\n")))
    header = next(reader)
    lines = []
    for row in reader:
        cells = [c if c != "" else None for c in row]
        lines.append((cells[0], cells[1], cells[2], cells[3:]))
    return header[:3], header[3:], lines


def write_landing(spark: SparkSession, folder: str, files: list[dict], sources=None, runs=None) -> str:
    """Write the five tables for ``files``.

    Each file is a dict with file_id, source, grain, csv (text), and optional
    collected_at / landed_at / run_id / id_header / period_header overrides.
    """
    manifest, monthly, weekly = [], [], []
    for f in files:
        ids, periods, lines = parse_wide(f["csv"])
        collected = f.get("collected_at", dt.datetime(2024, 3, 1, 12, 0, 0))
        landed = f.get("landed_at", collected + dt.timedelta(hours=1))
        manifest.append(
            (f["file_id"], f.get("run_id"), f["source"], f["grain"], f"landing/{f['file_id']}.csv",
             f.get("id_header", ids), f.get("period_header", periods), collected, landed)
        )
        target = monthly if f["grain"] == "monthly" else weekly
        for brand, model, price, cells in lines:
            target.append((f["file_id"], brand, model, price, cells))
    tables = {
        "sources": sources or DEFAULT_SOURCES,
        "collector_runs": runs or [],
        "landed_files": manifest,
        "monthly_lines": monthly,
        "weekly_lines": weekly,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
