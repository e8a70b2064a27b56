"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sources", "collector_runs", "landed_files", "monthly_lines", "weekly_lines"]


def duckdb_frame(base_path: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_path}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _canon_value(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "null"
    if isinstance(v, (bool, np.bool_)):
        return f"b:{bool(v)}"
    if isinstance(v, (int, np.integer)):
        return f"n:{float(v):.6f}"
    if isinstance(v, (float, np.floating)):
        if np.isnan(v):
            return "null"
        if np.isinf(v):
            return "inf" if v > 0 else "-inf"
        return f"n:{float(v) + 0.0:.6f}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_canon_value(x) for x in v) + "]"
    if hasattr(v, "isoformat"):
        return "t:" + pd.Timestamp(v).isoformat()
    return "s:" + str(v)


def _canon_column(s: pd.Series) -> list[str]:
    if pd.api.types.is_bool_dtype(s):
        return ["b:" + str(bool(x)) if not pd.isna(x) else "null" for x in s]
    if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
        f = s.astype("float64")
        out = np.where(np.isinf(f), np.where(f > 0, "inf", "-inf"), "")
        vals = np.char.add("n:", np.char.mod("%.6f", np.round(np.nan_to_num(f.to_numpy(), nan=0.0, posinf=0, neginf=0), 6) + 0.0))
        res = np.where(out != "", out, vals)
        res = np.where(f.isna().to_numpy(), "null", res)
        return res.tolist()
    if pd.api.types.is_datetime64_any_dtype(s):
        return ["null" if pd.isna(x) else "t:" + pd.Timestamp(x).isoformat() for x in s]
    return [_canon_value(x) for x in s]


def rows(df: pd.DataFrame, cols: list[str]) -> Counter:
    columns = [_canon_column(df[c]) for c in cols]
    return Counter(zip(*columns)) if columns else Counter()


def _edge_of_rounding(a: tuple, b: tuple) -> bool:
    """Whether two rows differ only in numbers that were rounded to neighbouring sixth decimals."""
    return all(
        x == y or (x.startswith("n:") and y.startswith("n:") and abs(float(x[2:]) - float(y[2:])) < 1.5e-6)
        for x, y in zip(a, b)
    )


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, limit: int = 2) -> str | None:
    """None when both frames hold the same multiset of rows, else a short description."""
    cols = list(spark_pdf.columns)
    if sorted(cols) != sorted(duck_pdf.columns):
        return f"columns differ: {cols} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf, cols), rows(duck_pdf, cols)
    if a == b:
        return None
    only_a, only_b = sorted((a - b).elements()), sorted((b - a).elements())
    if len(only_a) == len(only_b) and all(map(_edge_of_rounding, only_a, only_b)):
        return None
    only_a, only_b = only_a[:limit], only_b[:limit]
    return f"rows {sum(a.values())} vs {sum(b.values())}; only spark: {only_a}; only sql: {only_b}"
