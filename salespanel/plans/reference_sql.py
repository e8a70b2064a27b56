"""Reference SQL (DuckDB) stating what each exact report returns.

Each ``<report>.sql`` beside the plan modules is written straight from the
report's rules, with the file checks and current-file facts shared through
``landing_checks.sql``. The test suite runs them on DuckDB over the same
Parquet tables and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PREFIX = "landing_checks"
# Reports whose SQL does not need the shared prefix.
STANDALONE = frozenset(
    {
        "collector_run_summary",
        "batch_outcome",
        "collector_error_types",
        "run_file_reconciliation",
        "late_files",
        "repeated_model_lines",
        "brand_name_variants",
        "silent_collector_alarms",
        "streaming_run_health",
    }
)


def names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != PREFIX)


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for the report ``name``."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if name in STANDALONE:
        return body
    prefix = (_HERE / f"{PREFIX}.sql").read_text(encoding="utf-8")
    return prefix.rstrip() + "\n" + body
