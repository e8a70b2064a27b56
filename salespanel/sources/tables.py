"""Fixed schemas and readers for the collection tables.

The landing area is described by five tables, each stored as Parquet under
one base folder as ``<base>/<name>.parquet`` (a file or a folder of files):

* ``sources``: configured collectors, one row each.
* ``collector_runs``: one log record per collector run (records may repeat).
* ``landed_files``: the manifest, one row per landed file with its raw
  header rows (``id_header`` and ``period_header``).
* ``monthly_lines`` / ``weekly_lines``: one row per data line of a landed
  file, with the raw cells aligned to the file's ``period_header``.

Tables are read with explicit schemas so a drifting writer fails loudly
instead of changing types under the reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCES_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("grain", StringType()),
        StructField("site_host", StringType()),
        StructField("script", StringType()),
        StructField("enabled", BooleanType()),
    ]
)

COLLECTOR_RUNS_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("source", StringType()),
        StructField("script", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
        StructField("exit_code", IntegerType()),
        StructField("log_tail", StringType()),
    ]
)

LANDED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("run_id", LongType()),
        StructField("source", StringType()),
        StructField("grain", StringType()),
        StructField("file_name", StringType()),
        StructField("id_header", ArrayType(StringType())),
        StructField("period_header", ArrayType(StringType())),
        StructField("collected_at", TimestampNTZType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)

LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("brand", StringType()),
        StructField("model", StringType()),
        StructField("price", StringType()),
        StructField("cells", ArrayType(StringType())),
    ]
)

SCHEMAS = {
    "sources": SOURCES_SCHEMA,
    "collector_runs": COLLECTOR_RUNS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "monthly_lines": LINES_SCHEMA,
    "weekly_lines": LINES_SCHEMA,
}


def table_path(base_path: str, name: str) -> str:
    return f"{base_path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read one collection table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_path, name))


@dataclass
class Tables:
    """The five collection tables of one landing area, read lazily.

    Any of them can be replaced by an already built DataFrame (for example a
    stream's micro-batch or rows made in a test); the rest are read from
    ``base_path``.
    """

    spark: SparkSession
    base_path: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.base_path is None:
            raise ValueError(f"table {name!r} was not given and no base path is set")
        self.overrides[name] = read_table(self.spark, self.base_path, name)
        return self.overrides[name]

    @property
    def sources(self) -> DataFrame:
        return self._get("sources")

    @property
    def collector_runs(self) -> DataFrame:
        return self._get("collector_runs")

    @property
    def landed_files(self) -> DataFrame:
        return self._get("landed_files")

    @property
    def monthly_lines(self) -> DataFrame:
        return self._get("monthly_lines")

    @property
    def weekly_lines(self) -> DataFrame:
        return self._get("weekly_lines")

    def lines(self, grain: str) -> DataFrame:
        return self.monthly_lines if grain == "monthly" else self.weekly_lines
