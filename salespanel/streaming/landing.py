"""The landing area as a stream: manifest rows and lines arrive in any order.

A :class:`LandingState` folder holds one subfolder ``batch=<id>`` per
micro-batch in each of these parts:

* ``manifest/`` and ``lines_<grain>/``: what arrived;
* ``stats/``: the line statistics of those lines, per file;
* ``checked/``: new verdicts on the files that the batch touched;
* ``facts_<grain>/`` and ``brand_totals/``: the facts of every source whose
  current file changed or received more lines;
* ``current/``: one row naming the current file of every source and the batch
  that holds its facts. It is written last and commits the whole batch.

Nothing of an earlier batch is ever rewritten. Readers follow the last
``current`` row, so they see every source either before or after a batch,
never in between. A batch stopped half way is redone in its own subfolders,
and a committed one that the stream replays is skipped. The stream's own
checkpoint lives in ``checkpoint/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salespanel.constants import MONTHLY, WEEKLY
from salespanel.operators import selection, unpivot, validation
from salespanel.plans.merge import MONTHLY_FACTS_SCHEMA, WEEKLY_FACTS_SCHEMA
from salespanel.session import new_state_dir, path_exists
from salespanel.sources.tables import LANDED_FILES_SCHEMA, LINES_SCHEMA
from salespanel.streaming.sources import stream_table

STATS_SCHEMA = StructType(
    [
        StructField("grain", StringType()),
        StructField("file_id", LongType()),
        StructField("n_lines", LongType()),
        StructField("n_cells", LongType()),
        StructField("n_bad_cells", LongType()),
        StructField("n_null_brand", LongType()),
        StructField("n_null_model", LongType()),
        StructField("min_cells", LongType()),
        StructField("max_cells", LongType()),
    ]
)

CURRENT_FILE = "struct<grain: string, source: string, file_id: long, n_lines: long, batch: int>"

BRAND_TOTALS_SCHEMA = "source string, file_id long, brand string, period date, sales double"

_MANIFEST_COLS = [f.name for f in LANDED_FILES_SCHEMA.fields]
_LINE_COLS = [f.name for f in LINES_SCHEMA.fields]


class LandingState:
    """State folder of one landing stream (see module docstring)."""

    def __init__(self, spark: SparkSession, path: str, grains: tuple[str, ...] = (MONTHLY, WEEKLY)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.grains = grains

    def _dir(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        """All batches of a part, with their number in the column ``batch``."""
        path = self._dir(name)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write one batch of a part; returns it as a table."""
        path = f"{self._dir(name)}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def committed(self) -> tuple[int, list[Row]]:
        """The last committed batch (-1 before the first) and the current file of every source."""
        states = self._read("current", f"files array<{CURRENT_FILE}>")
        last = states.orderBy(F.desc("batch")).first()
        return (-1, []) if last is None else (last["batch"], last["files"])

    # ---------------------------------------------------------------- one batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch handler: store what arrived, judge the files it touches and switch their sources."""
        last, current = self.committed()
        if batch_id <= last:
            return
        files = self._write(batch.where(F.col("kind") == "file").select(*_MANIFEST_COLS), "manifest", batch_id)
        stats = self.spark.createDataFrame([], STATS_SCHEMA)
        for grain in self.grains:
            lines = self._write(batch.where(F.col("kind") == grain).select(*_LINE_COLS), f"lines_{grain}", batch_id)
            stats = stats.unionByName(validation.line_stats(lines.withColumn("grain", F.lit(grain))))
        stats = self._write(stats, "stats", batch_id)
        touched = files.select("file_id").unionByName(stats.select("file_id")).distinct()
        self._write(self._judge(touched), "checked", batch_id)
        checked = self._verdicts(batch_id)
        state = [tuple(r) for grain in self.grains for r in self._switch_sources(checked, grain, current, batch_id)]
        self._write(self.spark.createDataFrame([(state,)], f"files array<{CURRENT_FILE}>").coalesce(1), "current", batch_id)

    def _judge(self, touched: DataFrame) -> DataFrame:
        """Verdicts on the given files from all that has arrived of them."""
        manifest = self._read("manifest", LANDED_FILES_SCHEMA).drop("batch").join(touched, "file_id", "left_semi")
        stats = self._read("stats", STATS_SCHEMA).drop("batch").join(touched, "file_id", "left_semi")
        return validation.apply_file_rules(manifest, validation.merge_stats(stats))

    def _verdicts(self, up_to: int) -> DataFrame:
        """The newest verdict on every file, as of a batch."""
        schema = self._judge(self.spark.createDataFrame([], "file_id long")).schema
        rows = self._read("checked", schema).where(F.col("batch") <= up_to)
        newest = rows.groupBy("file_id").agg(F.max_by(F.struct(*schema.names), "batch").alias("newest"))
        return newest.select("newest.*")

    def _switch_sources(self, checked: DataFrame, grain: str, current: list[Row], batch_id: int) -> list[Row]:
        """Write the facts of sources with a new or longer current file; returns every source's current file."""
        newest = selection.current_files(checked, grain).select("grain", "source", "file_id", "n_lines", "periods")
        rows = newest.collect()  # at most one per source
        known = {(r["source"], r["file_id"], r["n_lines"]): r["batch"] for r in current if r["grain"] == grain}
        changed = [r for r in rows if (r["source"], r["file_id"], r["n_lines"]) not in known]
        if changed:
            lines = self._read(f"lines_{grain}", LINES_SCHEMA).drop("batch")
            lines, files = selection.pin_lines(lines, self.spark.createDataFrame(changed, newest.schema))
            long = unpivot.unpivot_lines(lines, files.drop("grain", "n_lines"), keep=["source"])
            facts = unpivot.monthly_fact_rows(long) if grain == MONTHLY else unpivot.weekly_fact_rows(long)
            facts = self._write(facts, f"facts_{grain}", batch_id)
            if grain == MONTHLY:
                totals = facts.where(F.col("brand").isNotNull()).groupBy("source", "file_id", "brand", "period")
                self._write(totals.agg(F.sum("sales").alias("sales")), "brand_totals", batch_id)
        return [
            Row(grain, r["source"], r["file_id"], r["n_lines"], known.get((r["source"], r["file_id"], r["n_lines"]), batch_id))
            for r in rows
        ]

    # ---------------------------------------------------------------- results

    def _current(self, name: str, schema: StructType | str, grain: str) -> DataFrame:
        """The rows of each source's current file, from the batch that wrote them last."""
        files = [(r["file_id"], r["batch"]) for r in self.committed()[1] if r["grain"] == grain]
        pointer = self.spark.createDataFrame(files, "file_id long, batch int")  # at most one per source
        rows = self._read(name, schema).where(F.col("batch").isin([batch for _, batch in files]))
        return rows.join(F.broadcast(pointer), ["file_id", "batch"])

    def report(self) -> DataFrame:
        """The ingest report over every file seen so far."""
        return validation.ingest_report(self._verdicts(self.committed()[0]))

    def facts(self, grain: str) -> DataFrame:
        """The facts of every source's current file."""
        schema = MONTHLY_FACTS_SCHEMA if grain == MONTHLY else WEEKLY_FACTS_SCHEMA
        columns = unpivot.MONTHLY_FACT_COLUMNS if grain == MONTHLY else unpivot.WEEKLY_FACT_COLUMNS
        return self._current(f"facts_{grain}", schema, grain).select(*columns)

    def brand_totals(self) -> DataFrame:
        """Monthly sales of every source's brands."""
        return self._current("brand_totals", BRAND_TOTALS_SCHEMA, MONTHLY).select("source", "brand", "period", "sales")


def landing_stream(spark: SparkSession, base_path: str, grains: tuple[str, ...],
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Manifest rows and the lines of ``grains`` as one tagged stream (``kind`` column)."""
    stream = stream_table(spark, base_path, "landed_files", max_files_per_trigger).withColumn("kind", F.lit("file"))
    for grain in grains:
        lines = stream_table(spark, base_path, f"{grain}_lines", max_files_per_trigger)
        lines = lines.withColumn("kind", F.lit(grain))
        stream = stream.unionByName(lines, allowMissingColumns=True)
    return stream


def run_landing_stream(spark: SparkSession, base_path: str, grains: tuple[str, ...] = (MONTHLY, WEEKLY),
                       state_path: str | None = None, max_files_per_trigger: int | None = None) -> LandingState:
    """Process everything available on the landing streams, then stop.

    Rerunning with the same ``state_path`` resumes from the checkpoint: only
    input not yet committed is processed.
    """
    state = LandingState(spark, state_path or new_state_dir(spark, "landing_stream"), grains)
    query = (
        landing_stream(spark, base_path, grains, max_files_per_trigger)
        .writeStream.foreachBatch(state.process)
        .option("checkpointLocation", f"{state.path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def streaming_ingest_report(spark: SparkSession, base_path: str) -> DataFrame:
    """The ingest report maintained while manifest and lines of both grains stream in."""
    return run_landing_stream(spark, base_path, (MONTHLY, WEEKLY)).report()


def streaming_monthly_facts(spark: SparkSession, base_path: str) -> DataFrame:
    """Monthly facts maintained while the manifest and monthly lines stream in."""
    return run_landing_stream(spark, base_path, (MONTHLY,)).facts(MONTHLY)


def streaming_weekly_facts(spark: SparkSession, base_path: str) -> DataFrame:
    """Weekly facts maintained while the manifest and weekly lines stream in."""
    return run_landing_stream(spark, base_path, (WEEKLY,)).facts(WEEKLY)


def streaming_brand_totals(spark: SparkSession, base_path: str) -> DataFrame:
    """Monthly brand totals kept current while files stream in."""
    return run_landing_stream(spark, base_path, (MONTHLY,)).brand_totals()
