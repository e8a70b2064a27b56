"""The job to run after each collection launch.

Everything a landed file contributes that depends on the file alone is
computed once, when the file is first seen, and appended to per-file summary
tables under ``<out>/_<summary>/batch=<n>``:

* ``checked``: the file's verdict, counts and parsed periods;
* ``bad_cells``: its cells breaking the cell rule;
* ``kind_counts``: its cells per kind;
* ``fingerprints``: the order-independent fingerprint of its lines;
* ``repeated``: ids occurring on several of its lines;
* ``brand_lines``: lines per raw brand;
* ``model_sketches``: a HyperLogLog sketch of the model texts per brand,
  merged across batches for the approximate model count.

A refresh therefore reads only the lines of files it has not seen before.
The batch is recorded in ``_refresh_log`` after all of its summaries are
written, and readers only use logged batches. A refresh stopped half way
rewrites the same batch when it is run again. New files then go into the
maintained monthly and weekly facts and the fact history, and every report
table is rewritten from the summaries and facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from salespanel.constants import MONTHLY, NO_LINES, WEEKLY
from salespanel.operators import duplicates, snapshots, validation, withdrawals
from salespanel.operators.factstore import FactStore
from salespanel.plans import collection, history, ingest, merge, monthly, weekly, weeks
from salespanel.plans.data import SalesData
from salespanel.session import new_state_dir, path_exists
from salespanel.sources.tables import Tables

# Report tables rebuilt from the checks and the facts on every refresh.
REPORTS = {
    "ingest_report": ingest.ingest_report,
    "period_header_audit": ingest.period_header_audit,
    "period_gaps": ingest.period_gaps,
    "source_status": ingest.source_status,
    "source_freshness": ingest.source_freshness,
    "refresh_verdict": ingest.refresh_verdict,
    "brand_monthly_totals": monthly.brand_monthly_totals,
    "brand_yoy": monthly.brand_yoy,
    "brand_yoy_calendar": monthly.brand_yoy_calendar,
    "brand_yoy_zero_as_null": monthly.brand_yoy_zero_as_null,
    "market_yoy": monthly.market_yoy,
    "market_yoy_calendar": monthly.market_yoy_calendar,
    "formatted_brand_yoy": monthly.formatted_brand_yoy,
    "brand_market_share": monthly.brand_market_share,
    "brand_stack_with_yoy": monthly.brand_stack_with_yoy,
    "brand_monthly_table": monthly.brand_monthly_table,
    "brand_selection_report": monthly.brand_selection_report,
    "model_monthly_table": monthly.model_monthly_table,
    "model_month_matrix": monthly.model_month_matrix,
    "model_monthly_trend": monthly.model_monthly_trend,
    "model_yoy": monthly.model_yoy,
    "model_sales_ranking": monthly.model_sales_ranking,
    "brand_level_breaks": monthly.brand_level_breaks,
    "brand_totals_as_of": monthly.brand_totals_as_of,
    "model_share_by_month": monthly.model_share_by_month,
    "models_per_brand": monthly.models_per_brand,
    "distinct_brands": monthly.distinct_brands,
    "default_compare_brands": monthly.default_compare_brands,
    "source_brand_spread": monthly.source_brand_spread,
    "weekly_brand_totals": weekly.weekly_brand_totals,
    "brand_average_price": weekly.brand_average_price,
    "model_weekly_trend": weekly.model_weekly_trend,
    "model_weekly_table": weekly.model_weekly_table,
    "model_share": weekly.model_share,
    "share_slices": weekly.share_slices,
    "model_share_by_week": weekly.model_share_by_week,
    "weekly_iso_calendar": weekly.weekly_iso_calendar,
    "monthly_totals_from_weeks": weekly.monthly_totals_from_weeks,
}

RUN_REPORTS = {
    "collector_run_summary": collection.collector_run_summary,
    "batch_outcome": collection.batch_outcome,
    "collector_error_types": collection.collector_error_types,
    "run_file_reconciliation": collection.run_file_reconciliation,
    "late_files": collection.late_files,
    "landing_delay_quantiles": collection.landing_delay_quantiles,
}


#: where every week ever published is kept; read it with :func:`salespanel.plans.weeks.read_weeks`
WEEKLY_HISTORY = "_weekly_history"

# Register width of the model sketches: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14

SUMMARY_SCHEMA = StructType(
    [
        StructField("table", StringType()),
        StructField("path", StringType()),
        StructField("load_ok", BooleanType()),
    ]
)


class FileSummaries:
    """Append-only per-file summaries under one output folder."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir
        self.log_path = f"{out_dir}/_refresh_log"

    def last_batch(self) -> int | None:
        if not path_exists(self.spark, self.log_path):
            return None
        last = self.spark.read.parquet(self.log_path).agg(F.max("batch")).first()[0]
        return None if last is None else int(last)

    def read(self, name: str) -> DataFrame | None:
        last = self.last_batch()
        path = f"{self.out_dir}/_{name}"
        if last is None or not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path).where(F.col("batch") <= last).drop("batch")

    def checked(self) -> DataFrame | None:
        """The verdict of every file seen; one without lines at first counts as judged later."""
        rows = self.read("checked")
        if rows is None:
            return None
        empty = F.col("error").eqNullSafe(NO_LINES)
        return rows.where(~empty).unionByName(rows.where(empty).join(rows.where(~empty).select("file_id"), "file_id", "left_anti"))

    def add_new_files(self, tables: Tables) -> int:
        """Summarise files not seen before, or seen before their lines arrived; returns how many there were."""
        known = self.checked()
        files = tables.landed_files
        if known is not None:
            known = known.select("file_id", "grain", "error")
            waiting = known.where(F.col("error") == NO_LINES)
            arrived = [
                tables.lines(grain).select("file_id").join(F.broadcast(waiting.where(F.col("grain") == grain)), "file_id", "left_semi")
                for grain in (MONTHLY, WEEKLY)
            ]
            if not waiting.isEmpty():
                known = known.join(arrived[0].unionByName(arrived[1]).distinct(), "file_id", "left_anti")
            files = files.join(known.select("file_id"), "file_id", "left_anti")
        if files.isEmpty():
            return 0
        # the new files as a table of their own, so that the planner knows how many they are
        path = f"{self.out_dir}/_new_files"
        files.write.mode("overwrite").parquet(path)
        files = files.sparkSession.read.schema(files.schema).parquet(path)
        monthly_lines = tables.monthly_lines.join(files.select("file_id"), "file_id", "left_semi")
        weekly_lines = tables.weekly_lines.join(files.select("file_id"), "file_id", "left_semi")
        lines = validation.tagged_lines(monthly_lines, weekly_lines)
        batch = (self.last_batch() if self.last_batch() is not None else -1) + 1
        kinds_path = f"{self.out_dir}/_kind_counts/batch={batch}"
        validation.of_both_tables(validation.file_kind_counts, monthly_lines, weekly_lines).write.mode("overwrite").parquet(kinds_path)
        kinds = self.spark.read.parquet(kinds_path)
        # one reading of the lines serves the checks and the fingerprints
        stats_path = f"{self.out_dir}/_new_stats"
        validation.of_both_tables(
            lambda part: validation.line_stats(part, kinds, more=duplicates.print_sums()), monthly_lines, weekly_lines
        ).write.mode("overwrite").parquet(stats_path)
        stats = self.spark.read.parquet(stats_path)
        checked_path = f"{self.out_dir}/_checked/batch={batch}"
        validation.apply_file_rules(files, stats.drop(*duplicates.PRINT_COLUMNS)).write.mode("overwrite").parquet(checked_path)
        # the checks name the few files with bad cells, so no other lines are searched for them; cells that
        # depend on both sides of the join keep the planner from searching every line before it
        spoilt = self.spark.read.parquet(checked_path).where("n_bad_cells > 0").select("file_id", "n_bad_cells")
        spoilt_lines = [
            part.join(F.broadcast(spoilt), "file_id").withColumn("cells", F.when(F.col("n_bad_cells") > 0, F.col("cells"))).select(part.columns)
            for part in (monthly_lines, weekly_lines)
        ]
        parts = {
            "bad_cells": validation.bad_cells(files, *spoilt_lines),
            "fingerprints": duplicates.file_fingerprints(lines, stats),
            "repeated": duplicates.repeated_lines(files, monthly_lines, weekly_lines),
            "brand_lines": lines.where(F.col("brand").isNotNull())
            .groupBy("brand")
            .agg(F.count(F.lit(1)).alias("n_lines")),
            "model_sketches": lines.where(F.col("brand").isNotNull())
            .groupBy("brand")
            .agg(F.hll_sketch_agg("model", SKETCH_LG_K).alias("sketch")),
        }
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{self.out_dir}/_{name}/batch={batch}")
        n_files = files.count()
        self.spark.createDataFrame([(batch, n_files)], "batch long, n_files long").write.mode("overwrite").parquet(
            f"{self.log_path}/batch={batch}"
        )
        return n_files


def _refresh_pairs(spark: SparkSession, data: SalesData, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Compared groups and line-id changes of every current pair of consecutive snapshots.

    Only pairs not computed by an earlier refresh are computed now, from the
    lines of their two snapshots. A late snapshot landing between two others
    replaces their pair with two new ones. Results of each refresh go under
    ``batch=<n>``, and the pairs are recorded in ``_pairs_done`` last. Readers
    keep only pairs that are current, so a replaced pair drops out.
    """
    files = history.history_files(data)
    current = files.where(F.col("prev_file_id").isNotNull()).select("file_id", "prev_file_id")
    done_path = f"{out_dir}/_pairs_done"
    done = spark.read.parquet(done_path) if path_exists(spark, done_path) else None
    last = None if done is None else done.agg(F.max("batch")).first()[0]
    new = current if done is None else current.join(done.select("file_id", "prev_file_id"),
                                                    ["file_id", "prev_file_id"], "left_anti")
    if last is None or not new.isEmpty():  # the first refresh writes its tables even without a pair
        batch = 0 if last is None else int(last) + 1
        cur_flag = new.select("file_id", F.lit(True).alias("cur_wanted"))
        prev_flag = new.select(F.col("prev_file_id").alias("file_id"), F.col("file_id").alias("next_id"),
                               F.lit(True).alias("prev_wanted"))
        flagged = (
            files.join(cur_flag, "file_id", "left")
            .join(prev_flag, "file_id", "left")
            .withColumn("cur_wanted", F.coalesce("cur_wanted", F.lit(False)))
            .withColumn("prev_wanted", F.coalesce("prev_wanted", F.lit(False))
                        & F.col("next_id").eqNullSafe(F.col("next_file_id")))
            .where(F.col("cur_wanted") | F.col("prev_wanted"))
            .drop("next_id")
        )
        lines = data.tables.monthly_lines.join(
            flagged.select("file_id", "source", "collected_at", "periods", *history.PAIR_COLUMNS,
                           "cur_wanted", "prev_wanted"),
            "file_id",
        )
        snapshots.compared_groups(lines, only_flagged=True).write.mode("overwrite").parquet(
            f"{out_dir}/_pair_groups/batch={batch}")
        snapshots.catalog_changes(lines, only_flagged=True).write.mode("overwrite").parquet(
            f"{out_dir}/_pair_catalog/batch={batch}")
        new.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(
            f"{done_path}/batch={batch}")
        last = batch

    def stored(name: str) -> DataFrame:
        path = f"{out_dir}/_{name}"
        if last is None or not path_exists(spark, path):
            return None
        rows = spark.read.parquet(path).where(F.col("batch") <= last).drop("batch")
        return rows.join(current, ["file_id", "prev_file_id"], "left_semi")

    return stored("pair_groups"), stored("pair_catalog")


def load_new_files(spark: SparkSession, base_path: str, out_dir: str) -> tuple[SalesData, FileSummaries]:
    """Bring summaries, facts and history in ``out_dir`` up to date with the landed files.

    Withdrawn files, and copies of them that landed since, count as never
    landed. Returns the stored tables to build reports from.
    """
    tables = Tables(spark, base_path)
    summaries = FileSummaries(spark, out_dir)
    summaries.add_new_files(tables)
    checked = summaries.checked()
    resent = duplicates.duplicates_from_prints(tables.landed_files, summaries.read("fingerprints"))
    withdrawn = withdrawals.withdrawn_files(spark, out_dir)
    if withdrawn is not None:
        copies = withdrawals.with_copies(withdrawn, resent).join(withdrawn, "file_id", "left_anti")
        if not copies.isEmpty():
            withdrawals.record(copies, out_dir)
            withdrawn = withdrawals.withdrawn_files(spark, out_dir)
        tables.overrides["landed_files"] = tables.landed_files.join(withdrawn, "file_id", "left_anti")
        checked = checked.join(withdrawn, "file_id", "left_anti")
        resent = resent.join(withdrawn, "file_id", "left_anti")

    facts = {}
    for grain in (MONTHLY, WEEKLY):
        store = FactStore(spark, f"{out_dir}/_{grain}_store", grain)
        store.take(tables, tables.landed_files, checked=checked, withdrawn=withdrawn)
        schema = merge.MONTHLY_FACTS_SCHEMA if grain == MONTHLY else merge.WEEKLY_FACTS_SCHEMA
        store.facts(schema).write.mode("overwrite").parquet(f"{out_dir}/{grain}_facts")
        facts[grain] = spark.read.schema(schema).parquet(f"{out_dir}/{grain}_facts").select(*store.columns)
    data = SalesData(spark, tables=tables, checked=checked, monthly_facts=facts[MONTHLY], weekly_facts=facts[WEEKLY])
    data.__dict__["duplicates"] = resent
    history.append_history(data, out_dir)
    weeks.append_weeks(data, f"{out_dir}/{WEEKLY_HISTORY}")
    return data, summaries


def withdraw_files(spark: SparkSession, base_path: str, file_ids: list[int] | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Take landed files back, with all their copies, and return the facts that remain.

    ``out_dir`` is the folder that :func:`refresh_all_reports` maintains (by
    default a fresh one). The ids are recorded there first, so a stop after
    that loses nothing: the next withdrawal or refresh goes on from the record.
    Each source then falls back to its newest other valid file; one without
    any has no facts. ``file_ids`` default to every source's current file, and
    ids that never landed are ignored.
    """
    out_dir = (out_dir or new_state_dir(spark, "reports")).rstrip("/")
    tables = Tables(spark, base_path)
    if file_ids is None:
        summaries = FileSummaries(spark, out_dir)
        summaries.add_new_files(tables)
        checked, withdrawn = summaries.checked(), withdrawals.withdrawn_files(spark, out_dir)
        if withdrawn is not None:
            checked = checked.join(withdrawn, "file_id", "left_anti")
        status = ingest.source_status(spark, base_path, data=SalesData(spark, tables=tables, checked=checked))
        chosen = status.select(F.col("current_file_id").alias("file_id")).where("file_id IS NOT NULL")
    else:
        named = spark.createDataFrame([(i,) for i in file_ids], "file_id long")
        chosen = tables.landed_files.select("file_id").join(named, "file_id", "left_semi")
    withdrawals.record(chosen, out_dir)
    data, _ = load_new_files(spark, base_path, out_dir)
    columns = ["source", "file_id", "period", "brand", "model", "sales"]
    return data.monthly_facts.select(columns).unionByName(data.weekly_facts.select(columns))


def refresh_all_reports(spark: SparkSession, base_path: str, out_dir: str | None = None) -> DataFrame:
    """Refresh summaries, facts, history and every report table under ``out_dir``.

    Returns one row per table written, with the load verdict (true only when
    the newest file of every enabled source passed). ``out_dir`` defaults to a
    fresh folder under the session's checkpoint directory; pass the same
    folder on every launch to keep the summaries, facts and history growing
    incrementally.
    """
    out_dir = (out_dir or new_state_dir(spark, "reports")).rstrip("/")
    data, summaries = load_new_files(spark, base_path, out_dir)
    tables = data.tables
    written = [(name, f"{out_dir}/{name}")
               for name in ("monthly_facts", "weekly_facts", "fact_history", "brand_total_vintages")]

    from_summaries = {
        "bad_cell_quarantine": summaries.read("bad_cells"),
        "cell_value_profile": validation.profile_from_counts(tables.landed_files, summaries.read("kind_counts")),
        "duplicate_files": data.__dict__["duplicates"],
        "repeated_model_lines": summaries.read("repeated"),
        "brand_name_variants": history.variants_from_counts(summaries.read("brand_lines")),
        "approx_models_per_brand": summaries.read("model_sketches")
        .groupBy("brand")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_models")),
    }
    groups, catalog = _refresh_pairs(spark, data, out_dir)
    from_summaries.update({
        "snapshot_revisions": snapshots.revisions(groups),
        "revision_profile": snapshots.revision_profile(groups),
        "catalog_changes": catalog,
    })
    for name, df in from_summaries.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written.append((name, f"{out_dir}/{name}"))
    for name, job in REPORTS.items():
        job(spark, base_path, data=data).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written.append((name, f"{out_dir}/{name}"))
    compared = spark.read.parquet(f"{out_dir}/default_compare_brands").groupBy("source").count()
    first = compared.orderBy("source").first()
    if first is not None and first["count"] == 2:  # one brand has nothing to be compared with
        path = f"{out_dir}/brand_compare_table"
        monthly.brand_compare_table(spark, base_path, data=data).write.mode("overwrite").parquet(path)
        written.append(("brand_compare_table", path))
    for name, job in RUN_REPORTS.items():
        job(spark, base_path).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        written.append((name, f"{out_dir}/{name}"))

    verdict = spark.read.parquet(f"{out_dir}/refresh_verdict")
    load_ok = verdict.agg(F.coalesce(F.bool_and("refresh_ok"), F.lit(True))).first()[0]
    return spark.createDataFrame([(t, p, bool(load_ok)) for t, p in written], SUMMARY_SCHEMA)
