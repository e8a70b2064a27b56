"""Files that lost much of the catalogue of the file before them.

Files of a source are judged in order of collection, each against the latest
earlier one that passed. Which file that is depends on all verdicts before it,
but nearly always it is the file right before. So all neighbours are compared
at once. Only after a drop does the search go on, for the first later file that
keeps enough of the catalogue before the drop; it looks at one file, then at
two, four and so on, for all drops of all sources together. A source that never
recovers thus costs one more comparison per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespanel.functions.periods import month_index
from salespanel.session import new_state_dir

LOSSES = "source string, start long, place long, n_lost long, lost_share double"


def with_places(files: DataFrame) -> DataFrame:
    """Number each source's files from 0 in order of collection, as ``place``.

    Files are sorted within a month of collection only, and the files of
    earlier months are added up, so no task sorts the whole history of a source.
    """
    ranged = files.withColumn("month", month_index(F.col("collected_at")))
    within = Window.partitionBy("source", "month").orderBy("collected_at", "landed_at", "file_id")
    earlier = Window.partitionBy("source").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = ranged.groupBy("source", "month").agg(F.count("*").alias("n"))
    months = months.select("source", "month", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = ranged.withColumn("nth", F.row_number().over(within)).join(months, ["source", "month"])
    return placed.withColumn("place", F.col("before") + F.col("nth") - 1).drop("month", "nth", "before")


def models_lost(models: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each pair of ``file_id`` and ``base_file_id``: how many models of the base the file lacks, as ``n_lost``.

    Both files' models are stacked and counted per pair and model, where null equals null.
    """
    pair = ["file_id", "base_file_id"]
    listed = models.join(pairs.select(*pair), "file_id").withColumn("kept", F.lit(True))
    base = models.withColumnRenamed("file_id", "base_file_id").join(pairs.select(*pair), "base_file_id").withColumn("kept", F.lit(False))
    met = listed.unionByName(base).groupBy(*pair, "brand", "model").agg(F.bool_or("kept").alias("kept"))
    return met.groupBy(*pair).agg(F.count_if(~F.col("kept")).alias("n_lost"))


def truncated_files(files: DataFrame, models: DataFrame, max_lost: float) -> DataFrame:
    """Judge every file by the share of models it lost.

    ``files`` has file_id, source, collected_at and landed_at; ``models`` the
    distinct file_id, brand and model of their lines. A file is truncated when
    it lacks more than ``max_lost`` of its base's models, the base being the
    latest earlier file that is not truncated. A source's first file has none.
    """
    spark = files.sparkSession
    folder = new_state_dir(spark, "truncated_files")
    models.write.parquet(f"{folder}/models")
    models = spark.read.parquet(f"{folder}/models")
    sizes = models.groupBy("file_id").agg(F.count("*").alias("n_models"))
    with_places(files.select("file_id", "source", "collected_at", "landed_at")).join(sizes, "file_id").select(
        "file_id", "source", "place", "n_models").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    bases = files.select("source", F.col("place").alias("start"), F.col("file_id").alias("base_file_id"), F.col("n_models").alias("n_base"))
    last = files.groupBy("source").agg(F.max("place").alias("last"))

    # start: place of the base; reach: how many files after it are compared in this step
    asked, step, reach = bases.select("source", "start", (F.col("start") + 1).alias("place")), 0, 1
    while True:
        pairs = asked.join(files.select("source", "place", "file_id"), ["source", "place"]).join(bases, ["source", "start"])
        share = (F.col("n_lost") / F.col("n_base")).alias("lost_share")
        pairs.join(models_lost(models, pairs), ["file_id", "base_file_id"]).select("source", "start", "place", "n_lost", share).write.parquet(
            f"{folder}/losses/step={step}")
        losses = spark.read.schema(f"{LOSSES}, step int").parquet(f"{folder}/losses")
        kept = F.min(F.when(F.col("lost_share") <= max_lost, F.col("place")))
        drops = losses.groupBy("source", "start").agg(kept.alias("end"), F.max("place").alias("seen")).join(last, "source")
        going_on = drops.where("end IS NULL AND seen < last")
        if going_on.isEmpty():
            break
        step, reach = step + 1, 2 * reach
        upto = F.least(F.col("seen") + reach, F.col("last"))
        asked = going_on.select("source", "start", F.explode(F.sequence(F.col("seen") + 1, upto)).alias("place"))

    # a drop counts if its base passed, that is, does not lie within an earlier drop that counts
    end = F.coalesce("end", F.col("last") + 1)
    each = drops.withColumn("end", end).where("end > start + 1").groupBy("source").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("drops"))
    counted = F.aggregate(
        "drops", F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda taken, d: F.when(F.coalesce(F.try_element_at(taken, F.lit(-1))["end"], F.lit(0)) <= d["start"], F.concat(taken, F.array(d))).otherwise(taken),
    )
    within = each.select("source", F.explode(counted).alias("drop")).select(
        "source", "drop.start", "drop.end", F.explode(F.sequence(F.col("drop.start") + 1, F.col("drop.end"))).alias("place"))
    judged = files.join(within, ["source", "place"], "left").withColumn("start", F.coalesce("start", F.col("place") - 1))
    return (
        judged.join(bases.drop("n_base"), ["source", "start"], "left")
        .join(losses.drop("step"), ["source", "start", "place"], "left")
        .select("file_id", "source", "n_models", "base_file_id", "n_lost", "lost_share",
                F.coalesce(F.col("lost_share") > max_lost, F.lit(False)).alias("truncated"))
    )
