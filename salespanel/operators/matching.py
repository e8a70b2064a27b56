"""One-to-one matches between names that different sources spell differently."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salespanel.session import new_state_dir


@F.pandas_udf(StringType())
def compatible_form(text: pd.Series) -> pd.Series:
    """Unicode form NFKC, which Spark has no function for."""
    return text.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


def _rare_pairs_of_letters(key: Column) -> Column:
    """Neighbouring letters of ``key`` of which names at least 80 percent alike share one or more.

    An edit changes two pairs of letters at most, so of a name of n letters
    and its partner at least 0.6 n - 1 pairs agree. Ordered by a hash, the
    first of these agreeing pairs is within the first n + 1 - 0.6 n of both.
    Repeated pairs are numbered.
    """
    n = F.length(key)
    pairs = F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.substring(key, i, F.lit(2)))
    numbered = F.transform(pairs, lambda p, i: F.concat(p, F.size(F.filter(F.slice(pairs, F.lit(1), i + 1), lambda q: q == p)).cast("string")))
    ordered = F.array_sort(F.transform(numbered, lambda p: F.struct(F.xxhash64(p), p)))
    first = F.slice(ordered, F.lit(1), (n + 1 - F.floor((n * 3 + 4) / 5)).cast("int"))
    return F.when(n >= 4, first)


def similar_names(cars: DataFrame, least: float = 0.8) -> DataFrame:
    """Candidate pairs of equal or similar models of one brand in two sources.

    ``cars`` has distinct (source, brand_key, model). Models are compared by
    their letters and digits, without case. Similar ones (by the share of
    letters to edit) must also agree in every part that holds a digit, since
    those tell one car from another. ``least`` must be 0.8 or more. Only models
    that share a rare pair of letters are compared at all.
    """
    plain = F.lower(compatible_form(F.col("model")))
    keyed = (
        cars.withColumn("plain", plain)
        .withColumn("model_key", F.regexp_replace("plain", r"[^\p{L}\p{Nd}]", ""))
        .withColumn("codes", F.to_json(F.regexp_extract_all("plain", F.lit("[a-z0-9]*[0-9][a-z0-9]*"), 0)))
        .where("model_key <> ''")
        .select("source", "brand_key", "model", "model_key", "codes")
    )
    folder = new_state_dir(cars.sparkSession, "model-names")
    keyed.write.parquet(folder)
    keyed = cars.sparkSession.read.parquet(folder)

    def sides(rows: DataFrame, on: list[str]) -> DataFrame:
        other = rows.select(*on, *[F.col(c).alias(f"other_{c}") for c in ("source", "model", "model_key") if c not in on])
        return rows.join(other, on).where("source < other_source")

    columns = ["source", "other_source", "brand_key", "model", "other_model"]
    equal = sides(keyed, ["brand_key", "model_key"]).select(*columns, F.lit(1.0).alias("similarity"))
    met = sides(keyed.withColumn("pair", F.explode(_rare_pairs_of_letters(F.col("model_key")))), ["brand_key", "codes", "pair"])
    longer = F.greatest(F.length("model_key"), F.length("other_model_key"))
    near = met.where("model_key <> other_model_key").select(*columns, "model_key", "other_model_key").distinct()
    near = near.withColumn("similarity", 1 - F.levenshtein("model_key", "other_model_key") / longer).where(F.col("similarity") >= least)
    return equal.unionByName(near.select(*columns, "similarity"))


def best_matches(candidates: DataFrame) -> DataFrame:
    """Matches taken from the most similar candidate on, none of whose cars is matched already.

    Ties go to equal model texts, then to the first texts in code-point order.
    Instead of walking the candidates one by one, each round takes every
    candidate that is the best one left for both of its cars; the result is the
    same, and most cars are settled in the first round.
    """
    spark = candidates.sparkSession
    folder = new_state_dir(spark, "model-matches")
    place = F.struct(-F.col("similarity"), F.col("model") != F.col("other_model"), "model", "other_model")
    here = Window.partitionBy("source", "other_source", "brand_key", "model")
    there = Window.partitionBy("source", "other_source", "brand_key", "other_model")
    left, n = candidates, 0
    while True:
        taken = (
            left.withColumn("place", place)
            .withColumn("best_here", F.min("place").over(here))
            .withColumn("best_there", F.min("place").over(there))
            .withColumn("is_match", (F.col("place") == F.col("best_here")) & (F.col("place") == F.col("best_there")))
            .withColumn("here_taken", F.max("is_match").over(here))
            .withColumn("is_over", F.max("is_match").over(there) | F.col("here_taken"))
        )
        taken.select(*candidates.columns, "is_match", "is_over").write.parquet(f"{folder}/round={n}")
        rows = spark.read.parquet(f"{folder}/round={n}")
        left, n = rows.where("NOT is_over").select(*candidates.columns), n + 1
        if left.isEmpty():
            return spark.read.parquet(folder).where("is_match").select(*candidates.columns)
