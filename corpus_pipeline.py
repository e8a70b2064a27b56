"""From raw documents to packed training sequences.

Each stage takes what the stage before it kept and returns documents with the
same columns; the last one returns the packed sequences. Every result is
written to the shared checkpoint folder and read back, so a stage never runs
again for the sake of a later one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salespanel.llm import jobs, packing, personal_data, repeats, simhash, toxicity
from salespanel.llm.saved import saved
from salespanel.session import new_state_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the texts as they are now, where the documents have that column."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for every id, the first in the order of the other columns."""
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    same_id = Window.partitionBy("doc_id").orderBy(*(F.col(f"`{c}`") for c in docs.columns if c != "doc_id"))
    return saved(docs.withColumn("_nth", F.row_number().over(same_id)).where("_nth = 1").drop("_nth"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity network rejects."""
    return toxicity.without_toxic(docs, jobs.toxicity_network(spark, sf_dir), jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one row of each id."""
    docs = _one_row_each(docs)
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    extra = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that still occur more than once."""
    return _recounted(repeats.without_repeated_words(docs, words=51))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _recounted(personal_data.mask_personal_data(docs, personal_data.fit_span_model(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the remaining texts and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), size=2048)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_state_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
