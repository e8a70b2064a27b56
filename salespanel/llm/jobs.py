"""Corpus jobs over a folder of tables, each a function ``(spark, folder) -> DataFrame``.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``, ``embedding``) as
Parquet. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salespanel.llm import (
    alignment,
    bpe,
    language,
    ngram_join,
    packing,
    personal_data,
    repeats,
    simhash,
    token_files,
    top_matches,
    toxicity,
)
from salespanel.session import new_state_dir

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A fixed share of the documents, numbered from 0, by a checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    docs = table(spark, folder, "documents")
    return personal_data.personal_data(docs, personal_data.fit_span_model(docs))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; fold 1 of 3 is held out of training."""
    docs = table(spark, folder, "documents")
    found = language.identify_languages(docs, language.fit_profiles(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_network(spark: SparkSession, folder: str) -> toxicity.Network:
    """A network trained on the labelled documents outside fold 2 of 4."""
    return toxicity.fit_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels").where(fold(4) != 2))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out of training."""
    scores = toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_network(spark, folder))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", predicted.alias("predicted"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), size=2048)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back."""
    path = new_state_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_matches.top_matches(table(spark, folder, "embeddings"), "vec_id % 50 = 0", k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return repeats.repeat_summary(table(spark, folder, "documents"), length=400)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer line up in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return alignment.alignment_summary(table(spark, folder, "documents"), *paths)


def documents_alike(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their 4-word shingles."""
    return ngram_join.ngram_groups(table(spark, folder, "documents"), words=4, percent=85)
