"""Prepare a document corpus for training: filter, de-duplicate, mix and tokenise, stage by stage.

Every stage is a function of (spark, docs, sf_dir), where docs has the columns
doc_id, text, lang, source and n_chars. Its result is written as a Parquet
table, which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm import classifier, lines, mixing, near_duplicates, queries, tokens
from stockwave.plans.storage import Rounds

LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, learned from the labelled ones, takes for bad."""
    model = classifier.fit_quality(docs, queries.read(spark, sf_dir, "labels"))
    return classifier.score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line in one place only; a document stays even if all its lines go."""
    cleaned = lines.drop_repeated_lines(spark, docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cleaned.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest doc_id."""
    dropped = near_duplicates.near_duplicates(spark, docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.take_mix(docs, mixing.mix_sources(spark, docs)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of every document, with a digest of the text they decode to."""
    encoded = tokens.encode_documents(docs, queries.rank_file())
    decoded = tokens.decode_documents(encoded, queries.rank_file())
    return decoded.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of tables; returns the last one's result."""
    rounds = Rounds(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = rounds.save(stage(spark, docs, sf_dir))
    return docs
