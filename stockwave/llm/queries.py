"""Each operator applied to a folder of tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm import (
    classifier,
    codebooks,
    lines,
    mixing,
    near_duplicates,
    outliers,
    packing,
    passages,
    phrases,
    pseudonyms,
    secrets,
    tokens,
    vectors,
)
from stockwave.plans.storage import Rounds


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def rank_file() -> str:
    """The rank file of the 50,000-token byte-level vocabulary, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of each document, sources weighing 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(spark, read(spark, folder, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    units = vectors.whole_units(F.col("embedding"), 1024).alias("units")
    table = read(spark, folder, "embeddings").select("vec_id", units)
    return vectors.top_scores(table, table.where(F.col("vec_id") % 100 == 0), k=10)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document with digests of its tokens and of the text they decode to."""
    encoded = tokens.encode_documents(read(spark, folder, "documents"), rank_file())
    decoded = tokens.decode_documents(encoded, rank_file())
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms.

    PSEUDONYM_KEY names the key; without it, one is drawn for this run and forgotten.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key=os.environ.get("PSEUDONYM_KEY") or os.urandom(16).hex())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from labelled documents outside a held-out fifth."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(~classifier.held_out(F.col("doc_id")))
    scored = classifier.score_quality(docs, classifier.fit_quality(docs, labels), keep=["doc_id"])
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", classifier.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def typical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether they are usual for its language and source."""
    return outliers.keep_typical(spark, read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with those that stay with their owner counted as live."""
    found = secrets.find_secrets(spark, read(spark, folder, "documents"))
    of_kind = [F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long").alias(f"n_{k}") for n, k in enumerate(secrets.BASE)]
    live_base = F.size(F.filter("live", lambda s: s["kind"] < len(secrets.BASE)))
    return found.select(
        "doc_id",
        *of_kind,
        F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
        secrets.written(F.col("all")).alias("spans"),
        (live_base + F.size("all") - F.size("base")).cast("long").alias("n_live"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of each document, by four-word shingles."""
    return near_duplicates.near_duplicates(spark, read(spark, folder, "documents"), n=4, percent=80)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 or more words that an earlier one has."""
    cleaned = passages.remove_repeated_passages(spark, read(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that occur, exactly or nearly, in an earlier place."""
    return lines.drop_repeated_lines(spark, read(spark, folder, "documents").select("doc_id", "text"))


def sequence_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4,096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(read(spark, folder, "documents"), tokenizer, capacity=4096, end_id=1)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack_pieces(spark, pieces, ["doc_id", "piece", "ids_crc32"], capacity=4096)


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(spark, read(spark, folder, "documents"), least=30, covered_percent=80, most=2000)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in four bytes, with its error, that of all vectors of its label, and a digest of the codebooks."""
    units = vectors.whole_units(F.col("embedding"), 1024).alias("units")
    table = read(spark, folder, "embeddings").select("vec_id", "label", units)
    books = codebooks.fit_codebooks(spark, table, parts=4, entries=256, rounds=4)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    rounds = Rounds(spark, "codes")
    encoded = rounds.save(codebooks.encode_vectors(table, books))
    of_label = rounds.save(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    code = F.lower(F.hex("code")).alias("code")
    joined = encoded.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
