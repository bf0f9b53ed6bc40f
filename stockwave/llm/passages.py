"""Remove passages that an earlier document already has, by factors as in relative Lempel-Ziv parsing.

All phrases of a fixed number of words that more than one text may have are
indexed with the place where they come first. A document is then parsed
greedily against that index: a factor begins at the first phrase an earlier
document has and grows for as long as the next phrase goes on at the same
place. Where a factor ends, the phrases that reach over its end are looked up
as well, so none is lost between two factors. Words inside factors are
duplicates; the others are kept. Unlike a full parsing, it looks for no longer
match elsewhere, so a copied passage may come as several factors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm.words import split_words, window_hashes
from stockwave.plans.storage import Rounds

FACTOR = "struct<start:long,n_words:long,source_doc:long,source_start:long>"


def phrases_of(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of n words within each text: text, hash, and anchor.

    The anchor is the smallest hash among the shorter runs of words in the
    phrase. Equal phrases have equal anchors, and neighbours mostly share
    theirs, so few anchors stand for many phrases.
    """
    short = n // 2 + 1
    runs, phrases = window_hashes(hashes, short), window_hashes(hashes, n)
    anchors = runs[: len(phrases)].copy()
    for k in range(1, n - short + 1):
        np.minimum(anchors, runs[k : k + len(phrases)], out=anchors)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = np.flatnonzero(owner[: len(phrases)] == owner[n - 1 :]) if len(phrases) else np.zeros(0, int)
    return whole, phrases, anchors


def kept_words(text: pa.Scalar, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> bytes:
    """The kept words of a text, given their byte spans, joined by single spaces."""
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    return b" ".join([data[a:b] for a, b in zip(starts[keep].tolist(), ends[keep].tolist())])


def parse(starts: np.ndarray, docs: np.ndarray, places: np.ndarray, n: int) -> list[dict]:
    """Greedy factors of one document, from the starts of its known phrases and the places they are known from."""
    if not len(starts):
        return []
    goes_on = (np.diff(starts) == 1) & (np.diff(docs) == 0) & (np.diff(places) == 1)
    begins = np.concatenate([[0], np.flatnonzero(~goes_on) + 1])
    lengths = np.diff(np.concatenate([begins, [len(starts)]])) + n - 1
    columns = (starts[begins], lengths, docs[begins], places[begins])
    return [dict(zip(("start", "n_words", "source_doc", "source_start"), f)) for f in zip(*(c.tolist() for c in columns))]


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, n: int = 13) -> DataFrame:
    """Every document without the passages of at least ``n`` words that a document with a smaller doc_id has.

    Returns doc_id, n_words, n_removed, kept_text and factors (start and
    number of words of each duplicate span, and where an earlier document has
    it). ``docs`` needs doc_id and text; other columns are ignored. Kept words
    are joined by single spaces. Null, empty and short texts keep all their
    words; so do rows without a doc_id, which also count as no one's source.
    Documents are compared as they came, not as they are left. Rows that share
    a doc_id are not earlier than one another.

    Phrases are compared by 64-bit hashes, among those phrases only whose
    anchor occurs in two documents.
    """
    rounds = Rounds(spark, "passages")
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                words = split_words(part["text"])
                whole, _, anchors = phrases_of(words.hashes, words.first, n)
                cuts = np.searchsorted(whole, words.first)
                anchors = anchors[whole].view(np.int64)
                lists = pa.array([np.unique(anchors[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "anchors"])

    anchored = rounds.save(rows.where(F.col("doc_id").isNotNull()).mapInArrow(find_anchors, "doc_id long, anchors array<long>"))
    each = anchored.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = each.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = rounds.save(shared.where(F.col("low") < F.col("high")).select("anchor"))
    suspects = rounds.save(each.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    rounds.discard(anchored)
    texts = rounds.save(rows.join(suspects, "doc_id").withColumn("row", F.monotonically_increasing_id()))

    def find_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                words = split_words(part["text"])
                whole, phrases, anchors = phrases_of(words.hashes, words.first, n)
                cuts = np.searchsorted(whole, words.first)
                known = [
                    whole[a:b][np.isin(anchors[whole[a:b]].view(np.int64), own.values.to_numpy())]
                    for a, b, own in zip(cuts[:-1], cuts[1:], part["anchors"])
                ]
                owner = np.repeat(np.arange(part.num_rows), [len(k) for k in known])
                at_word = np.concatenate(known)
                columns = [
                    part["row"].take(pa.array(owner)),
                    part["doc_id"].take(pa.array(owner)),
                    pa.array(at_word - words.first[owner]),
                    pa.array(phrases[at_word].view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "start", "phrase"])

    phrases = texts.select("row", "doc_id", "text", "anchors").mapInArrow(find_phrases, "row long, doc_id long, start long, phrase long")
    index = phrases.groupBy("phrase").agg(F.min(F.struct("doc_id", "start")).alias("source"), F.max("doc_id").alias("last"))
    index = rounds.save(index.where(F.col("source.doc_id") < F.col("last")).select("phrase", "source"))
    known = phrases.join(index, "phrase").where(F.col("source.doc_id") < F.col("doc_id"))
    known = known.select("row", F.struct("start", F.col("source.doc_id").alias("doc"), F.col("source.start").alias("place")).alias("known"))
    found = rounds.save(known.groupBy("row").agg(F.array_sort(F.collect_list("known")).alias("known")))
    schema = f"doc_id long, n_words long, n_removed long, kept_text string, factors array<{FACTOR}>"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                words = split_words(part["text"])
                counts, kept_texts, factors, first_byte = [], [], [], 0
                for text, known, a, b in zip(part["text"], part["known"], words.first[:-1], words.first[1:]):
                    found = [known.values.field(f).to_numpy() for f in range(3)] if known.is_valid else [np.zeros(0, int)] * 3
                    own = parse(*found, n)
                    keep = np.ones(b - a, bool)
                    for factor in own:
                        keep[factor["start"] : factor["start"] + factor["n_words"]] = False
                    kept_texts.append(kept_words(text, words.starts[a:b] - first_byte, words.ends[a:b] - first_byte, keep))
                    first_byte += len(text.as_buffer()) if text.is_valid else 0
                    counts.append((b - a, b - a - keep.sum()))
                    factors.append(own)
                sizes = np.array(counts, np.int64)
                kinds = pa.struct([(name, pa.int64()) for name in ("start", "n_words", "source_doc", "source_start")])
                columns = [part["doc_id"], pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(kept_texts, pa.string()), pa.array(factors, pa.list_(kinds))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text", "factors"])

    nothing = F.lit(None).cast("array<struct<start:long,doc:long,place:long>>").alias("known")
    others = rows.join(suspects, "doc_id", "left_anti").select("doc_id", "text", nothing)
    parsed = texts.join(found, "row", "left").select("doc_id", "text", "known")
    return others.unionByName(parsed).mapInArrow(remove, schema)
