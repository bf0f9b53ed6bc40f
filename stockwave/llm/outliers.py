"""Reject documents whose text statistics lie far from those of their language and source.

Location and spread of each group come from its minimum covariance
determinant: the mean and covariance of that three quarters of its documents
which lie closest together, found by concentration steps. Junk therefore
cannot shift the estimate that is meant to find it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm.words import mix, span_hashes, split_words, text_bytes, window_hashes
from stockwave.plans.storage import Rounds

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
KEPT_SHARE = 0.75
STEPS = 6


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[which] > 1


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The COUNTS of each text."""
    data, offsets = text_bytes(texts)
    n, words = len(texts), split_words(texts)

    def summed(per_byte: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(per_byte)])
        return total[offsets[1:]] - total[offsets[:-1]]

    n_words = np.diff(words.first)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
    word_chars = word_chars[words.first[1:]] - word_chars[words.first[:-1]]

    # Lines: between line feeds and the ends of texts; those without a word do not count.
    feeds = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]]))
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[worded], ends[worded]
    owner = np.searchsorted(offsets, starts, "right") - 1
    lines = span_hashes(data, starts, ends) ^ mix(owner.astype(np.uint64) + np.uint64(1))
    n_dup_lines = np.bincount(owner, minlength=n)
    n_dup_lines -= np.bincount(owner[np.unique(lines, return_index=True)[1]], minlength=n)

    # Windows that lie within one text, marked by it, so that equal marks are repeats within a text.
    windows = window_hashes(words.hashes, WINDOW)
    owner = np.repeat(np.arange(n), n_words)
    inside = np.flatnonzero(owner[: len(windows)] == owner[WINDOW - 1 :]) if len(windows) else np.zeros(0, int)
    again = inside[repeated(windows[inside] ^ mix(owner[inside].astype(np.uint64) + np.uint64(1)))]
    covers = np.zeros(len(owner) + 1, np.int64)
    np.add.at(covers, again, 1)
    np.add.at(covers, again + WINDOW, -1)
    n_repeat_words = np.bincount(owner[np.cumsum(covers[:-1]) > 0], minlength=n)
    return [n_words, word_chars, summed(np.isin(data, list(SYMBOLS))), n_dup_lines, n_repeat_words]


def count_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with the COUNTS of its whole text; a null text has none of anything."""
    rows = docs.select(*keep, F.col("text").alias("_text"))
    schema = docs.select(*keep).schema
    for name in COUNTS:
        schema = schema.add(name, "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = [pa.array(c.astype(np.int64)) for c in text_counts(part["_text"])]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *counts], [*keep, *COUNTS])

    return rows.mapInArrow(count, schema)


def statistics() -> list[Column]:
    """Text statistics on scales where most documents lie in one cloud."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log1p("n_words"),
        F.log1p(F.col("word_chars") / words),
        F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        F.log1p(100 * F.col("n_dup_lines") / words),
        F.log1p(100 * F.col("n_repeat_words") / words),
    ]


#: Least standard deviation of each statistic: most documents have no symbols or repeats at all, and a spread of
#: zero would reject the first that has one.
LEAST_SPREAD = np.array([0.5, 0.1, 0.4, 0.4, 0.8])


def distance(values: Column, center: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance, from arrays of statistics, center and (row by row) inverse covariance."""
    n = len(LEAST_SPREAD)
    off = [values[i] - center[i] for i in range(n)]
    total = F.lit(0.0)
    for i in range(n):
        for j in range(i, n):
            total += off[i] * off[j] * inverse[i * n + j] * (1.0 if i == j else 2.0)
    return total


def estimates(rows: DataFrame, common: np.ndarray, weight: int) -> DataFrame:
    """Center and inverse covariance of the rows of each group.

    The spread ``common`` to all documents counts as much as ``weight`` rows of the group.
    """
    n = len(LEAST_SPREAD)
    v = [F.col("values")[i] for i in range(n)]
    sums = rows.groupBy("group").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(x) for x in v]).alias("sums"),
        F.array(*[F.sum(v[i] * v[j]) for i in range(n) for j in range(n)]).alias("products"),
    )

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group, count, total, product in batch.itertuples(index=False):
                center = np.asarray(total) / count
                spread = np.asarray(product).reshape(n, n) / count - np.outer(center, center)
                # The closest three quarters of a normal cloud are narrower than the whole: by 1.86 in five dimensions.
                spread = (1.86 * count * spread + weight * np.diag(common**2)) / (count + weight) + np.diag(LEAST_SPREAD**2)
                out.append((group, center.tolist(), np.linalg.inv(spread).ravel().tolist()))
            yield pd.DataFrame(out, columns=["of", "center", "inverse"])

    return sums.mapInPandas(invert, "of string, center array<double>, inverse array<double>")


def keep_typical(spark: SparkSession, docs: DataFrame, farthest: float = 30.86, common_weight: int = 200) -> DataFrame:
    """Judge every document: doc_id, the COUNTS, base_failed, distance and kept.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    A document is kept unless it fails the base rule (fewer than 20 words, or
    over 30% of its words in repeated eight-word windows) or its squared
    Mahalanobis distance from its group exceeds ``farthest`` (by default what one in 100,000 of a
    normal cloud exceeds, in five dimensions). A null language
    or source is a value of its own. Every group has a center of its own. Its
    spread is blended with that of all documents, which weighs as much as
    ``common_weight`` documents, so small groups lean on it and large ones
    hardly notice. All statistics are computed over all documents that pass
    the base rule. Groups without such a document are measured from the
    medians of all; an empty table gives no rows.
    """
    rounds = Rounds(spark, "typical-texts")
    words = F.col("n_words")
    counted = rounds.save(
        count_texts(docs, ["doc_id", "lang", "source"])
        .withColumn("base_failed", (words < 20) | (100 * F.col("n_repeat_words") > 30 * words))
        .withColumn("values", F.array(*statistics()))
        .withColumn("group", F.to_json(F.array("lang", "source")))
    )
    passing = counted.where(~F.col("base_failed")).select("group", "values")
    # The start: median and spread of each statistic alone, which a quarter of outliers cannot move far.
    n = len(LEAST_SPREAD)
    quartiles = F.array(*[F.percentile_approx(F.col("values")[i], [0.25, 0.5, 0.75], 1000) for i in range(n)])
    everywhere = np.array([q or [0.0] * 3 for q in passing.agg(quartiles).first()[0]])
    common = np.maximum((everywhere[:, 2] - everywhere[:, 0]) / 1.35, LEAST_SPREAD)
    common_center = F.array(*[F.lit(float(x)) for x in everywhere[:, 1]])
    common_inverse = F.array(*[F.lit(float(x)) for x in np.diag(common**-2.0).ravel()])
    medians = passing.groupBy(F.col("group").alias("of")).agg(quartiles.alias("q"))
    fitted = rounds.save(medians.select("of", F.transform("q", lambda q: q[1]).alias("center"), common_inverse.alias("inverse")))
    for _ in range(STEPS):
        measured = passing.join(fitted, F.col("group") == F.col("of")).select(
            "group", "values", distance(F.col("values"), F.col("center"), F.col("inverse")).alias("d")
        )
        near = measured.groupBy("group").agg(F.percentile_approx("d", KEPT_SHARE, 1000).alias("most"))
        near = rounds.save(near.withColumnRenamed("group", "of"))  # a table of known size, so no large group is gathered to join it
        closest = measured.join(near, F.col("group") == F.col("of")).where(F.col("d") <= F.col("most"))
        fitted = rounds.save(estimates(closest, common, common_weight))
    center, inverse = F.coalesce("center", common_center), F.coalesce("inverse", common_inverse)
    judged = counted.join(fitted, F.col("group") == F.col("of"), "left").withColumn("distance", distance(F.col("values"), center, inverse))
    kept = ~F.col("base_failed") & (F.col("distance") <= farthest)
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), "distance")
