"""Mine phrases whose words belong together (collocations), by language.

Every word begins one window of at most four words, whose columns lead ahead
in the text and are empty past the end of a piece. Only these longest windows
are counted; a ROLLUP over their columns then adds them up to the counts of all
shorter phrases and of all words, as each phrase is the beginning of a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwave.llm.marks import Marks, mark_keys
from stockwave.llm.words import mix, span_hashes, text_bytes
from stockwave.plans.storage import Rounds

LONGEST = 4
COLUMNS = [f"w{k}" for k in range(1, LONGEST + 1)]
RADIX = np.uint64(0x9E3779B97F4A7C15)
AT_ONCE = 256

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts with A to Z in lower case, the text of each, whether the next word follows in the same piece, and hashes of such pairs."""
    nothing, line_end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), nothing, line_end)
    data, offsets = text_bytes(ended)
    inside = np.concatenate([[False], _IN_WORD[data]])
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = np.ascontiguousarray(_LOWER[data[inside[1:]]])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    piece = np.cumsum(_ENDS_PIECE[data])[starts]
    follows = np.append(piece[1:] == piece[:-1], False)[: len(starts)]
    hashes = span_hashes(data, starts, ends, lower=True)
    pairs = mix(hashes * RADIX + np.append(hashes[1:], np.uint64(0))[: len(starts)])
    return words, np.searchsorted(offsets, starts, "right") - 1, follows, pairs


def frequent_pairs(texts: DataFrame, least: int) -> DataFrame:
    """Hashes of the neighbouring words that occur at least ``least`` times in all languages together."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                _, _, follows, pairs = piece_words(batch["text"].slice(at, AT_ONCE))
                keys, counts = np.unique(pairs[follows], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    counted = texts.select("text").mapInArrow(find, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least).select("key")


def longest_windows(texts: DataFrame, likely: Marks) -> DataFrame:
    """The window that each word begins, with its number of occurrences n: lang, w1 to w4, n.

    A window also ends, as at the end of a piece, where two words are next to
    each other too rarely for any phrase with both to count; most windows are
    short then and fall together before they are sent anywhere.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                words, text, follows, pairs = piece_words(part["text"])
                follows[follows] = likely.may_have(pairs[follows])
                columns, reaches, here = {"lang": part["lang"].take(pa.array(text)), "w1": words}, np.ones(len(words), bool), np.arange(len(words))
                for k, name in enumerate(COLUMNS[1:], 1):
                    reaches = reaches & np.append(follows[k - 1 :], np.zeros(k - 1, bool))[: len(words)]
                    columns[name] = words.take(pa.array(here + k, mask=~reaches))
                counted = pa.table(columns).group_by(list(columns)).aggregate([([], "count_all")]).rename_columns([*columns, "n"])
                strings = [pa.field(name, pa.string()) for name in columns]
                yield from counted.cast(pa.schema([*strings, pa.field("n", pa.int64())])).to_batches()

    schema = ", ".join(f"{name} string" for name in ("lang", *COLUMNS))
    return texts.mapInArrow(find, f"{schema}, n long").groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Occurrences f of every phrase with at least ``least``, and of all words of a language (words = 0): lang, words, phrase, f."""
    level = F.grouping_id()
    rolled = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("f"), level.alias("_level"))
    # Bit k of the level is set where column k from the right is summed over.
    words = F.lit(LONGEST) - F.bit_count("_level")
    last = F.get(F.array(F.lit(""), *COLUMNS), words)  # empty where a shorter phrase ends its piece: its own level has it
    return rolled.where((words == 0) | ((words > 0) & last.isNotNull() & (F.col("f") >= least))).select(
        "lang", words.alias("words"), F.concat_ws(" ", *COLUMNS).alias("phrase"), "f"
    )


def cut_score() -> Column:
    """How much a phrase found ``a`` times belongs together, from counts ``l`` and ``r`` of its parts: exact, whatever their size."""
    return F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, covered_percent: int = 80, most: int = 2000) -> DataFrame:
    """The best phrases of 2 to 4 words per language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` needs text and lang; other columns are ignored. Words are runs
    other than space and tab, A to Z in lower case, and phrases do not reach
    over a mark of ``. , ; : ! ?`` or a line's end. A null text has no words; a
    null lang counts as ``und``; repeated rows count each.

    A phrase that occurs ``a`` times, at least ``least``, is scored by its
    weakest cut into two parts, which occur ``l`` and ``r`` times:
    floor(2,000,000 a / (l + r)), of equal ones the earliest cut. Phrases are
    left out if a longer one around them is at least ``covered_percent``
    hundredths as frequent. ``n`` is the number of words of the language. Ties
    in score go to the more frequent phrase, then the smaller one by its bytes.
    """
    rounds = Rounds(spark, "phrases")
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    likely = mark_keys(spark, rounds.save(frequent_pairs(texts, least)))
    counts = rounds.save(phrase_counts(rounds.save(longest_windows(texts, likely)), least))

    phrases = counts.where("words > 0")
    parts = F.split("phrase", " ")

    def piece(start: int | Column, length: Column) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    long = phrases.where("words > 1").select("lang", "phrase", F.col("f").alias("a"), "words", parts.alias("parts"))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", piece(1, F.col("k")).alias("left"), piece(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = cuts.withColumn("score", cut_score()).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Shorter phrases inside each phrase, with the most frequent phrase around them.
    inner = long.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = inner.groupBy("lang", piece(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("around"))
    covered = F.col("around").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered_percent
    left = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
    words = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return top.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))
