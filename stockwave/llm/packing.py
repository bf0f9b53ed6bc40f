"""Pack token sequences of documents into as few fixed-size training sequences as possible (minimum bin slack).

How full a sequence gets depends only on the lengths of its pieces, so the
packing is planned on how many pieces there are of each length: a table that
is no larger than the capacity, whatever the size of the corpus. Each bin
takes the longest piece left and the combination of others that fills it best,
found by subset sums over a bitset. A combination is used as often as its
lengths last. The pieces of each length are then numbered and looked up in
the plan, all in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockwave.plans.storage import Rounds

MARKS = (b".", b",", b";", b":", b"!", b"?")
KNOWN_WORDS = 1 << 20
RANKED_AT_ONCE = 1 << 16


class WordEncoder:
    """Token ids of texts by a vocabulary whose tokens never reach over white space, each distinct word encoded once."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.marks = {m: self.tokenizer.encode(m.decode(), add_special_tokens=False).ids for m in (b"", *MARKS)}
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.first = np.zeros(1, np.int64)

    def learn(self, words: list[bytes]) -> None:
        """Encode new words."""
        merge, plain, others = self.tokenizer.model.tokenize, {}, []
        for word in words:
            letters, mark = (word[:-1], word[-1:]) if word[-1:] in MARKS else (word, b"")
            if letters.isalpha():  # a to z only: nothing to normalise or split but the mark
                plain[word] = [token.id for token in merge(letters.decode())] + self.marks[mark]
            else:
                others.append(word)
        self.add(list(plain), np.fromiter(map(len, plain.values()), np.int64, len(plain)), [i for ids in plain.values() for i in ids])
        # All others in one go; their places in the joined text tell whose tokens are whose.
        texts = [w.decode() for w in others]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        at = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
        self.add(others, np.bincount(np.searchsorted(begins, at, "right") - 1, minlength=len(others)), encoded.ids)

    def add(self, words: list[bytes], counts: np.ndarray, ids: list[int]) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        # Letter case of A to Z does not count in such a vocabulary, and no character changes by its neighbours across white space.
        words = [(text or "").encode().lower().split() for text in texts]
        if len(self.place) > KNOWN_WORDS:
            self.forget()
        if new := list(dict.fromkeys(w for of_text in words for w in of_text if w not in self.place)):
            self.learn(new)
        encoded = []
        for of_text in words:
            which = np.fromiter(map(self.place.__getitem__, of_text), np.int64, len(of_text))
            counts = self.first[which + 1] - self.first[which]
            ends = np.cumsum(counts)
            encoded.append(self.ids[np.arange(counts.sum()) + np.repeat(self.first[which] - ends + counts, counts)])
        return encoded


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of every document: doc_id, piece (from 0), start, length and token_ids (packed 32-bit numbers).

    ``docs`` needs doc_id and text; other columns are ignored. The tokenizer
    is a file for a lower-case vocabulary whose tokens end at white space.
    Each document ends with ``end_id``, so a null or empty text has one token.
    Only documents of more than ``capacity`` tokens are cut, into pieces of
    that length but for the last. Every row gives its pieces, whatever its id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids = np.append(ids, end_id).astype("<u4")
                    pieces = [ids[start : start + capacity] for start in range(0, len(ids), capacity)]
                    rows += [(doc_id, k, k * capacity, len(piece), piece.tobytes()) for k, piece in enumerate(pieces)]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "token_ids"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, token_ids binary")


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts[length]`` are at hand. Long pieces are preferred."""
    sums, steps, whole = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[1 : room + 1])[::-1].tolist():
        length += 1
        left, times = min(int(counts[length]), room // length), 1
        while left and not sums >> room:
            take = min(times, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & whole
            left, times = left - take, times * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with the number of bins that have it, which use up all ``counts`` (indexed by length)."""
    counts, plan = counts.astype(np.int64), []
    capacity = longest = len(counts) - 1
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return plan
        counts[longest] -= 1
        used = fullest(counts, capacity - longest)
        counts[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        bins = min(int(counts[length]) // n for length, n in used.items())
        for length, n in used.items():
            counts[length] -= n * bins
        plan.append((used, bins))


def numbered(pieces: DataFrame, counts: np.ndarray, keys: list[str]) -> DataFrame:
    """Number the pieces of each length from 0, as ``number``. A frequent length is numbered in blocks, each in a task of its own."""
    blocks = F.array(*[F.lit(int(n) // RANKED_AT_ONCE + 1) for n in counts])
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*keys), F.get(blocks, F.col("length").cast("int"))))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "_block").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    own = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*keys)) - 1
    return dealt.withColumn("_own", own).join(before.drop("_n"), ["length", "_block"]).withColumn("number", F.col("_before") + F.col("_own")).drop(
        "_block", "_own", "_before"
    )


def pack_pieces(spark: SparkSession, pieces: DataFrame, keys: list[str], capacity: int = 4096) -> DataFrame:
    """Give each piece its place: all columns, with sequence_id (from 0) and offset (gapless from 0 in each sequence).

    ``pieces`` needs ``length`` (1 to ``capacity``; others are an error) and
    ``keys``, columns that tell pieces apart and fix who takes which place.
    Repeated rows get a place each.
    """
    pieces = Rounds(spark, "packing").save(pieces.drop("sequence_id", "offset", "number"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # no more rows than lengths
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece has the length {length}; the capacity is {capacity}")
        counts[length] = n

    # For each length, runs of numbers with the sequence and offset at which they begin.
    taken, bins_before, runs = np.zeros(capacity + 1, np.int64), 0, []
    for used, bins in plan_bins(counts):
        offset = 0
        for length, n in used.items():
            runs.append((length, taken[length], bins_before, n, offset))
            taken[length] += n * bins
            offset += n * length
        bins_before += bins
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    first = np.searchsorted(table[:, 0], np.arange(capacity + 2))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            run = np.zeros(len(length), np.int64)
            for each in np.unique(length):
                of = length == each
                run[of] = first[each] + np.searchsorted(table[first[each] : first[each + 1], 1], number[of], "right") - 1
            _, start, sequence, n, offset = table[run].T
            sequence, offset = sequence + (number - start) // n, offset + (number - start) % n * length
            columns = [*(batch[name] for name in names), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = pieces.select("*").schema.add("sequence_id", "long").add("offset", "long")
    if not len(table):
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return numbered(pieces, counts, keys).select(*pieces.columns, "number").mapInArrow(place, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, token_ids (packed) and lengths of the pieces in order, to mask attention between them."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "length", F.hex("token_ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(inside.alias("_inside")).select(
        "sequence_id", F.unhex(F.array_join(F.col("_inside")["ids"], "")).alias("token_ids"), F.col("_inside")["length"].alias("lengths")
    )
