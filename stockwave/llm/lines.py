"""Keep one occurrence of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared without regard to case (A to Z) and spacing. Lines of equal
words are one. Of the others, those that may be alike meet, and the edit
similarity of their words decides. An edit changes three runs of three words at
most, so a line shares some of its runs with each line like it. A line whose
other runs are too many has no such partner and is left out early. The rest
meet under their rarest shared runs, enough of them that no pair with 80% edit
similarity is missed, and under the blocks of their SimHash, 1,024 bits drawn
from all words of a line. Each is first compared with one line of every such
key. That groups most near copies, and only lines of different groups are then
compared in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm.groups import blocks_to_compare, shared_keys, smallest_linked
from stockwave.llm.marks import Marks, mark_keys
from stockwave.llm.words import mix, split_words, text_bytes
from stockwave.plans.storage import Rounds

BLOCKS = 32  # of 32 bits each
MAPS = 4  # 64-bit numbers that tell which words a line may have
WIDE_MAPS = 16  # where the words are at hand; so few pairs that differ too much are compared word by word
SKETCH = MAPS + BLOCKS // 2
BLOCK_WORDS = 1 << 19
PAIRS = 1 << 16  # pairs of lines looked at in one step; their word maps take 256 bytes a pair
PIECE_MEMBERS = 1 << 14  # about as many members of blocks are unpacked at once
PART_KEYS = 1 << 20  # about as many keys are counted in one piece
RUNS = ((2, 1, 6), (3, 6, 1 << 31))  # words in a run, for lines of so many words: an edit can change every run of three in a line of five
LEVELS = (2, 8, 64)  # runs named so often count as commoner
RADIX = 0x9E3779B97F4A7C15
SEEDS = mix(np.arange(1, BLOCKS + 1, dtype=np.uint64))


def words_by_line(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every line with a word: its text, its number in the text (from 0), and where its words begin; and all words' hashes."""
    data, offsets = text_bytes(texts)
    words = split_words(texts, lower=True)
    feeds = np.cumsum(np.concatenate([[0], data == 0x0A]))
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    number = feeds[words.starts] - feeds[offsets[owner]]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(number) != 0)])[: len(owner)])
    return owner[begins], number[begins], np.append(begins, len(owner)), words.hashes


def line_marks(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each line's words in order."""
    place = (np.arange(len(hashes)) - np.repeat(begins[:-1], np.diff(begins))).astype(np.uint64)
    return mix(np.add.reduceat(mix(hashes + place * np.uint64(RADIX)), begins[:-1]))


def word_maps(hashes: np.ndarray, begins: np.ndarray, maps: int = MAPS) -> np.ndarray:
    """For each line, 64 bits a map that tell whether an odd number of its words has that place. An edit changes two at most."""
    found = np.zeros((len(begins) - 1, maps), np.uint64)
    line = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    column = ((hashes >> np.uint64(6)) % np.uint64(maps)).astype(np.int64)
    np.bitwise_xor.at(found, (line, column), np.uint64(1) << (hashes & np.uint64(63)))
    return found


def occurrences(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each word and how often its line has had it before. Otherwise the commonest words would outvote all others in long lines."""
    line = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    order = np.lexsort((hashes, line))
    again = np.concatenate([[False], (hashes[order][1:] == hashes[order][:-1]) & (np.diff(line[order]) == 0)])[: len(order)]
    place = np.arange(len(order))
    counted = np.empty(len(order), np.uint64)
    counted[order] = place - np.maximum.accumulate(np.where(again, 0, place))
    return mix(hashes + counted * np.uint64(RADIX))


def simhashes(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """SimHash of each line: a bit is set if more than half of the line's words draw it. A row of 64-bit numbers for each line."""
    lengths = np.diff(begins)
    # Eight counters of a byte each are added in one step, so a line is counted in runs of at most 255 words.
    runs = -(-lengths // 255)
    first = np.cumsum(runs) - runs
    starts = np.repeat(begins[:-1] - 255 * first, runs) + 255 * np.arange(runs.sum())
    distinct, which = np.unique(hashes, return_inverse=True)
    found = np.empty((len(lengths), BLOCKS // 2), np.uint64)
    for k in range(BLOCKS // 2):
        drawn = np.unpackbits(mix(distinct ^ SEEDS[k]).view(np.uint8).reshape(-1, 8), axis=1)
        counted = np.add.reduceat(drawn.view(np.uint64)[which], starts, axis=0).view(np.uint8)
        counts = np.add.reduceat(counted, first, axis=0, dtype=np.int64)
        found[:, k] = np.packbits(2 * counts > lengths[:, None], axis=1).view(np.uint64).ravel()
    return found


def block_keys(sketches: np.ndarray) -> np.ndarray:
    """The keys under which lines meet, one for each block of their SimHash."""
    blocks = np.ascontiguousarray(sketches[:, MAPS:]).view(np.uint32).astype(np.uint64)
    return mix(blocks ^ SEEDS)


def packed_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of lines packed in four bytes each, and where each line begins (and their number)."""
    words = np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.uint64)
    return mix(words), np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy() // 4)])


def runs_of(words: np.ndarray, begins: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``size`` words in the lines of ``least`` to ``most`` words: their lines and hashes."""
    counts = np.diff(begins)
    runs = np.where((counts >= least) & (counts <= most), np.maximum(counts - size + 1, 0), 0)
    line = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(line)) + np.repeat(begins[:-1] - np.cumsum(runs) + runs, runs)
    keys = np.full(len(line), size, np.uint64)
    for k in range(size):
        keys = mix(keys * np.uint64(RADIX) + words[at + k])
    return line, keys


def changed_runs(counts: np.ndarray, size: int, percent: int) -> np.ndarray:
    """How many runs of a line of ``counts`` words may be missing in another with ``percent`` of edit similarity.

    A word replaced or taken out changes ``size`` runs, one put in changes one less.
    """
    most = np.zeros_like(counts)
    for longer in range(100 // (100 - percent) + 1):
        edits = (counts + longer) * (100 - percent) // 100
        most = np.maximum(most, np.where(longer <= edits, size * edits - longer, 0))
    return most


def rarest_runs(words: np.ndarray, begins: np.ndarray, percent: int, levels: list[Marks]) -> tuple[np.ndarray, np.ndarray]:
    """Lines with the runs under which they meet all lines of ``percent`` edit similarity.

    Of two such lines, all but :func:`changed_runs` are in both. So if each
    line takes one run more than that, in an order that all lines share, the
    first common run is among those of both. Runs of one line alone come first
    and need not be given; the commonest come last.
    """
    found = []
    for size, least, most in RUNS:
        line, keys = runs_of(words, begins, size, least, most)
        shared = levels[0].may_have(keys)
        wanted = changed_runs(np.diff(begins), size, percent) + 1 - np.bincount(line[~shared], minlength=len(begins) - 1)
        taken = shared & (wanted[line] > 0)
        line, keys = line[taken], keys[taken]
        level = sum((marks.may_have(keys).astype(np.int8) for marks in levels[1:]), np.zeros(len(keys), np.int8))
        order = np.lexsort((keys, level, line))
        line, keys = line[order], keys[order]
        place = np.arange(len(line)) - np.searchsorted(line, line)
        again = np.concatenate([[False], (line[1:] == line[:-1]) & (keys[1:] == keys[:-1])])[: len(line)]
        taken = (place < wanted[line]) & ~again
        found.append((line[taken], keys[taken]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def to_binary(rows: np.ndarray) -> pa.Array:
    """Each row of 64-bit numbers as one binary value."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(8 * rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def from_binary(column: pa.Array, width: int) -> np.ndarray:
    """The rows that :func:`to_binary` packed."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, width)


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words have to be put in, taken out or replaced to turn one line into the other.

    A column of the table of edit distances changes by one at most from row to
    row. Two numbers with a bit for each row hold where it grows and where it
    falls, so that a whole column takes a few steps (Myers 1999, Hyyrö 2003).
    """
    if abs(len(a) - len(b)) > most:
        return False
    shorter = min(len(a), len(b))
    differ, differ_back = a[:shorter] != b[:shorter], a[len(a) - shorter :] != b[len(b) - shorter :]
    front = int(differ.argmax()) if differ.any() else shorter
    back = min(int(differ_back[::-1].argmax()) if differ_back.any() else shorter, shorter - front)
    if min(differ.sum() - shorter, differ_back.sum() - shorter, -front - back) + max(len(a), len(b)) <= most:
        return True  # enough words are equal side by side, or before and after one changed stretch
    left, right = a[front : len(a) - back].tolist(), b[front : len(b) - back].tolist()
    places: dict[int, int] = {}
    for row, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << row
    rows, last = (1 << len(left)) - 1, 1 << len(left) >> 1
    grows, falls, edits = rows, 0, len(left)
    for rest, word in zip(range(len(right) - 1, -1, -1), right):
        same = places.get(word, 0)
        across = (((same & grows) + grows) ^ grows) | same
        more, less = falls | rows & ~(across | grows), grows & across
        edits += bool(more & last) - bool(less & last)
        if edits - rest > most:
            return False
        more, less, same = more << 1 | 1, less << 1, same | falls
        grows, falls = (less | ~(same | more)) & rows, more & same & rows
    return edits <= most


def lists_of(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins in the values of all lists (and their number), and these values."""
    return np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())]), column.flatten()


def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, in pieces whose column ``members`` lists about ``PIECE_MEMBERS`` members together."""
    for batch in batches:
        total, at = np.cumsum(batch["members"].value_lengths().to_numpy()), 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, before + PIECE_MEMBERS, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def may_be_similar(blocks: np.ndarray, counts: np.ndarray, maps: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Lines with the later lines of their block that can reach ``percent`` of edit similarity, by number of words and word maps.

    ``blocks`` holds where each block begins, and the number of lines. No similar pair is left out.
    """
    later = np.repeat(blocks[1:], np.diff(blocks)) - np.arange(len(counts)) - 1
    total, at = np.cumsum(later), 0
    while at < len(counts):
        upto = max(at + 1, int(np.searchsorted(total, total[at] - later[at] + PAIRS, "right")))
        n = later[at:upto]
        i = np.repeat(np.arange(at, upto), n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        most = np.maximum(counts[i], counts[j]) * (100 - percent) // 100
        near = np.flatnonzero(np.abs(counts[i] - counts[j]) <= most)
        i, j, most = i[near], j[near], most[near]
        near = np.bitwise_count(maps[i] ^ maps[j]).sum(axis=1, dtype=np.int64) <= 2 * most
        i, j = i[near], j[near]
        begins = np.flatnonzero(np.diff(i, prepend=-1))
        yield from zip(i[begins].tolist(), np.split(j, begins[1:]))
        at = upto


def similar_lines(
    blocks: np.ndarray, lines: list[np.ndarray], percent: int, elsewhere: list[set[int]] | None = None, groups: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect the same lines of each block as all its pairs with ``percent`` of edit similarity do.

    Two lines that have a key ``elsewhere`` in common are left to the block of
    that key. Lines of equal ``groups`` are connected already.
    """
    if not lines:
        return []
    counts = np.array([len(line) for line in lines])
    maps = word_maps(np.concatenate(lines), np.concatenate([[0], np.cumsum(counts)]), WIDE_MAPS)
    group, links = np.arange(len(lines)) if groups is None else groups.copy(), []
    for i, others in may_be_similar(blocks, counts, maps, percent):
        others = others[group[others] != group[i]]
        while len(others):
            j, others = int(others[0]), others[1:]
            if elsewhere and not elsewhere[i].isdisjoint(elsewhere[j]):
                continue
            if edits_within(lines[i], lines[j], int(max(counts[i], counts[j])) * (100 - percent) // 100):
                links.append((i, j))
                k = np.searchsorted(blocks, i, "right")
                own = group[blocks[k - 1] : blocks[k]]
                own[own == group[j]] = group[i]
                others = others[group[others] != group[i]]
    return links


def similar_pairs(left: pa.Array, right: pa.Array, percent: int) -> np.ndarray:
    """The places at which two columns of packed lines have ``percent`` of edit similarity."""
    (a, a_begins), (b, b_begins) = packed_words(left), packed_words(right)
    most = np.maximum(np.diff(a_begins), np.diff(b_begins)) * (100 - percent) // 100
    differ = np.bitwise_count(word_maps(a, a_begins, WIDE_MAPS) ^ word_maps(b, b_begins, WIDE_MAPS)).sum(axis=1, dtype=np.int64)
    near = np.flatnonzero(differ <= 2 * most)
    same = [edits_within(a[a_begins[k] : a_begins[k + 1]], b[b_begins[k] : b_begins[k + 1]], int(most[k])) for k in near]
    return near[np.array(same, bool)]


def sketch_keys(sketches: pa.Array) -> np.ndarray:
    """The keys of all blocks of packed sketches."""
    return block_keys(from_binary(sketches, SKETCH))


def run_keys(packed: pa.Array) -> np.ndarray:
    """The hashes of all runs of packed lines."""
    words, begins = packed_words(packed)
    return np.concatenate([runs_of(words, begins, *run)[1] for run in RUNS])


def repeated_keys(lines: DataFrame, column: str = "sketch", keys_of: Callable[[pa.Array], np.ndarray] = sketch_keys) -> DataFrame:
    """The keys that several lines have, or one line has twice, with the number of times they were named.

    Nearly every key belongs to one line, so grouping them would cost a row
    each. They travel in packed pieces of a range of keys instead, in which a
    batch of lines names a key twice at most, however many of its lines have it.
    """
    n_keys = lines.count() * BLOCKS if column == "sketch" else lines.agg(F.sum("weight")).first()[0] or 0
    parts = 1 + n_keys // PART_KEYS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(keys_of(batch[column]), return_counts=True)
            keys = np.repeat(keys, np.minimum(counts, 2))
            part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            packed = [piece.tobytes() for piece in np.split(keys, begins[1:])] if len(keys) else []
            yield pa.RecordBatch.from_arrays([pa.array(part[begins]), pa.array(packed, pa.binary())], ["part", "packed"])

    def count(pieces: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(p.as_buffer(), np.uint64) for p in pieces["packed"]]))
        begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        named = np.diff(np.append(begins, len(keys)))
        return pa.table({"key": keys[begins[named > 1]].view(np.int64), "named": named[named > 1]})

    return lines.select(column).mapInArrow(deal, "part long, packed binary").groupBy("part").applyInArrow(count, "key long, named long")


def likely_members(spark: SparkSession, lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Lines with those of their keys that may be in ``keys``, and never without one that is: node, weight, key."""
    likely = mark_keys(spark, keys)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = block_keys(from_binary(batch["sketch"], SKETCH))
            line, choice = np.nonzero(likely.may_have(keys))
            columns = [batch[name].take(pa.array(line)) for name in ("node", "weight")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(keys[line, choice].view(np.int64))], ["node", "weight", "key"])

    return lines.select("node", "weight", "sketch").mapInArrow(find, "node long, weight long, key long")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without the lines that an earlier place has, with ``n_lines_removed``; all other columns stay.

    ``docs`` needs doc_id and text. Lines are alike if their words are equal or
    if their word-by-word edit similarity is at least ``percent`` hundredths
    (so an edit needs a line of five words; fewer pairs are found below 80); of
    each group that likeness connects, the occurrence with the smallest doc_id
    and line number stays. Lines without a word always stay. A document may
    become empty but is not dropped. Null texts and rows without a doc_id stay
    as they are. Rows that share a doc_id are treated alike.
    """
    rounds = Rounds(spark, "lines")
    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").where("doc_id is not null")
    least_words = -(-100 // (100 - percent)) - 1 if percent < 100 else None  # a shorter line is like no other, even with a word put in

    def mark(batches: Iterator[pa.RecordBatch], packed: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, number, begins, hashes = words_by_line(part["text"])
                if not len(owner):
                    continue
                marks, counts = line_marks(hashes, begins), np.diff(begins)
                columns = [part["doc_id"].take(pa.array(owner)), *(pa.array(c.astype(np.int64)) for c in (number, counts)), pa.array(marks.view(np.int64))]
                names = ["doc_id", "line", "weight", "node"]
                if packed:
                    offsets, words = pa.py_buffer((4 * begins).astype(np.int32)), pa.py_buffer(hashes.astype(np.uint32))
                    long = counts >= least_words if least_words else np.zeros(len(counts), bool)
                    lines = pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, words])
                    columns, names = [*columns, pc.if_else(pa.array(long), lines, None)], [*names, "packed"]
                yield pa.RecordBatch.from_arrays(columns, names)

    # Words are larger than all else, so they are packed on the way to the table of distinct lines and not kept for each occurrence.
    schema = "doc_id long, line long, weight long, node long"
    marked = rounds.save(rows.mapInArrow(lambda batches: mark(batches, False), schema).select("doc_id", "line", "node"))
    lines = rounds.save(
        rows.mapInArrow(lambda batches: mark(batches, True), f"{schema}, packed binary").groupBy("node").agg(
            F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n"), F.first("packed").alias("packed"), F.min("weight").alias("weight")
        )
    )
    long_lines = lines.where(F.col("packed").isNotNull()).select("node", "weight", "packed")
    runs = rounds.save(repeated_keys(long_lines, "packed", run_keys))
    levels = [mark_keys(spark, runs.where(F.col("named") >= least)) for least in LEVELS]
    rounds.discard(runs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            line, keys = rarest_runs(*packed_words(batch["packed"]), percent, levels)
            order = np.argsort(line, kind="stable")
            some, begins = np.unique(line[order], return_index=True)
            if not len(some):
                continue
            batch = batch.take(pa.array(some))
            hashes, starts = packed_words(batch["packed"])
            sketch = np.concatenate([word_maps(hashes, starts), simhashes(occurrences(hashes, starts), starts)], axis=1)
            chosen = pa.ListArray.from_arrays(pa.array(np.append(begins, len(line)).astype(np.int32)), pa.array(keys[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, to_binary(sketch), chosen], ["node", "weight", "packed", "sketch", "runs"])

    likely = rounds.save(long_lines.mapInArrow(choose, "node long, weight long, packed binary, sketch binary, runs array<long>"))
    by_blocks = likely_members(spark, likely, rounds.save(repeated_keys(likely)))
    keyed = rounds.save(by_blocks.unionByName(likely.select("node", "weight", F.explode("runs").alias("key"))))
    met = rounds.save(shared_keys(keyed, BLOCK_WORDS))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).take(pa.array(similar_pairs(batch["left"], batch["right"], percent)))

    # However many near copies a line has, each of them is compared with one line a key here, and most keys are then done with.
    smallest = met.groupBy("key").agg(F.min("node").alias("a"))
    pairs = met.join(smallest, "key").where(F.col("node") != F.col("a")).select("a", F.col("node").alias("b")).distinct()
    for end, words in (("b", "right"), ("a", "left")):
        pairs = pairs.join(likely.select(F.col("node").alias(end), F.col("packed").alias(words)), end)
    first_links = rounds.save(pairs.mapInArrow(confirm, "a long, b long"))
    groups = rounds.save(smallest_linked(rounds, first_links))

    def with_group(contents: DataFrame) -> DataFrame:
        group = F.coalesce("root", "node").alias("group")
        return contents.join(groups, "node", "left").select("node", F.struct(group, F.col("packed").alias("content")).alias("packed"))

    # From 80% on, shared runs alone bring all pairs together.
    named = likely.select("node", "weight", F.explode("runs").alias("key")) if percent >= 80 else keyed
    placed = named.join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
    several = placed.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where(F.col("least") != F.col("most"))
    apart = rounds.save(shared_keys(named.join(several.select("key"), "key", "left_semi"), BLOCK_WORDS))
    for done in (keyed, met):
        rounds.discard(done)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            blocks, members = lists_of(batch["members"])
            packed, found = members.field("packed"), np.zeros(len(members), bool)
            sketches, group = from_binary(packed.field("content"), 1 + MAPS), packed.field("group").to_numpy()
            for i, others in may_be_similar(blocks, sketches[:, 0].astype(np.int64), sketches[:, 1:], percent):
                others = others[group[others] != group[i]]
                found[others] = True
                found[i] |= len(others) > 0
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(members.field("node").to_numpy()[found]))], ["node"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = from_binary(batch["sketch"], SKETCH)[:, :MAPS]
            counts = batch["weight"].to_numpy().astype(np.uint64)
            yield pa.RecordBatch.from_arrays([batch["node"], to_binary(np.column_stack([counts, maps]))], ["node", "packed"])

    # Most lines that meet differ in too many words. Their word maps tell, so that only the others' words travel.
    maps = likely.select("node", "weight", "sketch").mapInArrow(shorten, "node long, packed binary")
    near = rounds.save(blocks_to_compare(apart, with_group(maps)).mapInArrow(look, "node long").distinct())
    weighed = apart.select("key", "node").join(near, "node", "left_semi").join(likely.select("node", "weight"), "node")
    shared = rounds.save(shared_keys(weighed, BLOCK_WORDS))
    rounds.discard(apart)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            blocks, members = lists_of(batch["members"])
            packed = members.field("packed")
            words, begins = packed_words(packed.field("content"))
            # Lines alike share many runs. Only the smallest compares them, so other blocks need to know which smaller ones a line has.
            line, keys = rarest_runs(words, begins, percent, levels)
            own = np.repeat(batch["key"].to_numpy(), np.diff(blocks))
            keys = keys.view(np.int64)
            by_runs = np.bincount(line[keys == own[line]], minlength=len(own)) > 0
            smaller = by_runs[line] & (keys < own[line])
            line, keys = line[smaller], keys[smaller]
            order = np.argsort(line, kind="stable")
            ends = np.searchsorted(line[order], np.arange(len(own) + 1))
            keys = keys[order].tolist()
            elsewhere = [set(keys[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            links = similar_lines(blocks, np.split(words, begins[1:-1]), percent, elsewhere, packed.field("group").to_numpy())
            nodes = members.field("node").to_numpy()
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    last_links = blocks_to_compare(shared, with_group(likely.select("node", "packed"))).mapInArrow(compare, "a long, b long")
    roots = smallest_linked(rounds, first_links.unionByName(last_links))
    for done in (likely, shared):
        rounds.discard(done)
    grouped = rounds.save(
        lines.select("node", "first", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    rounds.discard(lines)
    stays = grouped.groupBy("root").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).where(F.col("all") > 1)
    repeated = rounds.save(grouped.join(stays, "root").select("node", "stays"))
    removed = (
        marked.join(repeated, "node").where(F.struct("doc_id", "line") != F.col("stays"))
        .groupBy(F.col("doc_id").alias("_of")).agg(F.array_distinct(F.collect_list("line")).alias("_removed"))
    )
    whole = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(whole, lambda line, i: ~F.array_contains("_removed", i.cast("long"))), "\n")
    return (
        docs.join(removed, docs["doc_id"].cast("long") == F.col("_of"), "left")
        .withColumn("n_lines_removed", F.coalesce(F.when(F.col("text").isNotNull(), F.size("_removed")), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
        .drop("_of", "_removed")
    )
