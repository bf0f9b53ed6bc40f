"""Group near-duplicate documents by the similarity of their word shingles.

Each document gets a SuperMinHash signature: every shingle deals its ranks to
the places of the signature by a random permutation, which spreads them more
evenly than independent hashes do, and dealing stops once no place can get
smaller. Documents that agree on a band of their signatures are compared on
their full shingle sets, and a union-find joins those that are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.llm.groups import Forest, blocks_to_compare, likely_among, shared_keys, smallest_linked
from stockwave.llm.words import mix, shingles, split_words
from stockwave.plans.storage import Rounds

BANDS = 32
ROWS = 5  # at a similarity of 0.8, all 32 bands differ in one pair of 300,000
STEP = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SHINGLES = 1 << 19  # about as many are in each of the two blocks that one comparison holds


def super_minhash(values: np.ndarray, owner: np.ndarray, n: int, places: int) -> np.ndarray:
    """Signatures of n sets, one row each; ``owner`` is the set of each 64-bit value. An empty set's row stays at the maximum."""
    most = np.iinfo(np.uint64).max
    signatures = np.full(n * places, most, np.uint64)
    swaps: list[np.ndarray] = []
    for turn in range(places):
        if not len(values):
            break
        bits = mix(values + np.uint64((turn + 1) * int(STEP) % 2**64))
        # Draw the place from those this value has not used: one step of a Fisher-Yates shuffle, whose earlier
        # swaps are followed back instead of keeping a permutation for each value.
        drawn = turn + (((bits >> np.uint64(32)) * np.uint64(places - turn)) >> np.uint64(32)).astype(np.int64)
        place = drawn.copy()
        for earlier in range(turn - 1, -1, -1):
            other = swaps[earlier]
            place = np.where(place == earlier, other, np.where(place == other, earlier, place))
        rank = (np.uint64(turn) << np.uint64(32)) | (bits & np.uint64(0xFFFFFFFF))
        np.minimum.at(signatures, owner * places + place, rank)
        unfinished = (signatures.reshape(n, places) == most).any(axis=1)[owner]
        if unfinished.all():
            swaps.append(drawn)
        else:  # later ranks are larger than all of a finished set's
            values, owner = values[unfinished], owner[unfinished]
            swaps = [s[unfinished] for s in swaps] + [drawn[unfinished]]
    return signatures.reshape(n, places)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = split_words(texts, lower=True)
    return [shingles(words.hashes[a:b], n) for a, b in zip(words.first[:-1], words.first[1:])]


def sign_documents(docs: DataFrame, n: int) -> DataFrame:
    """Of each document: doc_id, n_shingles, two marks of its shingle set, and its band keys (none for an empty set)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                sets = shingle_sets(part["text"], n)
                sizes = np.array([len(s) for s in sets], np.int64)
                flat = np.concatenate(sets)
                owner = np.repeat(np.arange(len(sets)), sizes)
                signed = super_minhash(flat, owner, len(sets), BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
                for row in range(ROWS):
                    keys = mix(keys * STEP + signed[:, :, row])
                marks = [np.array([s.sum(dtype=np.uint64) for s in f], np.uint64).view(np.int64) for f in (sets, [mix(s ^ STEP) for s in sets])]
                bands = [k if size else [] for k, size in zip(keys.view(np.int64).tolist(), sizes)]
                columns = [part["doc_id"], pa.array(sizes), *map(pa.array, marks), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "mark", "mark2", "bands"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, mark long, mark2 long, bands array<long>")


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs with a similarity of at least ``percent`` do: fewer than there are sets."""
    n, forest = len(sets), Forest(len(sets))
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        pairs = [(0, 1)]
        shared = {(0, 1): len(np.intersect1d(*sets, assume_unique=True))}
        close = [p for p in pairs if 100 * shared[p] >= percent * (sizes.sum() - shared[p])]
    else:
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(n), sizes)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((n, n), np.float32)
        width = max(1024, (1 << 22) // n)
        for low in range(0, int(column[-1]) + 1, width):
            a, b = np.searchsorted(column, [low, low + width])
            part = np.zeros((n, width), np.float32)
            part[owner[a:b], column[a:b] - low] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        close = zip(*np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1)))
    return [(i, j) for i, j in close if forest.join(int(i), int(j))]


def compare_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the members of each block, whose column ``members`` lists node and packed shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for members in batch["members"]:
                ids = members.values.field("node").to_numpy()
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.values.field("packed")]
                links += [(ids[i], ids[j]) for i, j in linked_pairs(sets, percent)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return blocks.mapInArrow(compare, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id (smallest doc_id of the group) and kept (whether that is it).

    ``docs`` needs doc_id and text; other columns are ignored. Documents are
    linked if their sets of ``n``-word shingles (A to Z as a to z) have a
    Jaccard similarity of at least ``percent`` hundredths, and groups are what
    links connect. A shorter text is one shingle; a null or empty text is
    linked with nothing. Rows that share a doc_id count as linked; a row
    without one is kept and has no group.

    Documents with equal sets are compared once. A band shared by very many
    different documents is compared in pairs of blocks, each in a task of its
    own, so that no link is lost and no task grows.
    """
    rounds = Rounds(spark, "near-duplicates")
    signed = rounds.save(sign_documents(docs, n))
    named = signed.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    same = ["n_shingles", "mark", "mark2"]
    classes = rounds.save(named.groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))

    one_each = named.join(classes.select(F.col("first_id").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    banded = one_each.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("weight"), F.explode("bands").alias("key"))
    shared = rounds.save(shared_keys(banded, BLOCK_SHINGLES))

    wanted = shared.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    texts = likely_among(texts, wanted, "doc_id").join(wanted, "doc_id")  # a semi-join would be moved before the bitmap

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                packed = pa.array([s.tobytes() for s in shingle_sets(part["text"], n)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], packed], ["node", "packed"])

    sets = texts.mapInArrow(pack, "node long, packed binary")
    links = compare_blocks(blocks_to_compare(shared, sets), percent)
    roots = smallest_linked(rounds, links.unionByName(repeated_ids(named, classes, same)))

    grouped = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(*same, F.coalesce("root", "first_id").alias("component_id"))
    grouped = rounds.save(grouped)
    joined = signed.join(grouped, same, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def repeated_ids(named: DataFrame, classes: DataFrame, same: list[str]) -> DataFrame:
    """Links between the classes of rows that share a doc_id though their texts differ."""
    more = named.groupBy("doc_id").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("doc_id")
    return named.join(more, "doc_id").join(classes, same).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
