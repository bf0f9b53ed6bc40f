"""Token pieces and their places in training sequences, against the tokenizer itself and simple packings."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockwave.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_ids(text):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def texts():
    """Odd texts made up for the test: accents written in two ways, odd spaces, control characters, special tokens' names."""
    odd = [None, "", "  ", "It's 42, ISN'T it?!", "été Ångstrom İstanbul ΣΣ", "a b c\u0085d", "x!\x1c!y \x00", "<|EndOfText|> <|endoftext|>", "你好 \U0001f600\U0001f600"]
    return [*odd, " ".join(f"word{k % 97}" for k in range(3000)), "again and again", "again and again"]


def test_pieces_hold_the_tokens_of_whole_texts(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = defaultdict(list)
    for r in packing.cut_documents(docs, TOKENIZER, capacity=100).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], np.frombuffer(r["token_ids"], "<u4").tolist()))
    for i, text in enumerate(texts):
        of_text, ids = sorted(pieces[i]), plain_ids(text)
        assert [k for _, _, _, part in of_text for k in part] == ids
        assert [(k, start) for k, start, _, _ in of_text] == [(k, 100 * k) for k in range(-(-len(ids) // 100))]
        assert all(n == len(part) == 100 for _, _, n, part in of_text[:-1])


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps; returns the number of sequences."""
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in inside.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(inside)


def test_places_are_gapless_and_few(spark):
    random = np.random.default_rng(0)
    lengths = np.concatenate([random.integers(1, 101, 2000), np.full(1500, 37), [100, 100, 1]]).tolist()
    rows = [(i, n, "x", i % 3) for i, n in enumerate(lengths)] + [(0, lengths[0], "x", 0)]  # one row twice
    pieces = spark.createDataFrame(rows, "id long, length long, text string, offset int")
    placed = packing.pack_pieces(spark, pieces, ["id"], capacity=100).collect()
    assert sorted((r["id"], r["length"]) for r in placed) == sorted((i, n) for i, n, *_ in rows)
    # No more than first fit, from the longest piece on.
    room = []
    for _, n, *_ in sorted(rows, key=lambda r: -r[1]):
        fits = next((i for i, left in enumerate(room) if left >= n), len(room))
        room[fits : fits + 1] = [(room[fits] if fits < len(room) else 100) - n]
    assert check_places(placed, 100) <= len(room)


def test_frequent_lengths_are_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANKED_AT_ONCE", 16)
    pieces = spark.range(500).selectExpr("id", "cast(if(id % 5 = 0, 3, 4) as long) as length")
    placed = packing.pack_pieces(spark, pieces, ["id"], capacity=10).collect()
    assert len(placed) == 500
    assert check_places(placed, 10) == 225  # 50 times 4+3+3, and the other 350 fours in pairs


def test_fullest_equals_trying_all_combinations():
    random = np.random.default_rng(1)
    for _ in range(200):
        counts = np.zeros(31, np.int64)
        np.add.at(counts, random.integers(1, 31, random.integers(0, 6)), 1)
        room = int(random.integers(0, 31))
        sums = {0}
        for length in np.repeat(np.arange(31), counts).tolist():
            sums |= {s + length for s in sums if s + length <= room}
        chosen = packing.fullest(counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(sums)
        assert all(n <= counts[length] for length, n in chosen.items())


def test_sequences_join_their_pieces(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_documents(docs, TOKENIZER, capacity=200)
    placed = packing.pack_pieces(spark, pieces, ["doc_id", "piece"], capacity=200)
    sequences = {r["sequence_id"]: r for r in packing.packed_sequences(placed).collect()}
    for r in placed.collect():
        ids = np.frombuffer(sequences[r["sequence_id"]]["token_ids"], "<u4")
        assert ids[r["offset"] : r["offset"] + r["length"]].tobytes() == bytes(r["token_ids"])
    assert all(sum(s["lengths"]) * 4 == len(s["token_ids"]) for s in sequences.values())


def test_wrong_lengths_and_no_pieces(spark):
    none = spark.createDataFrame([], "id long, length long")
    assert packing.pack_pieces(spark, none, ["id"]).collect() == []
    with pytest.raises(ValueError):
        packing.pack_pieces(spark, spark.createDataFrame([(1, 11)], "id long, length long"), ["id"], capacity=10)
