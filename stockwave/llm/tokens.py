"""Encode texts with a byte-level BPE vocabulary, and decode tokens back to their bytes.

The vocabulary is a local rank file (one base64 token and its rank a line).
Token ids are kept as packed little-endian unsigned 32-bit integers, the form
in which token files for training are written.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

# How byte-level BPE vocabularies of 50,000 tokens split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16
# White space as the split pattern understands it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
TEXT_THEN_SPACE = re.compile(f"[^{SPACE}](?=[{SPACE}])")
LONG_SPACE = re.compile(f"[{SPACE}]{{{PIECE},}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def make_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("local-ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, as if it were split in one go.

    A long text is cut where white space follows other text: the split
    pattern always ends a match there, and no earlier character affects a
    later match. A long run of white space, on which the pattern's
    backtracking would run out of stack, is cut as the pattern would: all but
    the last character before other text is one match.
    """
    ids, at = [], 0
    runs = LONG_SPACE.finditer(text) if len(text) > PIECE else ()
    for run in [*runs, None]:
        end = run.start() if run else len(text)
        while at < end:
            cut = TEXT_THEN_SPACE.search(text, at + PIECE, end) if end - at > PIECE else None
            upto = cut.end() if cut else end
            ids += encoding.encode_ordinary(text[at:upto])
            at = upto
        if run:
            at = run.end() - (run.end() < len(text))
            ids += encoding._encode_single_piece(text[end:at])
    return ids


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokens of every document's whole text: doc_id, token_ids (packed), n_tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A null text
    counts as empty, and an empty text has no tokens. No special tokens are
    recognised or added. Each row gives one row, whatever its id. The rank
    file is read where the job is started and travels with it (its size is
    that of the vocabulary, about a megabyte).
    """
    ranks = read_ranks(ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = make_encoding(ranks, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                tokens = [np.array(encode_text(encoding, t or ""), "<u4") for t in part["text"].to_pylist()]
                columns = [part["doc_id"], pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(map(len, tokens), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "token_ids", "n_tokens"])

    rows = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return rows.mapInArrow(encode, "doc_id long, token_ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add the raw bytes that packed ``token_ids`` stand for, as ``decoded``; null ids give null.

    Tokens may end inside a character, so the result is bytes, not text.
    """
    ranks = read_ranks(ranks_path)
    schema = encoded.drop("decoded").schema.add("decoded", "binary")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = make_encoding(ranks, SPLIT_PATTERN)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                packed = part["token_ids"].to_pylist()
                texts = [None if ids is None else encoding.decode_bytes(np.frombuffer(ids, "<u4").tolist()) for ids in packed]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.drop("decoded").mapInArrow(decode, schema)
