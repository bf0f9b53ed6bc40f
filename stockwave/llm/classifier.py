"""Text quality by a support vector machine over naive Bayes features.

A text's features are the byte n-grams it contains, each scaled by how much
likelier it is in good texts than in bad ones (the class log-count ratio). A
linear model with hinge loss is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwave.llm.words import split_words, text_bytes

NGRAM = 4
BITS = 18
REPEAT = 1 << BITS  # from here on: features of words that follow themselves
SHARES = 16
N_FEATURES = REPEAT + SHARES


@dataclass
class Model:
    """Score of a text: logistic(slope * (sum of its weights / root of its sum of squares + bias) + offset)."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as pairs (text, feature) in order.

    These are its hashed byte n-grams and, since no n-gram is shared by all
    texts that stutter, one feature for each sixteenth of its words that
    repeat the word before.
    """
    data, offsets = text_bytes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n = max(0, len(data) - NGRAM + 1)
    gram = np.zeros(n, np.uint32)
    for k in range(NGRAM):
        gram = (gram << np.uint32(8)) | data[k : k + n]
    whole = owner[:n] == owner[NGRAM - 1 :]
    gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    words = split_words(texts)
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    again = again[~np.isin(again, words.first)]
    repeats = np.bincount(np.searchsorted(words.first, again, "right") - 1, minlength=len(texts))
    shares = np.ceil(SHARES * repeats / np.maximum(np.diff(words.first), 1)).astype(int)
    reached = np.nonzero(np.arange(SHARES) < shares[:, None])
    keys = np.concatenate([owner[:n][whole] * N_FEATURES + gram[whole], reached[0] * N_FEATURES + REPEAT + reached[1]])
    return np.divmod(np.unique(keys), N_FEATURES)


def descend(owner: np.ndarray, values: np.ndarray, feature: np.ndarray, signs: np.ndarray, cost: np.ndarray, passes: int) -> np.ndarray:
    """Weights (the last one is the bias) of least hinge loss, by dual coordinate descent; rows have unit length."""
    weights = np.zeros(N_FEATURES + 1)
    alpha = np.zeros(len(signs))
    first = np.searchsorted(owner, np.arange(len(signs) + 1))
    random = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(len(signs)):
            at = slice(first[i], first[i + 1])
            used = feature[at]
            gradient = signs[i] * (weights[used] @ values[at] + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cost[i])  # unit length and the bias: a squared norm of 2
            if change := (new - alpha[i]) * signs[i]:
                weights[used] += change * values[at]
                weights[-1] += change
                alpha[i], moved = new, max(moved, abs(change))
        if moved < 1e-3:
            break
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the chance of a good text (Newton's method)."""
    inputs, fitted = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    # Targets a little inside 0 and 1 keep the curve finite when the classes are separated.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        fitted -= np.clip(np.linalg.solve(bend, inputs.T @ (chance - target)), -2, 2)
    return float(max(fitted[0], 0.0)), float(fitted[1])


def margins(owner: np.ndarray, feature: np.ndarray, n: int, weights: np.ndarray, squares: np.ndarray, bias: float) -> np.ndarray:
    length = np.sqrt(np.bincount(owner, squares[feature], n))
    return np.bincount(owner, weights[feature], n) / np.maximum(length, 1e-9) + bias


def fit(texts: pa.Array, good: np.ndarray, passes: int = 20, cost: float = 1.0) -> Model:
    """Fit the model; a fifth of the rows is kept from it to calibrate its scores."""
    nothing = np.zeros(N_FEATURES)
    if not len(good) or good.all() or not good.any():
        share = float(np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3))
        return Model(nothing, nothing, 0.0, 0.0, float(np.log(share / (1 - share))))
    parts = [features(texts.slice(at, 256)) for at in range(0, len(texts), 256)]
    owner = np.concatenate([(o + 256 * k).astype(np.int32) for k, (o, _) in enumerate(parts)])
    feature = np.concatenate([f.astype(np.int32) for _, f in parts])
    del parts
    counts = [np.bincount(feature[good[owner] == c], minlength=N_FEATURES) + 1.0 for c in (True, False)]
    ratio = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    length = np.sqrt(np.bincount(owner, ratio[feature] ** 2, len(good)))
    values = ratio[feature] / np.maximum(length, 1e-9)[owner]
    learn = np.arange(len(good)) % 5 != 4
    # Both classes weigh the same in all, however rare one is.
    costs = np.where(good, cost * len(good) / (2 * good.sum()), cost * len(good) / (2 * (~good).sum())) * learn
    fitted = descend(owner, values, feature, np.where(good, 1.0, -1.0), costs, passes)
    weights, squares, bias = fitted[:-1] * ratio, ratio**2, float(fitted[-1])
    shown = margins(owner, feature, len(good), weights, squares, bias)
    held = ~learn if good[~learn].any() and not good[~learn].all() else learn
    return Model(weights, squares, bias, *calibrate(shown[held], good[held]))


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> Model:
    """Learn from labelled documents: labels has doc_id and quality (1 good, 0 bad).

    At most ``most`` labelled documents are learned from, those whose hashed
    doc_id is smallest, so the model is fitted in one task whatever the size
    of the corpus. Rows without an id, a label or a text are left out. With
    no labels, or labels of one class, every text gets the same score.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .select(F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
        .orderBy(F.xxhash64("labelled"), "labelled", "good")
        .limit(most)
    )
    rows = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    rows = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "good")

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit(table["text"], np.asarray(table["good"], bool))
        parts = [np.asarray(x, float).tobytes() for x in (model.weights, model.squares, [model.bias, model.slope, model.offset])]
        return pa.table({"parts": pa.array([parts], pa.list_(pa.binary()))})

    fitted = rows.groupBy(F.lit("all")).applyInArrow(learn, "parts array<binary>").first()
    if fitted is None:
        return fit(pa.array([], pa.string()), np.zeros(0, bool))
    weights, squares, numbers = (np.frombuffer(p) for p in fitted["parts"])
    return Model(weights, squares, *numbers.tolist())


def score_quality(docs: DataFrame, model: Model, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, from 0 to 1, higher for likelier good texts; every row is scored on its whole text.

    ``keep`` names the columns to return (default: all but an older score).
    Null and empty texts are scored too, by the model's bias.
    """
    names = keep or [c for c in docs.columns if c != "score"]
    rows = docs.select(*names, F.col("text").alias("_text"))
    shape = (model.weights.astype(np.float32), model.squares.astype(np.float32), model.bias, model.slope, model.offset)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, bias, slope, offset = shape
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, feature = features(part["_text"])
                shown = slope * margins(owner, feature, part.num_rows, weights, squares, bias) + offset
                scores = pa.array(1 / (1 + np.exp(-np.clip(shown, -700, 700))))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], scores], [*names, "score"])

    return rows.mapInArrow(score, docs.select(*names).schema.add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
