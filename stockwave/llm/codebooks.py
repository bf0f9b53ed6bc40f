"""Compress vectors to one byte per part, with codebooks fitted by Lloyd's algorithm (product quantisation).

Each part of each vector is a row that lives with the other members of its
codebook entry: rows are partitioned by position, entry and a salt that splits
large entries. In every round the owners sum up their members where they are,
and only parts that change to another entry move to its owner in the next
shuffle. The codebooks, a few thousand numbers, are all that the driver sees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwave.plans.storage import Rounds

MEMBERS_TOGETHER = 1 << 16
LARGEST = 2**63 - 1


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each row and its squared distance; ties go to the lower index. Whole numbers, exactly."""
    largest = [float(np.abs(x.astype(float)).max(initial=0)) for x in (values, entries)]
    if sum(largest) ** 2 * values.shape[1] < 2**51:  # every sum below is a whole number that a double holds
        values, entries = values.astype(float), entries.astype(float)
    else:
        values, entries = values.astype(object), entries.astype(object)
    chosen, distances = np.zeros(len(values), np.int64), np.zeros(len(values), np.int64)
    squares = (entries**2).sum(axis=1)
    for at in range(0, len(values), 4096):
        part = values[at : at + 4096]
        far = squares - 2 * (part @ entries.T)
        best = far.argmin(axis=1)
        chosen[at : at + 4096] = best
        exact = far[np.arange(len(part)), best] + (part**2).sum(axis=1)
        distances[at : at + 4096] = np.minimum(exact, LARGEST).astype(np.int64)
    return chosen, distances


def lists_to_rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def fit_codebooks(spark: SparkSession, vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """Codebooks of the ``parts`` equal parts of vectors, each with a row for every entry.

    ``vectors`` needs vec_id and ``units``, an array of whole numbers; rows
    without either take no part. Codebooks begin as the vectors with the
    ``entries`` smallest vec_ids (repeated rows count each) and have fewer
    entries if there are fewer vectors. All vectors need the same length, a
    multiple of ``parts``. An entry without members stays as it is. Without
    vectors there are no codebooks.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("units").isNotNull()).select("vec_id", "units")
    largest = F.array_max(F.transform("units", lambda x: F.abs(x.cast("decimal(20, 0)"))))
    n, shortest, longest, top = vectors.agg(F.count("*"), F.min(F.size("units")), F.max(F.size("units")), F.max(largest)).first()
    if not n:
        return []
    if shortest != longest or shortest % parts:
        raise ValueError(f"vectors have {shortest} to {longest} components; all need the same number, a multiple of {parts}")
    width = shortest // parts
    first = np.array([row["units"] for row in vectors.orderBy("vec_id", "units").limit(entries).collect()], np.int64)
    books = [first[:, k * width : (k + 1) * width] for k in range(parts)]
    total = "long" if n * int(top) < 2**62 else "decimal(38, 0)"

    each = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda k: F.slice("units", k * width + 1, width)))
    members = vectors.select("vec_id", each.alias("position", "part")).withColumn("entry", F.lit(-1))
    schema = "vec_id long, position int, part array<long>, entry int, moved int"
    written = Rounds(spark, "codebooks")
    before = None
    for _ in range(rounds):

        def assign(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                position, values = batch["position"].to_numpy(), lists_to_rows(batch["part"], width)
                entry = np.zeros(len(position), np.int32)
                for k in np.unique(position):
                    entry[position == k] = nearest(values[position == k], books[k])[0]
                moved = (entry != batch["entry"].to_numpy()).astype(np.int32)
                columns = [batch["vec_id"], batch["position"], batch["part"], pa.array(entry), pa.array(moved)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "position", "part", "entry", "moved"])

        assigned = written.save(members.mapInArrow(assign, schema), partition_by=["moved"])
        if before is not None:
            written.discard(before)
        before = assigned

        # Members of an entry lie together, so each task sends on one row for each entry that it owns.
        sums = [F.sum(F.col("part")[k].cast(total)) for k in range(width)]
        found = assigned.groupBy("position", "entry").agg(F.count("*"), *sums).collect()  # one row for each entry
        books = [book.copy() for book in books]
        for position, entry, count, *components in found:
            books[position][entry] = [int(c) // count for c in components]

        salt = F.pmod(F.xxhash64("vec_id"), F.lit(n // MEMBERS_TOGETHER + 1))
        stay, move = (assigned.where(F.col("moved") == moved).drop("moved") for moved in (0, 1))
        members = stay.unionByName(move.repartition("position", "entry", salt))
    written.discard(before)
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Add ``code`` (the index of the nearest entry for each part, a byte each) and ``error`` (the squared distances, summed).

    ``vectors`` has an array of whole numbers ``units`` as long as those that
    the codebooks were fitted to; rows without it are left out. Older columns
    of these names are replaced, all others stay.
    """
    names = [c for c in vectors.columns if c not in ("units", "code", "error")]
    rows = vectors.where(F.col("units").isNotNull()).select(*names, F.col("units").alias("_units"))
    width = books[0].shape[1] if books else 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = lists_to_rows(batch["_units"], width * len(books))
            found = [nearest(values[:, k * width : (k + 1) * width], book) for k, book in enumerate(books)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = np.minimum(sum(distance.astype(float) for _, distance in found), float(LARGEST))
            exact = sum(distance for _, distance in found)
            error = np.where(error < 2**62, exact, LARGEST)
            columns = [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "code", "error"])

    return rows.mapInArrow(encode, vectors.select(*names).schema.add("code", "binary").add("error", "long"))
