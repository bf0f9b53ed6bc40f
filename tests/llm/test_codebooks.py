"""Vector codebooks against a plain run of the same rounds."""

import numpy as np
import pytest

from stockwave.llm import codebooks


def plain_rounds(vectors, parts, entries, rounds):
    """Codebooks, and then code and error of every vector, with Python's whole numbers."""
    width = len(vectors[0]) // parts
    cut = [[v[k * width : (k + 1) * width] for v in vectors] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    books = [of_part[:entries] for of_part in cut]
    for _ in range(rounds):
        for k, book in enumerate(books):
            members = [[] for _ in book]
            for part in cut[k]:
                members[nearest(part, book)[1]].append(part)
            books[k] = [[sum(c) // len(m) for c in zip(*m)] if m else entry for entry, m in zip(book, members)]
    found = [[nearest(part, book) for part in of_part] for of_part, book in zip(cut, books)]
    return books, [(bytes(i for _, i in each), sum(d for d, _ in each)) for each in zip(*found)]


@pytest.mark.parametrize("scale", [20, 2**40])  # the larger one needs more than doubles hold exactly
def test_codebooks_equal_plain_rounds(spark, scale):
    random = np.random.default_rng(0)
    vectors = (random.integers(-scale, scale, (150, 8)) // 3).tolist()
    vectors[20:60] = [vectors[20]] * 40  # one very common vector
    vectors[3] = vectors[1]  # an entry that stays without members
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(200, None, "x"), (None, vectors[0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, units array<long>, code string").repartition(5)
    books = codebooks.fit_codebooks(spark, table, parts=4, entries=7, rounds=3)
    expected, coded = plain_rounds(vectors, 4, 7, 3)
    assert [b.tolist() for b in books] == expected
    got = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in codebooks.encode_vectors(table, books).collect() if r["vec_id"] is not None}
    assert got == {i: (code, min(error, 2**63 - 1)) for i, (code, error) in enumerate(coded)}


def test_few_or_unequal_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, units array<long>")
    books = codebooks.fit_codebooks(spark, table, parts=2)
    assert [b.tolist() for b in books] == [[[1], [3]], [[2], [4]]]
    with pytest.raises(ValueError):
        codebooks.fit_codebooks(spark, table.union(spark.createDataFrame([(3, [1])], table.schema)), parts=2)
    none = table.where("false")
    assert codebooks.fit_codebooks(spark, none) == []
    assert codebooks.encode_vectors(none, []).collect() == []
