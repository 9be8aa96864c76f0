import numpy as np
import pytest

from tracelens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(vectors):
    """Codes, errors and codebooks of whole-numbered vectors in the order of their ids."""
    parts = np.array(vectors).reshape(len(vectors), vector_codes.PARTS, -1)
    books = parts[:vector_codes.ENTRIES].swapaxes(0, 1).copy()

    def nearest():
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2)

    for _ in range(vector_codes.ROUNDS):
        entries, _ = nearest()
        for part, entry in np.ndindex(*books.shape[:2]):
            own = parts[entries[:, part] == entry, part]
            if len(own):
                books[part, entry] = own.sum(axis=0) // len(own)
    entries, distances = nearest()
    return entries, distances.sum(axis=1), books


@pytest.mark.parametrize("spread", [1, 10_000])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_codes, "BLOCK", 70)
    monkeypatch.setattr(vector_codes, "SLICE", 30)
    monkeypatch.setattr(vector_codes, "ENTRIES", 16)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)) * spread
    vectors[200:] = vectors[3]  # a third of the rows are one vector
    table = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    codes, books = vector_codes.compress_vectors(table)
    entries, errors, expected = brute_force(np.floor(vectors * vector_codes.SCALE).astype(int))
    assert (books == expected).all()
    rows = sorted(codes.collect())
    assert [list(row["code"]) for row in rows] == entries.tolist() and [row["error"] for row in rows] == errors.tolist()


def test_odd_vectors(spark):
    nan, ones = float("nan"), [1.0] * 4
    table = spark.createDataFrame(
        [(1, ones, 0), (1, ones, 0), (None, [2.0] * 4, None), (3, None, 0), (4, [nan] * 4, 0), (5, [1.0, None, 1.0, 1.0], 0),
         (6, [1.0], 0), (7, [-0.0001, 0.0, 0.0, 0.0], 0)], SCHEMA)
    codes, books = vector_codes.compress_vectors(table)
    assert sorted((row["vec_id"] or 0, row["error"]) for row in codes.collect()) == [(0, 0), (1, 0), (1, 0), (7, 0)]
    assert books.shape == (4, 4, 1) and books[0, :, 0].tolist() == [1024, 1024, -1, 2048]
    codes, books = vector_codes.compress_vectors(table.where("vec_id = 3"))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(table.where("vec_id = 6"))
