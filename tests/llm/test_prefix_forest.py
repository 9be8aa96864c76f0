import numpy as np

from tracelens.llm import prefix_forest

SCHEMA = "vec_id long, embedding array<double>, score int"


def test_recall_and_exact_distances(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "BLOCK", 700)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 16)) + 3 * rng.normal(size=(10, 16))[rng.integers(0, 10, 2000)]
    vectors[1500:] = vectors[7]  # a quarter of the rows are one vector
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found = prefix_forest.nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(2000), distance)) if i != query][:10]
        hits += len(set(order) & set(own["vec_id"]))
        assert np.allclose(own["score"], distance[own["vec_id"]], rtol=1e-12) and own["rank"].tolist() == list(range(1, 11))
    assert hits >= 0.9 * len(found) and len(found) == 400


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    table = spark.createDataFrame([(0, [1., 2.], 0), (1, None, 0), (2, [0., 0.], 0), (3, [nan, 1.], 0), (4, [1., 2.], 0),
                                   (4, [1., 2.], 0), (5, [3., 4.], 0), (6, [1., None], 0), (7, [1.], 0)], SCHEMA)
    got = sorted(tuple(r)[:3] for r in prefix_forest.nearest(table, table).collect())
    assert got == [(0, 1, 4), (0, 2, 5), (4, 1, 0), (4, 2, 5), (5, 1, 0), (5, 2, 4)]
    assert prefix_forest.nearest(table.limit(0), table).count() == 0


def test_repeated_rows_push_no_neighbour_out(spark):
    rows = [(i, [float(i), 1.0], 0) for i in range(40)]
    table = spark.createDataFrame(rows * 2 + [rows[1]] * 11, SCHEMA)
    found = prefix_forest.nearest(table, table.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(i, i) for i in range(1, 11)]
