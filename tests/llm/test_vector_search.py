import os

import numpy as np

from metalstream.llm.vector_search import nearest, nearest_embeddings
from metalstream.sources.tables import read_table


def test_recall_and_scores_against_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = dict(zip(ids.tolist(), unit @ unit.T))
    found = nearest_embeddings(spark, root).collect()
    queries = [i for i in ids.tolist() if i % 50 == 0]
    assert len(found) == 5 * len(queries)
    place, hits = {i: n for n, i in enumerate(ids.tolist())}, 0
    for q in queries:
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        best = [ids[j] for j in np.argsort(-cosine[q]) if ids[j] != q][:5]
        hits += len(set(best) & {r.vec_id for r in mine})
        assert all(abs(r.score - cosine[q][place[r.vec_id]]) < 1e-12 for r in mine)
    assert hits >= 0.98 * len(found)


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (None, [1.0, 0.0])]
    rows += [(i, [2.0, 0.0]) for i in range(20, 10, -1)] + [(50, [0.0, 3.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    queries = vectors.where("vec_id in (0, 1, 2, 3, 50)")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(vectors, queries, 3).collect()}
    assert found == {(0, 1): (11, 1.0), (0, 2): (12, 1.0), (0, 3): (13, 1.0), (50, 1): (0, 0.0), (50, 2): (11, 0.0), (50, 3): (12, 0.0)}
    assert nearest(vectors.limit(0), queries).collect() == nearest(vectors, queries.limit(0)).collect() == []
