import random

from clinmart.llm.nearest_vectors import nearest_vectors


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randrange(-30, 30) for _ in range(10)]) for i in range(500)]
    rows += [(i, rows[7][1]) for i in range(500, 800)]  # one vector held by many rows: ties
    rows += [(800, [5] * 4)]
    docs = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in nearest_vectors(docs.where("vec_id % 20 = 0"), docs, 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for q, x in rows:
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in rows if v != q)[:20]
            assert sorted(got.pop(q)) == [(i + 1, v, -s) for i, (s, v) in enumerate(best)]
    assert not got


def test_odd_rows(spark):
    rows = [(1, [1, 2], 0), (2, [3, 4], 0), (2, [3, 4], 0), (3, None, 0), (4, [None, 1], 0), (None, [1, 1], 0), (5, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>, q int")
    got = sorted(tuple(r) for r in nearest_vectors(vectors.where("vec_id = 1"), vectors, 20).collect())
    assert got == [(1, 1, 2, 11), (1, 2, 5, 0)]
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
