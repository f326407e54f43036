import math
import random

from ledgerlens.llm.neighbours import nearest


def brute_force(rows, k):
    fit = {i: v for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in fit:
        if q % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(fit[q], v)), i) for i, v in fit.items() if i != q)
            out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def test_finds_most_neighbours_of_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) * (1 + i % 4) for _ in range(8)]) for i in range(900)]
    rows += [(1000 + i, [3.0, 1.0, 0.0, 0.0, 1.0, 0.0, 2.0, 0.0]) for i in range(300)]
    rows += [(2001, None), (2004, []), (2007, [0.0] * 8), (2010, [1.0] * 7 + [None]), (2013, [float("nan")] * 8)]
    rows += [(2016, [math.inf] + [1.0] * 7), (2019, [1.0] * 5)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, list int")
    got = {}
    for r in nearest(table, "id % 3 = 0", k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    true = brute_force(rows, 5)
    assert got.keys() == true.keys()
    hits = 0
    for q, found in got.items():
        assert [f[0] for f in found] == [1, 2, 3, 4, 5]
        assert [(-f[2], f[1]) for f in found] == sorted((-f[2], f[1]) for f in found)
        hits += len({f[1] for f in found} & {i for i, _ in true[q]})
    assert hits >= 0.9 * 5 * len(true)


def test_small_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest(spark.createDataFrame([], schema), "id % 3 = 0").count() == 0
    one = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0]), (None, [1.0, 1.0])], schema)
    got = [tuple(r) for r in nearest(one, "id % 3 = 0").orderBy("rank").collect()]
    assert got == [(0, 1, 2, 1.0), (0, 2, 1, 0.5)]


def test_every_query_gets_enough_rows_among_small_clusters(spark):
    rng = random.Random(7)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(90)]
    rows = [(i, [x + rng.gauss(0, 0.01) for x in centres[min(89, int(rng.expovariate(0.05)))]]) for i in range(1000)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "id % 4 = 0", k=20)
    assert {(r["query_id"], r["count"]) for r in found.groupBy("query_id").count().collect()} == {(i, 20) for i in range(0, 1000, 4)}
