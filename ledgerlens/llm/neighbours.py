"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Vectors are lengthened by one component so that all are equally long; the largest
inner product is then the smallest distance. They are dealt to lists around
centres fitted on a sample, and a query visits the lists nearest to it. Inside a
list, randomly rotated vectors are read in blocks of columns: from the distance
over the columns read so far, a hypothesis test drops candidates that are almost
surely farther than the best ones known. What remains is scored exactly, on the
original vectors. How many lists a query visits follows from the data: as many as
hold nearly all neighbours within the sample, few for clustered vectors and most
for shapeless ones; a query among small lists goes on until it has met enough vectors.

Equal vectors are one candidate, and lists are cut into blocks of bounded size, so
neither copies nor crowded lists meet in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.storage import written

# Vectors that the centres are fitted on, and lists at most.
SAMPLE_ROWS, MOST_LISTS = 20_000, 20_000
# Share of the sample's neighbours that the visited lists must hold, by how many
# queries it is measured, and vectors or queries of a list in one group.
HELD, TRIED_QUERIES, GROUP_ROWS = 0.97, 500, 1024
COLUMN_BLOCK = 16
# Vectors compared with all centres at once.
BATCH_ROWS = 256
# Strictness of the test: the chance to lose a near candidate falls as exp(-c * SURE^2).
SURE = 2.1


class Index(NamedTuple):
    """``length`` of all lengthened vectors, the lists' centres, the rotation,
    and how many lists a query visits."""

    length: float
    centres: np.ndarray
    rotation: np.ndarray
    visits: int


def _lengthened(vectors: np.ndarray, length: float | None) -> np.ndarray:
    """One more component: what is missing to ``length`` (None: nothing)."""
    rest = np.zeros(len(vectors)) if length is None else np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(1)))
    return np.column_stack([vectors, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


def fit(sample: np.ndarray, length: float, lists: int, k: int, rounds: int = 8) -> Index:
    """Centres by k-means over a sample of vectors, a random rotation, and the
    visits that find nearly all of the ``k`` nearest within the sample."""
    random = np.random.default_rng(11)
    points = _lengthened(sample, length)
    centres = points[random.permutation(len(points))[: max(1, min(lists, len(points)))]]
    for _ in range(rounds):
        near = np.concatenate([_distances(p, centres).argmin(1) for p in np.array_split(points, 1 + len(points) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    tried = sample[random.permutation(len(sample))[:TRIED_QUERIES]]
    home = np.concatenate([_distances(p, centres).argmin(1) for p in np.array_split(points, 1 + len(points) // 4096)])
    turn = _distances(_lengthened(tried, None), centres).argsort(1).argsort(1)
    # The first of the sample's nearest is the query itself, if it is as long as any.
    near = np.argpartition(-(tried @ sample.T), min(k, len(sample) - 1), axis=1)[:, : k + 1]
    needed = np.sort(np.take_along_axis(turn, home[near], 1), axis=None)
    visits = int(needed[min(len(needed) - 1, int(HELD * len(needed)))]) + 1
    return Index(length, centres, np.linalg.qr(random.normal(size=(points.shape[1],) * 2))[0], visits)


def scan(queries: np.ndarray, vectors: np.ndarray, index: Index, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (query, vector, inner product) that may be among each query's
    ``keep`` nearest of these vectors."""
    q = _lengthened(queries, None) @ index.rotation
    v = _lengthened(vectors, index.length) @ index.rotation
    size = q.shape[1]
    partial = _distances(q[:, :COLUMN_BLOCK], v[:, :COLUMN_BLOCK])
    if len(vectors) > keep:
        # The best by the first columns are measured in full: no nearer bound is needed.
        first = np.argpartition(partial, keep - 1, axis=1)[:, :keep]
        measured = np.zeros(partial.shape, bool)
        np.put_along_axis(measured, first, True, 1)
        bound = ((q[:, None, :] - v[first]) ** 2).sum(2).max(1)
    else:
        measured, bound = np.ones(partial.shape, bool), np.full(len(queries), np.inf)
    # Those measured stay, so that no query ends with fewer than asked for.
    a, b = np.nonzero(measured | (partial <= (bound * COLUMN_BLOCK / size * (1 + SURE / math.sqrt(COLUMN_BLOCK)) ** 2)[:, None]))
    so_far = partial[a, b]
    for start in range(COLUMN_BLOCK, size, COLUMN_BLOCK):
        read = min(start + COLUMN_BLOCK, size)
        so_far = so_far + ((q[a, start:read] - v[b, start:read]) ** 2).sum(1)
        slack = 1 if read == size else read / size * (1 + SURE / math.sqrt(read)) ** 2
        stays = measured[a, b] | (so_far <= bound[a] * slack * (1 + 1e-9) + 1e-12)
        a, b, so_far = a[stays], b[stays], so_far[stays]
    return a, b, np.einsum("ij,ij->i", queries[a], vectors[b])


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row that meets the SQL condition ``is_query`` on column ``id``,
    its ``k`` nearest other rows found (all, if there are fewer): ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product; ties go to the
    smaller id.

    Rows without an id take no part, nor do vectors that are null, all zero, of
    another length than the most common one, or with null or non-finite
    components. Rows that repeat a query's id are not its neighbours.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "id IS NOT NULL AND exists(v, x -> x != 0) AND forall(v, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    usual = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("v") == (usual["n"] if usual else 0)).withColumn("asks", F.expr(is_query))
    # Equal vectors are one candidate, known by its smallest ids.
    order = Window.partitionBy("v").orderBy("id")
    few = usable.select("id", "v").distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    asking = usable.groupBy("v").agg(F.bool_or("asks").alias("asks"))
    distinct = written(
        few.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).join(asking, "v").withColumn("name", F.col("ids")[0]),
        "vectors",
    )
    length2 = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    facts = distinct.agg(F.count("*").alias("n"), F.max(length2).alias("most")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = min(MOST_LISTS, 1 + math.isqrt(facts["n"]) // 2)
    sample = distinct.orderBy(F.xxhash64("name"), "name").limit(SAMPLE_ROWS).select("v").toPandas()
    index = fit(np.stack(sample["v"]), math.sqrt(facts["most"]), lists, k)
    shared = spark.sparkContext.broadcast(index)

    def away(v: pd.Series, length: float | None) -> Iterator[np.ndarray]:
        """Distances to all centres, for some vectors at a time."""
        for start in range(0, len(v), BATCH_ROWS):
            yield _distances(_lengthened(np.stack(v[start : start + BATCH_ROWS]), length), shared.value.centres)

    @F.pandas_udf("int")
    def own_list(v: pd.Series) -> pd.Series:
        return pd.Series([k for d in away(v, shared.value.length) for k in d.argmin(1)], dtype="int32")

    listed = written(distinct.withColumn("list", own_list("v")), "lists")
    held = np.zeros(len(index.centres), np.int64)
    for r in listed.groupBy("list").count().collect():  # one row per list
        held[r["list"]] = r["count"]
    held = spark.sparkContext.broadcast(held)

    @F.pandas_udf("array<int>")
    def near_lists(v: pd.Series) -> pd.Series:
        out = []
        for distances in away(v, None):
            order = distances.argsort(1)
            enough = (np.cumsum(held.value[order], 1) <= k).sum(1) + 1
            out += [lists[: max(n, shared.value.visits)] for lists, n in zip(order, enough)]
        return pd.Series(out, dtype=object)

    asks = written(distinct.where("asks").select("name", "v", F.explode(near_lists("v")).alias("list")), "visits")
    # A list's vectors and its queries are cut into groups; every pair of groups meets once.
    groups = lambda t, name: t.groupBy("list").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))
    sizes = F.broadcast(groups(listed, "vs").join(groups(asks, "qs"), "list"))  # one row per list
    part = lambda n: F.pmod(F.xxhash64("name"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asks.join(sizes, "list").select("list", "name", "v", part("qs").alias("qp"), every("vs").alias("vp"))
    right = listed.join(sizes, "list").select("list", "name", "v", part("vs").alias("vp"), every("qs").alias("qp"))

    def scanned(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"asking": [], "name": [], "score": []})
        a, b, score = scan(np.stack(queries["v"]), np.stack(vectors["v"]), shared.value, k + 1)
        found = pd.DataFrame({"asking": queries["name"].to_numpy()[a], "name": vectors["name"].to_numpy()[b], "score": score})
        found = found.sort_values(["asking", "score", "name"], ascending=[True, False, True])
        return found.groupby("asking", sort=False).head(k + 1)

    found = (
        left.groupBy("list", "vp", "qp")
        .cogroup(right.groupBy("list", "vp", "qp"))
        .applyInPandas(scanned, "asking bigint, name bigint, score double")
    )
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "name")
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    ids = found.join(distinct.select("name", "ids"), "name").select("asking", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "vec_id")
    top = ids.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    answers = top.groupBy("asking").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found"))

    names = distinct.where("asks").select("v", F.col("name").alias("asking"))
    asked = usable.where("asks").select("id", "v").distinct().join(names, "v").select("id", "asking")
    own = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("id")), 1, k)
    return (
        asked.join(answers, "asking")
        .select(F.col("id").alias("query_id"), F.posexplode(own).alias("nth", "f"))
        .select("query_id", (F.col("nth") + 1).alias("rank"), F.col("f.vec_id").alias("vec_id"), F.col("f.score").alias("score"))
    )
