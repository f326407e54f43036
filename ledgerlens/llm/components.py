"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of
    the edges ``a``, ``b``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node in reach, until nothing changes; a few rounds suffice for
    star-like graphs, about the logarithm of the diameter for others. Edges are
    a table between rounds. Smallest neighbours come from an aggregate, so a
    node with very many neighbours gathers nothing in one task.
    """
    edges = written(
        edges.selectExpr("greatest(a, b) AS u", "least(a, b) AS v").where("u != v").distinct(), "edges"
    )
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        near = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(near, "u").selectExpr("v AS u", "m AS v").where("u != v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = written(
            small.selectExpr("v AS u", "m AS v").where("u != v").unionByName(low.selectExpr("u", "m AS v")).distinct(),
            "edges",
        )
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.selectExpr("u AS node", "v AS component").unionByName(
        roots.selectExpr("node", "node AS component")
    )


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.select(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
