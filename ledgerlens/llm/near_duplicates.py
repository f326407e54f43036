"""Near-duplicate documents by circulant MinHash.

A document is the set of its distinct five-word shingles. One permutation
scatters the shingles over 32 bits; a second one, shifted circularly by
0, 1, 2, ... places, gives every coordinate of the signature, so two
permutations serve all of them. Signatures are cut into bands; documents that
agree on a band are candidates, and every link is confirmed on the full sets.

Large groups of copies cost no pairs: documents with equal sets are one node,
each bucket is first linked through its smallest document, and only nodes that
are then still in different components of a bucket are compared with each other.
Distances to the bucket's smallest document bound the distance between two
others, and too many different coordinates rule a link out. What is left is
measured where it is compared: two sets of known difference from a third are told
apart by these differences alone, so only links leave the comparison.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import written
from ledgerlens.llm.words import SPACED, as_longs, grams, mix64, text_blocks, words_of

SHINGLE_WORDS = 5
MIN_PERCENT = 85
# A pair of similarity 0.85 shares no band with probability (1 - 0.85^5)^20, about 8 in a million.
BANDS, BAND_ROWS = 20, 5
# All coordinates of a signature; beyond the bands, four bits of each are kept.
COORDINATES = 256
# Chance that a link is ruled out by its signatures' differences.
MISSED = 1e-5

_MARKS_PER_LONG = 15
_SKETCH = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>, marks: array<bigint>>"


def _text_shingles(texts: pa.Array):
    """Per run of texts: shingle hashes (repeats kept) and each text's bounds."""
    for data, starts in text_blocks(texts):
        words = words_of(data, starts, SPACED)
        every = grams(words.hashes, SHINGLE_WORDS)
        n_words = np.diff(words.bounds)
        sizes = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        out = np.empty(bounds[-1], np.uint64)
        long = np.repeat(n_words >= SHINGLE_WORDS, sizes)
        out[long] = every[(np.repeat(words.bounds[:-1] - bounds[:-1], sizes) + np.arange(bounds[-1]))[long]]
        for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
            whole = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            out[bounds[i]] = grams(whole, len(whole))[0]
        yield out, bounds


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])] if len(hashes) else hashes


def signatures(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """``size`` minima for each run of shingles that begins at ``starts``."""
    points = (shingles >> np.uint64(32)).astype(np.uint32)
    x, y = np.empty_like(points), np.empty_like(points)
    out = np.empty((len(starts), size), np.uint32)
    for k in range(size):
        np.add(points, np.uint32(k), out=x)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(x, np.uint32(shift), out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        out[:, k] = np.minimum.reduceat(x, starts)
    return out


def _band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    cut = signature.reshape(len(signature), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), cut.shape[:2]).copy()
    for k in range(rows):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + cut[:, :, k])
    return keys


def _marks(signature: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, fifteen to a number."""
    size = -(-signature.shape[1] // _MARKS_PER_LONG) * _MARKS_PER_LONG
    bits = np.zeros((len(signature), size), np.int64)
    bits[:, : signature.shape[1]] = signature & 15
    return (bits.reshape(len(signature), -1, _MARKS_PER_LONG) << (4 * np.arange(_MARKS_PER_LONG))).sum(2)


def _most_differences(percent: int, missed: float = MISSED) -> int:
    """Differing marks that a pair of this similarity has at most, but for a
    chance of ``missed``."""
    p, tail = (1 - percent / 100) * 15 / 16, 1.0
    for k in range(COORDINATES):
        tail -= math.comb(COORDINATES, k) * p**k * (1 - p) ** (COORDINATES - k)
        if tail <= missed:
            return k
    return COORDINATES


def _differences(x: str, y: str) -> str:
    """SQL for the number of marks in which two arrays differ."""
    low, high = (int(d * _MARKS_PER_LONG, 16) for d in "78")
    parts = [f"({x}[{i}] ^ {y}[{i}])" for i in range(-(-COORDINATES // _MARKS_PER_LONG))]
    return " + ".join(f"bit_count((({v} & {low}L) + {low}L | {v}) & {high}L)" for v in parts)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))


def sketch(bands: int = BANDS, rows: int = BAND_ROWS):
    """Column function: a text's set size, a digest of its set, its band keys,
    and some bits of its signature."""

    @F.arrow_udf(_SKETCH)
    def sketched(texts: pa.Array) -> pa.Array:
        counts, digests = [], []
        keys, marks = [np.zeros((0, bands), np.uint64)], [np.zeros((0, -(-COORDINATES // _MARKS_PER_LONG)), np.int64)]
        for shingles, bounds in _text_shingles(texts):
            full = np.flatnonzero(np.diff(bounds))
            keys.append(np.zeros((len(bounds) - 1, bands), np.uint64))
            marks.append(np.zeros((len(bounds) - 1, marks[0].shape[1]), np.int64))
            if len(full):
                signature = signatures(shingles, bounds[full], max(COORDINATES, bands * rows))
                keys[-1][full] = _band_keys(signature[:, : bands * rows], bands, rows)
                marks[-1][full] = _marks(signature[:, :COORDINATES])
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = _distinct(shingles[a:b])
                counts.append(len(own))
                digests.append(np.array([own.sum(), mix64(own).sum()], np.uint64).tobytes())
        columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), _lists(as_longs(np.concatenate(keys)))]
        return pa.StructArray.from_arrays(
            [*columns, _lists(np.concatenate(marks))], ["n_shingles", "digest", "bands", "marks"]
        )

    return sketched


@F.arrow_udf(ArrayType(LongType()))
def shingle_set(texts: pa.Array) -> pa.Array:
    """A text's distinct shingles, as sorted hashes."""
    sets = [_distinct(s[a:b]) for s, bounds in _text_shingles(texts) for a, b in zip(bounds[:-1], bounds[1:])]
    ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(as_longs(np.concatenate(sets)) if sets else [], pa.int64()))


def _measured(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """The pairs (a, b) with ``c``, the shingles that both have, ``u``, those
    that either has, and ``d``, the shingles that only one has."""
    pairs = written(pairs, f"{name}-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sets = written(
        texts.join(ids, "id", "left_semi").select("id", shingle_set("text").alias("s")), f"{name}-sets"
    )
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("s").alias("sb")), "b").join(
        sets.select(F.col("id").alias("a"), F.col("s").alias("sa")), "a"
    )
    common = F.size(F.array_intersect("sa", "sb"))
    return written(
        both.select(
            "a",
            "b",
            common.cast("bigint").alias("c"),
            (F.size("sa") + F.size("sb") - common).cast("bigint").alias("u"),
            F.concat(F.array_except("sa", "sb"), F.array_except("sb", "sa")).alias("d"),
        ),
        f"{name}-similarities",
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = MIN_PERCENT,
    bands: int = BANDS,
    rows: int = BAND_ROWS,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links of at least ``percent`` similarity, its own
    included) and ``kept`` (it is that document).

    Null and empty texts have no shingles and no links; texts of fewer than five
    words are one shingle. Rows that repeat an id and text get equal results.
    Rows without an id are labelled with their exact copies only. Ids are whole
    numbers and name one text each.
    """
    sketches = written(
        docs.select(F.col(id_col).alias("id"), sketch(bands, rows)(F.col(text_col)).alias("k")).select("id", "k.*"),
        "sketches",
    )
    # Documents with equal sets are one node, named by the smallest id.
    nodes = written(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands"), F.any_value("marks").alias("marks")),
        "nodes",
    )
    listed = nodes.where("node IS NOT NULL").select("node", "n", F.explode("bands").alias("bucket"))
    heads = (
        listed.groupBy("bucket")
        .agg(F.min(F.struct("node", "n")).alias("h"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
    )
    shared = written(listed.join(heads, "bucket").select("bucket", "node", "n", "h"), "buckets")

    def fits(x: str, y: str) -> str:
        """Sets of these sizes can be similar enough."""
        return f"100 * least({x}, {y}) >= {percent} * greatest({x}, {y})"

    spokes = (
        shared.where("node != h.node").where(fits("n", "h.n")).selectExpr("h.node AS a", "node AS b").distinct()
    )
    similar = f"100 * c >= {percent} * u"
    spokes = _measured(spokes, docs, id_col, text_col, "spokes")
    links = spokes.where(similar).select("a", "b")
    labels = connected_components(links)

    # Buckets that still hold more than one component: every node outside the
    # bucket's largest one meets every node of other components.
    placed = written(
        shared.join(labels, "node", "left").selectExpr("bucket", "h.node AS a", "h.n AS na", "node", "n", "coalesce(component, node) AS part"),
        "placed",
    )
    main = (
        placed.groupBy("bucket", "part")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("bucket")
        .agg(F.max_by("part", F.struct("size", "part")).alias("main"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
        .select("bucket", "main")
    )
    away = spokes.selectExpr("a", "b AS node", "c", "d", "1 - c / u AS away")
    split = written(
        placed.join(main, "bucket")
        .join(nodes.select("node", "marks", "bands"), "node")
        .join(away, ["a", "node"], "left")
        .selectExpr(
            *("bucket", "node", "n", "na", "part", "marks", "bands", "main"),
            "if(node = a, 0, away) AS away",
            "if(node = a, n, c) AS c",
            "if(node = a, cast(array() AS array<bigint>), d) AS d",
        ),
        "split-buckets",
    )
    others = split.where("part != main").selectExpr("bucket", "node AS x", "n AS nx", "part AS px", "marks AS mx", "bands AS bx", "away AS ax", "c AS cx", "d AS dx")
    # A pair is formed once: in the first band that it shares, and from one side.
    first = "CASE " + " ".join(f"WHEN bands[{i}] = bx[{i}] THEN bands[{i}]" for i in range(bands)) + " END"
    once = f"(part = main OR px < part) AND {first} = bucket"
    # These hold for every link (a distance not measured excludes nothing). Of the
    # smallest document's ``na`` shingles, x and y both have those that neither
    # lacks; differences that they share are lacked, or added, by both.
    close = f"coalesce(abs(away - ax) <= {1 - percent / 100 + 1e-9}, true)"
    common = "(c + cx - na + size(array_intersect(d, dx)))"
    linked = f"coalesce(100 * {common} >= {percent} * (n + nx - {common}), true)"
    crossing = (
        others.withColumnRenamed("bucket", "shared")
        .join(
            split,
            F.expr(
                f"shared = bucket AND px != part AND {fits('n', 'nx')} AND {close} AND {once}"
                f" AND {_differences('marks', 'mx')} <= {_most_differences(percent)} AND {linked}"
            ),
        )
        .selectExpr("least(x, node) AS a", "greatest(x, node) AS b")
        .join(spokes, ["a", "b"], "left_anti")
    )
    more = _measured(crossing, docs, id_col, text_col, "crossings").where(similar).select("a", "b")
    labels = connected_components(links.unionByName(more))

    groups = nodes.join(labels, "node", "left").selectExpr("digest", "coalesce(component, node) AS component_id")
    joined = sketches.drop("bands", "marks").join(groups, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
