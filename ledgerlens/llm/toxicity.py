"""Toxicity of documents by two Kneser-Ney word models.

One bigram model is counted from toxic texts and one from ordinary texts. Pairs back
off to words, words to all words of the same beginning (which joins the forms of
inflected words), and these to counts shared by both classes, so an expression that
either class has rarely seen says little. A text's evidence is the difference of its
two log-likelihoods per word: over the whole text, and over its most suspicious
passage, so that a few insults in a long text still show. A logistic curve fitted
on texts outside the counts turns the evidence into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labels import labelled_sample
from ledgerlens.llm.storage import written
from ledgerlens.llm.words import PLAIN, as_longs, beginnings, grams, mix64, text_blocks, words_of

# Labelled texts per class, a fifth of them for the curve.
SAMPLE_ROWS = 10_000
# What Kneser-Ney takes off every count, and the sightings that the next level adds.
DISCOUNT, SHARED = 0.75, 20.0
# A pair is left to its last word if that changes the log-likelihood difference of
# all counted texts together by less than this.
LEAST_CHANGE = 0.2
# Bytes of a rare word's beginning.
BEGINNING = 4
PASSAGE_WORDS = 16
# A shorter text or passage counts as this long.
LEAST_WORDS = 8


class Model(NamedTuple):
    """Log-likelihood differences (toxic less ordinary) of words and of listed
    pairs, by sorted hash; and the curve."""

    words: np.ndarray
    word_gain: np.ndarray
    pairs: np.ndarray
    pair_gain: np.ndarray
    curve: np.ndarray


def _pair_counts(sample: DataFrame) -> DataFrame:
    """Word pairs with the number of toxic and of ordinary texts that have them."""

    def counted(batches):
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False) == 1
            first = 0
            for data, starts in text_blocks(batch.column("text")):
                words = words_of(data, starts, PLAIN)
                own = np.repeat(toxic[first : first + len(starts) - 1], np.diff(words.bounds))
                first += len(starts) - 1
                pairs = grams(words.hashes, 2)
                inside = np.ones(len(pairs), bool)
                edges = words.bounds[1:-1]
                inside[edges[(edges > 0) & (edges <= len(pairs))] - 1] = False
                at = np.flatnonzero(inside)
                # A text counts once for each pair, however often it repeats it.
                text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(words.bounds))[at]
                at = at[np.unique(pairs[at] + mix64(text), return_index=True)[1]]
                keys, one, place = np.unique(pairs[at], return_index=True, return_inverse=True)
                begun = beginnings(data, starts, words, PLAIN, BEGINNING)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(as_longs(keys)),
                        pa.array(as_longs(words.hashes[at[one]])),
                        pa.array(as_longs(words.hashes[at[one] + 1])),
                        pa.array(as_longs(begun[at[one] + 1])),
                        pa.array(np.bincount(place, own[at], len(keys)).astype(np.int64)),
                        pa.array(np.bincount(place, ~own[at], len(keys)).astype(np.int64)),
                    ],
                    ["pair", "u", "w", "begun", "toxic", "plain"],
                )

    counts = sample.select("text", "label").mapInArrow(
        counted,
        "pair bigint, u bigint, w bigint, begun bigint, toxic bigint, plain bigint"
    )
    return counts.groupBy("pair").agg(
        *[F.min(k).alias(k) for k in ("u", "w", "begun")], F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")
    )


def _gains(pairs: DataFrame) -> Model:
    """Each class's probability of an expression is that of both classes together,
    times how much more often than expected the class has it. What the discount takes
    off, and SHARED sightings more, follow the next level: a pair's last word, a word's
    beginning, and then no difference."""
    counts, spark = written(pairs, "word-pairs"), pairs.sparkSession
    size = counts.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("double").alias(k) for k in ("toxic", "plain")]).first()
    usual = (size["toxic"] + 1) / (size["toxic"] + size["plain"] + 2)  # share of toxic texts among sightings

    def gain(share: str, lower: str) -> str:
        """From ``toxic`` and ``plain`` sightings, the share of toxic ones expected
        and the next level's difference. ``lower`` is split over the classes so that
        together they keep to what is expected."""
        seen = {k: f"greatest({k} - {DISCOUNT}D, 0D)" for k in ("toxic", "plain")}
        left = f"(toxic + plain - {seen['toxic']} - {seen['plain']} + {SHARED}D)"
        less = f"(1D / (1D - {share} + {share} * exp({lower})))"
        return f"ln({seen['toxic']} / {share} + {left} * exp({lower}) * {less}) - ln({seen['plain']} / (1D - {share}) + {left} * {less})"

    # Kneser-Ney counts a word by how many different words it follows.
    followers = lambda key: counts.groupBy(F.col(key).alias("w")).agg(
        *[F.count_if(F.col(k) > 0).alias(k) for k in ("toxic", "plain")], F.min("begun").alias("begun")
    )
    kinds = counts.agg(*[F.count_if(F.col(k) > 0).alias(k) for k in ("toxic", "plain")]).first()
    typical = f"{(kinds['toxic'] + 1) / (kinds['toxic'] + kinds['plain'] + 2)!r}D"
    groups = written(followers("begun").selectExpr("w AS begun", f"{gain(typical, '0D')} AS lower"), "beginnings")
    words = written(followers("w").join(groups, "begun").selectExpr("w", f"{gain(typical, 'lower')} AS lower"), "word-gains")
    contexts = counts.groupBy("u").agg(
        ((F.sum("toxic") + SHARED * usual) / (F.sum(F.col("toxic") + F.col("plain")) + SHARED)).alias("share")
    )
    listed = (
        counts.join(contexts, "u")
        .join(words, "w")
        .selectExpr("pair AS w", "toxic + plain AS n", "lower", f"{gain('share', 'lower')} AS gain")
        .where(F.abs(F.col("gain") - F.col("lower")) * F.col("n") >= LEAST_CHANGE)
        .select("w", F.col("gain").alias("lower"))
    )

    def table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        found = rows.toArrow()
        keys, gains = found["w"].to_numpy(), found["lower"].to_numpy()
        order = np.argsort(keys)
        return keys[order], gains[order]

    # A short word is its own beginning.
    rest = groups.withColumnRenamed("begun", "w").join(words, "w", "left_anti")
    return Model(*table(words.unionByName(rest)), *table(listed), np.zeros(3))


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def evidence(model: Model, texts: pa.Array) -> np.ndarray:
    """Per text, the log-likelihood difference per word: of the whole text, and
    of its passage where it is highest."""
    out = []
    for data, starts in text_blocks(texts):
        words = words_of(data, starts, PLAIN)
        n, sizes = len(words.hashes), np.diff(words.bounds)
        rows = np.zeros((len(sizes), 2))
        if n:
            at, known = _found(model.words, as_longs(words.hashes))
            rare = np.flatnonzero(~known)
            at[rare], known[rare] = _found(model.words, as_longs(beginnings(data, starts, words, PLAIN, BEGINNING)[rare]))
            gain = np.zeros(n)
            gain[known] = model.word_gain[at[known]]
            follows = np.ones(n, bool)
            follows[words.bounds[:-1][sizes > 0]] = False
            after = np.flatnonzero(follows)
            before = after - 1
            place, listed = _found(model.pairs, as_longs(grams(words.hashes, 2)[before]))
            gain[after[listed]] = model.pair_gain[place[listed]]
            # A word right after itself says nothing new.
            gain[after[words.hashes[after] == words.hashes[before]]] = 0
            total = np.concatenate([[0], np.cumsum(gain)])
            rows[:, 0] = (total[words.bounds[1:]] - total[words.bounds[:-1]]) / np.maximum(sizes, LEAST_WORDS)
            # Passages overlap by half.
            hop = PASSAGE_WORDS // 2
            counts = np.maximum(1, -(-sizes // hop) - 1)
            first = np.cumsum(counts) - counts
            begin = np.repeat(words.bounds[:-1], counts) + (np.arange(counts.sum()) - np.repeat(first, counts)) * hop
            end = np.minimum(begin + PASSAGE_WORDS, np.repeat(words.bounds[1:], counts))
            passages = (total[end] - total[begin]) / np.maximum(end - begin, LEAST_WORDS)
            rows[:, 1] = np.maximum.reduceat(passages, first)
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, 2))


def _fitted_curve(points: pd.DataFrame) -> np.ndarray:
    """Weights of the two evidences and a constant, by Newton's method; labels
    count so that each class has its share of ``weight``."""
    x = np.column_stack([points["whole"], points["passage"], np.ones(len(points))])
    y, weight, w = points["label"].to_numpy(float), points["weight"].to_numpy(float), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 0.01 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    return w


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> Model:
    """Fit on up to ``rows`` labelled texts of each class. Without labels of
    both classes, every text gets the same score."""
    sample = written(labelled_sample(docs, labels, label_col, rows, id_col, text_col), "toxicity-sample")
    aside = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0
    model = _gains(_pair_counts(sample.where(~aside)))

    @F.arrow_udf("struct<whole: double, passage: double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(evidence(model, texts).T)], ["whole", "passage"])

    points = sample.where(aside).select("label", measured("text").alias("e")).select("label", "e.*").toPandas()
    # Classes weigh as among all labels, not as in the sample.
    shares = {r[0]: r[1] for r in labels.groupBy(F.col(label_col).cast("int")).count().collect() if r[0] is not None}
    drawn = points["label"].value_counts()
    points["weight"] = [shares.get(k, 0) / drawn[k] for k in points["label"]]
    points["weight"] *= len(points) / max(1.0, points["weight"].sum())
    return model._replace(curve=_fitted_curve(points))


def probability(spark: SparkSession, model: Model, texts: Column | str) -> Column:
    """How likely each text is toxic, from 0 to 1. Null and empty texts have no
    evidence and get what that means."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the labelled sample

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = evidence(shared.value, texts) @ shared.value.curve[:2] + shared.value.curve[2]
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))

    return F.arrow_udf(scored, "double")(texts)
