"""Text quality by logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens; a token that repeats the one before it
counts as a repeat mark, whatever it is. Single tokens and pairs are hashed into
a fixed number of slots. Weights are trained with follow-the-regularised-leader
updates, one text at a time, by several learners side by side whose states are
averaged after each round. A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labels import labelled_sample
from ledgerlens.llm.storage import written
from ledgerlens.llm.words import MARKED, grams, text_blocks, words_of

SLOTS = 1 << 18
# Labelled texts per class, texts per learner, and rounds over them.
SAMPLE_ROWS, LEARNER_ROWS, ROUNDS = 10_000, 5_000, 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.1

REPEAT = np.uint64(0x5245504541540001)


def features(texts: pa.Array, slots: int = SLOTS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the slots of its n-grams and their values, of length 1
    together. Slot 0 is always on."""
    for data, starts in text_blocks(texts):
        words = words_of(data, starts, MARKED)
        tokens = words.hashes.copy()
        again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
        tokens[again] = REPEAT
        edges = words.bounds[:-1][np.diff(words.bounds) > 0]
        tokens[edges] = words.hashes[edges]
        pairs = grams(tokens, 2)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            own = np.concatenate([tokens[a:b], pairs[a : max(a, b - 1)]]) % np.uint64(slots - 1)
            slot, n = np.unique(own.astype(np.int64) + 1, return_counts=True)
            value = np.sqrt(n)
            yield np.append(slot, 0), np.append(value / max(1.0, np.sqrt((value**2).sum())), 1.0)


def _weights(state: np.ndarray, slot: np.ndarray | slice) -> np.ndarray:
    """Weights that follow from the sums of gradients and of their squares."""
    z, n = state[0, slot], state[1, slot]
    return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)


def learn(state: np.ndarray, slot: np.ndarray, value: np.ndarray, label: int, weight: float) -> None:
    """One follow-the-regularised-leader update in place."""
    w = _weights(state, slot)
    gradient = weight * (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
    n = state[1, slot]
    state[0, slot] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
    state[1, slot] = n + gradient**2


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows: int = SAMPLE_ROWS, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """Weights by slot, from up to ``rows`` labelled texts of each class, which
    weigh as among all labels. Without labels all weights are 0."""
    sample = written(labelled_sample(docs, labels, label_col, rows, id_col, text_col), "quality-sample")
    drawn = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    known = {r[0]: r[1] for r in labels.groupBy(F.col(label_col).cast("int")).count().collect()}
    scale = sum(drawn.values()) / max(1, sum(known.get(k, 0) for k in drawn))
    weight = {k: known.get(k, 0) / n * scale for k, n in drawn.items()}
    learners = -(-sum(drawn.values()) // LEARNER_ROWS)
    state = np.zeros((2, SLOTS))
    for r in range(ROUNDS if learners else 0):
        shared = docs.sparkSession.sparkContext.broadcast(state)

        def learned(batches):
            own, rows = shared.value.copy(), 0
            for batch in batches:
                for (slot, value), label in zip(features(batch.column("text")), batch.column("label").to_pylist()):
                    learn(own, slot, value, label, weight[label])
                    rows += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array([own.tobytes()], pa.binary()), pa.array([rows])], ["state", "rows"])

        states = (
            sample.repartition(learners)  # equal shares, whatever the ids
            .sortWithinPartitions(F.xxhash64("id", F.lit(r)))
            .select("text", "label")
            .mapInArrow(learned, "state binary, rows bigint")
            .collect()  # one state of fixed size per learner
        )
        total = sum(s["rows"] for s in states)
        state = sum(np.frombuffer(s["state"]).reshape(2, SLOTS) * (s["rows"] / total) for s in states)
    return _weights(state, slice(None))


def probability(spark: SparkSession, weights: np.ndarray, texts: Column | str) -> Column:
    """How likely each text has label 1, from 0 to 1. Null and empty texts have
    no n-grams and get the score of the constant."""
    shared = spark.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = np.array([shared.value[slot] @ value for slot, value in features(texts)], float)
            yield pa.array(1 / (1 + np.exp(-np.clip(x, -500, 500))))

    return F.arrow_udf(scored, "double")(texts)
