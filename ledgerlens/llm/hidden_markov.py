"""A hidden Markov model of word sequences, trained on a whole corpus.

Words are lower-cased runs of anything but white space; every text closes with an
end mark. Frequent words are symbols of their own; a rarer word is emitted as its
class (by its ending) and then as itself, by its share of the class, which also
keeps room for one unseen word.

Texts are read once and kept as symbols. Latent states are trained by Baum-Welch on
whole texts: each task runs the forward-backward recursion over its own, and the
expected counts are summed across tasks. A text's likelihood comes from the scaled
forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.words import SPACED, as_longs, text_blocks, words_of

STATES = 8
# Most frequent words with emissions of their own, and with counts that every
# task holds; counts of all other words are joined.
OWN_WORDS, LISTED_WORDS = 50_000, 200_000
CLASSES = 256
# Training rounds; each reads all texts.
ROUNDS = 6
# Tokens of texts handled side by side, and steps of a text whose states are held.
CELLS, STEPS = 1 << 18, 1 << 12
# Weight of the corpus-wide word shares in every state's emissions.
SHARED_WEIGHT = 0.02

END = np.uint64(0x454E44)


class Vocabulary(NamedTuple):
    """``listed``: sorted hashes of frequent words, with ``counts`` and
    ``symbols``; ``class_totals``: counts in each class, one added per word and
    one for an unseen word; ``shares``: corpus shares of the symbols."""

    listed: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_totals: np.ndarray
    shares: np.ndarray
    tokens: int
    words: int


class Model(NamedTuple):
    start: np.ndarray  # state
    moves: np.ndarray  # state, next state
    emissions: np.ndarray  # symbol, state


def _tokens(texts: pa.Array):
    """Per run of texts: hashes and classes of all tokens, and each text's bounds."""
    for data, starts in text_blocks(texts):
        words = words_of(data, starts, SPACED)
        # A word's class is made of its last two bytes.
        stops = np.append(words.starts[1:], len(data))
        last = _word_ends(data, words.starts, np.minimum(stops, starts[np.searchsorted(starts, words.starts, "right")]))
        ending = (data[last].astype(np.int64) | 32) * 31 + (data[np.maximum(last - 1, words.starts)] | 32)
        sizes = np.diff(words.bounds) + 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        hashes, classes = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
        inner = np.ones(bounds[-1], bool)
        inner[bounds[1:] - 1] = False
        hashes[inner], classes[inner] = words.hashes, ending % CLASSES
        yield hashes, classes, bounds


def _word_ends(data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The last byte of each word, which ends before the next separator."""
    gaps = np.append(np.flatnonzero(SPACED.kinds[data] == 0), len(data))
    return np.minimum(gaps[np.searchsorted(gaps, starts)], limits) - 1


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` (its hash), its ``class`` and count ``n`` over all texts, end marks included."""

    def counted(batches):
        for batch in batches:
            for hashes, classes, _ in _merged(batch.column(0)):
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(as_longs(words)), pa.array(classes[first].astype(np.int32)), pa.array(n)], ["word", "class", "n"]
                )

    parts = docs.select(text_col).mapInArrow(counted, "word bigint, class int, n bigint")
    return parts.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def _merged(texts: pa.Array):
    """All runs of a batch as one."""
    parts = list(_tokens(texts))
    if parts:
        hashes, classes, bounds = zip(*parts)
        shifts = np.cumsum([0, *(b[-1] for b in bounds)])
        joined = np.concatenate([[0], *(b[1:] + s for b, s in zip(bounds, shifts))])
        yield np.concatenate(hashes), np.concatenate(classes), joined


def _vocabulary(counts: DataFrame, own: int, listed: int) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(listed).toPandas()
    n, hashes = top["n"].to_numpy(np.int64), top["word"].to_numpy(np.int64).view(np.uint64)
    symbols = np.where(np.arange(len(top)) < own, np.arange(len(top)) + CLASSES, top["class"].to_numpy(np.int64))
    by_class = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("w")).collect()}
    total, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for c, r in by_class.items():
        total[c], words[c] = r["n"], r["w"]
    size = min(own, len(top))
    np.subtract.at(total, top["class"].to_numpy(np.int64)[:size], n[:size])
    np.subtract.at(words, top["class"].to_numpy(np.int64)[:size], 1)
    weights = np.concatenate([total + words + 1, n[:size]]).astype(float)
    order = np.argsort(hashes)
    tokens = sum(r["n"] for r in by_class.values())
    return Vocabulary(
        hashes[order], n[order], symbols[order], total + words + 1, weights / weights.sum(), tokens, sum(r["w"] for r in by_class.values())
    )


def _looked_up(v: Vocabulary, hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's symbol, and its count (-1 if it isn't listed)."""
    if not len(v.listed):
        return classes, np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(v.listed, hashes), len(v.listed) - 1)
    known = v.listed[at] == hashes
    return np.where(known, v.symbols[at], classes), np.where(known, v.counts[at], -1)


class Texts(NamedTuple):
    """Texts as symbols of a vocabulary: ``table`` has their ``kept`` columns, a ``row``
    number, their packed ``symbols`` and what else their score needs. ``counts`` holds
    ``word`` and ``n`` of all training words."""

    table: DataFrame
    vocabulary: Vocabulary
    counts: DataFrame


def read_texts(
    docs: DataFrame, vocabulary: Vocabulary, counts: DataFrame, text_col: str = "text", keep: dict[str, Column] | None = None
) -> Texts:
    """Look up every token of every text (null: empty), and write the result."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = {"n_tokens": pa.int64(), "listed": pa.int64(), "logs": pa.float64(), "inner": pa.float64(), "rare": pa.list_(pa.int64()), "symbols": pa.binary()}

    def looked_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        v = shared.value
        for texts in batches:
            parts = [pa.array([], pa.struct(list(kinds.items())))]
            for hashes, classes, bounds in _tokens(texts):
                symbols, counts = _looked_up(v, hashes, classes)
                listed = counts >= 0
                logs = np.where(listed, np.log10(np.maximum(counts, 0) + 1.0), 0)
                # What a word of a class takes from its emission: its share of the class.
                inner = np.where(symbols < CLASSES, logs - np.log10(v.class_totals)[np.minimum(symbols, CLASSES - 1)], 0)
                ends = np.concatenate([[0], np.cumsum(~listed)])[bounds].astype(np.int32)
                packed = pa.py_buffer(symbols.astype("<i4").tobytes())
                columns = [
                    pa.array(np.diff(bounds)),
                    pa.array(np.add.reduceat(listed.astype(np.int64), bounds[:-1])),
                    pa.array(np.add.reduceat(logs, bounds[:-1])),
                    pa.array(np.add.reduceat(inner, bounds[:-1])),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(as_longs(hashes[~listed]))),
                    pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((4 * bounds).astype(np.int32).tobytes()), packed]),
                ]
                parts.append(pa.StructArray.from_arrays(columns, fields=[pa.field(n, t) for n, t in kinds.items()]))
            yield pa.concat_arrays(parts)

    run = F.arrow_udf(looked_up, "struct<n_tokens: bigint, listed: bigint, logs: double, inner: double, rare: array<bigint>, symbols: binary>")
    kept = F.struct(*[c.alias(n) for n, c in (keep or {}).items()], F.lit(0).alias("_"))
    rows = docs.select(kept.alias("kept"), run(F.col(text_col)).alias("s")).select("kept", "s.*", F.monotonically_increasing_id().alias("row"))
    return Texts(written(rows, "text-symbols"), vocabulary, counts)


def learn_words(docs: DataFrame, text_col: str = "text", own: int = OWN_WORDS, listed: int = LISTED_WORDS) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all texts of ``docs``, and the counts of all their words."""
    counts = written(word_counts(docs, text_col), "word-counts")
    return _vocabulary(counts, own, listed), counts


def _packed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts of a batch, and each text's bounds."""
    _, offsets, content = column.cast(pa.large_binary()).buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(content, "<i4", ends[-1] // 4) if ends[-1] else np.zeros(0, np.int32), ends // 4


def _side_by_side(symbols: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Whole texts in columns (-1: past the end), those of similar length together."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    i = 0
    while i < len(order):
        longest = int(sizes[order[i]])
        chosen = order[i : i + max(1, CELLS // longest)]
        at = np.arange(longest)[:, None]
        yield np.where(at < sizes[chosen], symbols[np.minimum(bounds[chosen] + at, len(symbols) - 1)], -1)
        i += len(chosen)


def _forward(symbols, at, start, moves, emissions) -> tuple[np.ndarray, np.ndarray]:
    """Scaled states at each step, from those before (None: a text begins), and the
    emissions by the same scale."""
    given, ones = emissions[symbols], np.ones_like(moves)
    ahead = np.empty_like(given)
    for t in range(len(symbols)):
        at = (start if at is None else at @ moves) * given[t]
        # The product puts each text's sum into all its columns.
        scale = at @ ones
        given[t] /= scale
        ahead[t] = at = at / scale
    return ahead, given


def expected_counts(
    symbols: np.ndarray, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over texts in the columns of ``symbols`` (-1: past
    the end): expected first states, moves, and states of each symbol.

    Of a long text only the states between its stretches are held; going back, each
    stretch is run forward once more."""
    size, states = emissions.shape
    emissions = np.concatenate([emissions, np.ones((1, states))])  # for what is past the end
    stretches = [symbols[i : i + STEPS] for i in range(0, len(symbols), STEPS)]
    entries = [None]
    for stretch in stretches[:-1]:
        entries.append(_forward(stretch, entries[-1], start, moves, emissions)[0][-1])
    pairs, per_symbol = np.zeros((states, states)), np.zeros((size, states))
    back_after = np.ones((symbols.shape[1], states))
    for stretch, entry in zip(reversed(stretches), reversed(entries)):
        ahead, given = _forward(stretch, entry, start, moves, emissions)
        back = np.empty_like(given)
        back[-1] = back_after
        for t in range(len(stretch) - 1, 0, -1):
            given[t] *= back[t]
            np.matmul(given[t], moves.T, out=back[t - 1])
        given[0] *= back[0]
        back_after = given[0] @ moves.T
        real = stretch >= 0
        arriving = given * real[..., None]
        pairs += ahead[:-1].reshape(-1, states).T @ arriving[1:].reshape(-1, states)
        if entry is not None:
            pairs += entry.T @ arriving[0]
        ahead *= back
        held, own = ahead[real], stretch[real]
        per_symbol += np.stack([np.bincount(own, held[:, s], size) for s in range(states)], 1)
    return ahead[0].sum(0), moves * pairs, per_symbol


def train(texts: Texts, chosen: Column | None = None, states: int = STATES) -> Model:
    """Train on all ``texts``, or the ``chosen`` ones (by their ``kept`` columns). With no
    rows, the model knows only the unseen word of each class."""
    v, spark = texts.vocabulary, texts.table.sparkSession
    rows = texts.table if chosen is None else texts.table.where(chosen)
    # States begin as the corpus shares, each bent a little another way.
    bent = np.random.default_rng(7).uniform(0.5, 1.5, (len(v.shares), states))
    emissions = v.shares[:, None] * bent
    emissions /= emissions.sum(0)
    start, moves = np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    columns = [f"s{k}" for k in range(states)]
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast((start, moves, emissions))

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, moves, emissions = shared.value
            first, pairs, held = np.zeros(states), np.zeros((states, states)), np.zeros(emissions.shape)
            for batch in batches:
                for own in _side_by_side(*_packed(batch.column(0))):
                    a, b, c = expected_counts(own, start, moves, emissions)
                    first, pairs = first + a, pairs + b
                    held += c
            table = np.concatenate([[first], pairs, held])
            keys = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(table[keys, s]) for s in range(states))], ["k", *columns])

        sums = (
            rows.select("symbols")
            .mapInArrow(expected, "k bigint, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("k")
            .agg(*[F.sum(c).alias(c) for c in columns])
            .toPandas()
        )
        table = np.zeros((1 + states + len(v.shares), states))
        table[sums["k"].to_numpy(np.int64)] = sums[columns].to_numpy()
        start = (table[0] + 0.1) / (table[0] + 0.1).sum()
        moves = table[1 : 1 + states] + 0.1
        moves /= moves.sum(1, keepdims=True)
        held = table[1 + states :]
        emissions = (1 - SHARED_WEIGHT) * (held + 1e-3 * v.shares[:, None]) / (held.sum(0) + 1e-3) + SHARED_WEIGHT * v.shares[:, None]
    return Model(start, moves, emissions)


def log_likelihoods(symbols: np.ndarray, bounds: np.ndarray, start: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> np.ndarray:
    """Log10 probability of each sequence, by the scaled forward recursion over
    all sequences side by side."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, out = bounds[:-1][order], np.zeros(len(sizes))
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    at = np.broadcast_to(start, (len(sizes), len(start)))
    for t, n in enumerate(running.tolist()):
        at = (at[:n] if t == 0 else at[:n] @ moves) * emissions[symbols[starts[:n] + t]]
        scale = at.sum(1)
        out[:n] += np.log10(scale)
        at = at / scale[:, None]
    result = np.empty(len(sizes))
    result[order] = out
    return result


def score(texts: Texts, model: Model) -> DataFrame:
    """One row per text: its ``kept`` columns, then ``n_tokens`` (end mark
    included), ``n_known`` (seen in training), ``train_tokens``, ``base_score``
    (log10 probability by add-one word counts, one unseen word included) and
    ``score`` (log10 probability by the model).

    Null and empty texts hold the end mark alone; repeated rows get a row each.
    """
    table, v = texts.table, texts.vocabulary
    shared = table.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for symbols in batches:
            yield pa.array(log_likelihoods(*_packed(symbols), *shared.value))

    # Rare words are many and none is frequent: their counts are joined.
    rare = (
        table.select("row", F.explode("rare").alias("word"))
        .join(texts.counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("seen"))
    )
    more = F.coalesce("more", F.lit(0.0))
    paths = table.select("row", "kept", "n_tokens", "listed", "logs", "inner", F.arrow_udf(scored, "double")("symbols").alias("path"))
    return paths.join(rare, "row", "left").select(
        *[F.col(f"kept.{n}").alias(n) for n in table.schema["kept"].dataType.names if n != "_"],
        "n_tokens",
        (F.col("listed") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(v.tokens + v.words + 1))).alias("base_score"),
        (F.col("path") + F.col("inner") + more).alias("score"),
    )
