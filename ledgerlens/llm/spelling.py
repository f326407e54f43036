"""Spelling variants: words one edit apart, each led to the spelling in common use.

A word's letters, repeats numbered, are a set, so a binary vector. One letter more,
less or replaced changes at most two of its places. Signatures come from cutting the
places into five parts and leaving out each pair of parts in turn: two differences
touch two parts at most, so near words agree in one signature at least. An equi-join
of signatures finds all such pairs, which are then compared letter by letter.

A signature also holds the word's first two or its last two letters, of which one
edit leaves one pair alone. That splits signatures which many words would share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
MIN_LETTERS, MIN_COUNT = 5, 3
PARTS, DIFFERENCES = 5, 2
# A common form has so many times the count; so forms end after as many steps as a
# count has doublings, and 2^6 of them cover every count.
FORM_RATIO, JUMPS = 2, 6
# Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000

_BITS = (1 << 64) - 1
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, text_col: str = "text", least: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences, A-Z read
    as a-z. Null texts have no words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda held: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(WORD.findall((text or "").translate(_LOWER)))
                if len(held) > HELD_WORDS:
                    yield table(held)
                    held = Counter()
        yield table(held)

    words = docs.select(text_col).mapInArrow(counted, "word string, n bigint").where(F.char_length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _scattered(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) * 0xBF58476D1CE4E5B9 & _BITS
    return (value ^ value >> 29) * 0x94D049BB133111EB & _BITS


def signatures(word: str) -> list[int]:
    """Signatures of a word as 64-bit numbers."""
    parts, seen = [0] * PARTS, Counter()
    for letter in word:
        seen[letter] += 1
        place = _scattered(ord(letter) << 20 | seen[letter])
        parts[place % PARTS] += place
    ends = [_scattered(ord(a) << 32 | ord(b) << 1 | side) for side, (a, b) in enumerate((word[:2], word[-2:]))]
    kept = combinations(range(PARTS), PARTS - DIFFERENCES)
    whole = [_scattered(i) + sum(parts[p] * (2 * p + 1) for p in chosen) for i, chosen in enumerate(kept)]
    return [_scattered(w + e & _BITS) - (1 << 63) for w in whole for e in ends]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of all words one edit apart: one letter inserted, deleted
    or replaced. Words have ``MIN_LETTERS`` or more."""

    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([signatures(w) for w in batch.to_pylist()], pa.list_(pa.int64()))

    table = written(words.select("word", F.explode(F.arrow_udf(signed, "array<bigint>")("word")).alias("s")), "word-signatures")
    pairs = table.withColumnRenamed("word", "a").join(table.withColumnRenamed("word", "b"), "s")
    return pairs.where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def spelling_forms(counts: DataFrame) -> DataFrame:
    """For each row of ``counts`` (different words ``word`` with their ``n``):
    ``n_near``, the number of words one edit away; ``form``, the most frequent of them
    (of equals the smallest) if it is at least twice as frequent, with ``form_n``; and
    ``root``, where the forms of forms end (the word itself, if it has none)."""
    words = written(counts.select("word", "n"), "words")
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = (
        both.join(words.select(F.col("word").alias("b"), F.col("n").alias("m")), "b")
        .groupBy(F.col("a").alias("word"))
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("order"), "b", "m")).alias("best"))
    )
    common = F.col("best.m") >= FORM_RATIO * F.col("n")
    forms = written(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, F.col("best.b")).alias("form"),
            F.when(common, F.col("best.m")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each jump doubles the steps that a word is led along its forms.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(JUMPS):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
