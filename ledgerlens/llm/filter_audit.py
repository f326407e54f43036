"""How filters overlap: what each one removes, in every order of applying them.

Five filters look at a text: A few words, B few different words, C many capitals,
D symbols, E a copy of an earlier text. Every text gets one bit per filter that it
fails. All orders follow from the number of texts with each of the 32 masks.

Copies are looked for in two steps. A counting Bloom filter over hashes of all texts
shows which texts are certainly unique: one of their counters stands at one. Only
the others are shuffled, to find the smallest id of each full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.words import alphabet, text_blocks, words_of

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 200, 50, 3
SYMBOLS = "#$%&*|"
_COPY = 1 << FILTERS.index("E")

# Counters per text, and their largest number (two bits each, were they stored; one
# bit each is broadcast). With more texts, more unique ones take the exact way.
COUNTERS_PER_TEXT, MAX_COUNTERS, HASHES = 16, 1 << 28, 2

_CASED = alphabet("".join(c for c in map(chr, range(128)) if c not in " \t\n\v\f\r"), lower=False)
_KINDS = np.zeros((3, 256), bool)
_KINDS[0, 65:91] = True
_KINDS[1, [ord(c) for c in SYMBOLS]] = True
_KINDS[2] = (np.arange(256) & 0xC0) != 0x80  # first bytes of code points


def _failed(texts: pa.Array) -> np.ndarray:
    """A bit for each of the filters A to D that a text fails."""
    masks = [np.zeros(0, np.int64)]
    for data, starts in text_blocks(texts):
        words = words_of(data, starts, _CASED)
        n = np.diff(words.bounds)
        distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])], np.int64)
        capitals, symbols, chars = (np.diff(np.concatenate([[0], np.cumsum(kind[data])])[starts]) for kind in _KINDS)
        fails = [n < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n, 100 * capitals > MAX_CAPITALS_PERCENT * chars, symbols > 0]
        masks.append(sum(f.astype(np.int64) << i for i, f in enumerate(fails)))
    return np.concatenate(masks)


def failed_filters(text: Column | str) -> Column:
    """Mask of the filters A to D that each text fails (null: empty)."""

    def masks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(_failed(texts))

    return F.arrow_udf(masks, "bigint")(text)


def _hashes(text: Column) -> list[Column]:
    return [F.xxhash64(F.lit(i), text).alias(f"h{i}") for i in range(HASHES)]


def _possible_repeats(facts: DataFrame, counters: int) -> Column:
    """Whether all counters of a text stand above one, from its hashes."""
    cells = [F.pmod(F.col(f"h{i}"), F.lit(counters)) for i in range(HASHES)]
    counts = facts.select(F.explode(F.array_distinct(F.array(*cells))).alias("cell")).groupBy("cell").count()
    # Counters above one as bits, 64 in a number.
    bits = F.expr("bit_or(shiftleft(1L, CAST(cell % 64 AS INT)))")
    table = counts.where("count > 1").groupBy(F.expr("cell div 64").alias("place")).agg(bits.alias("bits")).toPandas()
    crowded = np.zeros(-(-counters // 64), np.int64)
    crowded[table["place"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64)
    shared = facts.sparkSession.sparkContext.broadcast(crowded)  # MAX_COUNTERS bits at most

    def found(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for cells in batches:
            out = np.ones(len(cells[0]), bool)
            for c in cells:
                at = c.to_numpy(zero_copy_only=False)
                out &= (shared.value[at >> 6] >> (at & 63) & 1).astype(bool)
            yield pa.array(out)

    return F.arrow_udf(found, "boolean")(*cells)


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id``, ``part`` and ``mask`` of every row. A row without an id is nobody's
    earlier copy and fails no filter for being one; so do rows repeated with their id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = written(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(part_col), F.lit("")).alias("part"),
            failed_filters(F.col(text_col)).alias("mask"),
            *_hashes(text),
        ),
        "filter-facts",
    )
    rows = facts.count()
    counters = min(MAX_COUNTERS, max(64, 1 << (COUNTERS_PER_TEXT * rows).bit_length()))
    possible = _possible_repeats(facts, counters)
    marked = facts.select("id", "part", "mask", possible.alias("possible"))
    # Only possible repeats leave the task that reads them.
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), *_hashes(text)).where(possible & F.col("id").isNotNull())
    first = texts.groupBy("text").agg(F.min("id").alias("id")).select("id").distinct().withColumn("first", F.lit(True))
    copy = F.col("possible") & F.col("id").isNotNull() & F.col("first").isNull()
    return marked.join(first, "id", "left").select("id", "part", (F.col("mask") + F.when(copy, _COPY).otherwise(0)).alias("mask"))


def filter_orders(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes at each step of each order, per part of ``docs``
    (null: the empty text). Columns ``part``, ``filter_order``, ``step``, and counts:

    * ``kept``, ``removed``: texts left after the step, and removed by it;
    * ``redundant``: texts that fail the filter but were removed before;
    * ``unique_fails``: texts that fail this filter alone;
    * ``good_lost``, ``toxic_lost``: removed texts labelled good, or toxic;
    * ``shapley``: what the filter removes, summed over all orders.

    Of contradicting labels for one id, 1 counts; rows without an id have none. No
    documents, no rows.
    """
    marked = (
        labels.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    )
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    masks = (
        failures(docs, id_col, text_col, part_col)
        .join(marked, "id", "left")
        .groupBy("part", "mask")
        .agg(F.count(F.lit(1)).alias("n"), count("good").alias("good"), count("toxic").alias("toxic"))
    )
    bit = {f: 1 << i for i, f in enumerate(FILTERS)}
    steps = [
        F.struct(
            F.lit("".join(order)).alias("filter_order"),
            F.lit(i + 1).alias("step"),
            F.lit(bit[f]).alias("own"),
            F.lit(sum(bit[g] for g in order[:i])).alias("before"),
        )
        for order in permutations(FILTERS)
        for i, f in enumerate(order)
    ]
    fails, passed = "mask & own != 0", "mask & before = 0"
    sums = {
        "kept": ("n", f"mask & own = 0 AND {passed}"),
        "removed": ("n", f"{fails} AND {passed}"),
        "redundant": ("n", f"{fails} AND mask & before != 0"),
        "unique_fails": ("n", "mask = own"),
        "good_lost": ("good", f"{fails} AND {passed}"),
        "toxic_lost": ("toxic", f"{fails} AND {passed}"),
    }
    # 32 masks per part at most meet 600 steps.
    table = (
        masks.withColumn("s", F.explode(F.array(*steps)))
        .select("part", "s.*", "mask", "n", "good", "toxic")
        .groupBy("part", "filter_order", "step", "own")
        .agg(*[F.expr(f"sum(IF({when}, {what}, 0))").alias(name) for name, (what, when) in sums.items()])
    )
    return table.withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, own)")).drop("own")
