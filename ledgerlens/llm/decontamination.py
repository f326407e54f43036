"""Finding benchmark passages in training documents by winnowing.

Texts are lower-cased and read as words of letters, digits and non-ASCII
characters. Of every ten consecutive words, the smallest hash of their five-word
grams is kept as a fingerprint, so two texts that share ten words in a row share
a fingerprint inside them. Fingerprints of documents and benchmark items are
joined, and every hit is extended to the ten-word windows around it.

Items of fewer than ten words are looked for as a whole: for each such length,
documents are fingerprinted at every position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.words import PLAIN, Words, as_longs, grams, mix64, text_blocks, words_of

WINDOW_WORDS = 10
GRAM_WORDS = 5
_AROUND = WINDOW_WORDS - GRAM_WORDS + 1  # grams in a window, and windows around a gram

# Bits of the filter that spares documents' fingerprints no benchmark item has.
FILTER_BITS = 1 << 24

_FOUND = (
    "struct<n_words: bigint, whole: bigint, "
    "prints: array<struct<print: bigint, size: int, at: bigint, windows: array<bigint>>>>"
)


def winnowed(words: Words) -> np.ndarray:
    """Positions of the fingerprints: of each window of ten words in one text,
    the rightmost gram with the smallest hash."""
    hashes = grams(words.hashes, GRAM_WORDS)
    count = len(hashes) - _AROUND + 1
    if count < 1:
        return np.zeros(0, np.int64)
    best, place = hashes[:count].copy(), np.arange(count)
    for k in range(1, _AROUND):
        other = hashes[k : k + count]
        smaller = other <= best
        np.copyto(best, other, where=smaller)
        np.copyto(place, np.arange(k, k + count), where=smaller)
    inside = np.ones(count, bool)
    for end in words.bounds[1:-1]:
        inside[max(0, end - WINDOW_WORDS + 1) : end] = False
    return np.unique(place[inside])


def _run_hash(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One hash for the ``size`` words from each start."""
    return grams(hashes[starts[:, None] + np.arange(size)].ravel(), size)[::size] if len(starts) else np.zeros(0, np.uint64)


def _prints(words: Words, lengths: tuple[int, ...]):
    """Fingerprints of a run of texts: (hash, size of the window, text, position
    of the gram) for whole windows, and for shorter runs of the given lengths."""
    text_at = lambda p: np.searchsorted(words.bounds, p, "right") - 1
    p = winnowed(words)
    yield _run_hash(words.hashes, p, GRAM_WORDS), WINDOW_WORDS, text_at(p), p
    for n in lengths:
        p = np.arange(max(0, len(words.hashes) - n + 1))
        t = text_at(p)
        p, t = p[fits := p + n <= words.bounds[t + 1]], t[fits]
        yield mix64(_run_hash(words.hashes, p, n) + np.uint64(n)), n, t, p


def fingerprints(lengths: tuple[int, ...] = (), known: np.ndarray | None = None, own_length: bool = False):
    """Column function: a text's word count, a hash of all its words, and its
    fingerprints with the hashes of the windows around them.

    ``known`` is a bit filter; other fingerprints are left out. ``own_length``
    fingerprints texts of fewer than ten words as a whole instead.
    """

    @F.arrow_udf(_FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for data, starts in text_blocks(texts):
            words = words_of(data, starts, PLAIN)
            sizes = np.diff(words.bounds)
            per_text = [[] for _ in sizes]
            short = tuple(np.unique(sizes[(sizes > 0) & (sizes < WINDOW_WORDS)]).tolist()) if own_length else lengths
            for prints, size, text, at in _prints(words, short):
                keep = np.ones(len(prints), bool)
                if own_length and size < WINDOW_WORDS:
                    keep = sizes[text] == size
                if known is not None:
                    slot = prints & np.uint64(len(known) * 64 - 1)
                    keep &= (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                prints, text, at = prints[keep], text[keep], at[keep]
                around = np.zeros((len(at), _AROUND), np.uint64)
                there = np.zeros((len(at), _AROUND), bool)
                if size < WINDOW_WORDS:
                    around[:, -1], there[:, -1] = prints, True
                else:
                    for k in range(_AROUND):
                        first = at - _AROUND + 1 + k
                        there[:, k] = (first >= words.bounds[text]) & (first + size <= words.bounds[text + 1])
                        around[there[:, k], k] = _run_hash(words.hashes, first[there[:, k]], size)
                for h, t, p, w, ok in zip(
                    as_longs(prints).tolist(), text.tolist(), at.tolist(), as_longs(around).tolist(), there.tolist()
                ):
                    windows = [x if y else None for x, y in zip(w, ok)]
                    per_text[t].append({"print": h, "size": size, "at": p - int(words.bounds[t]), "windows": windows})
            for k, n in enumerate(sizes.tolist()):
                own = words.hashes[words.bounds[k] : words.bounds[k + 1]]
                whole = int(mix64(np.array([(mix64(own + np.arange(n, dtype=np.uint64))).sum()], np.uint64)).view(np.int64)[0])
                rows.append({"n_words": n, "whole": whole, "prints": per_text[k]})
        return pa.array(rows, found_type)

    found_type = pa.struct(
        [
            ("n_words", pa.int64()),
            ("whole", pa.int64()),
            (
                "prints",
                pa.list_(
                    pa.struct(
                        [("print", pa.int64()), ("size", pa.int32()), ("at", pa.int64()), ("windows", pa.list_(pa.int64()))]
                    )
                ),
            ),
        ]
    )
    return found


def _bit_filter(prints: DataFrame, bits: int) -> np.ndarray:
    """A filter of fixed size that has the bit of every fingerprint set."""
    slot = F.col("print").bitwiseAND(F.lit(bits - 1))
    rows = (
        prints.groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(print & 63 AS INT))")).alias("set"))
        .collect()
    )
    out = np.zeros(bits // 64, np.int64)
    for r in rows:
        out[r["at"]] = r["set"]
    return out.view(np.uint64)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a ten-word window of an item), ``n_items`` (items with such
    windows), ``items_sha256`` (of their ids, sorted as text and comma-joined)
    and ``contaminated``.

    An item of fewer than ten words is one window. Null and empty texts have no
    words and items without words no windows. Repeated document rows each get a
    row; repeated item ids count once; an item without an id marks words but is
    not counted.
    """
    items = written(
        benchmark.select(
            F.col(item_col).alias("item"), fingerprints(own_length=True)(F.col(item_text_col)).alias("f")
        ).select("item", "f.*"),
        "benchmark-prints",
    ).where("n_words > 0")
    # Items of the same words are one passage.
    passages = items.groupBy("whole").agg(F.collect_set(F.col("item").cast("string")).alias("ids"))
    known = (
        items.dropDuplicates(["whole"])
        .select("whole", F.explode("prints").alias("p"))
        .selectExpr("whole", "p.print AS print", "p.size AS size", "p.windows AS theirs")
        .distinct()
    )
    lengths = tuple(sorted(r[0] for r in items.select("n_words").where(f"n_words < {WINDOW_WORDS}").distinct().collect()))
    scan = fingerprints(lengths, _bit_filter(known, filter_bits))
    scanned = written(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), scan(F.col(text_col)).alias("f")
        ).selectExpr("id", "row", "f.n_words AS n_words", "f.prints AS prints"),
        "document-prints",
    )
    hits = (
        scanned.select("row", F.explode("prints").alias("p"))
        .selectExpr("row", "p.print AS print", "p.size AS size", "p.at AS at", "p.windows AS ours")
        .join(known, ["print", "size"])
        .selectExpr(
            "row", "whole", "size", "at",
            f"explode(filter(sequence(0, {_AROUND - 1}), k -> ours[k] = theirs[k])) AS k",
        )
        .selectExpr("row", "whole", "size", f"at - {_AROUND - 1} + k AS first")
        .distinct()
    )
    hits = written(hits, "hits")
    # Hit words as bits of 64-word stretches, so a word is counted once.
    covered = (
        hits.selectExpr("row", "first div 64 AS part", "cast(first % 64 AS INT) AS bit", "shiftleft(1L, size) - 1 AS run", "size")
        .selectExpr(
            "row",
            "explode(array(struct(part AS part, shiftleft(run, bit) AS bits), "
            "struct(part + 1 AS part, if(bit + size > 64, shiftrightunsigned(run, 64 - bit), 0L) AS bits))) AS s",
        )
        .groupBy("row", "s.part")
        .agg(F.bit_or("s.bits").alias("bits"))
        .groupBy("row")
        .agg(F.sum(F.bit_count("bits")).cast("bigint").alias("n_hit"))
    )
    named = (
        hits.select("row", "whole")
        .distinct()
        .join(passages, "whole")
        .groupBy("row")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("ids"))
    )
    n_hit, ids = F.coalesce("n_hit", F.lit(0).cast("bigint")), F.coalesce("ids", F.array().cast("array<string>"))
    return (
        scanned.drop("prints")
        .join(covered, "row", "left")
        .join(named, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
