"""Token counts of a document's parts, from one encoding of the whole document.

Encoding parts one by one miscounts: tokens may join the end of one part to the
start of the next. Here the joined text is encoded once, each token is placed by
the bytes it covers, and the places are joined to the parts' own intervals. A
token that crosses a boundary is counted whole, by an explicit rule: for the part
that holds its first byte, or for the one that holds its last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.byte_pairs import SPLIT_PATTERN, Ranks

RULES = ("first", "last")


def part_tokens(spark: SparkSession, ranks: Ranks, parts: Column | str, rule: str = "first") -> Column:
    """For a column of consecutive parts of a text (array of strings): the number
    of tokens of each. They add up to the tokens of the whole text. Null parts
    are empty; a null array gives null."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared = spark.sparkContext.broadcast(ranks)  # as large as the rank file

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = shared.value
        sizes = np.diff(ranks.ends)
        encode = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.tokens, special_tokens={}
        ).encode_ordinary
        for column in batches:
            out = []
            for own in column.to_pylist():
                if own is None:
                    out.append(None)
                    continue
                own = [p or "" for p in own]
                bounds = np.cumsum([0, *(len(p.encode()) for p in own)])
                ends = np.cumsum(sizes[encode("".join(own))]) if own else bounds[:0]
                places = ends - 1 if rule == "last" else np.concatenate([[0], ends[:-1]])[: len(ends)]
                out.append(np.diff(np.searchsorted(places, bounds)))
            yield pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(counted, "array<bigint>")(parts)


def line_tokens(
    docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text", rule: str = "first"
) -> DataFrame:
    """One row per line of each document: its id, ``line`` (from 1),
    ``n_chars`` (its line break included) and ``n_tokens``.

    A null or empty text is one empty line. Repeated documents are counted each.
    """
    # Cut after each line break; a break at the very end starts no line.
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), r"(?<=\n)(?!\z)")
    cut = docs.select(F.col(id_col), lines.alias("lines"))
    counts = part_tokens(docs.sparkSession, ranks, F.col("lines"), rule)
    pairs = cut.select(id_col, F.arrays_zip(F.transform("lines", F.length).alias("c"), counts.alias("t")).alias("p"))
    return pairs.select(id_col, F.posexplode("p").alias("k", "p")).select(
        id_col,
        (F.col("k") + 1).alias("line"),
        F.col("p.c").cast("bigint").alias("n_chars"),
        F.col("p.t").alias("n_tokens"),
    )
