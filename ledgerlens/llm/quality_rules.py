"""Quality rules whose cutoffs keep a promise about good texts.

Each rule rejects texts with too much of something: symbols, repeated lines, long
words and so on. How much is too much is decided for each stratum (a language, say)
on labelled texts that serve nothing else. Cutoffs are tried from lenient to strict;
one stands if an exact binomial test shows that it rejects less than ``RISK`` of all
good texts, and the first that fails ends the series. The error chance of a test is
``DOUBT`` shared among all rules and strata (Bonferroni), so with probability
1 - ``DOUBT`` every cutoff in use keeps its promise. A stratum with too few labels to
show it gets no cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written
from ledgerlens.llm.words import alphabet, grams, text_blocks, words_of

# Largest share of good texts that one rule may reject, and the chance that any
# cutoff breaks this.
RISK, DOUBT = 0.005, 0.05
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOLS = "#*$%&|<>"

# What each rule measures, and its most lenient and strictest cutoff.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 3.0, 0.02),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.9, 0.05),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.5, 0.02),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.9, 0.05),
    "long_words": ("try_divide(word_chars, n_words)", 20.0, 5.0),
    "short_words": ("try_divide(n_words, word_chars)", 0.6, 0.2),
}
CUTOFFS = 24

FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
_CASED = alphabet("".join(c for c in map(chr, range(128)) if c not in " \t\n\v\f\r"), lower=False)
_SYMBOL, _CAPITAL = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_CAPITAL[65:91] = True
_CHAR = (_CASED.kinds > 0) & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of code points in words


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside runs of three that occur twice or more."""
    _, which, n = np.unique(grams(hashes, 3), return_inverse=True, return_counts=True)
    at = np.flatnonzero(n[which] > 1)
    return len(np.unique(np.concatenate([at, at + 1, at + 2]))) if len(at) else 0


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those equal to an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def text_facts(text: Column | str) -> Column:
    """Counts that the rules read, as one struct (null: empty)."""

    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [np.zeros((0, len(FACTS)), np.int64)]
            for data, starts in text_blocks(texts):
                words = words_of(data, starts, _CASED)
                sums = [np.diff(np.concatenate([[0], np.cumsum(kind[data])])[starts]) for kind in (_CHAR, _SYMBOL, _CAPITAL)]
                repeated = [_repeated_words(words.hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
                content = data.tobytes()
                lines = np.array([_lines(content[a:b]) for a, b in zip(starts[:-1], starts[1:])], np.int64).reshape(-1, 2)
                rows.append(np.stack([np.diff(words.bounds), sums[0], sums[1], lines[:, 1], np.array(repeated, np.int64), lines[:, 0], sums[2]], 1))
            table = np.concatenate(rows)
            yield pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(FACTS))], names=list(FACTS))

    return F.arrow_udf(counted, "struct<" + ", ".join(f"{f}: bigint" for f in FACTS) + ">")(text)


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` hits in ``n`` draws of chance ``p``; 1 if ``k`` is
    no less than expected."""
    if k >= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _cutoffs(rule: str) -> list[float]:
    _, lenient, strict = RULES[rule]
    return np.geomspace(lenient, strict, CUTOFFS).tolist()


def certified_cutoffs(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """``stratum``, ``rule`` and the strictest ``cutoff`` that holds (null: none), from
    the facts of good texts and their ``stratum``.

    Texts are only counted, by how many cutoffs of a rule they exceed.
    """

    def exceeded(rule: str) -> Column:
        measure = F.expr(RULES[rule][0])
        level = F.size(F.filter(F.array(*map(F.lit, _cutoffs(rule))), lambda cutoff: measure > cutoff))
        return F.struct(F.lit(rule).alias("rule"), level.alias("level"))

    counts = written(
        good.select("stratum", F.explode(F.array(*map(exceeded, RULES))).alias("e")).groupBy("stratum", "e.rule", "e.level").agg(F.count(F.lit(1)).alias("n")),
        "rule-counts",
    )
    tests = max(1, counts.select("stratum", "rule").distinct().count())

    def chosen(levels: pd.DataFrame) -> pd.DataFrame:
        rule, n = levels["rule"].iloc[0], int(levels["n"].sum())
        cutoff = None
        for i, c in enumerate(_cutoffs(rule)):
            rejected = int(levels.loc[levels["level"] > i, "n"].sum())
            if chance_of_at_most(rejected, n, risk) > doubt / tests:
                break
            cutoff = c
        return pd.DataFrame({"stratum": [levels["stratum"].iloc[0]], "rule": [rule], "cutoff": [cutoff]})

    # A group has one row for each number of cutoffs.
    return counts.groupBy("stratum", "rule").applyInPandas(chosen, "stratum string, rule string, cutoff double")


def judged(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_col: str = "doc_id", text_col: str = "text", risk: float = RISK, doubt: float = DOUBT
) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` (too short, or mostly
    repeated) and ``kept``: neither that nor rejected by a rule with a cutoff.

    Good texts are those of ``docs`` that pass the base and that ``labels`` call good
    (``quality`` 1; of contradicting labels 1 counts). Null strata are one. Null and
    empty texts are too short. Without labels only the base rejects.
    """
    base = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words")
    facts = written(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_facts(F.col(text_col)).alias("f"))
        .select("id", "stratum", "f.*")
        .withColumn("base_failed", base),
        "text-facts",
    )
    known = labels.where("quality = 1").select(F.col(id_col).alias("id")).distinct()
    cutoffs = certified_cutoffs(facts.where("NOT base_failed").join(known, "id", "left_semi"), risk, doubt)
    by_rule = cutoffs.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"most_{r}") for r in RULES])
    rejected = " OR ".join(f"coalesce({measure} > most_{rule}, false)" for rule, (measure, _, _) in RULES.items())
    verdict = F.when(F.col("base_failed"), False).otherwise(~F.expr(rejected))
    return facts.join(written(by_rule, "rule-cutoffs"), "stratum", "left").select(F.col("id").alias(id_col), *FACTS[:5], "base_failed", verdict.alias("kept"))
