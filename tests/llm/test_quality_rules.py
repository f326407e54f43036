"""Text counts against plain Python, and the promise about good texts."""

import math
import random
import re
from collections import Counter

from ledgerlens.llm import quality_rules

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\n", "a b c a b c", "a a a a a", "one\none\n\n \n \none ", "Ä# é|\r\nÄ# é|\r\n", "x " * 30_000, "é" * 50_000, "a b\na b c\na b"]


def plain_facts(text):
    text = text or ""
    words = WORDS.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def test_facts_and_base_rules(spark):
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(ODD)], "doc_id long, text string, lang string, n_words int, stratum string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality_rules.judged(docs.unionByName(docs), none).collect():
        facts = plain_facts(ODD[r.doc_id])
        assert tuple(r)[1:6] == facts
        assert r.base_failed == (facts[0] < 50 or 100 * facts[4] > 50 * facts[0]) and r.kept != r.base_failed
    assert quality_rules.judged(docs.limit(0), none).count() == 0


def test_binomial_chances():
    for k, n, p in [(0, 10, 0.3), (2, 50, 0.1), (7, 900, 0.02), (3, 2000, 0.005)]:
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert math.isclose(quality_rules.chance_of_at_most(k, n, p), exact, rel_tol=1e-9)
    assert quality_rules.chance_of_at_most(5, 100, 0.05) == 1


def test_rules_reject_bad_texts_and_few_good_ones(spark):
    # Invented prose; every tenth text is littered with symbols.
    rng = random.Random(6)
    words = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "ban del fin gor hun jal".split()]
    prose = lambda i: " ".join(w + "##" * (i % 10 == 0) for w in rng.choices(words, k=60))
    rows = [(i, prose(i), "en" if i % 4 else "rare") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i in range(4000) if i % 4 or i < 400], "doc_id long, quality int")
    got = {r.doc_id: r.kept for r in quality_rules.judged(docs, labels, risk=0.01).collect()}
    assert all(got[i] == (i % 10 != 0) for i in got if i % 4)
    # A hundred labels can't show that one text in a hundred is lost at most.
    assert all(got[i] for i in got if i % 4 == 0)
