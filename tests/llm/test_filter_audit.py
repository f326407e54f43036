"""Filter masks and all their orders against a plain count, on invented texts."""

import itertools
import re

import pytest

from ledgerlens.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [None, "", " \n", LONG, LONG, "SHOUT " * 300, "cost $5 | " * 10, LONG + " #", "é" * 40_000, "ÀÉ " * 210, LONG.upper()]


def plain_orders(rows, good, toxic):
    """Rows are (id, text, part)."""
    failing = []
    for i, text, part in rows:
        words, text = WORDS.findall(text or ""), text or ""
        copy = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)
        capitals = sum("A" <= c <= "Z" for c in text)
        checks = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text), bool(set(text) & set("#$%&*|")), copy]
        failing.append((i, part or "", {f for f, bad in zip("ABCDE", checks) if bad}))
    out = {}
    for part in {p for _, p, _ in failing}:
        own = [(i, f) for i, p, f in failing if p == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [i for i, f in own if name in f and not f & before]
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    sum(not f & (before | {name}) for _, f in own),
                    len(removed),
                    sum(name in f and bool(f & before) for _, f in own),
                    sum(f == {name} for _, f in own),
                    sum(i in good for i in removed),
                    sum(i in toxic for i in removed),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("counters", [None, 64])
def test_orders_equal_a_plain_count(spark, monkeypatch, counters):
    if counters:  # so few that nearly every text may be a repeat
        monkeypatch.setattr(filter_audit, "MAX_COUNTERS", counters)
    rows = [(100 - i, t, p) for i, (t, p) in enumerate(itertools.product(TEXTS, ["en", None, ""]))]
    rows += [(None, LONG, "en"), (None, None, "en"), rows[3], rows[9]]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, mask int, part string")
    labels = spark.createDataFrame([(91, 1, 0), (91, 0, 0), (90, 0, 1), (85, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.filter_orders(docs, labels).collect()}
    assert got == plain_orders(rows, {91, 85}, {90})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_orders(docs, labels).count() == 0
