"""Encoders, models and scans on small invented texts with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, hidden_markov, licences, quality, token_spans, toxicity

ODD = [None, "", " ", "\n\n", "a", "I'll go  there 12345 — ça va?\r\n\tÜber 你好 🙂!!", "x" * 3000, "ab " * 700, "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encoder(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks.tokens, special_tokens={})


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")


def test_token_ids_equal_the_public_library(spark, ranks):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices("aetion th.é'\n", k=rng.randint(1, 200))) for _ in range(60)]
    ids = byte_pairs.encoded_documents(frame(spark, texts), ranks)
    back = ids.withColumn("back", byte_pairs.decode(spark, ranks, ids.token_ids)).collect()
    for r in back:
        want = encoder(ranks).encode_ordinary(texts[r.doc_id] or "")
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert bytes(r.back) == (texts[r.doc_id] or "").encode()


def test_long_words_and_digests(spark, ranks):
    rng = random.Random(8)
    texts = ODD + ["".join(rng.choices("aetionthsré", k=k)) for k in (1500, 2047, 2048, 2049, 9000, 100_000)]
    for r in frame(spark, texts).select("doc_id", byte_pairs.round_trip(spark, ranks, F.col("text")).alias("t")).select("doc_id", "t.*").collect():
        ids = np.array(encoder(ranks).encode_ordinary(texts[r.doc_id] or ""), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("rule", ["first", "last"])
def test_line_tokens_add_up_to_the_text(spark, ranks, rule):
    texts = ODD + ["one\n\n\ntwo\n", "a\nb"]
    totals = {}
    for r in token_spans.line_tokens(frame(spark, texts), ranks, rule=rule).collect():
        chars, tokens = totals.get(r.doc_id, (0, 0))
        totals[r.doc_id] = chars + r.n_chars, tokens + r.n_tokens
    assert totals == {i: (len(t or ""), len(encoder(ranks).encode_ordinary(t or ""))) for i, t in enumerate(texts)}


def test_likelihoods_and_base_score(spark):
    rng = random.Random(2)
    groups = ["red blue green", "uno dos tres"]
    texts = [" ".join(rng.choices(rng.choice(groups).split(), k=rng.randint(1, 30))) for _ in range(300)] + [None, ""]
    words = hidden_markov.learn_words(frame(spark, texts), own=4, listed=5)
    read = hidden_markov.read_texts(frame(spark, [*texts, "red unseen"]), *words, keep={"doc_id": F.col("doc_id")})
    model = hidden_markov.train(read, F.col("kept.doc_id") < len(texts), states=3)
    got = {r.doc_id: r for r in hidden_markov.score(read, model).collect()}
    counts = {}
    for t in texts:
        for w in [*(t or "").split(), None]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, t in enumerate([*texts, "red unseen"]):
        words = [*(t or "").split(), None]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_every_training_round_reads_all_texts(spark):
    # Invented texts with two halves: two states tell them apart, if no round goes without them.
    for words in ("red blue", "uno dos", "ping pong", "tick tock"):
        text = " ".join(w for w in words.split() for _ in range(40))
        docs = frame(spark, [text] * 5)
        model = hidden_markov.train(hidden_markov.read_texts(docs, *hidden_markov.learn_words(docs, own=3, listed=3)), states=2)
        assert np.ptp(np.log(model.emissions), axis=1).max() > 1


def test_forward_recursion_equals_sum_over_paths():
    rng = np.random.default_rng(1)
    start, moves, emissions = rng.dirichlet([1] * 2), rng.dirichlet([1] * 2, 2), rng.dirichlet([1] * 3, 2).T
    symbols = np.array([0, 2, 1, 1, 0])
    paths = 0.0
    for k in range(2**3):
        p = [k >> i & 1 for i in range(3)]
        paths += start[p[0]] * moves[p[0], p[1]] * moves[p[1], p[2]] * np.prod([emissions[s, q] for s, q in zip(symbols[:3], p)])
    got = hidden_markov.log_likelihoods(symbols, np.array([0, 3, 5]), start, moves, emissions)
    assert math.isclose(got[0], math.log10(paths)) and len(got) == 2


def test_expected_counts_equal_sums_over_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "STEPS", 2)  # a text has several stretches
    rng = np.random.default_rng(2)
    start, moves, emissions = rng.dirichlet([1] * 2), rng.dirichlet([1] * 2, 2), rng.dirichlet([1] * 3, 2).T
    texts = [[0, 2, 1, 1, 0], [1, 0, 2], [2]]
    first, pairs, held = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in texts:
        paths = list(itertools.product(range(2), repeat=len(text)))
        chance = lambda p: start[p[0]] * np.prod([moves[a, b] for a, b in zip(p, p[1:])]) * np.prod([emissions[s, q] for s, q in zip(text, p)])
        total = sum(map(chance, paths))
        for p in paths:
            share = chance(p) / total
            first[p[0]] += share
            for a, b in zip(p, p[1:]):
                pairs[a, b] += share
            for s, q in zip(text, p):
                held[s, q] += share
    symbols, bounds = np.concatenate(texts), np.array([0, 5, 8, 9])
    blocks = list(hidden_markov._side_by_side(symbols, bounds))
    assert len(blocks) == 1
    for got, want in zip(hidden_markov.expected_counts(blocks[0], start, moves, emissions), (first, pairs, held)):
        assert np.allclose(got, want)


def test_classifiers_learn_and_take_odd_texts(spark):
    # Invented texts; the insult is made up for the test.
    rng = random.Random(9)
    words = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "ban del fin gor hun jal".split()]
    spiced = lambda i: [*words, *["zorgle"] * 3] if i % 4 == 0 else words
    texts = [" ".join(rng.choices(spiced(i), k=119) + ["zorgle" if i % 4 == 0 else "kaban"]) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 != 0)) for i in range(600)], "doc_id long, toxic int, quality int")
    docs = frame(spark, texts + ODD)
    held = "doc_id % 5 = 0"
    bad = toxicity.probability(spark, toxicity.train(docs, labels.where(f"NOT {held}")), docs.text)
    good = quality.probability(spark, quality.train(docs, labels.where(f"NOT {held}")), docs.text)
    rows = docs.select("doc_id", bad.alias("bad"), good.alias("good")).collect()
    assert all(0 <= r.bad <= 1 and 0 <= r.good <= 1 for r in rows)
    tested = [r for r in rows if r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum((r.bad > 0.3) == (r.doc_id % 4 == 0) for r in tested) >= 0.95 * len(tested)
    assert sum((r.good > 0.7) == (r.doc_id % 4 != 0) for r in tested) >= 0.9 * len(tested)


def test_rare_words_of_toxic_texts_count(spark):
    # Invented texts; both insults are made up for the test, and the second is rare.
    rng = random.Random(5)
    words = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "ban del fin gor hun jal".split()]
    more = lambda i: ["zorgle"] * (i % 10 == 0) + ["quimbo"] * (i % 100 == 0)
    texts = [" ".join(rng.choices(words, k=40) + more(i) + rng.choices(words, k=9)) for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, texts), labels)
    rare, unseen = toxicity.evidence(model, pa.array(["quimbo", "vexxle"]))[:, 0]
    assert rare > unseen == 0


def test_toxicity_evidence_equals_smoothed_likelihoods(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEAST_CHANGE", 0.0)
    # Invented texts; the insults are made up for the test.
    rng = random.Random(6)
    words = "zorgle zorgling kaban kabel mintu sorpa tiv".split()
    texts = [(" ".join(rng.choices(words[:5] if i % 3 == 0 else words[2:], k=12)), int(i % 3 == 0)) for i in range(60)]
    pairs = {}
    for text, label in texts:
        listed = text.split()
        for pair in set(zip(listed, listed[1:])):
            pairs.setdefault(pair, [0, 0])[1 - label] += 1

    def smoothed(seen, share, lower):
        """Difference of the log-likelihoods, from toxic and ordinary sightings."""
        kept = [max(n - toxicity.DISCOUNT, 0) for n in seen]
        left = sum(seen) - sum(kept) + toxicity.SHARED
        plain = 1 / (1 - share + share * math.exp(lower))
        return math.log(kept[0] / share + left * plain * math.exp(lower)) - math.log(kept[1] / (1 - share) + left * plain)

    def followed(of):
        return [len({p for p, n in pairs.items() if n[k] and of(p[1])}) for k in (0, 1)]

    kinds, total = followed(lambda w: True), [sum(n[k] for n in pairs.values()) for k in (0, 1)]
    typical, usual = ((n[0] + 1) / (sum(n) + 2) for n in (kinds, total))
    begun = lambda w: smoothed(followed(lambda v: v[:4] == w[:4]), typical, 0)
    single = lambda w: smoothed(followed(lambda v: v == w), typical, begun(w))

    def after(u, w):
        n = [sum(c[k] for p, c in pairs.items() if p[0] == u) for k in (0, 1)]
        share = (n[0] + toxicity.SHARED * usual) / (sum(n) + toxicity.SHARED)
        return smoothed(pairs[u, w], share, single(w)) if (u, w) in pairs else single(w)

    model = toxicity._gains(toxicity._pair_counts(spark.createDataFrame(texts, "text string, label int")))
    tried = ["zorgle", "tiv", "zorgle kaban", "tiv zorgle", "sorpa mintu kabel", "kabe", "unseen"]
    want = [single(w[0]) + sum(map(after, w, w[1:])) for w in (t.split() for t in tried[:5])] + [begun("kabe"), 0.0]
    got = toxicity.evidence(model, pa.array(tried))[:, 0] * toxicity.LEAST_WORDS
    assert np.allclose(got, want)
    assert got[0] > 0 > got[1]  # what only ordinary texts say speaks against toxicity


def test_classifiers_without_labels(spark):
    docs, none = frame(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for module in (toxicity, quality):
        scores = docs.select(module.probability(spark, module.train(docs, none), docs.text).alias("p")).collect()
        assert len({r.p for r in scores}) == 1


def test_licence_notices(spark):
    texts = [
        "Some prose.\nReleased under the MIT license\nmore prose",
        "intro\n\nThis Source Code Form is subject to the terms\nof the Mozilla Public License, v. 2.0.\n\nend",
        "the license of a driver",
        *ODD,
    ]
    got = {r.doc_id: [n.licence for n in r.notices] for r in licences.licence_scan(frame(spark, texts)).collect()}
    assert got == {0: ["MIT"], 1: ["MPL-2.0"], **{i: [] for i in range(2, len(texts))}}


def test_notices_inside_longer_passages_and_full_texts(spark):
    # Invented notice and prose around templates.
    prose = "We went to the harbour and looked at all of the ships. " * 3
    full = licences.usual_templates()
    texts = ["Copyright 2024 Ann Lee. Released under the MIT License.", prose + licences.TEMPLATES["MPL-2.0"][0] + " " + prose, prose]
    texts += [prose + " ".join(full[k][-1].split()) + prose for k in ("Apache-2.0", "BSD-3-Clause", "GPL-3.0")]
    got = [{n.licence: n.dice for n in r.notices} for r in licences.licence_scan(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got[:3] == [{"MIT": 1.0}, {"MPL-2.0": 1.0}, {}]
    assert [g.get(k) for g, k in zip(got[3:], ("Apache-2.0", "BSD-3-Clause", "GPL-3.0"))] == [1.0] * 3


def test_each_notice_counts_for_the_licence_it_fits_best(spark):
    known = licences.TEMPLATES
    names = ["CC-BY-NC-4.0", "CC-BY-4.0", "CC-BY-NC-SA-4.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"]
    texts = [t for k in names for t in (known[k][0], f"By Ann Lee. {known[k][1]} All else is hers.")]
    texts += [" ".join([known["CC-BY-NC-4.0"][1]] * 5), known["CC-BY-NC-4.0"][1] + "\n" + known["CC-BY-4.0"][1]]
    got = [[n.licence for n in r.notices] for r in licences.licence_scan(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[k] for k in names for _ in range(2)] + [["CC-BY-NC-4.0"], ["CC-BY-4.0", "CC-BY-NC-4.0"]]


def dice(a, b):
    pairs = lambda t: {p for w in [re.findall(r"\w+", t.lower())] for p in zip(w, w[1:])}
    return 2 * len(pairs(a) & pairs(b)) / (len(pairs(a)) + len(pairs(b)))


def test_dice_coefficient(spark):
    template, text = "one two three four five six", "one two three four five seven"
    found = licences.licence_scan(frame(spark, [text]), {"own": [template]}, min_dice=0.5).first().notices
    assert math.isclose(found[0].dice, dice(template, text))
