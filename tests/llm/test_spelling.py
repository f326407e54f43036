"""Spelling forms against a comparison of all pairs, on invented words."""

import random

from ledgerlens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    out = {}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        out[w] = form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))
    return out


def test_forms_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeéü", k=rng.randint(5, 9)))
        for step in range(8):  # a chain of edits, rarer and rarer; ties too
            counts[word] = 3 << rng.choice([8 - step, 2])
            at = rng.randrange(len(word))
            edited = rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abé") + word[at:], word[:at] + "e" + word[at + 1 :]])
            word = edited if len(edited) >= 5 else word
    counts |= {"aaaaa": 4, "aaaaaa": 8, "a" * 300: 5, "a" * 301: 50}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(frame).collect()}
    assert got == plain_forms(counts)


def test_word_counts(spark):
    texts = [None, "", "Hello hello HELLO-world", "worldworld " * 3, "Éclair éclair éclair éclair", "abcd " * 9, "x" * 50_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {"hello": 3, "worldworld": 3, "éclair": 3}  # É is another letter
    assert spelling.spelling_forms(spelling.word_counts(docs.limit(0))).count() == 0
