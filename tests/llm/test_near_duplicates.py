import random
import re

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_texts(seed=5):
    """Invented texts: chains of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéß", k=rng.randint(1, 6)))
    texts = []
    for _ in range(12):
        words = [word() for _ in range(rng.choice([4, 6, 40, 150, 400]))]
        for _ in range(rng.randint(1, 12)):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = word()
                if rng.random() < 0.3:
                    words = words[: max(1, len(words) - 3)]
    texts += [None, "", " \n\t", "one", "One", "one two", "A b\xa0c d e", "a B\xa0c  d\ne", texts[3].upper(), "x " * 5000]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == brute_force(rows)


def test_edited_copies_of_one_text_equal_brute_force(spark):
    # Invented copies: some link to the smallest id, some only to each other.
    rng = random.Random(3)
    source = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(80):
        words = list(source)
        for place in rng.sample(range(0, 150, 10), rng.choice([1, 2, 3, 4])):
            words[place] = rng.choice(["red", "blue", f"own{i}"])
        rows.append((i, " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g"
    got = near_duplicates(spark.createDataFrame([(2, text), (2, text), (5, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [(0, 2, False), (2, 2, True), (2, 2, True), (5, 2, False)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}
