import hashlib
import random
import re

from ledgerlens.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for doc, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, item_text in items:
            own = words(item_text)
            n = min(10, len(own))
            windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
            at = [i for i in range(len(w) - n + 1) if tuple(w[i : i + n]) in windows] if n else []
            hit.update(i + k for i in at for k in range(n))
            if at:
                ids.add(str(item))
        sha = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        out[doc] = (len(w), len(hit), len(ids), sha, bool(hit))
    return out


def test_hits_equal_brute_force(spark):
    rng = random.Random(3)
    letters = lambda n: " ".join(rng.choice("abcdé") for _ in range(n))
    items = [(i, letters(rng.choice([10, 11, 14, 40]))) for i in range(30)]
    items += [(40, "short ITEM, here"), (41, "short item here"), (42, ""), (43, None), (44, "..."), (45, items[0][1])]
    docs = []
    for i in range(60):
        parts = [letters(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(items)[1] or ""
            cut = source.split(" ")[rng.randint(0, 3) :]
            parts += [" -- ".join(cut).upper(), letters(rng.randint(0, 5))]
        docs.append((i, "\n".join(parts)))
    docs += [(70, None), (71, ""), (72, "!!"), (73, "a short, item. HERE"), (74, (items[1][1] + " ") * 200)]
    got = benchmark_overlap(
        spark.createDataFrame([(a, b, 0) for a, b in docs], "doc_id long, text string, row int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == brute_force(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in benchmark_overlap(docs, none).collect()] == [(1, 3, 0, 0)]
    assert benchmark_overlap(docs.limit(0), none).count() == 0
