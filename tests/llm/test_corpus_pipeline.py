"""Pipeline stages on small invented texts."""

import pytest

import corpus_pipeline


def edited(words, changes):
    """The words with ``changes`` of them replaced, each far from the next."""
    return [f"new{i}" if i % 20 == 10 and i // 20 < changes else w for i, w in enumerate(words)]


def test_near_copies_from_four_fifths_are_dropped(spark):
    # Invented words; of 196 shingles each, 176 / 216 = 0.81 and 171 / 221 = 0.77 are shared.
    one, other = ([f"{c}{i}" for i in range(200)] for c in "ab")
    texts = [one, edited(one, 4), other, edited(other, 5)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3, 4}


def test_one_row_of_repeated_rows_and_rows_without_id_stays(spark):
    # Invented texts.
    text, other = " ".join(f"a{i}" for i in range(200)), " ".join(f"b{i}" for i in range(200))
    near = text.replace("a100 ", "new ")
    rows = [(5, text), (5, text), (None, text), (None, near), (3, near), (None, other), (None, other), (8, ""), (8, ""), (9, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(3, near), (None, other), (8, ""), (9, None), (None, "")], key=str)


@pytest.mark.parametrize("ids", [[], [100, 101, 102, 103]])
def test_filters_keep_all_without_usable_labels(spark, scratch_dir, ids):
    # Invented texts; the labels are of no document here.
    folder = str(scratch_dir / f"labels-{len(ids)}")
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in ids], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(1, "one text"), (2, "another text"), (3, None)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.keep_good):
        assert stage(spark, docs, folder).count() == 3


def test_contaminated_rows_go_whatever_their_ids(spark, scratch_dir):
    # Invented passage and texts; a column has the name that stages use for their own.
    passage = " ".join(f"q{i}" for i in range(12))
    folder = str(scratch_dir / "one-passage")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(1, "clean", "x"), (1, f"so {passage} it goes", "x"), (None, passage, "x"), (None, "clean too", "x"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string")
    got = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs, folder).columns == docs.columns


def test_every_row_is_encoded(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_tokens) for r in corpus_pipeline.encode(spark, docs, "").collect()), key=str)
    assert got == [(1, 2), (1, 2), (None, 0)]
