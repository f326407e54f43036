"""Row numbering against a brute-force sort, including copies, many files and
blocks small enough that one file spans several of them."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.sources.ledger import number_rows

SCHEMA = "src_file string, line_no bigint, payload string"


def brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    return [(i + 1, *r) for i, r in enumerate(ordered)]


@settings(max_examples=15, deadline=None)
@given(
    files=st.lists(st.sampled_from(["a.csv", "b.csv", "B.csv", "é.csv", "a/b.csv"]), min_size=1, max_size=40),
    block=st.sampled_from([1, 2, 3, 1 << 16]),
    seed=st.integers(0, 1000),
)
def test_row_seq_is_rank_in_file_order(spark, files, block, seed):
    rnd = random.Random(seed)
    rows = []
    for f in files:
        line = rnd.randint(1, 12)
        rows.append((f, line, f"{f}:{line}"))
    # Exact copies of a record (same file, line and text) are allowed.
    rows += [rows[0]] * rnd.randint(0, 3)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in number_rows(df, block=block).collect())
    # Copies are identical rows, so the rows listed by row_seq are determined.
    assert got == brute_force(rows)


def test_numbering_survives_repartitioning(spark):
    rows = [(f"f{i % 5}.csv", i // 5 + 1, str(i)) for i in range(500)]
    base = spark.createDataFrame(rows, SCHEMA)
    one = {r.payload: r.row_seq for r in number_rows(base.coalesce(1), block=7).collect()}
    many = {r.payload: r.row_seq for r in number_rows(base.repartition(11), block=7).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, 501))


def test_plan_has_no_unpartitioned_window_over_rows(spark):
    rows = [("f.csv", i, str(i)) for i in range(1, 50)]
    plan = number_rows(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The only single-partition step sorts the block table, which has no payload column.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "payload" not in line


def test_first_rows_numbered_matches_full_numbering(spark):
    from ledgerlens.sources.ledger import first_rows_numbered

    rows = [(f"f{i % 4}.csv", i // 4 + 1, "x" if i % 7 == 0 else "y") for i in range(400)]
    rows += [rows[7], rows[7]]  # copies of a picked record
    df = spark.createDataFrame(rows, SCHEMA)
    full = number_rows(df, block=5).where("payload = 'x'").orderBy("row_seq").limit(9).collect()
    fast = first_rows_numbered(df, "payload = 'x'", 9, block=5).collect()
    assert [tuple(r) for r in fast] == [tuple(r) for r in full]
