"""From raw export rows to the typed, ordered ledger.

``load_ledger`` keeps the rows of accepted files and types every column;
``number_rows`` adds ``row_seq``, the 1-based position in file order. Most
jobs never need ``row_seq`` itself: ordering by ``(src_file, line_no)`` ranks
rows identically, so only jobs that *output* ``row_seq`` pay for numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.config import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    LEDGER_COLUMNS,
    MISSING_TOKENS,
    MONEY_COLUMNS,
    NA,
    NUMERIC_OR_DATE_COLUMNS,
    DATE_PATTERN,
)
from ledgerlens.sources.headers import accepted_files

# Lines per numbering block. A block is the unit that one window partition
# numbers, so a single huge export is spread over many tasks.
ROW_BLOCK = 1 << 16

TYPED_COLUMNS = ("src_file", "line_no") + LEDGER_COLUMNS


def _column_type(name: str) -> DataType:
    for names, kind in (
        (INT_COLUMNS, IntegerType()),
        (MONEY_COLUMNS, DecimalType(18, 2)),
        (DOUBLE_COLUMNS, DoubleType()),
        (DATE_COLUMNS, DateType()),
        (("line_no",), LongType()),
    ):
        if name in names:
            return kind
    return StringType()


LEDGER_SCHEMA = StructType([StructField(name, _column_type(name)) for name in TYPED_COLUMNS])


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _typing_sql() -> list[str]:
    """One SQL expression per typed column (built once, parsed by Spark)."""
    tokens = ", ".join(_sql_text(t) for t in MISSING_TOKENS)
    tokens_na = tokens + ", " + _sql_text(NA)
    exprs = ["src_file", "line_no"]
    for name in LEDGER_COLUMNS:
        listed = tokens_na if name in NUMERIC_OR_DATE_COLUMNS else tokens
        text = f"CASE WHEN `{name}` IN ({listed}) THEN NULL ELSE `{name}` END"
        if name == "txn_date":
            value = f"to_date({text}, '{DATE_PATTERN}')"
        elif name == "due_date":
            value = f"try_to_date({text}, '{DATE_PATTERN}')"
        elif name in INT_COLUMNS:
            value = f"CAST({text} AS INT)"
        elif name in MONEY_COLUMNS:
            # Casting text to decimal rounds half up (away from zero) to cents.
            value = f"CAST({text} AS DECIMAL(18,2))"
        elif name in DOUBLE_COLUMNS:
            value = f"CAST({text} AS DOUBLE)"
        else:
            value = text
        exprs.append(f"{value} AS `{name}`")
    return exprs


TYPING_SQL = tuple(_typing_sql())


def type_ledger(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every column of raw export rows (all text but ``line_no``).

    Missing-value tokens become null everywhere; ``Not Applicable`` also
    becomes null in number and date columns and stays text elsewhere. Money
    rounds to cents half away from zero; ``txn_date`` must parse (ANSI
    ``to_date`` fails the job otherwise), an unreadable ``due_date`` becomes
    null. Other text is kept byte for byte. Columns named in ``keep`` are
    carried through unchanged after the typed ones.
    """
    return raw.selectExpr(*TYPING_SQL, *[f"`{k}`" for k in keep])


def load_ledger(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The typed ledger: rows of accepted export files, repeats kept.

    Rows of files whose header lacks a required column, or of files absent from
    the file table, are left out. The semi join's build side is one narrow row
    per accepted file; adaptive execution broadcasts it when it is small.
    """
    kept = rows.join(accepted_files(files), "src_file", "left_semi")
    return type_ledger(kept)


def _with_block(ledger: DataFrame, block: int) -> DataFrame:
    return ledger.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)).cast("bigint"))


def block_offsets(ledger: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """Rows before each block of ``block`` consecutive line numbers of a file,
    in file order: ``(src_file, _blk, _off)``. Block sizes come from a narrow
    aggregate combined map-side; the prefix sum runs over the block table,
    about one row per ``block`` ledger rows plus one per export file."""
    sizes = _with_block(ledger.select("src_file", "line_no"), block).groupBy("src_file", "_blk").agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.orderBy("src_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "src_file", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )


def _number_blocks(rows: DataFrame, offsets: DataFrame, columns: list[str]) -> DataFrame:
    in_block = Window.partitionBy("src_file", "_blk").orderBy("line_no")
    numbered = rows.withColumn("_rn", F.row_number().over(in_block))
    out = numbered.join(offsets, ["src_file", "_blk"]).withColumn(
        "row_seq", (F.col("_off") + F.col("_rn")).cast("bigint")
    )
    return out.select("row_seq", *[c for c in columns if c != "row_seq"])


def number_rows(ledger: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """Add ``row_seq``: the 1-based rank by ``src_file`` (binary order), then
    ``line_no``. Copies of one record get consecutive numbers.

    Deterministic and skew-proof: each file's lines are cut into blocks of
    ``block`` consecutive line numbers; ``block_offsets`` gives each block's
    starting position and each block is numbered by its own window
    partition. A huge export spans many blocks, so no task holds more than
    one block of rows; no range sampling is involved, so recomputing a lost
    partition yields the same numbers.
    """
    rows = _with_block(ledger, block)
    return _number_blocks(rows, block_offsets(ledger, block), ledger.columns)


def number_matching(
    ledger: DataFrame, condition: Column, columns: tuple[str, ...], block: int = ROW_BLOCK, whole: DataFrame | None = None
) -> DataFrame:
    """``row_seq`` and ``columns`` of the rows that meet ``condition``.

    Every row counts towards the positions, but rows that do not qualify travel
    through the numbering shuffle without their columns. ``whole`` has the same
    rows as ``ledger`` and is cheaper to count, if ``ledger`` was joined.
    """
    rows = _with_block(ledger, block).select(
        "src_file", "_blk", "line_no", F.when(condition, F.struct(*columns)).alias("_row")
    )
    in_block = Window.partitionBy("src_file", "_blk").orderBy("line_no")
    kept = rows.withColumn("_rn", F.row_number().over(in_block)).where("_row IS NOT NULL")
    return kept.join(block_offsets(ledger if whole is None else whole, block), ["src_file", "_blk"]).select(
        (F.col("_off") + F.col("_rn")).cast("bigint").alias("row_seq"), "_row.*"
    )


def first_rows_numbered(
    ledger: DataFrame, condition: str, k: int, block: int = ROW_BLOCK
) -> DataFrame:
    """The first ``k`` rows (file order) meeting the SQL ``condition``, with
    their exact ``row_seq``, without numbering the whole ledger.

    A distributed top-k finds the keys of those rows; only the line blocks
    holding them are numbered (at most ``k`` blocks), using offsets from the
    narrow block-size table. Copies of a picked record share its block, so
    every row the answer needs is among the numbered ones.
    """
    picked = (
        ledger.where(condition)
        .select("src_file", "line_no")
        .orderBy("src_file", "line_no")
        .limit(k)
    )
    blocks = _with_block(picked, block).select("src_file", "_blk").distinct()
    rows = _with_block(ledger, block).join(blocks, ["src_file", "_blk"], "left_semi")
    numbered = _number_blocks(rows, block_offsets(ledger, block), ledger.columns)
    return numbered.where(condition).orderBy("row_seq").limit(k)


def unparsed_due_dates(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of accepted files whose due date text is present but is not a
    month/day/year date (``TBD``, ``2/30/2024``, ``13/01/2024``)."""
    raw = rows.join(accepted_files(files), "src_file", "left_semi")
    typed = type_ledger(raw.withColumn("due_text", F.col("due_date")), keep=("due_text",))
    tokens = list(MISSING_TOKENS) + [NA]
    bad = (
        F.col("due_text").isNotNull()
        & ~F.col("due_text").isin(tokens)
        & F.col("due_date").isNull()
    )
    return number_matching(typed, bad, ("txn_id", "due_text"))
