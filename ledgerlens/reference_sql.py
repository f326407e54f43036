"""Reference SQL: each query stated independently in DuckDB SQL.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads the input tables by name (``ledger_rows``, ``ledger_files``,
``alert_tiers``, ``scorecard_floors``) plus shared named building blocks:
``L`` is the typed, numbered ledger (``TYPED_LEDGER_SQL`` below) and files
whose name starts with ``_`` are building blocks other files use. A first line
``-- uses: a, b`` names the blocks a file needs; ``reference_sql`` resolves
them into one ``WITH`` statement per query. The tests compare every query
with its statement on the same tables.
"""

from __future__ import annotations

from pathlib import Path

from ledgerlens.config import (
    DATE_COLUMNS,
    DOUBLE_COLUMNS,
    INT_COLUMNS,
    LEDGER_COLUMNS,
    MISSING_TOKENS,
    MONEY_COLUMNS,
    NA,
    NUMERIC_OR_DATE_COLUMNS,
    REQUIRED_HEADERS,
)

PACKAGE_DIR = Path(__file__).resolve().parent
SQL_DIRS = ("sources", "operators", "plans")


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _typed_ledger_sql() -> str:
    tokens = ", ".join(_quote(t) for t in MISSING_TOKENS)
    tokens_na = tokens + ", " + _quote(NA)
    required = ", ".join(_quote(h) for h in REQUIRED_HEADERS)
    cols = []
    for c in LEDGER_COLUMNS:
        t = tokens_na if c in NUMERIC_OR_DATE_COLUMNS else tokens
        text = f"CASE WHEN {c} IN ({t}) THEN NULL ELSE {c} END"
        if c == "txn_date":
            expr = f"CAST(strptime({text}, '%m/%d/%Y') AS DATE)"
        elif c == "due_date":
            expr = f"CAST(try_strptime({text}, '%m/%d/%Y') AS DATE)"
        elif c in INT_COLUMNS:
            expr = f"CAST({text} AS INTEGER)"
        elif c in MONEY_COLUMNS:
            expr = f"CAST({text} AS DECIMAL(18,2))"
        elif c in DOUBLE_COLUMNS:
            expr = f"CAST({text} AS DOUBLE)"
        else:
            expr = text
        cols.append(f"    {expr} AS {c}")
    assert set(DATE_COLUMNS) <= set(LEDGER_COLUMNS)
    body = ",\n".join(cols)
    return f"""SELECT CAST(row_number() OVER (ORDER BY src_file, line_no) AS BIGINT) AS row_seq,
    src_file, line_no,
{body}
FROM ledger_rows
WHERE src_file IN (
    SELECT src_file FROM ledger_files
    WHERE list_has_all(
        string_split(CASE WHEN starts_with(header_line, chr(65279))
                          THEN substr(header_line, 2) ELSE header_line END, ','),
        [{required}]))"""


# The typed ledger: rows of accepted files, every column typed, numbered in
# file order.
TYPED_LEDGER_SQL = _typed_ledger_sql()


def _sql_files() -> dict[str, Path]:
    found = {}
    for d in SQL_DIRS:
        for p in sorted((PACKAGE_DIR / d).glob("*.sql")):
            found[p.stem.lstrip("_")] = p
    return found


def _parse(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- uses:"):
        uses = [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
        return uses, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def compose(name: str) -> str:
    """One self-contained statement for ``name``."""
    files = _sql_files()
    bodies: dict[str, str] = {"L": TYPED_LEDGER_SQL}
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        if n == "L":
            order.append(n)
            return
        uses, body = _parse(files[n])
        for u in uses:
            visit(u)
        bodies[n] = body
        order.append(n)

    uses, body = _parse(files[name])
    for u in uses:
        visit(u)
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{bodies[n]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query with reference SQL."""
    return {
        name: compose(name)
        for name, path in _sql_files().items()
        if not path.name.startswith("_")
    }
