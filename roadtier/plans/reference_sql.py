"""Reference SQL (DuckDB dialect) stating what the reports return, used to test them.

Each ``sql/<name>.sql`` holds one report over views named after the tables
(``accident_reports``, ``state_lookup``, ...). Shared row sets are prepended as
common table expressions: ``silver`` (``silver_rows.sql``), ``gold``
(``gold_rows.sql``) and ``training`` (Gold rows with every model input present).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("silver_rows", "gold_rows")
TRAINING_ROWS = "SELECT * FROM gold WHERE distance_mi IS NOT NULL AND NOT isnan(distance_mi)"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def reference_sql(name: str) -> str:
    """The full statement for one report, shared row sets included."""
    return compose(_read(name))


def compose(statement: str) -> str:
    """Prepend the shared row sets (silver, gold, training) to a statement over them."""
    ctes = [
        f"silver AS ({_strip_comments(_read('silver_rows'))})",
        f"gold AS ({_strip_comments(_read('gold_rows'))})",
        f"training AS ({TRAINING_ROWS})",
    ]
    body = _strip_comments(statement)
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
