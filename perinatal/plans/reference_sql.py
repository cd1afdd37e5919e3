"""DuckDB statements that state what some jobs return, for testing the Spark plans.

Each ``sql/<job>.sql`` runs over the source tables registered as views under
their own names. It is written in the plain shape of the definition (windows,
correlated subqueries, self-joins) where the Spark plan uses aggregates, so that
agreement checks the rewrites. The marker ``/*cohort*/`` stands for the cohort
statement, which many jobs start from, and ``/*sql:<job>*/`` for another job's
statement (used by the feature table, which joins them all).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
COHORT_MARKER = "/*cohort*/"


def reference_sql(name: str) -> str | None:
    """The statement for job ``name`` with referenced statements inlined, or None when there is none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    text = path.read_text()
    while "/*sql:" in text:
        start = text.index("/*sql:")
        end = text.index("*/", start)
        inner = reference_sql(text[start + 6 : end])
        text = text[:start] + _strip_comments(inner) + text[end + 2 :]
    if COHORT_MARKER in text:
        text = text.replace(COHORT_MARKER, _strip_comments((SQL_DIR / "delivery_cohort.sql").read_text()))
    return text


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def all_reference_sql() -> dict[str, str]:
    """Every job name with a reference statement."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
