"""DuckDB reference SQL used to test the named queries. Excluded from the installed library.

The SQL reads views with the same names as the tables. In the SQL files, ``{{name}}`` expands to the contents
of ``shared/name.sql``, and ``{{name value}}`` also substitutes ``value`` for each ``$value``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_expected_result_sql() -> dict[str, str]:
    """Load the expected-result SQL for each query that can be fully expressed in SQL."""
    return _load_statements(_SQL_DIR)


def load_reference_metric_sql() -> dict[str, str]:
    """Load the SQL that computes exact reference metrics for each approximate or ML query."""
    return _load_statements(_SQL_DIR / "exact")


def _load_statements(sql_dir: Path) -> dict[str, str]:
    return {file.stem: expand_sql(file.read_text()) for file in sql_dir.glob("*.sql")}


def expand_sql(sql: str) -> str:
    """Recursively replace placeholders with shared SQL fragments."""

    def expand_placeholder(match: re.Match) -> str:
        name, value = match.groups()
        return expand_sql(
            (_SQL_DIR / "shared" / f"{name}.sql")
            .read_text()
            .strip()
            .replace("$value", f"({value})")
        )

    return re.sub(r"\{\{(\w+) ?(.*?)\}\}", expand_placeholder, sql)
