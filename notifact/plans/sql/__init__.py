"""Reference implementations of the plans in DuckDB SQL, used by the tests to verify plan results.

`<plan>.sql` reads the data directory's tables as views. A `$name` placeholder expands to the subquery in
`shared/<name>.sql`.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "shared"


def load_equivalent_sql(plan: Callable) -> str | None:
    """Load a plan's query from the `sql` directory next to its module, or return None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(plan)).parent / "sql" / f"{plan.__name__}.sql"
    return (
        expand_shared_subqueries(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def expand_shared_subqueries(sql: str) -> str:
    """Recursively replace each `$name` placeholder with its shared subquery."""

    def load_subquery(match: re.Match) -> str:
        return f"({expand_shared_subqueries((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text(encoding='utf-8'))})"

    return re.sub(r"\$([a-z_]+)", load_subquery, sql)
