"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

Tests compare each query with the SQL file of the same name. A file can include another as a
subquery by putting its name in double braces; files in `parts/` are only used as includes.
"""

import re
from importlib import resources


def load_sql(name: str) -> str:
    """Load the SQL file `name` and expand its includes. The SQL expects views named after the input tables."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )
