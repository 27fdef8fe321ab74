"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each `<query>.sql` favors readability over scalability. A `$name` placeholder expands to the named
statement in parentheses, which is either another query or a shared fragment from `parts`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> set[str]:
    """Return the names of the queries that have a reference SQL file."""
    return {file.name[:-4] for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")}


def load_sql(name: str) -> str:
    """Load a query or fragment and expand its placeholders; it expects views named after tables."""
    directory = _SQL_DIR if name in names() else _SQL_DIR / "parts"
    template = (directory / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", template)
