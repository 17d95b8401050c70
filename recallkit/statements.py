"""DuckDB reference queries used to verify job results.

Each query lives in the `sql` directory next to its job and reads the input tables by name. `$name` expands to
another query as a subquery, and `folded(column)` lowercases text and strips accents and trailing spaces.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement and expand its macros into one self-contained query."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    sql = re.sub(
        r"\bfolded\(([\w.]+)\)",
        r"lower(strip_accents(nfc_normalize(rtrim(\1, ' '))))",
        sql,
    )
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
