"""Reference SQL definitions of job outputs.

Each job whose result can be expressed in SQL has a ``.sql`` file next to its code, with a DuckDB query over the
input tables. This is the readable specification that tests validate the job against. An ``{other_name}``
placeholder includes another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name``, recursively expanding its includes."""
    [path] = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})",
        path.read_text(encoding="utf-8"),
    )
