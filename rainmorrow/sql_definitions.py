"""Reference definitions of job outputs, written as plain DuckDB SQL over the input tables.

Each ``.sql`` file lives next to the code it mirrors, and a ``$name`` placeholder expands to the
file of that name as a subquery. No job runs this SQL; tests compare job results against it.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_definitions() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    return set(_load_definitions())


def render_sql(name: str) -> str:
    """Return the named SQL definition with its placeholders recursively expanded to subqueries."""
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{render_sql(match[1])})",
        _load_definitions()[name],
    )
