"""Reference queries in plain DuckDB SQL, used by the tests to cross-check job results.

Each query is a ``.sql`` file next to the code it verifies, and refers to the data directory's tables
by name. A ``${name}`` placeholder expands to another file's query as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in templates}
