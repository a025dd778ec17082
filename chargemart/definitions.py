"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each definition is stored in the ``sql`` directory next to its job. They specify the expected results and are
not optimized for scale; the tests compare the Spark jobs against them. ``$name`` inlines another definition
as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def read_sql_definition(name: str, *extra_roots: Path) -> str:
    """Read ``<name>.sql`` and expand its ``$name`` references, searching this package and then ``extra_roots``."""
    for root in (_PACKAGE_DIR, *extra_roots):
        for path in root.glob(f"*/sql/{name}.sql"):
            sql = path.read_text(encoding="utf-8")
            return re.sub(
                r"\$(\w+)",
                lambda match: f"(\n{read_sql_definition(match[1], *extra_roots)})",
                sql,
            )
    raise LookupError(f"no SQL definition named {name}")
