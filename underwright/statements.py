"""Reference SQL for the jobs with exact results, which the tests run on DuckDB as an independent check.

Each statement is named after its job and stored in the ``sql`` folder next to it. Within a statement, ``@name`` expands
to the contents of ``plans/sql/shared/name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_package_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name, with all ``@name`` references expanded."""
    shared_queries = _read_package_files("plans/sql/shared/*.sql")

    def expand_references(sql: str) -> str:
        return re.sub(
            r"@(\w+)",
            lambda match: f"(\n{expand_references(shared_queries[match[1]])}\n)",
            sql,
        )

    return {
        name: expand_references(sql)
        for name, sql in _read_package_files("*/sql/*.sql").items()
    }
