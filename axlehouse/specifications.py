"""Reference SQL defining each job's expected output, for validating the Spark jobs against DuckDB.

Each statement is named after its job and stored in the ``sql`` folder of the job's package.
Statements favour clarity over speed. A ``{{name}}`` placeholder includes another as a subquery.
"""

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements, including those used only as subqueries."""
    return list(_files())


def statement(name: str) -> str:
    """Return the expanded DuckDB statement ``name``, which queries views named after the tables."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with that statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)
