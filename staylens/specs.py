"""Reference SQL that defines the expected results of the exact queries.

Each package keeps its statements in its ``sql`` folder, in DuckDB's dialect and written for clarity
rather than speed. They document the results, and the tests compare the Spark jobs against them. A
``{name}`` placeholder expands to the statement or expression in the file of that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def sql_for(name: str) -> str:
    """Return the named SQL as a self-contained statement over the raw tables, with placeholders expanded."""
    template = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{sql_for(match[1])}\n)", template
    )
