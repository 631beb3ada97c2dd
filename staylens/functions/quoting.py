"""Quote SQL identifiers and literals that come from data or arguments."""

from __future__ import annotations


def identifier(name: str) -> str:
    """Quote a column or schema name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(value)
