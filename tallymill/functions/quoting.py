"""Quote and escape identifiers and literals for Spark SQL expressions."""

from collections.abc import Collection, Iterable, Mapping


def identifier(name: str) -> str:
    """Quote a column name, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int) -> str:
    """Format a string or integer as a SQL literal."""
    if isinstance(value, int):
        return str(value)
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str | int]) -> str:
    """Format values as comma-separated SQL literals, as used in ``IN (...)``."""
    return ", ".join(map(literal, values))


def is_in_sql(expression: str, values: Collection[str | int]) -> str:
    """Build a SQL ``IN`` predicate, which is much faster to construct than ``isin``."""
    return f"({expression} IN ({literal_list(values)}))" if values else "false"


def literal_map(entries: Mapping[str | int, str | int]) -> str:
    """Format a mapping as a SQL map literal."""
    return f"map({literal_list(part for entry in entries.items() for part in entry)})"
