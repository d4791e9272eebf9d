"""Helpers for building SQL identifiers, literals and predicates."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column or view name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def make_unique_column_name(columns: Iterable[str], candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any of ``columns``."""
    existing_names = {column.lower() for column in columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def text_literal(value: str) -> str:
    """Format a string as a SQL literal. ``$`` is escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float) -> str:
    """Format a finite number as a full-precision SQL double literal."""
    return f"{float(value)!r}D"


def array_of(elements: Iterable[str]) -> str:
    """Combine SQL expressions into an array expression."""
    return f"array({', '.join(elements)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. Empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND. Empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def not_true(condition: str) -> str:
    """Return a predicate matching rows where ``condition`` is false or null, i.e. those a filter on it drops."""
    return f"(({condition}) IS NOT TRUE)"
