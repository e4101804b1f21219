"""SQL expression builders shared by the validation checks."""

from __future__ import annotations

from collections.abc import Sequence


def first_matching_rule(rules: dict[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the name of the first rule whose condition is true."""
    branches = " ".join(
        f"when {condition} then '{name}'" for name, condition in rules.items()
    )
    return (
        f"case {branches} else '{otherwise}' end"
        if otherwise
        else f"case {branches} end"
    )


def matches_fully(text: str, pattern: str) -> str:
    """Build a full-match regex predicate for ``text``. Avoids ``$``, which would allow a trailing newline."""
    return rf"({text} rlike r'\A(?:{pattern})\z')"


def find_bound_index(value: str, bounds: Sequence[int], start: int = 0) -> str:
    """Build a SQL binary search for the index of the first bound >= ``value`` in a short, ascending list."""
    if len(bounds) == 1:
        return str(start)
    mid = len(bounds) // 2
    lower_expr = find_bound_index(value, bounds[:mid], start)
    upper_expr = find_bound_index(value, bounds[mid:], start + mid)
    return f"if({value} <= {bounds[mid - 1]}, {lower_expr}, {upper_expr})"
