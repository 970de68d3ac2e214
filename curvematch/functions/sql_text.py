"""Render identifiers and literals as SQL text.

Expressions that repeat for every series or candidate are built as SQL strings, which need a single JVM
call, whereas the Column API needs a dozen per operator.
"""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(texts: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(string, texts))}) AS array<string>)"


def double(value: float) -> str:
    """Render a SQL double that round-trips exactly. A bare 0.5 would be parsed as a decimal."""
    return f"double('{float(value)!r}')"


def finite(value: str) -> str:
    """Build a SQL predicate that is true for finite values, false for NaN and infinities, and null for null."""
    return f"abs({value}) < double('inf')"
