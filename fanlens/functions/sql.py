"""SQL-text builders for wide expressions.

Jobs over the 110 feature values build hundreds of expressions.  Writing
them as SQL text and handing Spark one string per column (or one list per
projection) keeps plan construction fast; Spark parses them into the same
expressions the Column API would build.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(text: str) -> str:
    """A SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_of(items: Iterable[str]) -> str:
    """``array(...)`` of SQL expressions."""
    return "array(" + ", ".join(items) + ")"


def string_array(values: Iterable[str]) -> str:
    """An array literal of strings."""
    return array_of(quote(v) for v in values)
