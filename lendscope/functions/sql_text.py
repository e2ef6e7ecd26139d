"""Helpers that render identifiers and literals as SQL.

Each step in building a column expression is a JVM call, so passing a long list of names or weights
as a single SQL string is many times faster.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Constant = str | int | float | Iterable["Constant"]


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Render a string, finite number or array as SQL. Unsafe strings are hex-encoded so they aren't parsed as SQL."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w ,:]*", value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return f"array({', '.join(map(literal, value))})"


def constant(value: Constant) -> Column:
    """Return ``literal(value)`` as a column."""
    return F.expr(literal(value))


def array_from_template(template: str, column_names: Iterable[str]) -> Column:
    """Build an array with one element per column by substituting its name for ``{0}`` in the SQL ``template``."""
    return F.expr(
        f"array({', '.join(template.format(identifier(name)) for name in column_names)})"
    )
