"""Helpers to write Spark SQL expression text.

Rules are composed as SQL text and handed to Spark once per output column
(``F.expr``). Building the same logic call by call through the Column API
costs one gateway round trip per operator, which dominates planning for wide
tables; the text form costs one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value) -> str:
    """A SQL literal for a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def ident(name: str) -> str:
    """A quoted column name (names may hold ``/`` and other characters)."""
    return "`" + name.replace("`", "``") + "`"


def expr(text: str, alias: str | None = None) -> Column:
    column = F.expr(text)
    return column.alias(alias) if alias else column


def case(branches: list[tuple[str, str]], otherwise: str | None = None) -> str:
    parts = " ".join(f"WHEN {cond} THEN {value}" for cond, value in branches)
    tail = f" ELSE {otherwise}" if otherwise is not None else ""
    return f"CASE {parts}{tail} END"


def isin(value: str, options) -> str:
    return f"{value} IN ({', '.join(lit(o) for o in options)})"
