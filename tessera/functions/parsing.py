"""Strict parsing of delimited text fields.

Spark's casts trim blanks and, outside ANSI mode, turn bad input into NULL.
Jobs that must reject malformed input instead check each field against a
pattern first and raise (inside the JVM, per row) when it does not match, so a
bad line fails the job rather than silently producing a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer with an optional sign. (``$`` would also match before a final line break.)
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal floating-point number: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; or NaN / Infinity.
DOUBLE_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def is_double_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DOUBLE_PATTERN), F.lit(False))


def checked(value: Column, valid: Column, message: Column) -> Column:
    """``value`` where ``valid`` holds; otherwise the query fails with ``message``."""
    return F.when(valid, value).otherwise(F.raise_error(message))


def fields(text: Column, sep: str) -> Column:
    """All fields of ``text`` split on the literal ``sep``, trailing empty fields kept."""
    return F.split(text, _regex_escape(sep), -1)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in sep)
