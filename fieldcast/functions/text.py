"""Trait text parsing. Trait numbers arrive as text such as ``'3.0'`` and states wrapped in
literal double quotes such as ``'"AR"'``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Leading or trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def strip_quotes(c) -> Column:
    """Remove every double quote, then surrounding white space: ``'"GA" '`` gives ``'GA'``."""
    return trim_space(F.translate(_col(c), '"', ""))


def is_decimal(c) -> Column:
    """True when the trimmed text is a decimal number, false for other text, null for null."""
    return trim_space(c).rlike(DECIMAL_PATTERN)


def parse_number(c) -> Column:
    """Read trimmed text as a decimal number; null for null and other text."""
    t = trim_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_int(c) -> Column:
    """Read trimmed text as a decimal number and truncate toward zero (``'-1.0'`` gives -1).

    Null, non-numeric text and numbers outside the int range give null, never an error."""
    return parse_number(c).try_cast("int")
