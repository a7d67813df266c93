"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_RE = r"^[+-]?\d+$"
NUMBER_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without white space (also tabs and line ends) at both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(" \t\n\r\x0b\x0c"))


def clean_text(c) -> Column:
    """Trimmed text, with blank turned into null."""
    t = strip(c)
    return F.when(t != "", t)


def to_number(c) -> Column:
    """Double from a number or numeric string (trimmed); null otherwise."""
    t = strip(c)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def to_int(c) -> Column:
    """Integer from an integer or integer string (trimmed); null otherwise."""
    t = strip(c)
    return F.when(t.rlike(INT_RE), t.try_cast("int"))
