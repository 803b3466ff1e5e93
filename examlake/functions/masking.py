"""Identifier masking expressions.

A masked registration number shows one slice of the number's decimal text
between fixed runs of stars: ``210001234567`` becomes ``*****0123***``. The
shown digits sit one place to the right of where they were, so the mask is
not an in-place overlay. A short id gives a shorter mask without padding and
a NULL id gives NULL. Masks are not unique and do not anonymise on their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default mask: five stars, characters 5 to 8 of the id's text, three stars.
MASK_PREFIX = "*****"
MASK_SUFFIX = "***"
MASK_START = 5
MASK_LENGTH = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_string(c: Column | str) -> Column:
    """Decimal text of an integral id: sign only if negative, no leading zeros."""
    return _col(c).cast("string")


def substring_slice(c: Column | str, start: int = MASK_START, length: int = MASK_LENGTH) -> Column:
    """``length`` characters of ``c`` from the 1-based ``start``; empty past the end."""
    return F.substring(_col(c), start, length)


def concat_literals(*parts: Column | str) -> Column:
    """Concatenate columns and ``F.lit`` values; NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def mask_identifier(
    c: Column | str,
    start: int = MASK_START,
    length: int = MASK_LENGTH,
    prefix: str = MASK_PREFIX,
    suffix: str = MASK_SUFFIX,
) -> Column:
    """``prefix`` + characters ``start``..``start+length-1`` of the id's text + ``suffix``."""
    return concat_literals(F.lit(prefix), substring_slice(cast_string(c), start, length), F.lit(suffix))
