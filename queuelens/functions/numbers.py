"""Lenient number parsing of uploaded cells.

Uploads carry numbers as free text.  A measure cell counts as a number only
when the whole trimmed text is a plain decimal or scientific literal; its
value is then taken the way the loader always took it.  Anything else is a
blank measure, which the load stores as zero.

Each rule comes in two steps: ``*_parts`` runs the regular expressions once
and ``*_from_parts`` derives the value and the invalid flag.  Bulk callers
project the parts as columns first, so every regex runs once per cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.text import strip_space

# A signed decimal literal with an optional exponent, e.g. 12, -3.7, .5, 1e3.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The leading optional sign and digits of a text.
LEADING_INTEGER = r"^[+-]?\d+"

# decimal(5,2) holds values strictly below 1000 in absolute value.
DECIMAL_LIMIT = 1000


def _trimmed(c: Column, stripped: bool) -> Column:
    return c if stripped else strip_space(c)


def leading_digits(text: Column) -> Column:
    """The leading sign and digits of a text ('' when there are none)."""
    return F.regexp_extract(text, LEADING_INTEGER, 0)


def is_number(text: Column) -> Column:
    """True when the whole text is a decimal literal; NULL counts as false."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def _as_int(digits: Column) -> Column:
    return F.when(digits != "", digits.try_cast("int"))


def id_from_parts(text: Column, digits: Column) -> tuple[Column, Column]:
    value = _as_int(digits)
    present = text.isNotNull() & (text != "")
    invalid = F.coalesce(present & value.isNull(), F.lit(False))
    return F.when(present, value), invalid


def parse_id(c: Column, stripped: bool = False) -> tuple[Column, Column]:
    """Case id: the trimmed cell's leading integer ('12abc' is 12).

    Returns ``(value, invalid)``.  A NULL or blank cell is NULL and valid; a
    cell without leading digits, or out of the 32-bit range, is NULL and
    invalid.  ``stripped`` says the cell is already trimmed.
    """
    text = _trimmed(c, stripped)
    return id_from_parts(text, leading_digits(text))


def int_from_parts(numeric: Column, digits: Column) -> tuple[Column, Column]:
    value = _as_int(digits)
    return F.when(numeric, value).otherwise(F.lit(0)), numeric & value.isNull()


def parse_int_measure(c: Column, stripped: bool = False) -> tuple[Column, Column]:
    """Integer measure by the load's lenient rule.

    Returns ``(value, invalid)``.  A numeric literal gives its leading integer,
    truncating ('12.9' is 12, '1e3' is 1); a literal without a leading digit
    ('.5') or outside the 32-bit range is invalid and NULL.  Every other text,
    NULL included, is 0.  ``stripped`` says the cell is already trimmed.
    """
    text = _trimmed(c, stripped)
    return int_from_parts(is_number(text), leading_digits(text))


def exact_cents(text: Column) -> Column:
    """The text's exact decimal value rounded half away from zero to cents.

    The string-to-decimal cast rounds the exact value HALF_UP; it is NULL
    when the text is not a number or does not fit decimal(38,2).
    """
    return text.try_cast("decimal(38,2)")


def decimal_from_parts(numeric: Column, rounded: Column) -> tuple[Column, Column]:
    fits = rounded.isNotNull() & (F.abs(rounded) < DECIMAL_LIMIT)
    value = F.when(numeric & fits, rounded.cast("decimal(5,2)")).when(
        ~numeric, F.lit(0).cast("decimal(5,2)")
    )
    return value, numeric & ~fits


def parse_decimal_measure(c: Column, stripped: bool = False) -> tuple[Column, Column]:
    """decimal(5,2) measure by the load's lenient rule.

    Returns ``(value, invalid)``.  A numeric literal is rounded half away from
    zero to two decimals from its exact decimal value ('1.005' is 1.01, '1e2'
    is 100.00); a rounded value of 1000 or more in absolute value is invalid
    and NULL.  Every other text, NULL included, is 0.00.  ``stripped`` says
    the cell is already trimmed.
    """
    text = _trimmed(c, stripped)
    return decimal_from_parts(is_number(text), exact_cents(text))


def parse_full_number(c: Column) -> Column:
    """A number cell's whole value as a double ('12.9' is 12.9).

    Any other text is NULL, and so is a value beyond a double's range.
    """
    text = strip_space(c)
    value = F.when(is_number(text), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def to_double_or_zero(c: Column, text: bool = False) -> Column:
    """A measure as a double, NULL as 0 (the training frame's rule).

    With ``text`` the measure is an uploaded cell, and what isn't a number is 0 too.
    """
    return F.coalesce(parse_full_number(c) if text else c.cast("double"), F.lit(0.0))
