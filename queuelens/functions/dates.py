"""Date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.text import strip_space

# Accepted shapes of a date cell, each checked by a regex before parsing.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4}$"
SERIAL = r"^\d{1,5}$"

# Day 0 of spreadsheet serial dates (the 1900 system as spreadsheets count it).
SERIAL_EPOCH = "1899-12-30"


def parsed_date(t: Column) -> Column:
    """The date of a trimmed cell in any accepted shape, else NULL."""
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(
            t.rlike(ISO_DATE_TIME),
            F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
        .when(t.rlike(ISO_WITH_ZONE), F.to_date(F.try_to_timestamp(t)))
        .when(t.rlike(MONTH_FIRST), F.try_to_date(t, "M/d/yyyy"))
        .when(t.rlike(SERIAL), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), t.cast("int")))
    )


def date_from_parts(t: Column, parsed: Column) -> tuple[Column, Column]:
    blank = t.isNull() | (t == "")
    return F.when(~blank, parsed), blank | parsed.isNotNull()


def parse_date(c: Column, stripped: bool = False) -> tuple[Column, Column]:
    """Mixed-format date cell to a UTC calendar date.

    Returns ``(date, valid)``.  Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``
    (its date part), ISO date-times with ``Z`` or an offset (converted to UTC
    first), month-first ``M/d/yyyy`` and spreadsheet serial numbers of up to
    five digits.  NULL or blank is NULL and valid; anything else, impossible
    dates included, is NULL and invalid.  The session time zone must be UTC
    (:func:`queuelens.session.configure`).  ``stripped`` says the cell is
    already trimmed.
    """
    t = c if stripped else strip_space(c)
    return date_from_parts(t, parsed_date(t))


def date_parts(c: Column) -> dict[str, Column]:
    """Year, month, day and full English weekday name of a date."""
    return {
        "anio": F.year(c),
        "mes": F.month(c),
        "dia": F.dayofmonth(c),
        "dia_semana": F.date_format(c, "EEEE"),
    }
