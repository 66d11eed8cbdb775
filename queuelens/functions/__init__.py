"""Column expressions used across the jobs.

Each function takes and returns a :class:`pyspark.sql.Column`, so the rules
run inside whole-stage code generation instead of in Python.
"""

from queuelens.functions.dates import date_parts, parse_date
from queuelens.functions.numbers import (
    NUMBER_PATTERN,
    parse_decimal_measure,
    parse_id,
    parse_int_measure,
)
from queuelens.functions.rules import congestion_band, derive_congestion_level
from queuelens.functions.text import WHITESPACE_CLASS, clean_text, normalize_name, strip_space

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE_CLASS",
    "clean_text",
    "congestion_band",
    "date_parts",
    "derive_congestion_level",
    "normalize_name",
    "parse_date",
    "parse_decimal_measure",
    "parse_id",
    "parse_int_measure",
    "strip_space",
]
