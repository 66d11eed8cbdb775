"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the characters Python's str.isspace accepts: ASCII
# controls tab to carriage return, the separators U+001C..U+001F, space,
# next line, no-break space, ogham space, the en quad to hair space block,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.  Written with \x{..} escapes, which both the
# Java and the RE2 regex dialects read the same way.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as a plain string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_INNER_RUNS = f"{WHITESPACE_CLASS}+"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim, which scans only the two ends of the text.
    """
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def clean_text(c: Column) -> Column:
    """Trim Unicode white space and turn an empty result into NULL.

    Case, inner spacing, accents and normalization form are kept, so the
    function is idempotent and 'Alta' and 'ALTA' stay different.
    """
    return F.nullif(strip_space(c), F.lit(""))


def normalize_name(c: Column) -> Column:
    """Header clean-up: trim, lower-case, inner white-space runs to '_'."""
    return F.regexp_replace(F.lower(strip_space(c)), _INNER_RUNS, "_")
