"""Search for credentials in texts: known formats, and strings too random to be words.

Candidate strings are judged by the Shannon entropy of a window that slides over them.
The window keeps the count of each character and the sum of ``n * log2(n)``; a step changes
two counts.  Each character class has its own threshold, as sixteen digits can't reach the entropy of
sixty-four, and known harmless strings are let through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Formats in reporting order: kind, pattern, and the group whose length must reach the minimum.
FORMATS = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
]
ENTROPY = "entropy"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
#: Unbroken strings of at least a window that hold both a digit and a letter.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
)
#: Character classes, and the bits per character from which a window counts as random.  The first class that fits
#: a string judges it.  Of a hundred random windows of a class, about ninety-nine reach its limit.
CLASS_BITS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", 2.8),
    ("^([^A-Z]+|[^a-z]+)$", 3.4),
    ("^[A-Za-z0-9]+$", 3.6),
    ("", 3.65),
]
#: Harmless strings: placeholders, counted-up digits, repeated characters, checksums that name their method, UUIDs, and words
#: and numbers in a row, as in paths and identifiers, where no digits stand inside a word and capitals only begin one.
ALLOWED = [
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]",
    r"0123456789|(?i)abcdefgh",
    r"(.)\1{7}",
    r"(?i)^sha(1|256|384|512)-",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?!.*([A-Za-z][0-9]+[a-z]|[A-Z][0-9]+[A-Z]|[A-Z]{2}[a-z]))",
]

#: Spans handled at once.  Arrays can only be copied, not appended to, so long ones are built from pieces of this size.
PIECE = 128

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(values: Column) -> Column:
    """An array cut into arrays of up to ``PIECE`` elements; an empty one gives one empty piece."""

    def cut(array: Column) -> Column:
        last = F.greatest(F.ceil(F.size(array) / PIECE), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.slice(array, (i - 1) * PIECE + 1, F.lit(PIECE)))

    return _let(values, cut)


def _apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others; each piece is compared with those in its stretch of text only."""

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def keep(piece: Column) -> Column:
        first, last = F.get(piece, F.lit(0)), F.get(piece, F.size(piece) - 1)
        near = F.filter(others, lambda other: (other["start"] < last["end"]) & (first["start"] < other["end"]))
        return _let(near, lambda known: F.filter(piece, lambda span: ~F.exists(known, lambda other: overlap(span, other))))

    return F.flatten(F.transform(_pieces(spans), keep))


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost, non-overlapping matches of a pattern whose group is long enough.

    The pieces between the matches and the matches themselves add up to the text, so
    their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["between"])
        end = begin + F.length(part["found"])
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), part["found"].alias("value")
        )
        long_enough = F.length(part["judged"]) >= least
        return F.struct(
            end.alias("at"), F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
        )

    def add_piece(state: Column, piece: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(
            piece, begin, step, lambda new: F.struct(new["at"].alias("at"), F.concat(state["spans"], new["spans"]).alias("spans"))
        )

    parts = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"), judged.alias("judged"))
    spans = F.aggregate(_pieces(parts), start, add_piece, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPANS))


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window over a string of ``ALPHABET`` characters."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        entering = F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
        leaving = F.when(i > window, F.instr(F.lit(ALPHABET), F.substring(value, i - window, F.lit(1)))).otherwise(0)
        more, less = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        changed = (entering != leaving) & (leaving > 0)
        total = (
            state["total"]
            + F.when((leaving == 0) | changed, weight(more + 1) - weight(more)).otherwise(0.0)
            + F.when(changed, weight(less - 1) - weight(less)).otherwise(0.0)
        )
        counts = F.transform(
            state["counts"], lambda n, k: n + (k == entering).cast("int") - ((k == leaving) & (leaving > 0)).cast("int")
        )
        bits = F.log2(F.lit(float(window))) - total / window
        best = F.when(i >= window, F.greatest(state["best"], bits)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda state: state["best"])


def _is_random(value: Column, allowed: list[str]) -> Column:
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | value.rlike(pattern)
    least = F.coalesce(*(F.when(value.rlike(pattern), bits) for pattern, bits in CLASS_BITS))
    return F.when(harmless, F.lit(False)).otherwise(window_entropy(value) >= least)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: list[str] | None = None
) -> DataFrame:
    """One row per document: ``<id_col>, formats, random``, two arrays of ``start, rank, end, kind, value``.

    ``formats`` holds the strings in a known format; ``random`` the other strings that are too random
    to be words, unless a pattern in ``allowed`` finds something in them or they lie in a span of
    ``formats``.  Positions are in characters, the end is exclusive, and both arrays are in order.
    Null and empty texts have no secrets; repeated rows are judged alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    columns = [_spans(text, kind, rank, pattern, group, least).alias(kind) for rank, (kind, pattern, group, least) in enumerate(FORMATS)]
    candidates = _spans(text, ENTROPY, len(FORMATS), CANDIDATE, 0, WINDOW).alias(ENTROPY)
    found = docs.select(F.col(id_col), *columns, candidates)
    formats = F.array_sort(F.concat(*(F.col(kind) for kind, *_ in FORMATS)))
    found = found.select(id_col, formats.alias("formats"), ENTROPY)

    patterns = ALLOWED if allowed is None else allowed
    random = F.filter(_apart_from(F.col(ENTROPY), F.col("formats")), lambda span: _is_random(span["value"], patterns))
    return found.select(id_col, "formats", random.alias("random"))
