"""Personal data in texts, found by weak supervision.

Exact formats (e-mail and IP addresses, card and phone numbers) are always reported.  Beyond
them, loosely written candidates are judged by three labelers, which may abstain: one
knows formats, one looks words up in a gazetteer, one reads the words before a candidate.  Nobody
labels data.  Expectation-maximisation estimates from their agreement over the whole corpus how
reliable each labeler is, and its posterior trains a classifier on what a candidate looks like.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from queuelens.llm.annotate import annotate
from queuelens.session import materialize

#: Exact kinds in reporting order, then the kinds of loosely written candidates.
EXACT_KINDS = ["email", "ip", "card", "phone"]
LOOSE_KINDS = ["address", "number", "name"]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_LOOSE_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
_SPELT_ADDRESS = re.compile(r"\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)+")

#: Words that go with personal data, and words before numbers that are something else.
PRIVATE_CUES = ["address", "call", "card", "contact", "email", "iban", "mail", "mobile", "name", "passport", "phone", "ssn", "tel"]
PUBLIC_CUES = ["article", "build", "figure", "isbn", "issn", "no", "order", "page", "part", "release", "version", "year"]
#: First names, and with them mail providers, that tell a person's data from other strings.
FIRST_NAMES = [
    *["ana", "anna", "carlos", "david", "emma", "james", "jean", "john", "jose", "juan", "karl", "laura", "luis", "maria", "marie"],
    *["mary", "michael", "paul", "peter", "pierre", "robert", "sarah", "sofia", "thomas"],
]
GAZETTEER = ["aol", "gmail", "gmx", "hotmail", "icloud", "outlook", "proton", "yahoo", *FIRST_NAMES]

_TITLE = r"(?:Mr|Mrs|Ms|Dr|Herr|Frau|Monsieur|Madame|Señor|Señora)\b"
_CUE = rf"(?:{'|'.join([*PRIVATE_CUES, *map(str.capitalize, PRIVATE_CUES)])}):?\x20(?:is\x20)?"
_SECOND_NAME = rf"(?:\x20(?!{_TITLE})[A-Z][\w'-]+)?"
#: One or two capitalised words after a title or a cue, or from a known first name on.
_NAME = re.compile(
    rf"\b(?:(?:{_TITLE}\.?\x20|{_CUE}(?:{_TITLE}\.?\x20)?)([A-Z][\w'-]+{_SECOND_NAME})"
    rf"|((?:{'|'.join(map(str.capitalize, FIRST_NAMES))})\b{_SECOND_NAME}))"
)
_AFTER_TITLE = re.compile(rf"\b{_TITLE}\.?\x20\Z")
_WORDS = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARACTERS = 40

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("votes", T.StringType()),
            T.StructField("look", T.StringType()),
        ]
    )
)
_SPAN_TYPE = pa.list_(
    pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("votes", pa.string()), ("look", pa.string())])
)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def exact_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``rank, start, end`` of everything in an exact format; matches of one kind don't overlap."""
    free = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        if start < at:
            yield 0, start, match.end()
            free = match.end()
        else:
            free = at
    if not _DIGIT.search(text):
        return
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield 1, *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield 2, *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield 3, *match.span()


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """``rank, start, end`` of strings that might be personal data written in no exact format."""
    first = len(EXACT_KINDS)
    free = 0
    for match in _SPELT_ADDRESS.finditer(text):
        start = free + len(text[free : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield first, start, match.end()
        free = match.end()
    if _DIGIT.search(text):
        for match in _LOOSE_NUMBER.finditer(text):
            yield first + 1, *match.span()
    for match in _NAME.finditer(text):
        yield first + 2, *match.span(match.lastindex)


def apart_from(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the others, found by position."""
    others = sorted((start, end) for _, start, end in others)
    starts = [start for start, _ in others]
    reach = list(accumulate((end for _, end in others), max))
    return [s for s in spans if not (before := bisect_left(starts, s[2])) or reach[before - 1] <= s[1]]


def votes(text: str, rank: int, start: int, end: int) -> str:
    """A character for each labeler: ``+`` personal, ``-`` not personal, ``0`` no opinion."""
    value = text[start:end]
    digits = sum(map(str.isdigit, value))
    kind = "exact" if rank < len(EXACT_KINDS) else LOOSE_KINDS[rank - len(EXACT_KINDS)]
    if kind == "name":
        titled = _AFTER_TITLE.search(text[max(0, start - _CONTEXT_CHARACTERS) : start])
        form = "+" if titled else "0" if " " in value or value.lower() in FIRST_NAMES else "-"
    elif kind != "number":
        form = "+"
    else:
        form = "-" if digits > 19 or re.fullmatch(r"[0-9.]+", value) else "+" if re.search("[ ()-]", value) else "0"
    words = {w.lower() for w in _WORDS.findall(value)}
    known = "+" if words & set(GAZETTEER) else "0"
    before = [w.lower() for w in _WORDS.findall(text[max(0, start - _CONTEXT_CHARACTERS) : start])[-4:]]
    cue = "+" if set(before) & set(PRIVATE_CUES) else "-" if set(before) & set(PUBLIC_CUES) else "0"
    return form + known + cue


def look(text: str, rank: int, start: int, end: int) -> str:
    """What the classifier sees of a span: its kind, whether it has letters and digits, its separators, its length."""
    value = text[start:end]
    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", value))
    return f"{rank} {''.join(sorted(set(shape)))} {min(len(value) // 4, 8)}"


def reliabilities(patterns: list[str], counts: np.ndarray, sweeps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of each vote pattern, and how often each labeler is right when it votes.

    ``counts`` says how often each pattern occurs.  Labelers are taken to err independently and are
    believed to be right seven times out of ten to begin with, with the weight of ten votes.
    """
    vote = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in pattern] for pattern in patterns])
    right, share = np.full(vote.shape[1], 0.7), 0.5
    posterior = np.full(len(patterns), 0.5)
    for _ in range(sweeps):
        odds = np.log(share / (1 - share)) + vote @ np.log(right / (1 - right))
        new = 1 / (1 + np.exp(-odds))
        agrees = np.where(vote > 0, new[:, None], 1 - new[:, None])
        voted = np.abs(vote) * counts[:, None]
        right = np.clip(((agrees * voted).sum(0) + 7) / (voted.sum(0) + 10), 0.05, 0.99)
        share = np.clip((new @ counts + 5) / (counts.sum() + 10), 0.05, 0.95)
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return new, right


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on indicators of the parts of a look and of the votes."""

    weights: dict[str, float]

    @staticmethod
    def parts(look: str, votes: str) -> list[str]:
        return ["bias", *(f"{i}={p}" for i, p in enumerate(look.rsplit(" ", 1)))] + [f"v{i}={v}" for i, v in enumerate(votes)]

    @classmethod
    def fit(cls, rows: list[tuple[str, str]], posterior: np.ndarray, counts: np.ndarray, sweeps: int = 300) -> SpanClassifier:
        names = sorted({p for row in rows for p in cls.parts(*row)})
        index = {name: i for i, name in enumerate(names)}
        at = np.array([[index[p] for p in cls.parts(*row)] for row in rows])
        weight, weights = np.log1p(counts), np.zeros(len(names))
        for _ in range(sweeps):
            error = (posterior - 1 / (1 + np.exp(-weights[at].sum(1)))) * weight
            gradient = np.bincount(at.ravel(), np.repeat(error, at.shape[1]), len(names))
            scale = np.bincount(at.ravel(), np.repeat(weight, at.shape[1]), len(names))
            weights += (gradient - 0.01 * weights) / (0.25 * at.shape[1] * scale + 0.01)
        return cls(dict(zip(names, weights.tolist(), strict=True)))

    def accepts(self, look: str, votes: str) -> bool:
        return sum(self.weights.get(p, 0.0) for p in self.parts(look, votes)) > 0


def train(spans: DataFrame) -> tuple[list[tuple[str, str]], SpanClassifier | None]:
    """The looks and votes in the corpus, and a classifier for them, from the column ``spans``.

    Looks are short and votes few, so what is gathered is bounded however large the corpus is.
    """
    seen = spans.select(F.explode("spans").alias("s")).groupBy("s.look", "s.votes").count().orderBy("look", "votes").collect()
    if not seen:
        return [], None
    rows = [(r["look"], r["votes"]) for r in seen]
    counts = np.array([r["count"] for r in seen], dtype=float)
    patterns = sorted({v for _, v in rows})
    totals = np.array([counts[[v == p for _, v in rows]].sum() for p in patterns])
    posterior = dict(zip(patterns, reliabilities(patterns, totals)[0], strict=True))
    return rows, SpanClassifier.fit(rows, np.array([posterior[v] for _, v in rows]), counts)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, exact, loose``, two arrays of ``rank, start, end``.

    ``exact`` holds what is in an exact format; ``loose`` the other spans that the classifier takes for personal
    data and that don't overlap an exact one.  Ranks count through ``EXACT_KINDS``, then ``LOOSE_KINDS``.
    Positions are in characters, the end is exclusive, and arrays are in order of rank and start.  Null and
    empty texts hold nothing; repeated rows are judged alike; an empty table gives no rows.
    """

    def label(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts:
            value = text.as_py() or ""
            exact = sorted(exact_spans(value))
            loose = apart_from(sorted(loose_spans(value)), exact)
            found.append(
                [
                    {"rank": s[0], "start": s[1], "end": s[2], "votes": votes(value, *s), "look": look(value, *s)}
                    for s in exact + loose
                ]
            )
        return [pa.array(found, _SPAN_TYPE)]

    added = T.StructType([T.StructField("spans", SPANS)])
    spans = annotate(docs, text_col, [id_col], added, label).select(f"row.{id_col}", "spans")
    spans = materialize(spans, "personal-data")
    rows, classifier = train(spans)
    accepted = [f"{look}\n{votes}" for look, votes in rows if classifier.accepts(look, votes)]
    known = F.lit(accepted).cast("array<string>") if accepted else F.array().cast("array<string>")
    exact = F.filter("spans", lambda s: s["rank"] < len(EXACT_KINDS))
    loose = F.filter(
        "spans", lambda s: (s["rank"] >= len(EXACT_KINDS)) & F.array_contains(known, F.concat(s["look"], F.lit("\n"), s["votes"]))
    )

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["rank"].alias("rank"), s["start"].alias("start"), s["end"].alias("end")))

    return spans.select(id_col, places(exact).alias("exact"), places(loose).alias("loose"))
