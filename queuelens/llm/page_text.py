"""Main text of web pages, by wrappers inferred for each host.

The pages of a host share a template.  Its wrapper is a union-free regular expression over
markup: elements in order, optional parts ``(...)?``, repeated parts ``(...)+`` and text slots.
It grows by aligning one page after another; where they mismatch, the odd part becomes
optional, or repeated if it repeats what stands before it.  A slot remembers its text until a page
has another.

What is read are the text slots inside the article, where a page marks one, and otherwise all slots but
menus, notices, comments and the like.  A class name is often only a hint (``related-work``, ``has-sidebar``), and then the
wrapper decides: a slot that says the same on every page of a host belongs to the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.llm.url_filter import url_host
from queuelens.session import materialize

#: Markup, in the order in which it is recognised: comments, declarations, raw-text elements, tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|template|textarea|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+|[^<>]*)>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements that run inside a line; every other one begins and ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    "annotation math menclose mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder "
    "munderover semantics tspan".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements in which, as in XML, a tag that ends with a slash has no content.
XML_ELEMENTS = {"math", "svg"}
#: Elements that never hold the main text.
BOILERPLATE_ELEMENTS = set("nav footer aside form button dialog menu head header fieldset title".split())
#: Words in class names, ids and roles that mark what is not the main text.
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo promoted related search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the main text where a page has them.
MAIN_ELEMENTS = {"article", "main"}
MAIN_WORDS = set("article articlebody main".split())
#: Words that say nothing against a boilerplate word in the same name, as in ``site-footer`` or ``ad-slot``.
LAYOUT_WORDS = MAIN_WORDS | set(
    "area bar block bottom box container content global inner item items left link links list page post posts primary right row "
    "secondary section site slot top unit wrap wrapper".split()
)

#: Pages of different content that a host needs before its wrapper can tell a template from what it holds.
DIFFERENT_PAGES = 2
#: A longer element path is shortened to a digest, and grows on from there.
PATH_CHARACTERS = 200

#: What an element makes of its text: boilerplate by its nature, or by its class name only; part of the page; the main
#: part; in the main part, but with a name that hints at boilerplate; a main part within boilerplate.
_DROPPED, _NAMED, _PLAIN, _MAIN, _HINTED, _HELD = range(6)
_MARKS = {_DROPPED: "-", _NAMED: "-", _MAIN: "+"}


def _names(attributes: str) -> list[set[str]]:
    """The words of each class name, id and role."""
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return [set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())) for name in found.split()]


def _kind(tag: str, attributes: str) -> int:
    """What an element is by itself; ``_HINTED`` if a name holds a boilerplate word among others."""
    if tag in ("html", "body"):
        return _PLAIN
    if tag in BOILERPLATE_ELEMENTS or (attributes and _HIDDEN.search(attributes)):
        return _DROPPED
    names = _names(attributes) if attributes else []
    suspect = [words for words in names if words & BOILERPLATE_WORDS]
    if any(words <= BOILERPLATE_WORDS | LAYOUT_WORDS for words in suspect):
        return _NAMED
    if tag in MAIN_ELEMENTS or any(words & MAIN_WORDS for words in names):
        return _MAIN
    return _HINTED if suspect else _PLAIN


def _inside(around: int, own: int) -> int:
    """What an element makes of its text, given what the one around it does."""
    if around == _DROPPED or own == _DROPPED:
        return _DROPPED
    if own == _NAMED:
        return _NAMED if around in (_PLAIN, _NAMED) else _DROPPED
    if own == _MAIN:
        return {_PLAIN: _MAIN, _NAMED: _HELD}.get(around, around)
    return _HINTED if own == _HINTED and around == _MAIN else around


def read_blocks(page: str) -> Iterator[tuple[str, int, str]]:
    """``path, kind, text`` of each block of text, in page order.

    ``path`` names the open block elements, ``kind`` is what they make of the text.  An element that
    was never closed ends with the one around it, and a header inside an article belongs to it.
    """
    stack: list[tuple[str, str, int]] = []
    path, kind = "", _PLAIN
    parts: list[str] = []
    at = 0

    def block() -> str:
        return " ".join(html.unescape("".join(parts)).split())

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            parts.append(page[at : match.start()])
        at = match.end()
        raw, closing, tag, attributes = match.groups()
        if tag is None:
            if raw and parts:
                parts.append(" ")
            continue
        tag = tag.lower()
        if tag in INLINE and not (attributes and not closing and _kind(tag, attributes) in (_DROPPED, _NAMED)):
            if not closing or not any(tag == t for t, _, _ in stack[-1:]):
                continue
        if parts:
            if text := block():
                yield path, kind, text
            parts.clear()
        if tag in VOID or (attributes.endswith("/") and (tag in XML_ELEMENTS or any(t in XML_ELEMENTS for t, _, _ in stack))):
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                _, path, kind = stack[depth]
                del stack[depth:]
            continue
        if tag == "p" and stack and stack[-1][0] == "p":
            _, path, kind = stack.pop()
        stack.append((tag, path, kind))
        own = _PLAIN if tag == "header" and kind in (_MAIN, _HINTED, _HELD) else _kind(tag, attributes)
        kind = _inside(kind, own)
        if len(path) > PATH_CHARACTERS:
            path = f"#{hashlib.md5(path.encode()).hexdigest()}"
        # Elements with a telling name have a slot of their own, apart from others of their kind.
        name = f".{'-'.join(sorted(set().union(*_names(attributes))))}" if own == _HINTED else _MARKS.get(own, "")
        path = f"{path}/{tag}{name}"
    if at < len(page):
        parts.append(page[at:])
    if parts and (text := block()):
        yield path, kind, text


def _add(wrapper: list[list], places: dict[str, int], slot: list) -> None:
    """Append a slot, or, where its path occurs already, make a repeated group of all that follows from there."""
    at = places.setdefault(slot[0], len(wrapper))
    if at == len(wrapper):
        wrapper.append(slot)
    for repeated in wrapper[at:] if wrapper[at] is not slot else []:
        repeated[1:] = ["".join(sorted({*repeated[1], "+"})), None]


def page_template(page: str) -> list[list]:
    """The page as a wrapper of its own: ``[path, marks, text checksum]`` for each slot, repeats folded.

    Marks are ``""`` for a slot that is there once, ``+`` for a repeated and ``?`` for an optional one.
    """
    template: list[list] = []
    places: dict[str, int] = {}
    for path, _, text in read_blocks(page):
        _add(template, places, [path, "", zlib.crc32(text.encode("utf-8", "replace"))])
    return template


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """One wrapper that fits all pages of two.  It has each path once, so it can't outgrow the markup in use."""
    paths, other_paths = ([slot[0] for slot in w] for w in (wrapper, other))
    if paths == other_paths:
        return [_unite(a, b) for a, b in zip(wrapper, other, strict=True)]
    united: list[list] = []
    places: dict[str, int] = {}
    for operation, a, b, c, d in SequenceMatcher(None, paths, other_paths, autojunk=False).get_opcodes():
        if operation == "equal":
            slots = [_unite(x, y) for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            slots = [[path, "".join(sorted({*marks, "?"})), text] for path, marks, text in wrapper[a:b] + other[c:d]]
        for slot in slots:
            _add(united, places, slot)
    return united


def _unite(a: list, b: list) -> list:
    return [a[0], "".join(sorted({*a[1], *b[1]})), a[2] if a[2] == b[2] else None]


_WRAPPERS = "host string, contents array<long>, wrapper string"


def page_content(page: str) -> int:
    """A checksum of what a page says outside its boilerplate, equal for copies."""
    return zlib.crc32("\n".join(text for _, kind, text in read_blocks(page) if kind not in (_DROPPED, _NAMED)).encode("utf-8", "replace"))


def _some(contents: set[int]) -> set[int]:
    """As many different contents as it takes to tell a template, so that a host's set stays small."""
    return set(sorted(contents)[:DIFFERENT_PAGES])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, contents, wrapper`` for each host of ``url, html``: checksums of up to ``DIFFERENT_PAGES`` different
    page contents, and its wrapper as JSON.

    Each partition aligns its own pages of a host, so a host with very many pages sends one
    wrapper per partition.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[set[int], list]] = {}
        for batch in batches:
            for site, page in zip(batch["host"], batch["html"], strict=True):
                host, text = site.as_py(), page.as_py() or ""
                template = page_template(text)
                contents, wrapper = known.get(host, (set(), template))
                if len(contents) < DIFFERENT_PAGES:
                    contents.add(page_content(text))
                known[host] = contents, align(wrapper, template)
        yield _wrapper_rows(known)

    def unite(table: pa.Table) -> pa.Table:
        contents, united = set(), None
        for row in table.to_pylist():
            wrapper = json.loads(row["wrapper"])
            contents, united = _some(contents | set(row["contents"])), wrapper if united is None else align(united, wrapper)
        return pa.Table.from_batches([_wrapper_rows({table["host"][0].as_py(): (contents, united)})])

    parts = pages.select(url_host("url").alias("host"), "html").mapInArrow(learn, _WRAPPERS)
    return parts.groupBy("host").applyInArrow(unite, _WRAPPERS)


def _wrapper_rows(known: dict[str, tuple[set[int], list]]) -> pa.RecordBatch:
    rows = [(host, sorted(contents), json.dumps(wrapper)) for host, (contents, wrapper) in known.items()]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.string(), pa.list_(pa.int64()), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "contents", "wrapper"])


def constant_slots(contents: int, wrapper: list[list]) -> set[tuple[str, int]]:
    """The slots of a wrapper, as path and text checksum, that belong to the template.

    They have the same text on all pages, and these differ; copies of one page don't tell its text from the template.
    """
    if contents < DIFFERENT_PAGES:
        return set()
    return {(path, text) for path, marks, text in wrapper if text is not None and not marks}


def main_text(page: str, constant: set[tuple[str, int]]) -> str:
    """The main text of a page: its blocks in order, joined by a space.

    Where the page marks its main text, however deep, that is read, without constant slots whose names hint at
    boilerplate; elsewhere all but boilerplate and constant slots, or these too if there is nothing else.
    """
    blocks = list(read_blocks(page))
    kinds = {kind for _, kind, _ in blocks}
    read = {_MAIN, _HINTED} if kinds & {_MAIN, _HINTED} else {_HELD} if _HELD in kinds else {_PLAIN}
    found = [(path, kind, text) for path, kind, text in blocks if kind in read]
    own = [
        text
        for path, kind, text in found
        if not (constant and kind in (_HINTED, _PLAIN) and (path, zlib.crc32(text.encode("utf-8", "replace"))) in constant)
    ]
    return " ".join(own or (text for _, _, text in found))


def extract_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """One row per page of ``<id_col>, url, html``: ``<id_col>, url, text``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by
    one space.  A null or empty page has an empty text.  Pages without a host are taken for one host.
    Repeated pages are read alike, and an empty table gives no rows.
    """
    # Written first, so that their size is known and small ones are sent to the pages rather than the pages to them.
    wrappers = materialize(infer_wrappers(pages), "wrappers")
    rows = pages.select(F.col(id_col), "url", "html", url_host("url").alias("host"))
    joined = rows.join(wrappers, "host").drop("host")

    @F.pandas_udf("string")
    def read(texts: pd.Series, counts: pd.Series, known: pd.Series) -> pd.Series:
        constant: dict[tuple[int, str], set] = {}
        found = []
        for page, n, wrapper in zip(texts, counts, known, strict=True):
            if (n, wrapper) not in constant:
                constant[n, wrapper] = constant_slots(int(n), json.loads(wrapper))
            found.append(main_text(page or "", constant[n, wrapper]))
        return pd.Series(found, dtype=object)

    return joined.select(id_col, "url", read("html", F.size("contents"), "wrapper").alias("text"))
