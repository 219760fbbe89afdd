"""Main text of web pages through wrappers inferred per host.

A page is read as a stream of text slots, each named by the block elements it
lies in.  Pages of one host come from a few templates, so their streams are
aligned one after another into a wrapper: a regular expression without unions.
Slots that follow each other again and again become repeated groups, and slots
that only some pages have become optional; text that differs turns a constant into a
text slot.  Along the way the wrapper adds up how
much text and how much link text each slot holds over all pages of the host.

The wrapper then tells which of its slots are the article: those in the smallest
block that holds most of the text, where slots that are mostly links, or say the
same on every page of the host, don't count.  Slots in menus, headers, footers,
sidebars, notices, adverts, forms and comments never are.  An ``article`` or
``main`` element is a hint: its slots are article slots as well, and on a page
that has one, no others are.  Each page is matched against its host's expression,
and its article is the text that the article slots took up.

Wrappers are merged within tasks first and then in two steps per host, so a host
with very many pages costs one task no more than a few hundred wrappers.

A null page has no text.  Pages without a host share one wrapper.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import stored
from skein.llm.url_rules import url_host

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\shidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)

#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot "
    "th thead title tr ul".split()
)
#: Blocks that end an open paragraph or item of the same kind.
_ITEMS = frozenset("p li dt dd tr td th option".split())
_EMPTY = frozenset("hr br img input meta link source wbr area base col embed param track".split())
#: Elements that never hold article text.
ASIDES = frozenset("aside button dialog footer form head menu nav search select title".split())
#: Class, id and role names of blocks that hold no article text, alone or joined with each other and ``PLACE_WORDS``.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo recommended related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container footer global header icons inner item left links list posts right section site slot top unit wrap wrapper".split()
)
#: Names that inside an article stand for a remark of its own.
REMARKS = frozenset(("alert", "notice"))
_HEADINGS_AND_PARAGRAPHS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Text that never differs is no article once so many pages of a host could be compared.
_PAGES_TO_COMPARE = 3
_WHOLE_PAGES = frozenset(("", "/html", "/body", "/html/body"))
#: Slots are matched as single characters from here on, which no expression treats specially.
_FIRST_SYMBOL = 0x10000
_ROOTS = frozenset(("html", "body", "article", "main"))
#: Names of slots in an element that says it is the article.
_MARKED = re.compile(r"(?!!).*?/(?:article|main)\b")


@dataclass(slots=True)
class _Open:
    """An open block: why it may hold no article text, within the innermost article and around that."""

    tag: str
    path: str
    why: int = 0
    around: int = 0
    article: str = ""


#: Reasons against a block: a form, its name, its element.
_FORM, _NAMED, _NEVER = 1, 2, 4


def _is_aside(names: list[tuple[str, str]], tag: str, inside: bool) -> bool:
    """Whether a class, id or role name, taken whole, tells that a block holds no article text."""
    for kind, value in names:
        if kind == "id" and tag in _HEADINGS_AND_PARAGRAPHS:
            continue
        for name in value.split():
            parts = set(re.split(r"[^a-z]+", name)) - {""}
            if parts <= ASIDE_WORDS | PLACE_WORDS and parts & ASIDE_WORDS - (REMARKS if inside else frozenset()):
                return True
    return False


def _article_blocks(found: list[tuple[_Open, str, int]]) -> list[bool]:
    """Which blocks of a page may hold its article.

    Those in a clean ``article`` or ``main``; else those in one whose container's name speaks against it, if they
    outweigh the page's other text; else that other text; else what is in forms, as some pages lie in one whole.
    """
    kinds = []
    for block, _, _ in found:
        if block.article:
            around = block.around & ~_FORM
            kinds.append("" if block.why or around & _NEVER else "named" if around else "clean")
        else:
            kinds.append({0: "other", _FORM: "form"}.get(block.why, ""))
    size = Counter()
    for kind, (_, text, _) in zip(kinds, found, strict=True):
        size[kind] += len(text)
    best = "clean" if size["clean"] else "named" if size["named"] > size["other"] else "other" if size["other"] else "form"
    return [kind == best for kind in kinds]


def text_slots(html: str) -> list[tuple[str, str, int]]:
    """Blocks of text in page order: slot name, text with single blanks, characters inside links.

    The slot name is the path of open blocks; it starts with ``!`` where the page can't have its article.
    """
    found: list[tuple[_Open, str, int]] = []
    stack = [_Open("", "")]
    pieces: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(unescape("".join(pieces)).split()):
                found.append((stack[-1], text, linked))
            pieces.clear()
        linked = 0

    for mark in _MARKUP.finditer(html):
        if mark.start() > at:
            pieces.append(html[at : mark.start()])
            linked += in_link * (mark.start() - at)
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["close"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            end_block()
            if mark["close"]:
                if any(block.tag == tag for block in stack):
                    while stack.pop().tag != tag:
                        pass
                continue
            if tag in _EMPTY:
                continue
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in _ITEMS:
                stack.pop()
            top = stack[-1]
            names = [(kind.lower(), "".join(values).lower()) for kind, *values in _ATTRIBUTE.findall(mark["rest"])] if mark["rest"] else []
            words = set(re.split(r"[^a-z]+", " ".join(value for _, value in names))) - {""}
            why, around, article = top.why, top.around, top.article
            if tag == "article" and article != "article" or tag == "main" and not article:
                why, around, article = 0, around | why, tag
            if tag == "form":
                why |= _FORM
            elif tag in ASIDES or tag == "header" and not article or _HIDDEN.search(mark["rest"]):
                why |= _NEVER
            if names and (tag not in _ROOTS or tag == top.article) and _is_aside(names, tag, bool(article)):
                why |= _NAMED
            stack.append(_Open(tag, f"{top.path}/{'.'.join([tag, *sorted(words)])}", why, around, article))
    pieces.append(html[at:])
    end_block()
    return [("!" * (not kept) + block.path, text, linked) for kept, (block, text, linked) in zip(_article_blocks(found), found, strict=True)]


@dataclass(slots=True)
class Item:
    """One slot, or a group of slots, of a wrapper; ``constant`` is the checksum of its text as long as that never differs."""

    slots: tuple[str, ...]
    repeated: bool = False
    optional: bool = False
    constant: int | None = None

    def joined(self, other: Item) -> Item:
        return Item(self.slots, self.repeated or other.repeated, self.optional or other.optional, self.constant if self.constant == other.constant else None)


@dataclass
class Wrapper:
    """A union-free regular expression over slots, and the text (and link text) that each slot holds on ``pages`` pages."""

    items: list[Item]
    text: Counter = field(default_factory=Counter)
    links: Counter = field(default_factory=Counter)
    pages: int = 1

    def dump(self) -> str:
        return json.dumps([[[item.slots, item.repeated, item.optional, item.constant] for item in self.items], self.text, self.links, self.pages])

    @staticmethod
    def load(data: str) -> Wrapper:
        items, text, links, pages = json.loads(data)
        return Wrapper([Item(tuple(slots), *state) for slots, *state in items], Counter(text), Counter(links), pages)

    def expression(self) -> str:
        """The wrapper as text, such as ``/body/h1 (/body/p)+ (/body/ul/li)?``."""
        mark = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
        return " ".join(f"({' '.join(i.slots)}){m}" if (m := mark[i.repeated, i.optional]) else " ".join(i.slots) for i in self.items)


def fold(items: list[Item], widest: int = 6) -> list[Item]:
    """Turn groups of up to ``widest`` items that directly follow themselves into repeated groups."""
    for width in range(1, widest + 1):
        out: list[Item] = []
        for item in items:
            out.append(item)
            if len(out) >= 2 * width and [i.slots for i in out[-width:]] == [i.slots for i in out[-2 * width : -width]]:
                again = out[-width:]
                del out[-width:]
                if width == 1:
                    out[-1] = Item(item.slots, True, out[-1].optional and item.optional, item.constant if item.constant == out[-1].constant else None)
                else:
                    group = tuple(slot for i in again for slot in i.slots)
                    out[-width:] = [Item(group, True, all(i.optional for i in again))]
            elif width > 1 and len(out) > width and out[-width - 1].repeated and out[-width - 1].slots == tuple(slot for i in out[-width:] for slot in i.slots):
                del out[-width:]
        items = out
    return items


def _grouped(items: list[Item], groups: list[tuple[str, ...]]) -> list[Item]:
    """Write items that spell out one of ``groups`` as that group."""
    for group in groups:
        out: list[Item] = []
        for item in items:
            out.append(item)
            slots: tuple[str, ...] = ()
            for back in range(len(out) - 1, -1, -1):
                slots = out[back].slots + slots
                if len(slots) >= len(group):
                    if slots == group and back < len(out) - 1:
                        out[back:] = [Item(group, False, all(i.optional for i in out[back:]))]
                    break
        items = out
    return items


def merge(one: Wrapper, other: Wrapper) -> Wrapper:
    """Align two wrappers: what both have stays, what one lacks becomes optional."""
    text, links, pages = one.text + other.text, one.links + other.links, one.pages + other.pages
    if [i.slots for i in one.items] == [i.slots for i in other.items]:
        return Wrapper([x.joined(y) for x, y in zip(one.items, other.items, strict=True)], text, links, pages)
    left = _grouped(one.items, [i.slots for i in other.items if len(i.slots) > 1])
    right = _grouped(other.items, [i.slots for i in one.items if len(i.slots) > 1])
    items: list[Item] = []
    for what, a, b, c, d in SequenceMatcher(None, [i.slots for i in left], [i.slots for i in right], autojunk=False).get_opcodes():
        if what == "equal":
            items += [x.joined(y) for x, y in zip(left[a:b], right[c:d], strict=True)]
        else:
            items += [Item(x.slots, x.repeated, True, x.constant) for x in left[a:b] + right[c:d]]
    return Wrapper(fold(items), text, links, pages)


def page_wrapper(slots: list[tuple[str, str, int]]) -> Wrapper:
    """The wrapper of a single page."""
    text, links = Counter(), Counter()
    for name, value, linked in slots:
        text[name] += len(value)
        links[name] += linked
    return Wrapper(fold([Item((name,), constant=zlib.crc32(value.encode("utf-8", "replace"))) for name, value, _ in slots]), text, links)


def article_slots(wrapper: Wrapper) -> set[str]:
    """Names of the slots that hold the article."""
    names = [name for item in wrapper.items for name in item.slots if not name.startswith("!")]
    marked = {name for name in names if _MARKED.match(name)}
    wordy = {name for name in names if name not in marked and 2 * wrapper.links[name] <= wrapper.text[name]}
    if wrapper.pages >= _PAGES_TO_COMPARE:
        wordy = wordy & {name for item in wrapper.items if item.constant is None for name in item.slots} or wordy
    total, block = sum(wrapper.text[name] for name in wordy), ""
    while True:
        below = Counter()
        for name in wordy:
            if name.startswith(block + "/"):
                below[block + "/" + name[len(block) + 1 :].split("/")[0]] += wrapper.text[name]
        largest, held = max(below.items(), key=lambda x: (x[1], x[0]), default=("", 0))
        # A single paragraph or heading is no container.
        if 3 * held < 2 * total or not any(name.startswith(largest + "/") for name in wordy):
            break
        block = largest
    # Headings and lists below the block belong to the article whatever they say, unless the block is the whole page.
    below = wordy if block in _WHOLE_PAGES else names
    return marked | {name for name in wordy if name == block} | {name for name in below if name.startswith(block + "/")}


def reading_plan(wrapper: Wrapper) -> str:
    """What it takes to read a host's pages: the article slots and the expression, without the statistics."""
    return json.dumps([sorted(article_slots(wrapper)), [[item.slots, item.repeated, item.optional] for item in wrapper.items]])


class Reader:
    """Takes the article out of the pages of one host."""

    def __init__(self, plan: str):
        chosen, items = json.loads(plan)
        self.chosen = set(chosen)
        self.symbols = {name: chr(_FIRST_SYMBOL + i) for i, name in enumerate(dict.fromkeys(name for slots, _, _ in items for name in slots))}
        # Possessive, so that a page that doesn't fit is found out in one pass.
        mark = {(False, False): "", (True, False): "++", (False, True): "?+", (True, True): "*+"}
        parts = [f"((?:{''.join(self.symbols[name] for name in slots)}){mark[repeated, optional]})" for slots, repeated, optional in items]
        self.expression = re.compile("".join(parts))
        self.taken = [number for number, (slots, _, _) in enumerate(items, 1) if self.chosen.intersection(slots)]

    def article(self, slots: list[tuple[str, str, int]]) -> str:
        """Text of the article slots; a page that the expression doesn't match is read by the names of its slots."""
        page = "".join(self.symbols.get(name, "\0") for name, _, _ in slots)
        match = self.expression.fullmatch(page)
        places = [i for number in self.taken for i in range(*match.span(number))] if match else range(len(slots))
        return "\n".join(slots[i][1] for i in places if slots[i][0] in self.chosen)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host and batch."""
    for batch in batches:
        wrappers: dict[str, Wrapper] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            page = page_wrapper(text_slots(html or ""))
            wrappers[host] = merge(wrappers[host], page) if host in wrappers else page
        yield pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array([w.dump() for w in wrappers.values()], pa.string())], ["host", "wrapper"])


def _merge_group(group: pa.Table) -> pa.Table:
    rows = sorted(group["wrapper"].to_pylist())
    merged = Wrapper.load(rows[0])
    for row in rows[1:]:
        merged = merge(merged, Wrapper.load(row))
    return pa.table({"host": group["host"][:1], "wrapper": pa.array([merged.dump()])})


def infer_wrappers(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``(host, wrapper)``: the wrapper of every host, from all of its pages."""
    kind = "host string, wrapper string"
    partial = pages.select(url_host(F.col(url)).alias("host"), F.col(html).alias("html")).mapInArrow(_infer, kind)
    some = partial.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(256))).applyInArrow(lambda group: _merge_group(group), kind)
    return some.groupBy("host").applyInArrow(lambda group: _merge_group(group), kind)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with a column ``main_text``: the article's blocks in page order, one per line.

    An input column of that name is replaced.
    """

    @F.arrow_udf("string")
    def article(htmls: pa.Array, plans: pa.Array) -> pa.Array:
        readers: dict[str, Reader] = {}
        texts = []
        for page, plan in zip(htmls.to_pylist(), plans.to_pylist(), strict=True):
            if plan not in readers:
                readers[plan] = Reader(plan)
            texts.append(readers[plan].article(text_slots(page or "")))
        return pa.array(texts, pa.string())

    @F.arrow_udf("string")
    def planned(wrappers: pa.Array) -> pa.Array:
        return pa.array([reading_plan(Wrapper.load(wrapper)) for wrapper in wrappers.to_pylist()], pa.string())

    # Stored first, so that Spark knows the size and need not shuffle the pages where it is small.
    plans = stored(infer_wrappers(pages, html, url).select(F.col("host").alias("wrapper_host"), planned("wrapper").alias("plan")), "wrappers")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page"), url_host(F.col(url)).alias("host"))
    found = rows.join(plans, F.col("host") == F.col("wrapper_host"), "left").select("page", article(F.col(f"page.{html}"), F.col("plan")).alias("text"))
    return found.select("page.*", F.col("text").alias("main_text")) if "main_text" not in pages.columns else found.select("page.*", "text").drop("main_text").withColumnRenamed("text", "main_text")
