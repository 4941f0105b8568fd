"""Extract the main text of web pages with wrappers learned per host.

A wrapper is a regular expression without alternatives over a host's tag streams. Each page is
read as nested elements; neighbouring elements of the same kind fold into one repeated group,
and text between tags is a slot. Pages of a host are aligned in turn: an element that one side
lacks becomes optional, one that occurs several times becomes repeated. A slot keeps its text as
long as all pages agree on it. Where they don't, the text varies, and the article is the element
that holds nearly all varying text. So the wrapper tells what belongs to a host's articles, also
for pages that are too short or too broken to show it. Names of tags and classes are hints: they
leave out small parts, never one with most of the varying text. Texts that all pages share go only
if the box around them holds nothing else: a notice, not a subheading or a closing line.

Pages are aligned in groups of at most ``GROUP`` and level by level, so a host with most of the
pages costs no more in one task than any other. A wrapper keeps its ``PARTS`` parts with most text.
Pages lose nothing by that: what their wrapper doesn't know is judged by its names alone.

Null and empty pages have no text. Pages without an address or host share one wrapper. Broken
markup is read as far as it goes: unclosed elements end with their parents, and an unfinished
tag is dropped.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from operator import add as plus
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.rows import materialize

GROUP = 64
#: Elements nested deeper than this are taken as part of the one around them.
DEPTH = 200
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line; all others part blocks of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not text.
HIDDEN = "script|style|noscript|template|svg|textarea|title"
#: Pages that must agree on a text before it counts as constant.
AGREED = 3
#: Share of the varying text that an element needs to be the article.
NEARLY = 0.9
#: Headings that an article must not lose.
TITLES = frozenset(("h1", "h2"))
#: Parts of a wrapper, at most (nearly).
PARTS = 2000
#: Elements that are text themselves, not boxes around it.
PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd th td tr thead tbody tfoot caption figcaption blockquote pre hgroup address summary".split())
#: Elements that seldom belong to an article.
ASIDE = frozenset("nav footer aside form button select dialog menu iframe object".split())
ARTICLE = frozenset(("article", "main"))
#: Words in class or id names of page parts around the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header masthead menu nav navbar navigation newsletter notice notices popup promo promotion related share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that make a header one of the article.
OWN_HEADER = frozenset(("article", "entry", "post", "story"))

_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:.*?</\1\s*>|.*\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-z][^>]*(?:>|\Z)|[^<]+|<""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@lru_cache(1 << 14)
def element(tag: str, attributes: str) -> str:
    """An element's kind: its tag and the words of its class, id and role; numbers don't tell kinds apart."""
    words = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)).lower()
    return " ".join([tag, *sorted(set(re.findall(r"[a-z]+", words)))])


@lru_cache(1 << 14)
def beside(kind: str) -> bool:
    """Whether the names of this kind suggest that it stands beside the article."""
    tag, *names = kind.split(" ")
    if "header" in names and not OWN_HEADER.isdisjoint(names):
        names.remove("header")
    return tag in ASIDE or (tag not in ARTICLE and tag not in ("html", "body") and not ASIDE_NAMES.isdisjoint(names))


def events(html: str) -> Iterator[tuple[str, str]]:
    """``open`` and ``close`` with an element's kind, balanced; ``text``, and ``gap`` where a block ends."""
    stack: list[str] = []

    def close(depth: int) -> Iterator[tuple[str, str]]:
        while len(stack) > depth:
            yield "close", stack.pop()

    for token in _TOKEN.finditer(html):
        hidden, slash, tag, attributes = token.groups()
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                yield "text", token[0]
            continue
        tag = tag.lower()
        if tag not in INLINE:
            yield "gap", ""
            tags = [kind.split(" ")[0] for kind in stack]
            if slash:
                if tag in tags:
                    yield from close(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if "p" in tags and tag != "br":  # a paragraph ends where another block begins
                yield from close(len(tags) - 1 - tags[::-1].index("p"))
            elif tag == "li" and tags and tags[-1] == "li":
                yield from close(len(tags) - 1)
            if tag not in VOID and len(stack) < DEPTH:
                kind = element(tag, attributes)
                stack.append(kind)
                yield "open", kind
    yield from close(0)


def runs(html: str) -> Iterator[tuple[str, str]]:
    """``events`` without gaps: all text up to where a block begins or ends is one, blank text none."""
    text: list[str] = []
    for event, value in (*events(html), ("gap", "")):
        if event == "text":
            text.append(value)
            continue
        if text and (run := clean("".join(text))):
            yield "text", run
        text.clear()
        if event != "gap":
            yield event, value


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).hexdigest()


def shape(html: str) -> list:
    """A page as a wrapper: nested [kind, fewest, most, parts].

    Text slots have the kind ``#`` and, for parts, [digest of the text or None if it varies, characters, pages].
    """
    root: list = ["", 1, 1, []]
    path = [root]
    for event, value in runs(html):
        if event == "open":
            path.append([value, 1, 1, []])
        elif event == "close":
            done = path.pop()
            add(path[-1][3], done)
        else:
            add(path[-1][3], ["#", 1, 1, [digest(value), len(value), 1]])
    return root


def add(parts: list, part: list) -> None:
    """Append a part, or fold it into an equal neighbour as a repetition."""
    if parts and parts[-1][0] == part[0]:
        # repetitions are told as one or many, so that longer pages don't have shapes of their own
        parts[-1] = [part[0], 1, 2, inner(parts[-1], part, max)]
    else:
        parts.append(part)


def inner(left: list, right: list, pages: Callable[[int, int], int]) -> list:
    """What two parts of one kind have in common; ``pages`` puts their numbers of pages together."""
    if left[0] != "#":
        return align(left[3], right[3], pages)
    (text, chars, n), (other, more, m) = left[3], right[3]
    return [text if text == other else None, chars + more, pages(n, m)]


def align(left: list, right: list, pages: Callable[[int, int], int] = plus) -> list:
    """One sequence of parts that matches whatever either side matches."""
    out: list = []
    kinds, others = [p[0] for p in left], [p[0] for p in right]
    same = [("equal", 0, len(left), 0, len(right))] if kinds == others else None
    for what, a, b, c, d in same or SequenceMatcher(None, kinds, others, False).get_opcodes():
        if what == "equal":
            out += [[p[0], min(p[1], q[1]), max(p[2], q[2]), inner(p, q, pages)] for p, q in zip(left[a:b], right[c:d])]
        else:
            out += [[p[0], 0, *p[2:]] for p in [*left[a:b], *right[c:d]]]
    return out


def weigh_parts(part: list, weights: list[int]) -> int:
    """Characters in a part. Those of all parts in it are added to ``weights``."""
    weight = part[3][1] if part[0] == "#" else sum(weigh_parts(p, weights) for p in part[3])
    weights.append(weight)
    return weight


def trim(wrapper: list, most: int = PARTS) -> list:
    """The wrapper without its lightest parts, if it has more than ``most``; a part never outlives the one around it."""
    weights: list[int] = []
    weigh_parts(wrapper, weights)
    if len(weights) <= most:
        return wrapper
    least = sorted(weights, reverse=True)[most]

    def keep(part: list) -> list:
        return part if part[0] == "#" else [*part[:3], [keep(p) for p in part[3] if weigh_parts(p, []) > least]]

    return keep(wrapper)


class Layout(NamedTuple):
    """What a host's pages are made of; elements are given by their paths of kinds from the root on."""

    articles: frozenset[str]
    aside: frozenset[str]
    constant: frozenset[tuple[str, str]]  # element and digest of a text that all pages have there
    known: frozenset[str]  # all elements


def find_layout(wrapper: list) -> Layout:
    """Where a host's articles are, and what in them isn't theirs.

    Elements named as articles, if they hold most of the varying text outside the parts beside them,
    or else the smallest element that holds nearly all of it and all of its titles.
    """
    slots: list[tuple[tuple[str, ...], list]] = []  # with all elements around them, the outermost first
    repeated: set[str] = set()

    def walk(part: list, around: tuple[str, ...]) -> None:
        for p in part[3]:
            if p[0] == "#":
                slots.append((around, p[3]))
            else:
                below = f"{around[-1]}/{p[0]}"
                if p[2] > 1:
                    repeated.add(below)
                walk(p, (*around, below))

    walk(wrapper, ("",))
    kind = lambda path: path.rpartition("/")[2]
    tag = lambda path: kind(path).split(" ")[0]
    agreed = lambda slot: slot[0] is not None and slot[2] >= AGREED

    def weigh(chosen: list[tuple[tuple[str, ...], list]]) -> tuple[Counter, Counter]:
        """Characters in each element, and those of titles."""
        chars, titles = Counter(), Counter()
        for around, slot in chosen:
            title = any(tag(path) in TITLES for path in around)
            for path in around:
                chars[path] += slot[1]
                titles[path] += slot[1] * title
        return chars, titles

    varying = [s for s in slots if not agreed(s[1])]
    chars, _ = weigh(varying)
    aside = frozenset(path for around, _ in slots for path in around if beside(kind(path)) and 2 * chars[path] <= chars[""])
    own = [s for s in slots if aside.isdisjoint(s[0])]
    constant = [s for s in own if agreed(s[1])]
    if 2 * sum(slot[1] for _, slot in constant) >= sum(slot[1] for _, slot in own):
        constant = []  # copies of one page agree on the article, too
    else:
        own = [s for s in own if not agreed(s[1])]
    chars, titles = weigh(own)
    box = lambda around: next((path for path in reversed(around) if tag(path) not in PLAIN), "")
    alone = frozenset((around[-1], slot[0]) for around, slot in constant if not chars[box(around)])
    found = Layout(frozenset(), aside, alone, frozenset(path for around, _ in slots for path in around))

    named = {next((path for path in around if tag(path) in ARTICLE), "") for around, _ in own} - {""}
    if named and 2 * sum(chars[path] for path in named) >= chars[""]:
        return found._replace(articles=frozenset(named))
    holds = lambda path: path not in repeated and chars[path] >= NEARLY * chars[""] and titles[path] == titles[""]
    return found._replace(articles=frozenset([max(filter(holds, chars), key=lambda path: path.count("/"), default="")]))


@lru_cache(1 << 10)
def layout_of(wrapper: str) -> Layout:
    """``find_layout`` of a wrapper in JSON."""
    return find_layout(json.loads(wrapper))


def main_text(html: str, layout: Layout) -> str:
    """The text of the host's article elements, without what stands beside it or is the same on all pages."""
    path, skipped, inside = [""], 0, int("" in layout.articles)
    out = lambda path, kind: path in layout.aside or (path not in layout.known and beside(kind))
    article: list[str] = []
    everywhere: list[str] = []
    for event, value in runs(html):
        if event == "open":
            path.append(f"{path[-1]}/{value}")
            skipped += out(path[-1], value)
            inside += path[-1] in layout.articles
        elif event == "close":
            skipped -= out(path[-1], value)
            inside -= path[-1] in layout.articles
            path.pop()
        elif not skipped and not (layout.constant and (path[-1], digest(value)) in layout.constant):
            everywhere.append(value)
            if inside:
                article.append(value)
    return " ".join(article or everywhere)  # the latter if a page isn't built like its host's others


def clean(text: str) -> str:
    return " ".join(unescape(text).split())


def learn_wrappers(pages: DataFrame, group: int = GROUP) -> DataFrame:
    """Per host: its wrapper as JSON. Takes host and html."""

    @F.arrow_udf("string")
    def shaped(html: pa.Array) -> pa.Array:
        return pa.array([json.dumps(trim(shape(x.as_py() or ""))) for x in html])

    def merge(key: tuple, shapes: pa.Table) -> pa.Table:
        merged = None
        for text in sorted(shapes.column("wrapper").to_pylist()):
            one = json.loads(text)
            merged = one if merged is None else trim([one[0], 1, 1, align(merged[3], one[3])])
        return pa.table({"host": [key[0].as_py()["host"]], "wrapper": [json.dumps(merged)]})

    found = materialize(pages.select("host", shaped("html").alias("wrapper")).distinct(), "shapes")
    while True:
        sizes = found.groupBy("host").agg(F.count("*").alias("n"))
        most = sizes.agg(F.max("n")).first()[0] or 0
        if most <= 1:
            return found
        dealt = found.join(sizes, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), F.ceil(F.col("n") / group)))
        # one key of both, or else rows dealt by host would stay together for the join's sake
        merged = dealt.groupBy(F.struct("host", "part").alias("group")).applyInArrow(merge, "host string, wrapper string")
        found = materialize(merged, "wrappers")


def extract_text(pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: page_id, url, text."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))

    @F.arrow_udf("string")
    def extract(html: pa.Array, wrapper: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", layout_of(w.as_py())) for x, w in zip(html, wrapper)], pa.string())

    return pages.join(learn_wrappers(pages), "host").select("page_id", "url", extract("html", "wrapper").alias("text"))
