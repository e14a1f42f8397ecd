"""Main text of web pages, by wrappers inferred from all pages of a host.

A wrapper is a regular expression without unions over the elements of a page. It
starts as the first page and is aligned with one page after the other: elements that
some pages lack become optional, elements that recur become repeated groups, and texts
that differ become slots. Aligning is associative, so each task infers wrappers from
its own pages and these are then aligned with each other. Texts that never differ,
navigation, adverts and the like belong to the template; the rest is the article.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.rows import add_column, free_name, stored

# Elements that are part of a line of text; they neither end a block nor belong to a wrapper.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another of the kinds named begins.
CLOSED_BY = {"p": "", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr tbody tfoot", "td": "td th tr tbody tfoot", "th": "td th tr tbody tfoot", "option": "option optgroup"}
NESTS = frozenset("ul ol dl table body article section div".split())

# Elements, and words in the class, id or role of elements, that hold no article text.
NO_TEXT = frozenset("head script style noscript template nav aside footer form button select textarea dialog iframe object svg canvas menu audio video".split())
NO_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright discussion "
    "disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended related replies "
    "reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split())
HEADER = frozenset("header masthead".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset("article main".split())

# A text that so many pages share is the template's.
PAGES_ALIKE = 3
# Hosts whose wrappers a task holds at once, and bytes of all wrappers that may be sent to every task.
HOSTS_HELD, SENT_BYTES = 1_000, 32 * 1024 * 1024
SLOT = "#"


class Element:
    """An element, or what several elements of one key have in common."""

    __slots__ = ("seen", "many", "text", "letters", "linked", "groups", "parts")

    def __init__(self, seen=1, many=False, text="", letters=0, linked=0, groups=None, parts=None):
        # How many parents have it and whether any has several; its text, or SLOT; letters in all and in links.
        self.seen, self.many, self.text, self.letters, self.linked = seen, many, text, letters, linked
        # Keys of its children, those of repeated groups together, and the children by key.
        self.groups, self.parts = groups or [], parts or {}

    def add(self, key: str, child: "Element") -> None:
        """Take in the next child of one page."""
        if key in self.parts:
            self.parts[key].align(child, same_parent=True)
        else:
            self.parts[key] = child
        at = next((i for i, group in enumerate(self.groups) if key in group), len(self.groups))
        self.groups[at:] = [list(dict.fromkeys([x for group in self.groups[at:] for x in group] + [key]))]

    def align(self, other: "Element", same_parent: bool = False) -> None:
        """Generalise to what also matches ``other``."""
        self.seen += 0 if same_parent else other.seen
        self.many = self.many or other.many or same_parent
        self.letters, self.linked = self.letters + other.letters, self.linked + other.linked
        if self.text != other.text:
            self.text = SLOT
        for key, part in other.parts.items():
            if key in self.parts:
                self.parts[key].align(part)
            else:
                self.parts[key] = part
        at = 0
        for group in other.groups:
            met = [i for i, ours in enumerate(self.groups) if not set(ours).isdisjoint(group)]
            start, end = (met[0], met[-1] + 1) if met else (at, at)
            # Known elements in another order form one repeated group with all between them.
            end = max(end, at)
            self.groups[start:end] = [list(dict.fromkeys([x for ours in self.groups[start:end] for x in ours] + group))]
            at = start + 1

    def pack(self) -> list:
        return [self.seen, self.many, self.text, self.letters, self.linked, self.groups, {k: x.pack() for k, x in self.parts.items()}]

    @classmethod
    def unpack(cls, values: list) -> "Element":
        return cls(*values[:6], {k: cls.unpack(x) for k, x in values[6].items()})

    def expression(self) -> str:
        """The wrapper as a regular expression: ``?`` optional, ``+`` repeated, ``#`` a slot, other text as it is."""
        groups = []
        for keys in self.groups:
            parts = [f"{key}({self.parts[key].expression()})" + ("+" if self.parts[key].many and len(keys) == 1 else "")
                     + ("?" if self.parts[key].seen < self.seen or len(keys) > 1 else "") for key in keys]
            groups.append(f"({' '.join(parts)})+" if len(keys) > 1 else parts[0])
        return " ".join([*([self.text] if self.text else []), *groups])


class _Page(HTMLParser):
    """Reads a page into blocks: the path of keys that leads to each, its text and the letters of it in links."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, str]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.starts: list[tuple[str, ...]] = []
        self.text: list[str] = []
        self.linked, self.in_link = 0, False

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append((tuple(key for _, key in self.path), text, self.linked))
                self.starts.append(())
            self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.in_link = self.in_link or tag == "a"
            return
        self.end_block()
        self.in_link = False
        for depth in range(len(self.path) - 1, -1, -1):
            opened = self.path[depth][0]
            if opened in CLOSED_BY and (opened == "p" or tag in CLOSED_BY[opened].split()):
                del self.path[depth:]
                break
            if opened in NESTS:
                break
        if tag not in VOID:
            names = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
            self.path.append((tag, " ".join([tag, *re.sub(r"[\d/]+", "", names).split()])))
            self.starts.append(tuple(key for _, key in self.path))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.end_block()
        for depth in range(len(self.path) - 1, -1, -1):
            if self.path[depth][0] == tag:
                del self.path[depth:]
                break

    def handle_data(self, data: str) -> None:
        if not self.path or self.path[-1][0] not in ("script", "style"):
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def read_page(html: str | None) -> _Page:
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    return page


def page_wrapper(page: _Page) -> Element:
    """The wrapper that matches just this page."""
    root, open_, blocks = Element(), [], iter(page.blocks)

    def close(depth: int) -> None:
        while len(open_) > depth:
            key, done = open_.pop()
            (open_[-1][1] if open_ else root).add(key, done)

    for start in page.starts:
        if start:
            close(len(start) - 1)
            open_.append((start[-1], Element()))
            continue
        path, text, linked = next(blocks)
        close(len(path))
        inner = open_[-1][1] if open_ else root
        inner.text = SLOT if inner.text or len(text) > 200 else text
        inner.letters, inner.linked = inner.letters + len(text), inner.linked + linked
    close(0)
    return root


def _words(key: str) -> set[str]:
    return {x.lower() for x in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", key.partition(" ")[2])}


def article_paths(wrapper: Element) -> list[str]:
    """Paths of the elements whose text belongs to the article: inside ``article`` or ``main`` if there is such text."""
    found: list[tuple[bool, str]] = []

    def visit(element: Element, key: str, path: str, inside: bool, header: bool) -> None:
        tag, words = key.partition(" ")[0], _words(key)
        if tag in NO_TEXT or words & NO_ARTICLE:
            return
        inside, header = inside or tag in ARTICLE or "main" in words, header or tag in HEADER or bool(words & HEADER)
        alike = element.text != SLOT and element.seen >= PAGES_ALIKE and not element.many
        # Of a header only the headings count, and outside articles no lists of links.
        if element.letters and not alike and (tag in HEADINGS or not header) and (inside or 2 * element.linked <= element.letters):
            found.append((inside, path))
        for name, part in element.parts.items():
            visit(part, name, f"{path}/{name}", inside, header)

    visit(wrapper, "", "", False, False)
    within = any(inside for inside, _ in found)
    return [path for inside, path in found if inside == within]


def article_text(page: _Page, paths: set[str]) -> str:
    return "\n\n".join(text for path, text, _ in page.blocks if "/".join(("", *path)) in paths)


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Element] = {}
    task = TaskContext.get().partitionId()

    def rows() -> pa.RecordBatch:
        packed = pa.array([json.dumps(x.pack()) for x in held.values()], pa.string())
        return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array([task] * len(held), pa.int32()), packed], ["host", "task", "wrapper"])

    for batch in batches:
        for host, html in zip(*(x.to_pylist() for x in batch.columns)):
            wrapper = page_wrapper(read_page(html))
            if host in held:
                held[host].align(wrapper)
            else:
                held[host] = wrapper
            if len(held) >= HOSTS_HELD:
                yield rows()
                held.clear()
    yield rows()


def _merge(wrappers: pa.Table) -> pa.Table:
    first, *others = (Element.unpack(json.loads(x)) for x in sorted(wrappers["wrapper"].to_pylist()))
    for other in others:
        first.align(other)
    return wrappers.slice(0, 1).set_column(wrappers.column_names.index("wrapper"), "wrapper", pa.array([json.dumps(first.pack())]))


def infer_wrappers(pages: DataFrame, host_col: str, html_col: str = "html") -> DataFrame:
    """One ``wrapper`` per ``host``, inferred from all its pages; :class:`Element` reads it.

    The wrappers of a host come together in two steps, so that no task holds those of all tasks.
    """
    schema = "host string, task int, wrapper string"
    found = pages.select(F.col(host_col).alias("host"), F.col(html_col).cast("string").alias("html")).mapInArrow(_infer, schema)
    halfway = found.withColumn("task", F.col("task") % 256).groupBy("host", "task").applyInArrow(_merge, schema)
    return halfway.groupBy("host").applyInArrow(_merge, schema).drop("task")


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([json.dumps(article_paths(Element.unpack(json.loads(x)))) for x in batch["wrapper"].to_pylist()], pa.string())


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "article") -> DataFrame:
    """Add the main text of every page: its blocks, white space made single, with an empty line between them.

    Pages without a url, or with one that names no host, share a wrapper. A page that
    is null, empty or without article text gives an empty string. All rows and other
    columns stay; ``out_col`` is replaced. A few wrappers are sent to all tasks; if they
    are too large for that, pages are joined with them by host.
    """
    pages = pages.drop(out_col)
    host, paths = free_name(pages, "host"), free_name(pages, "paths")
    pages = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"^[A-Za-z][^:/?#]*://([^/?#]*)", 1)))
    chosen = stored(add_column(infer_wrappers(pages, host, html_col), paths, "string", _choose).select(F.col("host").alias(host), paths), "wrappers")
    size = chosen.agg(F.sum(F.length(paths) + F.length(host))).first()[0] or 0
    joined = pages.join(F.broadcast(chosen) if size <= SENT_BYTES else chosen, host, "left")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        known: dict[str, set[str]] = {}
        for batch in batches:
            texts = []
            for html, found in zip(batch[html_col].to_pylist(), batch[paths].to_pylist()):
                if found not in known:
                    if len(known) >= HOSTS_HELD:
                        known.clear()
                    known[found] = set(json.loads(found))
                texts.append(article_text(read_page(html), known[found]))
            yield pa.array(texts, pa.string())

    return add_column(joined, out_col, "string", compute).drop(host, paths)
