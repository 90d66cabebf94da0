"""Main text of web pages, through a wrapper inferred for each host.

A wrapper is a regular expression without alternatives over the tags and texts of a host's pages. It
starts as the first page and is aligned with one page after the other: where both agree it stays, a
text becomes a slot, what only one side has becomes optional, and elements that recur side by
side or in turns become a repeated group. The finished wrapper shows which slots hold the
article and which hold menus, notices or text that is the same on every page. Each page is then laid
against its host's wrapper and read slot by slot.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.sources.tables import materialize

TEXT = "#text"
# Elements that run inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp "
             "small source span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col hr img input link meta source wbr".split())
# Elements that an opening tag of the same family ends.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("tr", "td", "th")}
# Other elements that a wrapper tells apart; the rest count as div.
NAMED = set("address article aside blockquote body dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head "
            "header hr html main menu nav ol p pre section table tbody tfoot thead ul button dialog".split())
BOILERPLATE = set("aside button dialog fieldset footer form head menu nav".split())
# Words in class, id and role that name something other than the article.
PURPOSES = set("ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
               "consent cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation "
               "newsletter notice notices notification popup promo promotion related replies share sharing sidebar "
               "social sponsor sponsored subscribe toolbar topbar widget".split())
HEADERS = {"header", "masthead"}
# Boxes whose kind says nothing: those apart from each other may hold anything.
PLAIN = ("div", "section")

_ATTRIBUTES = r"""(?>[^>"']+|"[^"]*"|'[^']*'|["'])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(iframe|math|noscript|object|script|select|style|svg|template|textarea|title)(?=[\s/>]){_ATTRIBUTES}>"
    r".*?(?:</\1(?=[\s/>])[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>"
    r"|<[a-z!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile("[a-z]+")
# What an element merely has or lacks (``has-comments``, ``main-with-sidebar``) isn't its own purpose.
_ASIDE = re.compile(r"(?:\b|_)(?:has|no|with|without)[-_]\S*")

MAX_DEPTH = 60      # elements nested deeper count as part of the one above
MAX_ITEMS = 60      # longer sequences are generalized to one repeated group
MAX_HOSTS = 1000    # wrappers that a task holds at a time
TEMPLATE_PAGES = 3  # text that is equal on so many pages belongs to the template


class Node:
    """An element or text of a page, or what the pages of a host have in its place.

    ``pages`` counts how often it was seen: less often than the element around it means optional.
    ``group`` numbers the repeated group it belongs to. For texts, ``chars`` and ``linked`` measure
    the text and its links; ``fixed`` is a check sum, or -1 once two pages differed.
    """

    __slots__ = ("kind", "items", "pages", "group", "chars", "linked", "fixed", "text")

    def __init__(self, kind, items=None, pages=1, group=0, chars=0, linked=0, fixed=-1, text=""):
        self.kind, self.items, self.pages, self.group = kind, items if items is not None else [], pages, group
        self.chars, self.linked, self.fixed, self.text = chars, linked, fixed, text

    @property
    def tag(self) -> str:
        return self.kind.partition(".")[0]

    @property
    def purposes(self) -> set[str]:
        return set(self.kind.split(".")[1:])

    def matches(self, other: Node, loosely: bool = False) -> bool:
        """Whether both may stand in one place: plain boxes need similar contents, too."""
        if self.kind != other.kind:
            return False
        if loosely or self.kind not in PLAIN:
            return True
        own, others = {i.kind for i in self.items}, {i.kind for i in other.items}
        return 2 * len(own & others) >= len(own | others)

    def dump(self) -> list:
        return [self.kind, self.pages, self.group, self.chars, self.linked, self.fixed, [i.dump() for i in self.items]]

    @classmethod
    def load(cls, row: list) -> Node:
        kind, pages, group, chars, linked, fixed, items = row
        return cls(kind, [cls.load(i) for i in items], pages, group, chars, linked, fixed)


def _kind(tag: str, attributes: str) -> str:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    tag = tag if tag in NAMED or tag in ENDED_BY else "div"
    return ".".join([tag, *sorted(PURPOSES.intersection(_WORD.findall(_ASIDE.sub("", names))))]) if names else tag


def read_page(html: str) -> Node:
    """The tree of a page's blocks, each run of inline text being one text with its white space made single."""
    root = Node("page")
    stack, run, linked, in_link, at = [root], [], 0, False, 0

    def end_run():
        nonlocal run, linked
        text = " ".join("".join(run).split()) if run else ""
        if text:
            stack[-1].items.append(Node(TEXT, chars=len(text), linked=min(linked, len(text)),
                                        fixed=zlib.crc32(text.encode("utf-8", "replace")), text=text))
        run, linked = [], 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            part = html[at:token.start()]
            run.append(unescape(part) if "&" in part else part)
            linked += len(part) if in_link else 0
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            run.append(" ")
        elif tag in EMPTY:
            if tag not in INLINE:
                end_run()
        elif token[2]:
            if tag in INLINE:
                in_link = in_link and tag != "a"
                if len(stack) > 1 and stack[-1].text == tag:  # an inline element with a purpose of its own
                    end_run()
                    stack.pop()
                continue
            end_run()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].text == tag:
                    del stack[depth:]
                    break
        else:
            kind = _kind(tag, token[4])
            if tag in INLINE and "." not in kind:
                in_link = in_link or tag == "a"
                continue
            end_run()
            if tag not in INLINE:
                while stack[-1].text == "p" or stack[-1].text in ENDED_BY.get(tag, ()):
                    stack.pop()
            if len(stack) <= MAX_DEPTH:
                node = Node(kind, text=tag)
                stack[-1].items.append(node)
                stack.append(node)
    part = html[at:]
    run.append(unescape(part) if "&" in part else part)
    end_run()
    return root


def merge(one: Node, other: Node) -> Node:
    """The wrapper that both fit."""
    return Node(one.kind, align(one.items, other.items), one.pages + other.pages, 0, one.chars + other.chars,
                one.linked + other.linked, one.fixed if one.fixed == other.fixed else -1)


def align(one: list[Node], other: list[Node]) -> list[Node]:
    """Merge two sequences; at a mismatch, skip to where they agree again the soonest."""
    out, groups = [], []

    def take(node: Node, *marks):
        out.append(node)
        groups.append([m for m in marks if m[1]])

    i = j = 0
    while i < len(one) and j < len(other):
        a, b = one[i], other[j]
        if a.matches(b):
            take(merge(a, b), (0, a.group), (1, b.group))
            i, j = i + 1, j + 1
            continue
        in_other = next((k for k in range(j + 1, len(other)) if a.matches(other[k])), None)
        in_one = next((k for k in range(i + 1, len(one)) if b.matches(one[k])), None)
        if in_other is not None and (in_one is None or in_other - j <= in_one - i):
            for node in other[j:in_other]:
                take(node, (1, node.group))
            j = in_other
        else:
            for node in one[i:in_one or i + 1]:
                take(node, (0, node.group))
            i = in_one or i + 1
    for node in one[i:]:
        take(node, (0, node.group))
    for node in other[j:]:
        take(node, (1, node.group))
    return fold(out, groups)


def fold(items: list[Node], groups: list[list] | None = None) -> list[Node]:
    """Turn what recurs in a sequence into repeated groups, each holding every element once."""
    loosely = len(items) > MAX_ITEMS
    spans, seen, marked = [], {}, {}
    for at, node in enumerate(items):
        alike = seen.setdefault(node.kind, [])
        near = alike if loosely or node.kind not in PLAIN else [k for k in alike if k == at - 1]
        first = next((k for k in near if items[k].matches(node, loosely)), None)
        if first is not None:
            spans.append((first, at))
        if first is None or node.kind in PLAIN:
            alike.append(at)
        for mark in groups[at] if groups else ():
            spans.append((marked.setdefault(mark, at), at))
    if not spans:
        return items
    out, number, end = [], 0, 0
    spans.sort()
    at = 0
    while at < len(spans):
        low, high = spans[at]
        while at < len(spans) and spans[at][0] <= high:
            high = max(high, spans[at][1])
            at += 1
        number += 1
        group = []
        for node in items[low:high + 1]:
            known = next((k for k, g in enumerate(group) if g.matches(node, loosely)), None)
            if known is None:
                group.append(node)
            else:
                pages = max(group[known].pages, node.pages)
                group[known] = merge(group[known], node)
                group[known].pages = pages
        for node in group:
            node.group = number
        for node in items[end:low]:
            node.group = 0
        out += items[end:low] + group
        end = high + 1
    for node in items[end:]:
        node.group = 0
    return out + items[end:]


def page_wrapper(node: Node) -> Node:
    """A page as the wrapper that fits it alone, its own repetitions folded."""
    return Node(node.kind, fold([page_wrapper(i) for i in node.items]), 1, 0, node.chars, node.linked, node.fixed)


def pattern(node: Node) -> str:
    """The wrapper as readable text: ``x?`` is optional, ``(x y)+`` repeated, ``#text`` a slot."""
    parts, at = [], 0
    while at < len(node.items):
        end = at + 1
        while node.items[at].group and end < len(node.items) and node.items[end].group == node.items[at].group:
            end += 1
        inner = " ".join(pattern(i) + "?" * (i.pages < node.pages) for i in node.items[at:end])
        parts.append(f"({inner})+" if node.items[at].group else inner)
        at = end
    return node.kind + (f"[{' '.join(parts)}]" if parts else "")


def _has_article(node: Node) -> bool:
    return node.kind in ("article", "main") or any(_has_article(i) for i in node.items)


def _texts(node: Node) -> Iterator[Node]:
    for item in node.items:
        yield from (item,) if item.kind == TEXT else _texts(item)


def label_slots(wrapper: Node) -> list:
    """The wrapper as [kind, label, items] with each text's label: ``article``, ``rest`` or ``out``.

    Slots of an article count unless they lie in an element of another purpose. The rest counts on
    pages without an article, except for text that is the same on all pages and for lists of links.
    """
    varies = any(t.fixed == -1 for t in _texts(wrapper))

    def label(node: Node, region: str) -> list:
        holds = _has_article(node)
        if node.kind == TEXT:
            template = varies and node.fixed != -1 and node.pages >= TEMPLATE_PAGES
            return [TEXT, "out" if region == "rest" and (template or 2 * node.linked > node.chars) else region, []]
        purposes = node.purposes - (HEADERS if region == "article" else set())
        if region != "out" and node.tag not in ("html", "body") and not (holds and node.tag not in ("article", "main")):
            if node.tag in BOILERPLATE or purposes or (node.tag == "header" and region != "article"):
                region = "out"
            elif node.tag == "article" or (node.tag == "main" and not any(_has_article(i) for i in node.items)):
                region = "article"
        return [node.kind, region, [label(i, region) for i in node.items]]

    return label(wrapper, "rest")


def read_slots(page: Node, slots: list) -> str:
    """The main text of a page laid against its host's labelled wrapper, one line per block."""
    texts = {"article": [], "rest": [], "out": []}
    has_article = False

    def walk(node: Node, place: list):
        nonlocal has_article
        has_article |= place[1] == "article"
        at = 0
        for item in node.items:
            # The next place of this kind, or an earlier one where a group starts again.
            order = [*range(at, len(place[2])), *range(at)]
            same = [k for k in order if place[2][k][0] == item.kind]
            kinds = {i.kind for i in item.items}
            best = max(same, key=lambda k: len(kinds.intersection(i[0] for i in place[2][k][2])), default=None) if len(
                same) > 1 else same[0] if same else None
            own = [item.kind, place[1], []] if best is None else place[2][best]
            at = at if best is None else best
            if item.kind == TEXT:
                texts[own[1]].append(item.text)
            else:
                walk(item, own)

    walk(page, slots)
    return "\n".join(texts["article" if has_article else "rest"])


def host_of(url: Column) -> Column:
    """The host of an address in lower case, '' where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def _rows(wrappers: dict[str, Node]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(wrappers), pa.string()),
         pa.array([json.dumps(w.dump(), separators=(",", ":")) for w in wrappers.values()], pa.string())],
        names=["host", "wrapper"])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of a task's pages by host."""
    found: dict[str, Node] = {}
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            own = page_wrapper(read_page(html.as_py() or ""))
            found[host] = merge(found[host], own) if host in found else own
            if len(found) >= MAX_HOSTS:
                yield _rows(found)
                found = {}
    yield _rows(found)


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge wrappers of one host, which follow each other."""
    host, merged = None, None
    for batch in batches:
        done = {}
        for own, text in zip(batch.column("host").to_pylist(), batch.column("wrapper").to_pylist()):
            node = Node.load(json.loads(text))
            if own == host:
                merged = merge(merged, node)
                continue
            if merged is not None:
                done[host] = merged
            host, merged = own, node
        yield _rows(done)
    if merged is not None:
        yield _rows({host: merged})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(``host``, ``wrapper``) for every host of (``url``, ``html``).

    Each task merges its own pages first; a host with a large share of them is then merged in two
    rounds, so no task gets more than the wrappers of some tasks. A wrapper's size depends on
    the kinds of elements on the host's pages, not on their number.
    """
    schema = "host string, wrapper string"
    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_infer, schema)
    some = (parts.withColumn("deal", F.pmod(F.xxhash64("wrapper"), F.lit(64))).repartition("host", "deal")
            .sortWithinPartitions("host", "deal").select("host", "wrapper").mapInArrow(_merge_sorted, schema))
    return some.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_merge_sorted, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of every page and its length ``n_chars``.

    Blocks stand on lines of their own, in page order, with character references decoded and any white
    space inside them made one space. A null or empty page has the text ''. Pages without a readable
    address share one wrapper, repeated rows are all returned, and markup that is broken or cut
    off is read as far as it goes.
    """
    wrappers = materialize(infer_wrappers(pages))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots: dict[str, list] = {}
        for batch in batches:
            texts = []
            for html, wrapper in zip(batch.column("html"), batch.column("wrapper").to_pylist()):
                if wrapper not in slots:
                    slots = slots if len(slots) < MAX_HOSTS else {}
                    slots[wrapper] = label_slots(Node.load(json.loads(wrapper)))
                texts.append(read_slots(read_page(html.as_py() or ""), slots[wrapper]).encode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["page_id", "url", "text"])

    # Spark broadcasts the stored wrappers if they are small; else it splits a host that has most pages.
    joined = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(wrappers, "host", "left")
    texts = joined.select("page_id", "url", "html", "wrapper").mapInArrow(
        read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
