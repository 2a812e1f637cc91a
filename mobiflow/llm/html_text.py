"""Main text of web pages, by composite text density over the element tree.

A page is read into a tree of its block elements.  Elements that are never part
of an article by their tag, role or class (menus, footers, adverts, comments
and so on) are left out, but not a form or a part named for the layout that wraps
the article or most of the text (``_leave_out``).  Each remaining element has a density: characters
outside links per block element.  The element whose children's densities add up
to most holds the article; if it lies inside an ``article`` or ``main``
element, that whole element is taken.  The lowest density on the way from the
body to it is the threshold from which blocks beside it still count as text.
Where no ``article`` or ``main`` is around it, headings and blocks that are not
mostly links count whatever their density, if they stand in the same container.

Ids are often made from headings, as in ``<section id="related-work">``.  So a
heading is never left out for its id, and inside an article never for its name
at all; other parts of an article go by their id only if it cannot be a topic.
Of an article's own ``header`` the headings stay.

Broken markup is read as browsers do in the common cases: open paragraphs, list
items and cells end where the next begins, and open elements end with the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobiflow.llm.columns import with_text_columns

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot
th thead tr ul""".split())
BOILERPLATE_TAGS = set("""aside button canvas dialog footer form head header iframe menu nav noscript object search select
svg template""".split())
RAW_TAGS = set("script style textarea title".split())
BOILERPLATE_ROLES = set("banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Parts of class names and ids that mark everything but the article.
BOILERPLATE_NAMES = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo related replies share
sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Of these, parts that can hold more text than a short article.
_WORDY_NAMES = set("""ad advert advertisement comment comments consent cookie cookies disqus footer newsletter notice notices popup promo related
replies sponsored""".split())
#: Of all names, those that are no topics: an id inside an article counts only if it has one and nothing but such parts and fillers.
_NO_TOPICS = set("""ad ads advert advertisement adverts breadcrumb breadcrumbs comments disqus newsletter pagination popup promo
share sharing sidebar sponsored subscribe toolbar widget""".split())
_FILLERS = set("area bar box buttons container form list section thread wrapper".split())
#: Headings belong to the text below them, even as links.
_HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
_NEVER_DROPPED = {"html", "body", "main", "article"}
_WHOLE_NAMES = {"header", "site-header", "page-header"}
_VOID = {"hr"}
#: Open elements that end where one of the same kind begins.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[^>=]++)*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


#: How surely an element is no part of the article: not at all, unless it wraps the article, the same for wordy parts, always.
_TEXT, _LAYOUT, _WORDY, _NEVER = range(4)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None
    kind: int
    dropped: bool
    holds_article: bool = False
    in_article: bool = False
    only_headings: bool = False  # an article's own header
    children: list[_Element] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 1

    @property
    def density(self) -> float:
        return (self.chars - self.link_chars) / self.tags


def _named_kind(tag: str, attributes: str, in_article: bool) -> int:
    """The kind of an element by its role, class and id."""
    found = _TEXT
    if in_article and tag in _HEADINGS:
        return found
    for kind, *values in _NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            if kind.lower() == "role":
                if name in BOILERPLATE_ROLES:
                    found = max(found, _LAYOUT if name == "form" else _NEVER)
                continue
            parts = re.split(r"[-_]+", name)
            if kind.lower() == "id" and tag in _HEADINGS:
                continue
            if kind.lower() == "id" and in_article and (
                    _NO_TOPICS.isdisjoint(parts) or any(not p.isdigit() and p not in _NO_TOPICS | _FILLERS for p in parts)):
                continue
            if name in _WHOLE_NAMES or parts[0] not in ("has", "with", "no") and not BOILERPLATE_NAMES.isdisjoint(parts):
                found = max(found, _LAYOUT if _WORDY_NAMES.isdisjoint(parts) else _WORDY)
    return found


def _kind(tag: str, attributes: str, in_article: bool) -> int:
    if tag in _NEVER_DROPPED or in_article and tag == "header":
        return _TEXT
    if tag in BOILERPLATE_TAGS and tag != "form":
        return _NEVER
    return max(_named_kind(tag, attributes, in_article), _LAYOUT if tag == "form" else _TEXT)


def _read(page: str) -> tuple[_Element, list[tuple[_Element, str]]]:
    """The element tree of a page and its blocks of text in page order."""
    root = here = _Element("html", None, _TEXT, False)
    blocks: list[tuple[_Element, str]] = []
    pieces: list[str] = []
    links = linked = at = 0
    opened: Counter[str] = Counter()  # tags of ``here`` and all around it
    skipped: list[tuple[str, int]] = []  # tag and kind of open inline elements whose content is dropped

    def text(to: int) -> None:
        nonlocal linked
        if to > at and not here.dropped and not here.only_headings and not skipped:
            piece = html.unescape(page[at:to])
            pieces.append(piece)
            if links:
                linked += len(piece)

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if block := " ".join("".join(pieces).split()):
                blocks.append((here, block))
                here.chars += len(block)
                here.link_chars += min(linked, len(block))
            pieces.clear()
        linked = 0

    def close(upto: _Element) -> None:
        nonlocal here, links
        end_block()
        outer = upto.parent or root
        while here is not outer:
            opened[here.tag] -= 1
            here = here.parent or root
        links = 0
        skipped.clear()

    while found := _MARKUP.search(page, at):
        text(found.start())
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag in RAW_TAGS:
            if not closing:
                end = re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.I).search(page, at)
                at = end.start() if end else len(page)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            pieces.append(" ")
        elif tag not in BLOCKS:
            if closing:
                last = next((i for i in range(len(skipped) - 1, -1, -1) if skipped[i][0] == tag), len(skipped))
                del skipped[last:]
            elif (skipped or _kind(tag, found[3], here.in_article)) and not found[3].endswith("/") and tag not in ("img", "input", "wbr", "source"):
                skipped.append((tag, _kind(tag, found[3], here.in_article)))
        elif closing:
            if opened[tag] > 0 and tag != "body":
                up = here
                while up.tag != tag and up.parent:
                    up = up.parent
                close(up)
        else:
            end_block()
            if tag in ("html", "body") and here is not root:
                continue
            ends = {"p", *_SIBLINGS.get(tag, ())}
            while here.tag in ends and here.parent:
                close(here)
            kind = max([_kind(tag, found[3], here.in_article), *[k for _, k in skipped]])
            new = _Element(tag, here, kind, here.dropped or kind == _NEVER)
            new.holds_article = tag == "main" or tag == "article" and not _named_kind(tag, found[3], False)
            new.in_article = here.in_article or new.holds_article and tag == "article"
            new.only_headings = (here.only_headings or here.in_article and tag == "header") and tag not in _HEADINGS
            if not new.dropped:
                here.children.append(new)
            if tag not in _VOID and tag != "html":
                here = new
                opened[tag] += 1
                skipped.clear()  # the element has their kind
    text(len(page))
    end_block()
    return root, blocks


def _in_order(root: _Element) -> list[_Element]:
    """All elements, parents before their children."""
    order = [root]
    for element in order:
        order.extend(element.children)
    return order


def _leave_out(root: _Element) -> None:
    """Take boilerplate by name, and forms, out of the tree, but not what wraps the article.

    That is what holds most of the text outside links, unless an article stands
    apart from it, a form with an article in it, and, when no article stands outside
    such elements, all around the largest.  Wordy parts must hold more text than all
    the rest, and an article unless there is no rest.
    """
    order = _in_order(root)
    if not any(e.kind for e in order):
        return
    articles = [e for e in order if e.holds_article and e.tag == "article"] or [e for e in order if e.holds_article]
    text = {id(e): e.chars - e.link_chars for e in order}
    for e in reversed(order):
        if e.parent:
            text[id(e.parent)] += text[id(e)] if e.kind != _WORDY else 0
            e.parent.holds_article |= e.holds_article
    inside = set()  # elements within one that may be left out
    for e in order:
        if e.kind or id(e.parent) in inside:
            inside.add(id(e))
    around, within = set(), {id(e) for e in articles}  # what holds the largest article, and what lies in any
    for e in order:
        if id(e.parent) in within:
            within.add(id(e))
    apart = any(id(e) not in inside and text[id(e)] for e in articles)
    if articles and not apart:
        largest = max(articles, key=lambda e: text[id(e)])
        up: _Element | None = largest if text[id(largest)] * 10 >= text[id(root)] else None  # less is a mere teaser
        while up:
            around.add(id(up))
            up = up.parent
    rest = text[id(root)]
    for e in order:
        own = text[id(e)]
        if e.kind == _WORDY:
            wraps = own > rest and (e.holds_article or not rest)
            rest += own if wraps else 0
        else:
            wraps = own * 2 > rest and (e.holds_article or id(e) in within or not apart) or id(e) in around or e.tag == "form" and e.holds_article
        e.dropped = bool(e.parent and e.parent.dropped or e.kind and not wraps)
    for e in order:
        e.children = [c for c in e.children if not c.dropped]


def _beside(path: list[_Element]) -> set[int]:
    """Headings and text beside the first element of ``path`` (it and all around it), within its container.

    The container is the outermost element with a heading of its own, or else the nearest with any text beside the element.
    """
    on_path = {id(e) for e in path}
    levels = [[c for c in up.children if id(c) not in on_path and c.chars] for up in path[1:]]
    headed = [i for i, others in enumerate(levels) if any(c.tag in _HEADINGS for c in others)]
    reach = headed[-1] if headed else next((i for i, others in enumerate(levels) if others), -1)
    kept, left = set(), [c for others in levels[:reach + 1] for c in others]
    while left:
        e = left.pop()
        if e.tag in _HEADINGS or e.link_chars * 2 < e.chars:
            kept.add(id(e))
        else:
            left.extend(e.children)
    return kept


def main_text(page: str) -> str:
    """The article of a page: its blocks of text, one a line."""
    root, blocks = _read(page)
    _leave_out(root)
    blocks = [(element, block) for element, block in blocks if not element.dropped]
    order = _in_order(root)
    for element in reversed(order):
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.tags += element.tags
    best = max(order, key=lambda e: sum(c.density for c in e.children))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    chosen = next((e for e in reversed(path) if e.tag in ("article", "main")), best)
    above = path[path.index(chosen) + 1:]
    on_path, around = {id(e) for e in path}, {id(e) for e in above}
    kept = {id(chosen)} | {id(e) for up in above for e in up.children
                           if id(e) not in on_path and e.density >= threshold and e.link_chars * 2 < e.chars}
    if chosen is best:  # text that stands beside the chosen element without one of its own
        kept |= {id(up) for up in above if up.density >= threshold}
        if chosen.tag not in ("article", "main"):
            kept |= _beside(path)
    whole: set[int] = set()  # elements kept with all that they hold
    for e in order:
        if id(e.parent) in whole or id(e) in kept and id(e) not in around:
            whole.add(id(e))
    return "\n".join(block for element, block in blocks if id(element) in kept or id(element) in whole)


def _extracted(data: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    pages = (data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    return [pa.array([main_text(page) for page in pages], pa.string())]


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Null and empty pages, and pages without an article, have an empty text.
    Repeated rows get a row each.  Other columns are not read.
    """
    found = with_text_columns(pages.select("page_id", "url", "html"), "found", "text string", _extracted, text="html")
    return found.select("page_id", "url", "found.text", F.length("found.text").cast("long").alias("n_chars"))
