"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text becomes a line, menus, adverts and page ends included. Where one
container of blocks ends and another begins, empty lines stand between them. Text lengths are summed over a
sliding window of lines: the sum surges where a stretch of text begins and dives to nothing where it ends.
What lies between is kept if its highest sum comes near that of the densest stretch, and so is all that stands
between two such stretches.

Only then do names count: from what is left, parts that are marked as menus, forms, adverts, comments and the like are
taken out, and so is all around the article element if the page has one. A form or a marked element around the
article itself is no such part, and a short article element beside a long one is kept.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
DENSITY = 0.25

# Elements whose content is no text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe", "select", "object"}
# Elements around the article: menus, sidebars, forms and page ends.
_AROUND = {"nav", "aside", "footer", "form", "button", "dialog", "menu"}
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold the blocks of a page together.
_CONTAINERS = {"div", "section", "td", "ul", "ol", "article", "main", "nav", "header", "footer", "aside", "form"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark adverts, notices, menus, reader comments and the like.
_MARKS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr menu modal nav navbar navigation newsletter notice notices popup promo promotion related search share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)
# Readers' comments can be longer than the article, so a part marked as such is the article only if it has nearly all text.
_REPLIES = {"comment", "comments", "disqus"}
_MOST, _NEARLY_ALL = 0.5, 0.9
_TAG = re.compile(r"<(?:!--|(/?)([A-Za-z][^\s/>]*+)|[!?/])")
_ATTRIBUTES = re.compile(r"""(?:[^"'>]|"[^"]*"|'[^']*')*+(?=>)""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class _Part:
    """An element that may have to be stripped: a menu, a form, an advert and the like."""

    def __init__(self, name: str, around: _Part | None, share: float | None, article: int, open_containers: int) -> None:
        self.name, self.around = name, around
        self.share = share  # of the page's text, beyond which the part is the article; None if it never is
        self.article, self.open_containers = article, open_containers  # how many are open where the part begins
        self.depth = 1
        self.size = 0
        self.kept = False
        self.never: bool = share is None or (around is not None and around.never)
        self.level: int = around.level + 1 if around else 1


class _Line(NamedTuple):
    """A block of text, or an empty line between two containers."""

    text: str
    inside: bool = False  # an article element
    part: _Part | None = None
    container: int = 0

    def marked(self) -> bool:
        return self.part is not None and not self.part.kept


def _marks(attributes: str) -> set[str]:
    named = " ".join(" ".join(found) for found in _NAMES.findall(attributes)).lower() if attributes else ""
    return _MARKS.intersection(re.split(r"[^a-z0-9]+", named))


def _keep_wrappers(lines: list[_Line], parts: list[_Part]) -> None:
    """Mark the parts as kept that stand around the page's article, or hold most of its text."""
    total = 0
    for line in lines:
        if line.part is None:
            total += len(line.text)
        else:
            line.part.size += len(line.text)
    for part in reversed(parts):
        if not part.never:
            if part.around:
                part.around.size += part.size
            else:
                total += part.size
    # The page's article is the one within the fewest parts; others are teasers and the like.
    articles = [line.part for line in lines if line.text and line.inside and not (line.part and line.part.never)]
    least = min((part.level if part else 0 for part in articles), default=0)
    for part in articles:
        while part and part.level <= least and not part.kept:
            part.kept = True
            part = part.around
    for part in parts:
        if not part.never and (part.around is None or part.around.kept) and part.size > part.share * total:
            part.kept = True


def _with_gaps(lines: list[_Line], outer: list[int]) -> list[_Line]:
    """The lines, with ``WINDOW`` empty ones between blocks of different containers."""
    held = [0] * len(outer)
    for line in lines:
        held[line.container] += 1
    for k in range(len(outer) - 1, 0, -1):
        held[outer[k]] += held[k]
    # A container with a single block is a paragraph of the one around it.
    home = [0] * len(outer)
    for k in range(1, len(outer)):
        home[k] = home[outer[k]] if held[k] <= 1 else k

    found: list[_Line] = []
    for before, line in zip([None, *lines], lines, strict=False):
        if before and home[before.container] != home[line.container]:
            found += [_Line("")] * WINDOW
        found.append(line)
    return found


def page_lines(page: str) -> list[_Line]:
    """The page's text, a line for each block, with ``WINDOW`` empty lines between containers."""
    lines: list[_Line] = []
    parts: list[_Part] = []
    inner: _Part | None = None
    unclosed: dict[str, list[_Part]] = defaultdict(list)
    words: list[str] = []
    lower = page.lower()
    if len(lower) != len(page):  # a few letters grow in lower case, which would shift the places
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), page)
    outer, containers = [0], [0]  # the container around each one, and those that are open
    at = article = 0
    quotes_pair = True
    nearest: dict[str, int] = {}  # where what was sought comes next, -1 if nowhere, so that odd pages take no longer

    def find(what: str, start: int) -> int:
        if 0 <= nearest.get(what, 0) < start or what not in nearest:
            nearest[what] = lower.find(what, start)
        return nearest[what]

    def end_line() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            lines.append(_Line(text, article > 0, inner, containers[-1]))

    def end_part(part: _Part) -> None:
        nonlocal inner, article
        end_line()
        while inner is not part.around:
            unclosed[inner.name].pop()
            inner = inner.around
        article = part.article
        del containers[part.open_containers :]

    while tag := _TAG.search(page, at):
        words.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        if tag[0] == "<!--":
            at = max(at, find("-->", at) + 3)
            continue
        close = find(">", at)
        if close < 0:
            at = len(page)  # the page breaks off within a tag
            break
        attributes = page[at:close]
        if quotes_pair and (attributes.count('"') % 2 or attributes.count("'") % 2):
            whole = _ATTRIBUTES.match(page, at)
            quotes_pair = whole is not None
            attributes = whole[0] if whole else attributes
        at += len(attributes) + 1
        name, closing = (tag[2] or "").lower(), tag[1] == "/"
        if name not in _INLINE:
            end_line()
            if unclosed["p"] and name not in _VOID:
                end_part(unclosed["p"][0])
        if unclosed[name]:
            part = unclosed[name][-1]
            part.depth += -1 if closing else 1
            if part.depth == 0:
                end_part(part)
                continue
        marks = set() if closing else _marks(attributes)
        if name in _CONTAINERS and closing and len(containers) > 1:
            containers.pop()
        if name in ("article", "main") and not marks:
            article = max(0, article + (-1 if closing else 1))
            if not closing:
                outer.append(containers[-1])
                containers.append(len(outer) - 1)
            continue
        if closing or not name or name in _VOID:
            continue
        if name in _RAW:
            end = find(f"</{name}", at)
            at = end if end >= 0 else at
        elif name in _AROUND or (name == "header" and not article) or (name not in ("html", "body") and marks):
            if name == "p" or find(f"</{name}", at) >= 0:
                end_line()
                share = None if name == "header" or name in _AROUND - {"form"} else _MOST if marks.isdisjoint(_REPLIES) else _NEARLY_ALL
                if unclosed[name]:
                    unclosed[name][-1].depth -= 1  # its end is counted for the new part
                inner = _Part(name, inner, share, article, len(containers))
                parts.append(inner)
                unclosed[name].append(inner)
                article += name == "main"
        if name in _CONTAINERS:
            outer.append(containers[-1])
            containers.append(len(outer) - 1)
    words.append(html.unescape(page[at:]))
    end_line()
    _keep_wrappers(lines, parts)
    return _with_gaps(lines, outer)


def dense_lines(lines: list[_Line]) -> list[_Line]:
    """What lies between the first surge and the last dive of the text lengths, thin stretches at both ends left out."""
    stretches: list[tuple[int, list[_Line]]] = []
    total = before = 0
    for k, line in enumerate(lines):
        total += len(line.text) - (len(lines[k - WINDOW].text) if k >= WINDOW else 0)
        if total and not before:
            stretches.append((0, []))
        if total:
            peak, own = stretches[-1]
            stretches[-1] = (max(peak, total), own)
            own.append(line)
        before = total
    # Long comments or menus don't make the article look thin.
    open_text = [any(line.text and not line.marked() for line in own) for _, own in stretches]
    least = DENSITY * max((peak for (peak, _), is_open in zip(stretches, open_text, strict=True) if is_open), default=0)
    named = [any(line.inside and not line.marked() for line in own) for _, own in stretches]
    dense = [k for k, (peak, _) in enumerate(stretches) if open_text[k] and (peak >= least or named[k])]
    return [line for _, own in stretches[dense[0] : dense[-1] + 1] for line in own if line.text] if dense else []


def main_text(page: str | None) -> str:
    """The text of the densest lines without marked parts, joined by one space."""
    found = [line for line in dense_lines(page_lines(page or "")) if not line.marked()]
    article = [line for line in found if line.inside]  # many pages say where their article is
    return " ".join(line.text for line in article or found)


def extract_main_text(pages: DataFrame, html_column: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with the main text of each page as column ``out``.

    White space within a block becomes one space, blocks are joined by one, and character
    references are decoded. A null, empty or textless page gives an empty text. All rows and other
    columns are kept; an existing column ``out`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out, extract(F.col(html_column)))
