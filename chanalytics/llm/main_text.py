"""The main text of web pages.

Parser events cut a page into lines, one per block element. A line's density is its
text length per tag; smoothed over neighbouring lines, it separates running text from
menus and captions. The article or main element with most of the dense lines is the content
region, or else the innermost container with nearly all of them, and all its lines
belong to the text, short ones included. Elements that
never hold an article's own text are left out from the start. Forms, and elements whose
names speak of notices or adverts, are left out too, unless they hold most of the dense
text themselves: some sites wrap every page in a form.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Elements whose text is never shown or never part of an article.
SILENT = frozenset("script style noscript template head iframe object svg canvas".split())
FURNITURE = frozenset("nav footer aside button select textarea menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset("article main".split())
CONTAINERS = frozenset("div section article main header body table td ul ol dl figure blockquote".split())
# Parts of a text that never stand for all of it, however long they are.
PARTS = frozenset("ul ol dl table td figure blockquote".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr th pre figcaption hr address caption center option "
                   "legend fieldset details summary title".split())
HEAD = frozenset("html head base link meta title style script noscript template".split())
# End tags that may be left out: which open elements a start tag ends, and the elements it doesn't look beyond.
_ENDS_P = ("address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
           "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul").split()
_ITEM_LIMITS = (CONTAINERS | FURNITURE | SILENT | {"form"}) - {"div"}
_GROUPS = frozenset("thead tbody tfoot".split())
_CELLS = frozenset("td th".split())
IMPLIED_ENDS = [
    (frozenset(["body"]), frozenset(["head"]), frozenset()),
    (frozenset(["li"]), frozenset(["li"]), _ITEM_LIMITS),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), _ITEM_LIMITS),
    (_CELLS, _CELLS, frozenset(["table"])),
    (frozenset(["tr"]), _CELLS | {"tr"}, frozenset(["table"])),
    (_GROUPS, _CELLS | _GROUPS | {"tr"}, frozenset(["table"])),
    (frozenset(_ENDS_P), frozenset(["p"]), frozenset("button object template table td th caption".split())),
]
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in class names, ids or roles that mark notices, adverts, side bars and reader comments. A name
# counts if it consists of such words and of words for parts of a page: "cookie-notice" and "share-buttons"
# do, but not "notice-periods", "related-work" or "has-sidebar".
COMMENTS = frozenset("comment comments disqus reply replies respond".split())
MARKS = COMMENTS | frozenset(
    "ad ads advert adverts advertisement sponsored promo promotion banner cookie cookies consent notice popup modal "
    "newsletter subscribe subscription signup sidebar menu navbar nav navigation breadcrumb breadcrumbs footer "
    "related share sharing social widget search".split())
PAGE_PARTS = frozenset(
    "area articles bar block body bottom box button buttons container content count form global group header icons "
    "inner item items left links list main mobile outer overlay page panel posts primary reader right row secondary "
    "section side site slot stories thread top unit user widgets wrap wrapper".split())
_PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
VISIBLE, DOUBTFUL, HIDDEN = 0, 1, 2
SMOOTHING = 1.5


@lru_cache(4096)
def marks(names: str) -> int:
    """Whether a class, id or role attribute marks something other than the article: reader comments surely, the rest likely."""
    found = VISIBLE
    for name in names.split():
        pieces = {piece.lower() for piece in _PIECES.findall(name)}
        if pieces & MARKS or name.lower() in ("side-bar", "side_bar"):
            if pieces <= MARKS | PAGE_PARTS:
                found = max(found, HIDDEN if pieces & COMMENTS else DOUBTFUL)
    return found


class _Lines(HTMLParser):
    """Collects (text, tags, innermost enclosing element) per block of a page.

    Enclosing elements are numbered in page order; ``parents``, ``names`` and ``doubtful`` describe them.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        # Element 0 stands for the page.
        self.names, self.parents, self.doubtful = [""], [0], [False]
        # Open elements: name, whether it hides its text, and the element around it.
        self._open: list[tuple[str, bool, int]] = []
        self._n_open: Counter[str] = Counter()
        self._inside = 0
        self._hidden = 0
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self):
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                self.lines.append((text, self._tags, self._inside))
            self._text = []
        self._tags = 0

    def _close_from(self, depth: int):
        self._end_line()
        self._hidden -= sum(hides for _, hides, _ in self._open[depth:])
        self._n_open.subtract(name for name, _, _ in self._open[depth:])
        self._inside = self._open[depth][2]
        del self._open[depth:]

    def _close_implied(self, tag: str):
        """End the open elements whose end tags may be left out before ``tag``."""
        if self._open and self._open[-1][0] == "head" and tag not in HEAD:
            self._close_from(len(self._open) - 1)
        for tags, ended, limits in IMPLIED_ENDS:
            if tag in tags and any(self._n_open[name] for name in ended):
                outermost = None
                for depth in range(len(self._open) - 1, -1, -1):
                    if self._open[depth][0] in ended:
                        outermost = depth
                    elif self._open[depth][0] in limits:
                        break
                if outermost is not None:
                    self._close_from(outermost)

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID and tag != "hr":
            return
        doubt = DOUBTFUL if tag == "form" else VISIBLE
        if tag in SILENT or tag in FURNITURE or (tag == "header" and not self._inside_content()):
            doubt = HIDDEN
        elif tag not in HEADINGS and tag not in ("main", "body", "html"):
            doubt = max([doubt, *(marks(value) for name, value in attrs if value and name in ("class", "id", "role"))])
        encloses = tag in CONTAINERS or doubt != VISIBLE
        if encloses or tag in BLOCKS:
            self._end_line()
            if tag != "hr":
                self._open.append((tag, doubt == HIDDEN, self._inside))
                self._n_open[tag] += 1
                self._hidden += doubt == HIDDEN
        if encloses and tag != "hr":
            self.parents.append(self._inside)
            self._inside = len(self.names)
            self.names.append(tag)
            self.doubtful.append(doubt == DOUBTFUL)

    def _inside_content(self) -> bool:
        return any(self._n_open[tag] for tag in CONTENT)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCKS or tag in CONTAINERS or tag in FURNITURE or tag in SILENT or tag == "form":
            self._end_line()
        if not self._n_open[tag]:
            return
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                self._close_from(depth)
                break
            if self._open[depth][0] in CONTENT:
                break

    def handle_data(self, data):
        if not self._hidden:
            self._text.append(data)

    def close(self):
        super().close()
        self._end_line()


def dense_lines(lines: list[tuple[str, int, int]]) -> np.ndarray:
    """Which lines belong to clusters of much text per tag."""
    density = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    reach = np.arange(-4, 5)
    kernel = np.exp(-reach ** 2 / (2 * SMOOTHING ** 2))
    smooth = np.convolve(density, kernel, "full")[4:4 + len(lines)]
    smooth /= np.convolve(np.ones(len(lines)), kernel, "full")[4:4 + len(lines)]
    # The mean of the densities parts them in two; the threshold lies half-way down to the sparse ones.
    return smooth >= density.mean() / 2


def dense_text(lines: list[tuple[str, int, int]], parents: list[int]) -> list[int]:
    """The length of the dense text within each element; that of element 0 is the whole page's."""
    length = [0] * len(parents)
    for (text, _, inside), dense in zip(lines, dense_lines(lines)):
        length[inside] += len(text) * bool(dense)
    for element in range(len(parents) - 1, 0, -1):
        length[parents[element]] += length[element]
    return length


def _without_furniture(page: _Lines) -> list[tuple[str, int, int]]:
    """The lines outside doubtful elements, but for those that hold most of the dense text.

    Next to an article or main element with dense text, every doubtful element is furniture.
    """
    length = dense_text(page.lines, page.parents)
    in_content = [0] * len(length)
    for element in range(len(length) - 1, 0, -1):
        if page.names[element] in CONTENT:
            in_content[element] = length[element]
        in_content[page.parents[element]] += in_content[element]
    shown = [True] * len(length)
    for element in range(1, len(length)):
        holds_most = 2 * length[element] > length[0] and in_content[element] == in_content[0]
        shown[element] = shown[page.parents[element]] and (not page.doubtful[element] or holds_most)
    return [line for line in page.lines if shown[line[2]]]


def page_text(html: str | None) -> str:
    """The page's main text, one block per line; empty if it has none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    lines = _without_furniture(page) if page.lines and any(page.doubtful) else page.lines
    if not lines:
        return ""
    length = dense_text(lines, page.parents)
    # An article or main element is never split. Containers with nearly all dense text lie in each other.
    region, whole = 0, True
    for element in range(1, len(length)):
        name = page.names[element]
        if name in CONTENT and 2 * length[element] > length[0]:
            region = element
            break
        if 10 * length[element] >= 9 * length[0]:
            whole = whole and name not in PARTS
            region = element if whole else region
    within = [region == 0] * len(length)
    for element in range(1, len(length)):
        within[element] = element == region or within[page.parents[element]]
    return "\n".join(text for text, _, inside in lines if within[inside])


def extract(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, html) its main text and the text's length in code points.

    A null html has the empty text.
    """

    def run(batches):
        for batch in batches:
            texts = [page_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id bigint, url string, text string, n_chars bigint")
