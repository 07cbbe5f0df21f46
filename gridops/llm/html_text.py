"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by their path of block-level tags from the root. A path's length ratio is
its text for each block, its punctuation ratio the punctuation marks for each block; both are smoothed
over neighbouring blocks, and their product is the path's score. Paragraphs of an article share a path
and score high together, also the short ones among them; menus and notices score low. Every path above a
share of the best score is content, and so are the headings and lists that stand in one element with
blocks of such a path. An article or main element raises the score of what it holds, a form or a class
name such as "comments" lowers it, unless that element holds nearly all of the page's text. Navigation never counts.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices, texts_of

THRESHOLD = 0.5  # of the best path's score
CONTENT = {"article", "main"}
CONTENT_WEIGHT, NOISE_WEIGHT = 1.25, 0.05
WRAPPER_SHARE = 0.8  # an element with so much of the page's text is no noise, whatever its name
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary table tbody td tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BOILERPLATE_TAGS = set("aside button dialog footer head label menu nav option search select".split())
NOISE_TAGS = {"fieldset", "form"}
LISTS = ("ul", "ol", "dl", "table", "select", "menu")  # what holds list items, rows and options
LAYOUT_NAMES = {"has", "no", "with", "without"}
NOISE_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|textarea|svg|object)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>",
    re.IGNORECASE | re.DOTALL,
)
ANCHORS = set("section h1 h2 h3 h4 h5 h6".split())  # their ids repeat the heading's words
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def _is_boilerplate(tag: str, in_content: bool) -> bool:
    return tag in BOILERPLATE_TAGS or (tag == "header" and not in_content)


def _is_noise(tag: str, attributes: str) -> bool:
    """Whether the element is a form, hidden, or has a name with a word for noise, such as "comment-list".

    Names such as "no-sidebar" describe the layout around an element, not the element.
    """
    if tag in NOISE_TAGS:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = [name for m in _NAMES.finditer(attributes) if m[1].lower() != "id" or tag not in ANCHORS for name in (m[2] or m[3] or m[4] or "").lower().split()]
    parts = [re.split("[_-]+", name) for name in names]
    return any(p[0] not in LAYOUT_NAMES and not NOISE_NAMES.isdisjoint(p) for p in parts) or bool(_HIDDEN.search(attributes))


class Element(NamedTuple):
    """An open or closed block-level element; its parent has a smaller number."""

    tag: str
    parent: int
    path: int  # the number of its tags from the root
    boilerplate: bool  # it or an element around it
    content: bool  # it or an element around it is an article or the like
    noise: bool  # it alone


class _Page:
    """The elements of a page and its blocks of text outside boilerplate, in page order; white space is one space."""

    def __init__(self, page: str):
        self.elements = [Element("", 0, 0, False, False, False)]
        self.blocks: list[tuple[int, str]] = []  # element and text
        self._paths: dict[tuple[int, str], int] = {}
        self._stack, self._open, self._parts = [0], Counter(), []
        at = 0
        for m in _MARKUP.finditer(page):
            if m.start() > at:
                self._parts.append(page[at : m.start()])
            at = m.end()
            self._tag((m[3] or "").lower(), bool(m[2]), m[4])
        self._parts.append(page[at:])
        self._end_block()

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join(html.unescape("".join(self._parts)).split())
            if text and not self.elements[self._stack[-1]].boilerplate:
                self.blocks.append((self._stack[-1], text))
            self._parts.clear()

    def _close(self, tags: set[str], within: tuple[str, ...] = ()) -> None:
        """Close the innermost open element with one of these tags and all in it, unless one of ``within`` comes first."""
        self._end_block()
        if not any(self._open[tag] for tag in tags):
            return
        for i in range(len(self._stack) - 1, 0, -1):
            tag = self.elements[self._stack[i]].tag
            if tag in tags:
                self._open.subtract(self.elements[e].tag for e in self._stack[i:])
                del self._stack[i:]
                return
            if tag in within:
                return

    def _tag(self, tag: str, ends: bool, attributes: str | None) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag not in BLOCKS and not (tag in BOILERPLATE_TAGS or tag and _is_noise(tag, attributes)) and not (ends and self._open[tag]):
            return
        self._end_block()
        if ends:
            self._close({tag})
            return
        if self._open["p"] and tag in BLOCKS:
            self._close({"p"})
        elif tag in SIBLINGS:
            self._close(SIBLINGS[tag], LISTS)
            if tag == "tr":  # the cell first, then its row
                self._close({"tr"}, LISTS)
        if tag not in VOID:
            number, around = self._stack[-1], self.elements[self._stack[-1]]
            path = self._paths.setdefault((around.path, tag), len(self._paths) + 1)
            boilerplate = around.boilerplate or _is_boilerplate(tag, around.content)
            self._stack.append(len(self.elements))
            self._open[tag] += 1
            self.elements.append(Element(tag, number, path, boilerplate, around.content or tag in CONTENT, _is_noise(tag, attributes)))


def main_text(page: str) -> str:
    """The content's blocks, one to a line; empty if the page has none."""
    found = _Page(page)
    elements, blocks = found.elements, found.blocks
    if not blocks:
        return ""
    held = [0] * len(elements)  # text in each element
    for element, text in blocks:
        held[element] += len(text)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    whole = WRAPPER_SHARE * held[0]
    noise = [False] * len(elements)  # in an element that looks like noise and isn't nearly the whole page
    for i, e in enumerate(elements[1:], 1):
        noise[i] = noise[e.parent] or (e.noise and held[i] < whole)
    keys = [(elements[i].path, noise[i]) for i, _ in blocks]
    ratios = defaultdict(lambda: [0, 0, 0])
    for key, (_, text) in zip(keys, blocks):
        for i, n in enumerate((1, len(text), len(_PUNCTUATION.findall(text)))):
            ratios[key][i] += n
    raw = [(ratios[k][1] / ratios[k][0], ratios[k][2] / ratios[k][0]) for k in keys]
    padded = [raw[0], *raw, raw[-1]]
    smooth = [[(a + 2 * b + c) / 4 for a, b, c in zip(*three)] for three in zip(padded, padded[1:], padded[2:])]
    scores: dict[tuple[int, bool], float] = defaultdict(float)
    for key, (element, _), (length, marks) in zip(keys, blocks, smooth):
        weight = (CONTENT_WEIGHT if elements[element].content else 1) * (NOISE_WEIGHT if key[1] else 1)
        scores[key] += weight * length * (1 + marks) / ratios[key][0]
    best = max(scores, key=lambda k: (scores[k] * ratios[k][0], k))
    chosen = {k for k in scores if scores[k] >= THRESHOLD * scores[best]}
    # The body holds everything, so only the best path may stand for it.
    home = [False] * len(elements)
    for key, (element, _) in zip(keys, blocks):
        parent = elements[element].parent
        if parent and (key == best or (key in chosen and elements[parent].tag != "body")):
            home[parent] = True
    for i, e in enumerate(elements[1:], 1):
        home[i] = home[i] or home[e.parent]
    return "\n".join(text for key, (i, text) in zip(keys, blocks) if key in chosen or (key[1] <= best[1] and home[i]))


def extract_text(pages: DataFrame, markup: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    A null or empty page, or one without content, has an empty text. Repeated rows and null keys stay.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            texts = [main_text(page) for page in texts_of(batch, 0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], [*keep, "text", "n_chars"])

    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(F.col(markup).alias("_markup"), *keep).mapInArrow(run, f"{fields}text string, n_chars long")
