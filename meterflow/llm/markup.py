"""Main text of web pages by the distribution of text over lines of blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import ROWS_AT_ONCE

# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "script style noscript template head title nav footer aside form button select textarea iframe object svg dialog menu".split()
)
# Words of class, id and role attributes that mark such parts of a page, unless the article lies in them.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer cookie cookies consent notice notices popup modal newsletter subscribe share sharing social related comment "
    "comments disqus respond complementary contentinfo search login signup".split()
)
# Elements that mark an article.
ARTICLES = ("article", "main")
# Elements without content, which never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that don't begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that HTML lets a page leave open: those that a new element closes, and those beyond which it closes none.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr li listing main menu nav ol p pre search section summary ul".split()
)
PARAGRAPH_LIMITS = frozenset("button caption object table td template th".split())
TABLE = frozenset(["table"])
ENDS = {
    "li": (frozenset(["li"]), frozenset("menu ol table ul".split())),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), frozenset(["dl", "table"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), TABLE)),
    "tr": (frozenset(["caption", "colgroup", "tr"]), TABLE),
    **dict.fromkeys(("tbody", "thead", "tfoot"), (frozenset("caption colgroup tbody tfoot thead tr".split()), TABLE)),
}
# How sure it is that an element is no content: its kind says so, a whole name does, or only a part of a name.
CONTENT, PARTLY_NAMED, NAMED, NEVER = range(4)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
WINDOW = 3


def named_like_furniture(attrs: list[tuple[str, str | None]]) -> int:
    """NAMED if a class, id or role has only words of SKIPPED_NAMES, PARTLY_NAMED if one has such a word among others."""
    found = CONTENT
    for attribute, value in attrs:
        if attribute in ("class", "id", "role") and value:
            for name in value.lower().split():
                known = [word in SKIPPED_NAMES for word in name.replace("_", "-").split("-") if word]
                if any(known):
                    found = max(found, NAMED if all(known) else PARTLY_NAMED)
    return found


class _Blocks(HTMLParser):
    """Splits a page into blocks of text, each with the element that holds it; text that is never content leaves empty blocks."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Element 0 is the page itself; parents come before their children.
        self.tags, self.parents, self.doubts = ["body"], [0], [CONTENT]
        # The innermost element around each that may be no content, itself included.
        self.doubtful = [0]
        self.blocks: list[tuple[str, int]] = []
        # Whether each block has text outside links, or is a heading.
        self.own_text: list[bool] = []
        self.has_own_text = False
        self.parts: list[str] = []
        self.part_of: int | None = None
        self.open = [0]
        self.counts: Counter[str] = Counter()
        self.in_article = 0

    def end_block(self) -> None:
        if self.part_of is not None:
            self.blocks.append((" ".join("".join(self.parts).split()), self.part_of))
            self.own_text.append(self.has_own_text)
        self.parts, self.part_of, self.has_own_text = [], None, False

    def close_from(self, at: int) -> None:
        closed = [self.tags[element] for element in self.open[at:]]
        self.counts.subtract(closed)
        self.in_article -= sum(tag in ARTICLES for tag in closed)
        del self.open[at:]

    def close_open(self, tags: frozenset[str], limits: frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` that no element of ``limits`` separates from here."""
        if not any(self.counts[tag] > 0 for tag in tags):
            return
        found = None
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in limits:
                break
            if tag in tags:
                found = at
        if found is not None:
            self.close_from(found)

    def close_left_open(self, tag: str) -> None:
        """Close what HTML closes before a new element of this kind."""
        if tag == "body" or (tag not in HEAD_PARTS and self.tags[self.open[-1]] == "head"):
            self.close_open(frozenset(["head"]), frozenset())
        if tag in ENDS_PARAGRAPH:
            self.close_open(frozenset("p"), PARAGRAPH_LIMITS)
        if tag in ENDS:
            self.close_open(*ENDS[tag])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close_left_open(tag)
        if tag in VOID:
            return
        parent = self.open[-1]
        if self.doubts[parent] == NEVER or tag in SKIPPED or (tag == "header" and not self.in_article):
            doubt = NEVER
        else:
            doubt = CONTENT if tag in ("html", "body", *ARTICLES) else named_like_furniture(attrs)
        element = len(self.tags)
        self.tags.append(tag)
        self.parents.append(parent)
        self.doubts.append(doubt)
        self.doubtful.append(element if doubt else self.doubtful[parent])
        self.open.append(element)
        self.counts[tag] += 1
        self.in_article += tag in ARTICLES

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts[tag] > 0:
            self.close_from(next(at for at in range(len(self.open) - 1, 0, -1) if self.tags[self.open[at]] == tag))

    def handle_data(self, data: str) -> None:
        if data.isspace():
            self.parts.append(data)
            return
        if self.tags[self.open[-1]] == "head":
            self.close_from(len(self.open) - 1)
        element = self.open[-1]
        if self.doubts[element] == NEVER:
            self.end_block()
            self.blocks.append(("", element))
            self.own_text.append(False)
            return
        if self.part_of is not None and self.doubtful[element] != self.doubtful[self.part_of]:
            self.end_block()
        if self.part_of is None:
            self.part_of = element
        # Bullets and bars between the links of a menu are no text.
        if not self.has_own_text and any(map(str.isalnum, data)):
            self.has_own_text = self.counts["a"] <= 0 or any(self.counts[tag] > 0 for tag in HEADINGS)
        self.parts.append(data)


def text_sizes(parents: list[int], blocks: list[tuple[str, int]], counts: list[bool]) -> list[int]:
    """Length of the text in each element, without that of elements that don't count."""
    sizes = [0] * len(parents)
    for text, element in blocks:
        sizes[element] += len(text)
    for element in range(len(parents) - 1, 0, -1):
        sizes[element] *= counts[element]
        sizes[parents[element]] += sizes[element]
    return sizes


def content_elements(tags: list[str], parents: list[int], doubts: list[int], blocks: list[tuple[str, int]]) -> list[bool]:
    """Which elements are content.

    An element named like a menu, an advert or the like is none, unless it
    holds the article.  One that has such a word only as a part of a name may
    also be a wrapper, and is content if it holds most of the page's text.
    """
    sizes = text_sizes(parents, blocks, [True] * len(tags))
    depths = [0] * len(tags)
    for element in range(1, len(tags)):
        depths[element] = depths[parents[element]] + (doubts[element] > CONTENT)
    # Comments and teasers may be marked as articles too, but lie deeper in such elements or are shorter.
    articles = [element for element, tag in enumerate(tags) if tag in ARTICLES and sizes[element]]
    around = min(articles, key=lambda element: (depths[element], -sizes[element]), default=0)
    plain = text_sizes(parents, blocks, [doubt < NAMED for doubt in doubts])
    content = [doubt == CONTENT or (doubt == PARTLY_NAMED and 2 * size > plain[0]) for doubt, size in zip(doubts, plain)]
    while around:
        content[around] = True
        around = parents[around]
    for element in range(1, len(tags)):
        content[element] &= content[parents[element]]
    return content


def article_elements(tags: list[str], parents: list[int], blocks: list[tuple[str, int]]) -> list[bool]:
    """Which elements belong to the article.

    That is what the page marks as one, if it holds most of the text; else the
    innermost division that holds nearly all of it.
    """
    sizes = [0] * len(tags)
    for text, element in blocks:
        sizes[element] += len(text)
    inside = [tag in ARTICLES for tag in tags]
    for element in range(1, len(tags)):
        inside[element] |= inside[parents[element]]
    marked = sum(size for size, within in zip(sizes, inside) if within)
    for element in range(len(tags) - 1, 0, -1):
        sizes[parents[element]] += sizes[element]
    if 2 * marked <= sizes[0]:
        top = max(i for i, tag in enumerate(tags) if tag in ("body", "div") and 10 * sizes[i] >= 9 * sizes[0])
        inside = [element == top for element in range(len(tags))]
        for element in range(top + 1, len(tags)):
            inside[element] = inside[parents[element]]
    return inside


def text_blocks(html: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks in order, whether each is the article's, and whether it has text outside links.

    What is no content leaves empty blocks in its place, but none inside the article.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    content = content_elements(parser.tags, parser.parents, parser.doubts, parser.blocks)
    blocks = [(text if content[element] else "", element) for text, element in parser.blocks]
    inside = article_elements(parser.tags, parser.parents, blocks)
    return [(text, inside[element], own) for (text, element), own in zip(blocks, parser.own_text) if text or not inside[element]]


def text_spans(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int]]:
    """Runs of blocks between a surge and the next dive of the text's distribution.

    The distribution gives each line the text length of the ``window`` blocks
    that begin there.  It surges where it rises from nothing and dives where
    it falls back to nothing; a single gap shorter than the window is no dive.
    """
    sums = np.convolve(lengths, np.ones(window, np.int64))[window - 1 :] if len(lengths) else lengths
    full = np.flatnonzero(np.diff(np.r_[0, sums > 0, 0]))
    return list(zip(full[::2].tolist(), full[1::2].tolist()))


def main_text(html: str, window: int = WINDOW) -> str:
    """The main text of a page: the blocks of all spans of text that hold a part of the article, joined by spaces.

    The text begins where it surges, at the first block with text outside
    links, and dives after the last such block of the article; links between
    them stay.
    """
    blocks = text_blocks(html)
    spans = text_spans(np.array([len(text) for text, *_ in blocks], np.int64), window)
    found = [block for start, end in spans if any(inside for _, inside, _ in blocks[start:end]) for block in blocks[start:end]]
    surge = next((at for at, (text, _, own) in enumerate(found) if text and own), len(found))
    dive = max((at for at, (text, inside, own) in enumerate(found) if text and inside and own), default=-1)
    return " ".join(text for text, *_ in found[surge : dive + 1] if text)


def extract_main_text(pages: DataFrame, window: int = WINDOW) -> DataFrame:
    """(page_id, url, text, n_chars long) for every page (page_id, url, html).

    A null or empty page gives an empty text, and so does a page with nothing
    but menus, notices and the like.  Broken markup is read as far as it goes.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [main_text((html or b"").decode("utf-8", "replace"), window) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    kind = pages.schema["page_id"].dataType.simpleString()
    raw = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"))
    return raw.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
