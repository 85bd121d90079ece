"""Main text of web pages: blocks judged by stop words, length and links, short ones by their neighbours."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were
which with you
aber als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch sich sie sind
so über und von war wie wird zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils la le les leur mais ne nous ou par pas plus pour que qui sa se ses sont sur
un une vous
al como con del el ella esta este fue ha las lo los más no para pero por se ser sin sobre son su sus también una y
""".split())

# Comments, elements whose content is no markup, tags, declarations; whatever is not closed runs to the end.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|iframe|noembed|noframes|xmp)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol p pre section summary table tbody td template tfoot
    th thead tr ul""".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {"p", "blockquote", "figcaption", "pre"}
# An open element that ends where one of the same group begins.
ENDS_AT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
           "th": {"td", "th", "tr"}, "head": BLOCKS}

# Elements, and words in class names, ids and roles, of what surrounds an article.
ASIDE = frozenset("aside button dialog footer head menu nav noscript select svg template".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices overlay
    pager pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split())
LAYOUT_WORDS = frozenset({"has", "no", "with", "without"})

SURROUNDS, FORM, ARTICLE, MAIN, PAGE = "surrounds", "form", "article", "main", "page"
TEXT, BOILERPLATE, OPEN = 1, -1, 0


class Block(NamedTuple):
    text: str
    tag: str
    place: str
    linked: float


def _place(tag: str, attributes: str, outer: str) -> str:
    """Part of the page that an element belongs to, given that of the element around it."""
    if outer == SURROUNDS or tag in ASIDE or (tag == "header" and outer == PAGE):
        return SURROUNDS
    if attributes and tag not in ("html", "body"):
        for names in NAMES.findall(attributes):
            for name in "".join(names).lower().split():
                words = set(re.split(r"[^a-z]+", name))
                if words & ASIDE_WORDS and not words & LAYOUT_WORDS:
                    return SURROUNDS
        if HIDDEN.search(attributes):
            return SURROUNDS
    return tag if tag == FORM or (tag in (ARTICLE, MAIN) and outer != ARTICLE) else outer


def read_blocks(html: str) -> list[Block]:
    """Blocks of text in page order, with the share of their characters that lies in links."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack = [("", PAGE)]
    opened: Counter[str] = Counter()
    inline: dict[str, int] = {}  # open inline elements that do not belong to the text around them
    linked, link_depth = 0, 0

    def end_block():
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, stack[-1][0], stack[-1][1], linked / len(text)))
        parts.clear()
        linked = 0

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(unescape(text))
            if link_depth:
                linked += len(parts[-1].strip())

    at = 0
    for token in MARKUP.finditer(html):
        if not inline:
            add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                link_depth = 0 if token[2] else len(stack)
            elif tag in inline:
                inline[tag] += -1 if token[2] else 1
                if not inline[tag]:
                    del inline[tag]
            elif not token[2] and tag not in EMPTY and not token[4].endswith("/") and _place(tag, token[4], PAGE) == SURROUNDS:
                inline[tag] = 1
            continue
        end_block()
        inline.clear()
        if token[2]:
            last = ""
            while opened[tag] and last != tag:
                last = stack.pop()[0]
                opened[last] -= 1
        else:
            while tag in ENDS_AT.get(stack[-1][0], ()):
                opened[stack.pop()[0]] -= 1
            if tag not in EMPTY:
                stack.append((tag, _place(tag, token[4], stack[-1][1])))
                opened[tag] += 1
        if link_depth > len(stack):
            link_depth = 0
    if not inline:
        add(html[at:])
    end_block()
    return blocks


def _first_pass(block: Block, stop_words: Collection[str]) -> int:
    """Prose is text, lists of links are boilerplate, and all else is left open."""
    if block.place == SURROUNDS:
        return BOILERPLATE
    if block.linked > 0.5:
        return OPEN if block.tag in PROSE else BOILERPLATE
    words = block.text.lower().split()
    known = sum(w.strip(".,;:!?()\"'«»") in stop_words for w in words)
    return TEXT if len(block.text) >= 70 and known >= 0.2 * len(words) else OPEN


def main_text(html: str | None, stop_words: Collection[str] = STOP_WORDS) -> str:
    """The article of a page, one line a block.

    Where the page marks its article (or else its main part), only that is
    read; forms only where nothing is outside them.  Open blocks take the
    label of the nearest decided block before and after them, and stay where
    the two differ inside a marked article, whose borders count as text.
    """
    blocks = read_blocks(html or "")
    marked = next((place for place in (ARTICLE, MAIN, PAGE, FORM) if any(b.place == place for b in blocks)), PAGE)
    labels = [_first_pass(b, stop_words) if b.place in (marked, SURROUNDS) else BOILERPLATE for b in blocks]
    inside = marked in (ARTICLE, MAIN)
    if inside:
        labels, blocks = map(list, zip(*[(label, b) for label, b in zip(labels, blocks) if b.place == marked]))
    elif TEXT not in labels:  # a language without known stop words
        labels = [TEXT if label == OPEN and len(b.text) >= 70 else label for label, b in zip(labels, blocks)]

    def decided(order):
        """Nearest decided label met on the way to each block, and its distance."""
        label, distance = TEXT if inside else BOILERPLATE, 0
        for i in order:
            distance += 1
            yield label, distance
            if labels[i] != OPEN:
                label, distance = labels[i], 0

    kept = []
    after = reversed(list(decided(range(len(labels) - 1, -1, -1))))
    for block, label, (left, near), (right, far) in zip(blocks, labels, decided(range(len(labels))), after):
        if label == OPEN:
            # A heading belongs to what follows it.
            label = left if left == right else TEXT if inside else right if block.tag in HEADINGS or far < near else left
        if label == TEXT:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                 stop_words: Collection[str] = STOP_WORDS) -> DataFrame:
    """Main text of every whole page: ``id_col`` and ``text``.

    Null and empty pages, and pages that hold nothing but surroundings, have
    an empty text.  Repeated rows are returned again.
    """
    def read(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), stop_words) for page in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .mapInArrow(read, f"id {kind}, text string").withColumnRenamed("id", id_col))
