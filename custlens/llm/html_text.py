"""Main text of web pages, found by two passes of rules over blocks of text.

The first pass looks at each block alone: what the markup calls it, its
length, its share of link text and its share of function words. It accepts
or rejects the clear cases. The second pass gives every undecided short block
the label of the nearest decided block of the same section.

Markup can mislead: a wrapper around the whole page may be a form or be named
after the sidebar beside the text. So a page that comes out empty is read once
more, and then wrappers hide no text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import table_path

#: Frequent function words of English, French, Spanish and German.
FUNCTION_WORDS = frozenset(
    """
    a an and are as at be but by for from has have he her his i in is it its not of on or she that the their they this
    to was we were which will with you
    au aux avec ce ces dans de des du elle en est et il je la le les mais ne nous on ou par pas plus pour qu que qui sa
    se ses son sont sur un une vous
    al como con cuando del el ella era es esta este fue ha hay las lo los más muy no o para pero por porque sin sobre su
    sus también todo uno y ya
    aber als am auch auf aus bei bis das dass dem den der die doch durch ein eine einen einer er für hat ich im ist mit
    nach nicht noch nur oder sich sie sind so um und uns von vor war wie wir zu zum zur über
    """.split()
)
LONG_BLOCK = 60
SHORT_BLOCK = 200
FUNCTION_WORD_SHARE = 0.2
LINK_SHARE = 0.5

#: Text of unlisted languages has fewer function words than this, and a sentence end at least this often.
FOREIGN_SHARE = 0.05
SENTENCE_CHARACTERS = 250

#: Elements whose content is never text of the page.
_SILENT = "script|style|noscript|template|svg|math|iframe|object|canvas|select|textarea|button|head"
#: Elements that do not end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that frame a page, and words in a class, id or role that tell of such a part.
_FRAME = frozenset("nav footer aside header menu dialog".split())
_FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?<!without[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|"
    r"header|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|share|sharing|"
    r"sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_CONTENT = frozenset("article main".split())


def _markup(silent: str) -> re.Pattern:
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<({silent})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
        re.I | re.S,
    )


_MARKUP, _MARKUP_WITH_FORMS = _markup(f"{_SILENT}|form"), _markup(_SILENT)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?…](?=\s|$)|[。！？।]")


@dataclass
class Block:
    """A run of text between block-level tags. ``section`` counts articles; 0 is the rest of the page."""

    section: int
    framed: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def page_blocks(html: str, wrappers_hide: bool = True) -> list[Block]:
    """Cut a page into blocks of text; markup that is never closed ends with the page.

    Without ``wrappers_hide``, forms are like any other element, and the
    names of outer elements do not count for an article inside them.
    """
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, int]] = []  # name, inside a frame, section
    framed, section, sections, links = False, 0, 0, 0
    current = Block(section, framed)
    at = 0

    def add(raw: str) -> None:
        if raw:
            current.parts.append(raw)
            current.linked += len(raw) if links else 0

    for tag in (_MARKUP if wrappers_hide else _MARKUP_WITH_FORMS).finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            links = 0 if tag[2] else 1
        if not name or name in _INLINE:
            continue
        if tag[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None)
            if depth is not None:
                _, framed, section = open_tags[depth]
                del open_tags[depth:]
        elif name not in _VOID and name != "p":
            open_tags.append((name, framed, section))
            names = " ".join(filter(None, (x for found in _NAMED.findall(tag[4]) for x in found))) if tag[4] else ""
            inside = section > 0
            if name in _CONTENT and not inside and not (framed and (wrappers_hide or _FRAME & {x[0] for x in open_tags})):
                sections += 1
                section, framed = sections, False
            elif (name in _FRAME and not (name == "header" and inside)) or (
                names and name not in ("html", "body") and _FRAME_NAMES.search(names)
            ):
                framed = True
        blocks.append(current)
        current = Block(section, framed)
    add(html[at:])
    blocks.append(current)
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in blocks if b.text]


def judge_alone(block: Block) -> bool | None:
    """First pass: whether a block is main text, or None if it is too short to tell."""
    if block.framed or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = _WORD.findall(block.text.lower())
    if sum(w in FUNCTION_WORDS for w in words) >= FUNCTION_WORD_SHARE * max(1, len(words)):
        return True
    # Long text without function words may be a list or a table; outside an article it is rejected.
    return None if block.section or len(block.text) < SHORT_BLOCK else False


def judge_foreign(block: Block) -> bool | None:
    """First pass for languages whose function words are not listed: long text in sentences, with few links."""
    if block.framed or block.linked > LINK_SHARE * len(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = _WORD.findall(block.text.lower())
    foreign = sum(w in FUNCTION_WORDS for w in words) < FOREIGN_SHARE * len(words)
    return True if foreign and len(_SENTENCE_END.findall(block.text)) * SENTENCE_CHARACTERS >= len(block.text) else None


def main_text(html: str | None) -> str:
    """The main text of a page: its accepted blocks in page order, joined by a space.

    A page without any text by the usual rules is judged again as one in a
    language whose function words are not listed, and then with wrappers that
    hide nothing.
    """
    html = html or ""
    blocks = page_blocks(html)
    text = _text_of(blocks, judge_alone) or _text_of(blocks, judge_foreign)
    if not text and html:
        blocks = page_blocks(html, wrappers_hide=False)
        text = _text_of(blocks, judge_alone) or _text_of(blocks, judge_foreign)
    return text


def _text_of(blocks: list[Block], judge: Callable[[Block], bool | None]) -> str:
    """Both passes over the blocks of a page.

    In an article, undecided blocks without any decided neighbour count as
    text, elsewhere as clutter. If two decided neighbours are equally near,
    the later one decides, since headings belong to what follows.
    """
    labels = [judge(b) for b in blocks]
    before: list[tuple[int, bool] | None] = []
    last: dict[int, tuple[int, bool]] = {}
    for k, (block, label) in enumerate(zip(blocks, labels)):
        before.append(last.get(block.section))
        if label is not None and not (block.section and block.framed):
            last[block.section] = k, label
    following: dict[int, tuple[int, bool]] = {}
    kept = []
    for k in range(len(blocks) - 1, -1, -1):
        block, label = blocks[k], labels[k]
        if label is not None:
            if not (block.section and block.framed):
                following[block.section] = k, label
        else:
            near = [(abs(k - x[0]), side, x[1]) for side, x in enumerate((following.get(block.section), before[k])) if x]
            label = min(near)[2] if near else block.section > 0
        if label:
            kept.append(block.text)
    return " ".join(reversed(kept))


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Whole pages are read, whatever their length. A null or empty page has an
    empty text.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    text = F.pandas_udf(extract, "string")
    return (
        pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
        .select("page_id", "url", text("html").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts_job(spark, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(data_dir, "pages")))
