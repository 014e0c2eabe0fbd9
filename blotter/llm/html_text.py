"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags. The first pass judges each block by its length, its share
of stop words and its share of linked text: long running text is content, linked or very short
text without stop words is not, and short blocks in between stay open. The second pass gives an open
block the label of the nearest decided neighbours. Elements that never hold article text (menus, forms,
scripts, page headers and footers, adverts, notices, comments of readers) are left out from the start;
a page that marks its article is read inside that mark only.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import text_of

#: Elements whose content is dropped whole.
DROPPED = frozenset("script style noscript template iframe object svg canvas select textarea button form nav aside footer head dialog menu".split())
#: Elements that end a block.
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Names of a class, id or role that mark what surrounds an article. A name counts as a whole, with such additions as in
#: ``site-footer`` or ``comments-list``: ``has-sidebar`` and ``comments-open`` say something about the page, not about the element.
AROUND = re.compile(r"(?:(?:site|page|main|top|bottom|left|right|global|user|post|article)[_-])?"
                    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|"
                    r"newsletter|notices?|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
                    r"(?:[_-](?:area|bar|block|box|buttons?|container|content|inner|items?|links?|list|notices?|posts?|section|slot|thread|unit|wrapper|wrap|\d+))*", re.I)
#: What a form holds if it goes around the whole page.
_PAGE_IN_FORM = re.compile(r"<(?:article|main|h1)[\s>]|(?:<p[\s>].*?){3}", re.I | re.S)
_FORM_END = re.compile(r"</form\s*>", re.I)
#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a and are as at be by for from has he in is it of on or that the this to was were will with
auf aus das dem den der des die ein eine für im ist mit nicht sich sie und von zu
au avec ce dans de des du elle en est et la le les ne par pas pour que qui sur un une
al como con del el es las lo los más no para por se su una y""".split())

#: Characters from which a block is long, and below which it is short.
LONG_CHARS, SHORT_CHARS = 200, 70
#: Share of stop words on a whole page below which it is in none of the languages that the list knows.
STOPS_KNOWN = 0.05
#: Shares of stop words that speak for running text, and share of linked characters that speaks against it.
STOPS_HIGH, STOPS_LOW, LINKS_HIGH = 0.30, 0.10, 0.5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_MARK = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "noscript", "template", "iframe", "svg")}


@dataclass
class Block:
    text: str
    linked: int
    article: bool
    heading: bool


def is_around(attributes: str) -> bool:
    """Whether a class, id or role marks an element as something beside the article."""
    marks = (name for found in _MARK.findall(attributes) for name in "".join(found).split())
    return any(AROUND.fullmatch(name) for name in marks)


def holds_page(page: str, at: int) -> bool:
    """Whether the form that begins before ``at`` goes around the page instead of standing in it."""
    end = _FORM_END.search(page, at)
    return bool(_PAGE_IN_FORM.search(page, at, end.start() if end else len(page)))


def blocks(page: str, use_marks: bool = True) -> list[Block]:
    """The blocks of ``page`` outside dropped elements, in page order, with character references decoded.

    Without ``use_marks``, elements are dropped by their kind only, not by class, id or role.
    """
    found: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    in_link = heading = False
    open_tags: list[tuple[str, bool]] = []
    dropping = articles = 0

    def end_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append(Block(text, linked, articles > 0, heading))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not dropping:
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    while at < len(page):
        m = _TOKEN.search(page, at)
        if not m:
            take(page[at:])
            break
        take(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            if name == "a":
                in_link = False
            if name in BLOCKS or name in DROPPED:
                for depth in range(len(open_tags) - 1, -1, -1):
                    if open_tags[depth][0] == name:
                        end_block()
                        for closed, dropped in open_tags[depth:]:
                            dropping -= dropped
                            articles -= closed in ("article", "main")
                        del open_tags[depth:]
                        break
                heading = False
            continue
        if name == "br":
            take(" ")
        elif name == "a":
            in_link = True
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        if name in _RAW_END:
            end = _RAW_END[name].search(page, at)
            at = end.end() if end else len(page)
            take(" ")
            continue
        if name in BLOCKS or name in DROPPED:
            end_block()
            in_link = False
            if m[3].rstrip().endswith("/"):
                continue
            if name == "p" and open_tags and open_tags[-1][0] == "p":
                dropping -= open_tags.pop()[1]
            dropped = name in DROPPED and not (name == "form" and holds_page(page, at)) or name == "header" and not articles or (
                use_marks and name not in ("body", "html", "article", "main") and bool(m[3]) and is_around(m[3]))
            open_tags.append((name, dropped))
            dropping += dropped
            articles += name in ("article", "main")
            heading = name in ("h1", "h2", "h3", "h4", "h5", "h6")
    end_block()
    return found


def stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(w.strip(".,;:!?%*#&$") in STOP_WORDS for w in words) / len(words)


def first_pass(block: Block, known: bool = True) -> bool | None:
    """Whether a block is content, from its own length and densities; ``None`` if it is too short to tell.

    If the language of the page isn't ``known``, length and links decide alone.
    """
    size = len(block.text)
    if block.linked > LINKS_HIGH * size:
        return False
    stops = stop_share(block.text) if known else 1.0
    if size >= LONG_CHARS:
        return True if stops >= STOPS_LOW or block.article else None
    if size >= SHORT_CHARS and stops >= STOPS_HIGH:
        return True
    return None


def second_pass(labels: list[bool | None], inside: list[bool]) -> list[bool]:
    """``labels`` with each open one settled by the nearest decided neighbours.

    Where the two sides differ, the nearer one counts, and content wins a tie. Without any decided block
    those inside a marked article are content.
    """
    n = len(labels)
    before: list[tuple[int, bool] | None] = [None] * n
    after: list[tuple[int, bool] | None] = [None] * n
    for side, order in ((before, range(n)), (after, range(n - 1, -1, -1))):
        last = None
        for i in order:
            if labels[i] is not None:
                last = (i, labels[i])
            side[i] = last
    settled = []
    for i, label in enumerate(labels):
        if label is None:
            near = sorted((abs(i - x[0]), not x[1]) for x in (before[i], after[i]) if x)
            label = not near[0][1] if near else inside[i]
        settled.append(label)
    return settled


def main_text(page: str) -> str:
    """The article of an HTML page: its content blocks, joined by one blank.

    If nothing is left because a mark went around the whole article, the page is read again without regard to marks.
    """
    for use_marks in (True, False):
        found = blocks(page, use_marks)
        if any(b.article for b in found):
            found = [b for b in found if b.article]
        known = stop_share(" ".join(b.text for b in found)) >= STOPS_KNOWN if found else True
        labels = second_pass([first_pass(b, known) for b in found], [b.article for b in found])
        if any(labels):
            break
    return " ".join(b.text for b, keep in zip(found, labels) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "main_text") -> DataFrame:
    """``row`` (all columns of ``pages`` but the HTML) and the main text ``out`` of every page, empty if it has none or is null."""
    rest = [F.col(f"`{c}`") for c in pages.columns if c != html_col] or [F.lit(None).cast("int").alias("none")]
    rows = pages.select(F.struct(*rest).alias("row"), text_of(html_col).alias(out))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(map(main_text, batch.column(1).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["row", out])

    return rows.mapInArrow(extract, rows.schema)
