"""Main text of web pages by classifying flat blocks of text.

A page is read as a flat run of text blocks. Each block is described by its
words, its link density and whether it is a heading, by the same of its
neighbours, and by what kind of element holds it. A decision tree, trained on
the small labelled pages below, tells the blocks of the article from the rest.
Many pages name neither their article nor the parts around it, so half of the
training is on pages without such names.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr br".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag is often left out; they only separate blocks.
LOOSE = frozenset("p li dt dd tr td th option thead tbody tfoot h1 h2 h3 h4 h5 h6 html body".split())
# Elements around the article.
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
# Words in class, id or role that mark menus, adverts, notices and the like.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor sponsored"
    " subscribe toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?"
    r"|<(script|style|noscript|template|svg|canvas|iframe|object|select|textarea|button|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>"
    r".*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    furniture: bool
    article: bool
    heading: bool
    keep: bool


def _kind(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether it is an article."""
    if tag in ("article", "main"):
        return False, True
    names = {w for m in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower())} if attributes else set()
    article = bool(names & ARTICLE_NAMES)
    furniture = tag in FURNITURE or bool(names & FURNITURE_NAMES) and (not article or "comment" in "".join(names))
    return furniture or bool(re.search(r"\bhidden\b|display:\s*none", attributes)), article and not furniture


def _labelled(attributes: str, outer: bool) -> bool:
    """Whether a training page labels an element as main text; an element without a label has that of the one around it."""
    return "data-drop" not in attributes and (outer or "data-keep" in attributes)


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order; elements that are left open end with the page."""
    found: list[Block] = []
    open_: list[tuple[str, bool, bool, bool]] = []  # element, furniture, article, labelled as main text
    parts: list[str] = []
    linked: list[str] = []
    in_link, heading, at = False, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, furniture, article, keep = open_[-1] if open_ else ("", False, False, False)
            links = len(html.unescape("".join(linked)).split())
            found.append(Block(text, text.count(" ") + 1, links, furniture, article, heading, keep))
        parts.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            if in_link:
                linked.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not token[2]
                linked.append(" ")
            continue
        close()
        in_link = False
        heading = not token[2] and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if tag in VOID or tag in LOOSE:
            continue
        if token[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == tag:
                    del open_[k:]
                    break
            continue
        if tag in ("article", "main"):
            while open_ and open_[-1][0] in ("nav", "header", "footer"):  # left open by mistake
                open_.pop()
        _, furniture, article, keep = open_[-1] if open_ else ("", False, False, False)
        own = _kind(tag, token[4] or "")
        open_.append((tag, furniture or own[0], article or own[1], _labelled(token[4] or "", keep)))
    parts.append(page[at:])
    close()
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words, link density and heading of it, of the one before and of the one after; then its element's kind.

    Beyond the ends of a page there are blocks without words.
    """
    own = np.array([(b.words, b.linked / b.words, b.heading) for b in blocks], float).reshape(-1, 3)
    edge = np.zeros((1, 3))
    kind = np.array([(b.furniture, b.article) for b in blocks], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), kind])


# Pages made up for training. Elements marked data-keep hold the main text, except for those marked data-drop. W stands
# for a run of words of the given length, or of several lengths between the two given.
LABELLED_PAGES = [
    "<nav><ul><li><a>W2</a></li><li><a>W1</a></li><li><a>W1</a></li></ul></nav><div class='ad'>W9</div>"
    "<article data-keep><h1>W7</h1><p>W40</p><p>W2</p><p>W90 <a>W3</a> W20</p><p>W1</p></article><footer>W12</footer>",
    "<header><h1>W3</h1><p>W11</p></header><main data-keep><h1>W9</h1><p>W60</p><p>W5</p><ul><li>W8</li><li>W2</li></ul><p>W30</p>"
    "</main><aside><h2>W3</h2><p>W35</p><a>W6</a></aside><footer><p>W45</p><a>W2</a></footer>",
    "<div><a>W2</a> <a>W1</a> <a>W2</a></div><div data-keep><h1>W8</h1><p>W70</p><p>W25</p><p>W14</p><p>W55</p></div>"
    "<div><a>W7</a></div><div><a>W6</a> W1</div><div>W4</div>",
    "<div class='cookie-notice'>W40</div><article data-keep><p>W1</p><p>W3</p><p>W120</p></article>"
    "<section class='comments'><p>W50</p><p>W4</p><p>W22</p></section><form>W8</form>",
    "<p><a>W1</a> <a>W1</a></p><div data-keep><h2>W5</h2><p>W33 <a>W2</a></p><p>W48</p></div><p><a>W4</a></p><p>W5 <a>W5</a></p><p>W3</p>",
    "<div class='sidebar'><h3>W2</h3><p>W60</p></div><article data-keep><h1>W4</h1><p>W6 <a>W6</a></p><p><a>W3</a></p><p>W80</p></article>",
    "<nav><a>W2</a></nav><article data-keep><h1>W3</h1><p>W2</p><p>W3",
    "<div>W6</div><div><a>W3</a></div><article data-keep><h1>W5</h1><p>W9</p><p>W4</p></article><div>W5</div><p>W3</p>",
    "<article data-keep><p>W12</p></article>",
    "<main data-keep><h1>W5</h1><p>W50</p><form data-drop>W3</form><p>W20</p><aside data-drop><p>W40</p><p>W6</p></aside><p>W1</p>"
    "<section class='comments' data-drop><p>W30</p><p>W3</p></section></main>",
    "<article data-keep><header data-drop>W4</header><p>W9</p><p>W35</p><div class='share' data-drop>W2</div><p>W11</p></article><p>W2</p>",
]

# The same without names: menus, notices, titles, texts, links to other pages, and closing lines.
PLAIN_PAGES = [
    "<p><a>W1-2</a><p><a>W1-3</a><p><a>W1</a><div>W3-25</div><div data-keep><h1>W1-25</h1><p>W30-200</p><p>W1-90</p><p>W1-9</p><p>W1-60</p></div><div>W3-30</div>",
    "<p><a>W1-2</a><p><a>W1-3</a><div>W3-25</div><div data-keep><h1>W1-25</h1><p>W1-90</p><p>W1-4</p><p>W1-90</p><p>W1-20</p></div><div>W3-30</div>",
    "<p><a>W1-3</a><p><a>W1-3</a><div data-keep><h1>W2-15</h1><p>W1-150</p><h2>W1-9</h2><p>W1-80</p><p>W5-40 <a>W1-4</a></p></div><div>W3-30</div>",
    "<div><a>W1-2</a> <a>W1-2</a> <a>W1-2</a></div><div>W3-25</div><div data-keep><h1>W2-15</h1><p>W1-90</p></div><div>W3-30</div>",
    "<div><a>W1-2</a> <a>W1-2</a></div><div data-keep><h1>W2-15</h1><p>W9-120</p><p>W1-70</p></div><p><a>W4-9</a><p><a>W4-9</a><p>W3-20</p>",
    "<div data-keep><h1>W2-15</h1><p>W20-150</p><p>W1-50</p><p>W35-90</p></div>",
    "<p><a>W1-3</a><div data-keep><h1>W2-15</h1><p>W20-90</p><p>W35-90</p></div>",
]
VARIANTS = 12


def labelled_blocks(labelled: list[str] = LABELLED_PAGES + PLAIN_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of all blocks of labelled pages, each with several draws of its word counts."""
    draw = random.Random(0)

    def words(run: re.Match) -> str:
        return " ".join(["word"] * draw.randint(int(run[1]), int(run[2] or run[1])))

    pages = [blocks_of(re.sub(r"W(\d+)(?:-(\d+))?", words, p)) for p in labelled for _ in range(VARIANTS)]
    return np.vstack([features(p) for p in pages]), np.array([b.keep for p in pages for b in p])


Tree = tuple | bool


def train_tree(x: np.ndarray, y: np.ndarray, depth: int = 12) -> Tree:
    """A decision tree by Gini impurity: (feature, threshold, tree for values up to it, tree for larger ones), or a label."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    best = None
    for k in range(x.shape[1]):
        values = np.unique(x[:, k])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, k] <= cut
            impurity = sum(s.sum() * (1 - s.mean()) for s in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, k, cut, low
    if best is None:
        return bool(y.mean() >= 0.5)
    _, k, cut, low = best
    return k, float(cut), train_tree(x[low], y[low], depth - 1), train_tree(x[~low], y[~low], depth - 1)


def classify(tree: Tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        k, cut, low, high = tree
        tree = low if row[k] <= cut else high
    return tree


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks that the tree takes for main text, two line feeds between them; empty for a page without any."""
    blocks = blocks_of(page or "")
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks), strict=True) if classify(tree, row)) if blocks else ""


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text_col`` in place of ``html_col``, and of any column that had its name.

    NULL and empty pages have an empty text. Repeated rows give repeated rows. A page is read as a whole, however long.
    """
    tree = train_tree(*labelled_blocks())
    pages = pages.drop(*{text_col} - {html_col})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [main_text(x.as_py(), tree) for x in rows.column(html_col)]
                yield rows.set_column(rows.schema.get_field_index(html_col), html_col, pa.array(texts, pa.string()))

    return pages.mapInArrow(extract, pages.schema).withColumnRenamed(html_col, text_col)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
