"""Extract the main text of web pages as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score for content or
against it, tags score against it, and one linear scan finds the contiguous
stretch with the highest total. Boilerplate within an article, or between two parts
of a text, neither adds to it nor breaks it in two. The weights come from pages that mark their own
content with a single ``article`` element: how often words below each element, and
each tag, lie inside it. Known boilerplate inside the stretch, such as a form or
reader comments, is left out of the text, unless it is what holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activitylake import config
from activitylake.sources import files

TRAINING_PAGES = 2000
UNKNOWN_TAG = 0.8  # weight of a tag that no labelled page has
RARE_IN_CONTENT = -0.5  # weight of an element with three times the share of words outside the content that it has inside
ALL_WORDS = ">"

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|object)\b(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
CLOSES_ITSELF = {"p": "p", "li": "li", "td": "td", "th": "th", "tr": "tr", "dt": "dt", "dd": "dd", "option": "option"}
#: Elements that end an open paragraph.
ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
BOILERPLATE_ELEMENTS = set("aside button dialog footer form head header menu nav".split())
#: Elements whose class, id or role can mark them as boilerplate; a heading's id often repeats its words.
CONTAINERS = set("div section ul ol dl table fieldset center details figure".split())
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form gdpr header menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand beside those in a name, as in related-posts or site-footer-wrapper.
LAYOUT_WORDS = set(
    "area articles bar block bottom box buttons container content global group has inner items layout left links list main outer page "
    "panel post posts primary right secondary section site stories top with wrap wrapper".split()
)
FRAME_NAMES = set("footer menu nav navbar navigation".split())
COMMENT_NAMES = set("comment comments disqus replies respond".split())


@dataclass
class Piece:
    """A tag, or the text between two tags with the innermost element that it lies in."""

    tag: str = ""  # the element's signature, with a slash in front of a closing tag
    block: bool = False  # whether the tag separates words
    text: str = ""
    inside: Element | None = None


@dataclass(eq=False, slots=True)
class Element:
    """An element and the range of the page's pieces that it covers."""

    signature: str
    around: Element | None  # its parent
    begin: int
    end: int = 0
    suspect: bool = False  # whether it looks like boilerplate
    suspects: int = 0  # how many elements around it do
    in_article: bool = False  # whether an article or main element is around it
    in_article_element: bool = False
    frame: bool = False  # whether it is the page itself, with a menu or footer of its own, and not a text
    repeated: bool = False  # whether an element around it has the same signature

    @property
    def name(self) -> str:
        return self.signature.split(".", 1)[0]


def labels(attributes: str) -> list[str]:
    """The class names, id and role of an element, in lower case."""
    return [label for m in NAMES.finditer(attributes) for label in (m[1] or m[2] or m[3] or "").lower().split()]


def signature(name: str, attributes: str) -> str:
    """The element's name and the words of its class, id and role."""
    words = {w for label in labels(attributes) for w in re.split(r"[^a-z]+", label) if w}
    return ".".join([name, *sorted(words)])


def is_boilerplate(name: str, attributes: str) -> bool:
    """Whether an element is boilerplate by its kind, or a container with a name made of nothing but words for boilerplate."""
    if name in BOILERPLATE_ELEMENTS:
        return True
    if name in CONTAINERS:
        for label in labels(attributes):
            words = {w for w in re.split(r"[^a-z]+", label) if w}
            if not BOILERPLATE_NAMES.isdisjoint(words) and words <= BOILERPLATE_NAMES | LAYOUT_WORDS:
                return True
    return False


def read_page(html: str) -> tuple[list[Piece], list[Element]]:
    """The page's texts and tags in order, and its elements; scripts, styles and comments are skipped."""
    pieces: list[Piece] = []
    elements: list[Element] = []
    opened: list[Element] = []
    lists: list[int] = []  # places of the open lists and tables
    open_names: Counter = Counter()
    open_signatures: Counter = Counter()
    at = 0

    def shut(name: str, within: int = 0, closing_tag: int = 0) -> None:
        if not open_names[name]:
            return
        for k in range(len(opened) - 1, within - 1, -1):
            if opened[k].name == name:
                for element in opened[k:]:
                    element.end = len(pieces) + closing_tag
                    open_names[element.name] -= 1
                    open_signatures[element.signature] -= 1
                del opened[k:]
                while lists and lists[-1] >= k:
                    lists.pop()
                return

    for m in TOKEN.finditer(html):
        if m.start() > at:
            pieces.append(Piece(text=html[at : m.start()], inside=opened[-1] if opened else None))
        at = m.end()
        if not m["name"]:
            continue
        name = m["name"].lower()
        if m["close"]:
            shut(name, closing_tag=1)
            pieces.append(Piece(tag="/" + name, block=name not in INLINE))
            continue
        tag = signature(name, m["attributes"]) if m["attributes"].strip(" /") else name
        if name in ENDS_PARAGRAPH:
            shut("p")
        elif name in CLOSES_ITSELF:
            shut(CLOSES_ITSELF[name], lists[-1] if lists else 0)
        element = Element(tag, opened[-1] if opened else None, len(pieces), len(pieces) + 1, is_boilerplate(name, m["attributes"]))
        element.repeated = open_signatures[tag] > 0
        if around := element.around:
            element.suspects = around.suspects + around.suspect
            element.in_article = around.in_article or around.name in ("article", "main")
            element.in_article_element = around.in_article_element or around.name == "article"
            around.frame |= element.suspect and not FRAME_NAMES.isdisjoint(tag.split("."))
        elements.append(element)
        pieces.append(Piece(tag=tag, block=name not in INLINE))
        if name not in EMPTY:
            if name in ("ul", "ol", "dl", "table"):
                lists.append(len(opened))
            opened.append(element)
            open_names[name] += 1
            open_signatures[tag] += 1
    if at < len(html):
        pieces.append(Piece(text=html[at:], inside=opened[-1] if opened else None))
    for element in opened:
        element.end = len(pieces)
    return pieces, elements


def _outermost(elements: list[Element], wrappers: set[Element]) -> list[Element]:
    """Elements that look like boilerplate and are neither wrappers nor within another such element."""
    found: list[Element] = []
    for element in elements:
        if element.suspect and element not in wrappers and (not found or element.begin >= found[-1].end):
            found.append(element)
    return found


def content_wrappers(elements: list[Element], before: list[int]) -> set[Element]:
    """Elements that look like boilerplate but hold the page's content, such as a form around everything.

    These are the ones around the page's article or main element, or else those with
    most of its words, if next to nothing is left outside all boilerplate. ``before``
    has the number of words before each piece.
    """
    size = lambda e: before[e.end] - before[e.begin]
    free = lambda outermost: before[-1] - sum(map(size, outermost))
    is_comments = lambda e: not COMMENT_NAMES.isdisjoint(e.signature.split("."))
    may_wrap = lambda e: e.name == "form" or e.name not in BOILERPLATE_ELEMENTS
    wrappers: set[Element] = set()
    outermost = _outermost(elements, wrappers)
    articles = [e for e in elements if e.name in ("article", "main")]
    if articles:
        article = min(articles, key=lambda e: (e.suspects, -size(e)))
        if not article.suspects:
            return wrappers
        around, element = [], article
        while element := element.around:
            around += [element] if element.suspect else []
        left = free(outermost)
        if size(article) > left and all(may_wrap(e) and not (left and is_comments(e)) for e in around):
            return set(around)
    while possible := [e for e in outermost if may_wrap(e) and not is_comments(e)]:
        largest = max(possible, key=size)
        if size(largest) * 2 <= before[-1] or free(outermost) * 10 >= size(largest):
            break
        wrappers.add(largest)
        outermost = _outermost(elements, wrappers)
    return wrappers


def count_page(html: str) -> Counter:
    """(signature, lies in the article) counts of tags, and of words below each element (marked ``>``) and in all."""
    counts: Counter = Counter()
    pieces, elements = read_page(html)
    content = False
    words, labelled = [0], [0]  # up to each piece, in all and in the article
    for piece in pieces:
        n = len(piece.text.split())
        words.append(words[-1] + n)
        labelled.append(labelled[-1] + n * (piece.inside is not None and (piece.inside.in_article_element or piece.inside.name == "article")))
        if piece.tag:
            content = piece.tag.split(".", 1)[0] == "article" or (content and piece.tag != "/article")
            edge = piece.tag.lstrip("/").split(".", 1)[0] == "article"
            counts[piece.tag, content and not edge] += 1
    spans = [(">" + e.signature, e.begin, e.end) for e in elements if not e.repeated]
    for name, begin, end in [(ALL_WORDS, 0, len(pieces)), *spans]:
        within = labelled[end] - labelled[begin]
        counts[name, True] += within
        counts[name, False] += words[end] - words[begin] - within
    return +counts


def learned_weights(pages: DataFrame, page_id: str, html: str, most: int = TRAINING_PAGES) -> dict[str, float]:
    """For each signature, how much it speaks for content, from -1 (never inside it) to 1 (never outside).

    Learned from at most ``most`` pages with a single ``article`` element, picked
    by a hash of their id.
    """
    body, name = F.col(html), F.col(page_id)
    labelled = pages.where((F.size(F.split(body, "(?i)<article[\\s>]")) == 2) & name.isNotNull())
    picked = labelled.select(name.alias("picked")).distinct().orderBy(F.xxhash64("picked"), "picked").limit(most)
    chosen = pages.join(F.broadcast(picked), name == F.col("picked")).select(body.alias("html"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(count_page(page.as_py() or ""))
        rows = [{"signature": s, "inside": inside, "n": n} for (s, inside), n in total.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"signature": pa.string(), "inside": pa.bool_(), "n": pa.int64()}))

    counts = chosen.mapInArrow(count, "signature string, inside boolean, n bigint")
    shares = counts.groupBy("signature").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"))
    return weights_of({r.signature: (r.inside, r.n - r.inside) for r in shares.collect()})


def weights_of(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Weights from how often each signature occurs inside and outside the content.

    Words below an element count as shares of all words inside and of all outside. So
    elements around the whole page weigh nothing, however much boilerplate it has.
    """
    inside, outside = counts.get(ALL_WORDS, (0, 0))
    weights = {}
    for name, (within, without) in counts.items():
        if not name.startswith(">"):
            weights[name] = (within - without) / (within + without)
        elif name != ALL_WORDS and inside and outside:
            weights[name] = (within * outside - without * inside) / (within * outside + without * inside)
    return weights


def divides_text(element: Element, before: list[int]) -> bool:
    """Whether content stands on both sides of an element in its parent; ``before`` counts the content before each piece."""
    around = element.around
    if around is None or around.frame or around.name in ("html", "body"):
        return False
    return before[around.begin] < before[element.begin] and before[element.end] < before[around.end]


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The words of the page's best-scoring stretch, joined by single spaces."""
    page, elements = read_page(html or "")
    words = [len(piece.text.split()) for piece in page]
    wrappers = content_wrappers(elements, [0, *accumulate(words)])
    wrapping = {e.signature for e in wrappers}
    outermost = _outermost(elements, wrappers)
    boilerplate, passed_over = bytearray(len(page)), bytearray(len(page))
    for element in outermost:
        boilerplate[element.begin : element.end] = b"\1" * (element.end - element.begin)
    lowest: dict[Element, float] = {}  # weight of each element or of one around it
    for e in elements:
        above = [lowest[e.around]] if e.around in lowest else []
        own = [] if e.signature in wrapping else [weights.get(">" + e.signature, 0.0)]
        if above or own:
            lowest[e] = min(above + own)
    known = [lowest.get(piece.inside, 0.0) for piece in page]
    content = [bool(n) and w > RARE_IN_CONTENT and not b for n, w, b in zip(words, known, boilerplate)]
    before = [0, *accumulate(content)]
    for element in outermost:
        if element.in_article or divides_text(element, before):
            passed_over[element.begin : element.end] = b"\1" * (element.end - element.begin)
    best = total = 0.0
    start = first = last = 0
    for k, piece in enumerate(page):
        if passed_over[k]:
            score = 0.0
        elif piece.tag:  # a tag never speaks for content: at best it costs nothing
            score = min(0.0, weights.get(piece.tag, UNKNOWN_TAG) - 1) / 2
        else:
            score = words[k] * (1.0 if content[k] else min(known[k], -0.5))
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, first, last = total, start, k + 1
    out = []
    for k in range(first, last):
        if page[k].tag:
            out.append(" " if page[k].block else "")
        elif not boilerplate[k]:
            out.append(unescape(page[k].text))
    return " ".join("".join(out).split())


def extracted(html: Column, weights: dict[str, float]) -> Column:
    """Main text of each page; empty for a null or empty page."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py(), weights) for page in column), pa.string())

    return extract(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = files.read_parquet(spark, config.table_path(tables_dir, "pages"))
    weights = learned_weights(pages, "page_id", "html")
    texts = pages.select("page_id", "url", extracted(F.col("html"), weights).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
