"""Main text of web pages: the contiguous part of a page with the highest score.

A page is read as a row of words and tags.  Words score above zero and tags below, and one scan
finds the best contiguous part.  What a word scores depends on its container (section, menu,
footer and the like, told apart by class) and is learnt from pages whose own markup labels the
article: where words are mostly not the article's, they count against a part and are left
out of its text.  Boxes within an article, such as adverts, are left out too but don't count against it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: A quote opens a value only after an equals sign, and only if the closing one ends an attribute; all else stops at the next ``>``.
_ATTRIBUTES = r"((?:=\s*(?:\"[^\"]*\"|'[^']*')(?=[\s/>])|[^>])*+)"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|iframe|title|select|button)\b" + _ATTRIBUTES + r">.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][a-z0-9:-]*)" + _ATTRIBUTES + r">|([^<]+|<)",
    re.S | re.I,
)
_TAG_START = re.compile(r"<[/!?a-z]", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset("article aside body center details dialog div footer form header html main menu nav section table td ul ol dl".split())
#: Elements and class words that name what isn't the article.
_OTHER = frozenset("nav aside footer form menu dialog".split())
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs footer masthead menu nav navbar navigation notice "
    "pagination popup promo related share sharing sidebar social sponsor sponsored toolbar widget".split()
)
#: Class words of what readers or the site add, however much of it there is.
_ADDED_NAMES = frozenset(
    "comment comments cookie cookies discussion disqus newsletter reactions replies reply respond responses subscribe".split()
)
_ARTICLE = frozenset(("article", "main"))
#: Class words of these tell about the page or its kind, not about what they hold.
_WHOLE = _ARTICLE | {"html", "body"}
#: Costs of a tag that shapes text and of one that opens or closes a container.
SHAPING, OPEN = 0.05, 1.0
#: Starts the keys of containers on pages without article markup.
UNMARKED = "unmarked "


class _Element:
    __slots__ = ("parent", "tag", "key", "excluded", "doubtful", "marks", "article", "scope", "named", "words", "other", "around")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        names = [w for found in _NAMES.findall(attributes) for w in re.split(r"[\s_-]+", "".join(found).lower()) if w] if attributes else []
        inside, box = parent is not None and parent.article, tag in _CONTAINERS - _WHOLE
        self.parent, self.tag, self.key = parent, tag, " ".join([tag, *names[:3]])
        self.named = bool(names) and tag not in _WHOLE
        self.excluded = tag in _OTHER or (tag == "header" and not inside) or (box and not _ADDED_NAMES.isdisjoint(names))
        #: Its name says that it isn't the article, but a name can mislead.
        self.doubtful = box and not self.excluded and not _OTHER_NAMES.isdisjoint(names)
        self.marks = tag in _ARTICLE or "main" in names
        self.article = inside or self.marks
        #: The marked article around this element.
        self.scope = parent and (parent if parent.marks else parent.scope)
        self.words = 0


def _settle(elements: list[_Element], lenient: bool) -> None:
    """Decide which elements hold something else than the article (``other``).

    A doubtful box that has most words of the marked article around it is the article, and so are all if ``lenient``.
    """
    for element in reversed(elements):
        if element.parent is not None and not element.excluded:
            element.parent.words += element.words
    for element in elements:
        parent, scope = element.parent, element.scope
        doubtful = element.doubtful and not lenient and not (scope is not None and 2 * element.words > scope.words)
        element.other = element.excluded or doubtful or (parent is not None and parent.other)
        #: What surrounds the outermost box around this element that isn't the article.
        element.around = parent.around if parent is not None and parent.other else parent


def page_tokens(page: str, lenient: bool = False) -> list[tuple[str | None, _Element, float, bool]]:
    """(text or None for a tag, its element, cost of the tag, whether a block ends there), in page order.

    Scripts, styles, forms' fields, the title and comments in the markup are left out.  Tags
    that are never closed end with the element around them.  ``lenient`` lets no class word alone tell what isn't the article.
    """
    stack, tokens = [_Element("html", "", None)], []
    elements = stack[:]
    if _TAG_START.search(page, page.rfind(">") + 1):
        page += ">"  # a tag that the page's end cuts off is no text
    for match in _TOKEN.finditer(page):
        if match[6] is not None:
            stack[-1].words += len(match[6].split())
            tokens.append((match[6], stack[-1], 0.0, False))
        elif match[4] is not None:
            tag = match[4].lower()
            if tag in _INLINE or tag in _EMPTY:
                tokens.append((" " if tag == "br" else None, stack[-1], SHAPING, tag not in _INLINE))
            elif tag not in _CONTAINERS:
                tokens.append((None, stack[-1], SHAPING, True))
            elif not match[3]:
                stack.append(_Element(tag, match[5], stack[-1]))
                elements.append(stack[-1])
                tokens.append((None, stack[-1], SHAPING if tag == "td" else OPEN, True))
            else:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if at:
                    tokens.append((None, stack[at], SHAPING if tag == "td" else OPEN, True))
                    del stack[at:]
    _settle(elements, lenient)
    return tokens


def word_scores(tokens: list[tuple], weights: Mapping[str, float]) -> dict[_Element, float | None]:
    """What a word scores in each element of a page; None in boxes within an article, whose tags cost nothing either.

    Weights of pages without article markup are apart from the others', and only for containers with a
    name: a plain one says nothing about its words there, nor within a marked article.
    """
    marked = any(element.article for _, element, _, _ in tokens)
    holders = {element for text, element, _, _ in tokens if text and not element.other and not text.isspace()}

    def score(element: _Element) -> float | None:
        if element.other:
            return None if _within_article(element.around, marked, holders) else -1.0
        if not element.named and (element.article or not marked):
            return 1.0
        return weights.get(element.key if marked else UNMARKED + element.key, 1.0)

    return {element: score(element) for element in {element for _, element, _, _ in tokens}}


def best_part(tokens: list[tuple], scores: Mapping[_Element, float | None]) -> tuple[int, int]:
    """Where the contiguous part with the highest score starts and stops."""
    best = total = 0.0
    start = first = last = 0
    for i, (text, element, cost, _) in enumerate(tokens):
        if (score := scores[element]) is None:
            continue
        total += (len(text.split()) * score if text else 0.0) - cost
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, first, last = total, start, i + 1
    return first, last


def labelled_words(page: str | None) -> dict[str, tuple[int, int]]:
    """Per container: words of the article and other words.

    On pages that don't mark their article up as such, it is the best part by names and tags alone.
    """
    tokens = page_tokens(page or "")
    found: dict[str, tuple[int, int]] = {}
    marked = any(element.article for _, element, _, _ in tokens)
    first, last = (0, len(tokens)) if marked else best_part(tokens, word_scores(tokens, {}))
    for i, (text, element, _, _) in enumerate(tokens):
        if text and (n := len(text.split())):
            key = element.key if marked else UNMARKED + element.key
            inside, outside = found.get(key, (0, 0))
            own = first <= i < last and not element.other and (element.article or not marked)
            found[key] = (inside + n, outside) if own else (inside, outside + n)
    return found


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """What a word scores in each container, -1 to 1, from ``pages`` whose number the caller has bounded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *n) for page in batch.column("html") for key, n in labelled_words(page.as_py()).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("key", "inside", "outside"), r)) for r in rows], _COUNTS)

    totals = (
        pages.select(F.col("html").cast("string").alias("html")).mapInArrow(count, "key string, inside long, outside long")
        .groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    )
    return {row["key"]: (row["inside"] - row["outside"]) / (row["inside"] + row["outside"]) for row in totals.collect()}


_COUNTS = pa.schema([("key", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])


def main_text(page: str | None, weights: Mapping[str, float], lenient: bool = False) -> str:
    """Blocks of the best contiguous part of ``page``, one a line; an empty text if it has no words.

    In containers that have no weight, words score 1, or -1 where their names say that they aren't the article.
    """
    tokens = page_tokens(page or "", lenient)
    scores = word_scores(tokens, weights)
    first, last = best_part(tokens, scores)
    blocks, current = [], []
    for text, element, _, block in tokens[first:last]:
        if text is not None and (scores[element] or 0) > 0:
            current.append(text)
        elif block:
            blocks.append("".join(current))
            current = []
    blocks.append("".join(current))
    found = "\n".join(line for block in blocks if (line := " ".join(html.unescape(block).split())))
    # Neither other pages' containers nor a class word may cost a page its whole text.
    return found or (main_text(page, {}) if weights else "" if lenient else main_text(page, {}, lenient=True))


def _within_article(around: _Element, marked: bool, holders: set[_Element]) -> bool:
    """Whether a box in ``around`` may stand within the article; without markup, any section or a body that holds text may be it."""
    return around.article if marked else around.tag not in ("html", "body") or around in holders


def page_texts(pages: DataFrame, labelled_pages: int = 2000) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Weights are learnt from at most ``labelled_pages`` pages, those whose page_id hashes lowest.  Character
    references are decoded, white space inside a block becomes one space, and blocks are joined by line
    feeds.  Null and empty pages and those without words give an empty text; repeated rows each
    get their row; other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    sample = rows.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(labelled_pages)
    weights = learn_weights(rows.join(F.broadcast(saved(sample)), "page_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([*batch.select(["page_id", "url"]).columns, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
