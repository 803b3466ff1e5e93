"""Extract the main text of web pages as the region of the page that scores best.

A page is read as a sequence of tags and pieces of text. Words and tags have
weights: the log ratio of how often they occur inside and outside the article of
labelled pages, which are pages whose markup names their article. The main text
is the contiguous run of the sequence with the highest sum, found in one scan;
menus, adverts, comments and other side matter inside the run do not count and
are left out.

Character references are decoded, white space within a block becomes one space,
and blocks follow each other in page order. A NULL or empty page, or one without
words, has an empty text. Pages are read whole, whatever their length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import map_column

_INVISIBLE = frozenset(
    "head script style noscript template form select textarea button svg iframe object canvas title".split()
)
_RAW = frozenset("script style textarea title".split())
_SIDE = frozenset("nav footer aside menu dialog".split())
_ARTICLE = frozenset(("article", "main"))
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i ins kbd mark q s samp small span strong sub sup time u var wbr".split()
)
# The other elements of HTML, past ones included.
_BLOCK = frozenset(
    "address article aside blockquote body caption center col colgroup datalist dd del details dialog dir div dl dt"
    " fieldset figcaption figure font footer h1 h2 h3 h4 h5 h6 header hgroup html ins label legend li main map menu meter"
    " nav ol optgroup option output p picture pre progress ruby rp rt search section strike summary table tbody td"
    " tfoot th thead tr tt ul video audio acronym big".split()
)
_ELEMENTS = _INVISIBLE | _EMPTY | _INLINE | _BLOCK
_CLASSES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscribe"
    r"|comments?|replies|disqus|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|share|social|related"
    r"|popup|modal|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_UNLABELLED = {"text": 1.0}
_OTHER_TAG = -0.5
MAX_WEIGHT = 4.0


def page_parts(page: str) -> Iterator[tuple[str, str, int, bool, bool]]:
    """(class, text, words, in a named article, in side matter) of each tag and text of a page.

    The class of a text tells whether it stands in side matter; that of a tag is
    its name, or "other" if HTML has no such element. The tags of a side element
    belong to it. What is never shown is skipped.
    """
    stack: list[tuple[str, bool, bool]] = []  # open elements: name, side matter, article
    hidden, at = 0, 0
    while at < len(page):
        side, article = stack[-1][1:] if stack else (False, False)
        start = page.find("<", at)
        start = len(page) if start < 0 else start
        if start > at and not hidden:
            text = html.unescape(page[at:start])
            yield "side text" if side else "text", text, 0 if side else len(text.split()), article, side
        if start == len(page):
            return
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            continue
        tag = _TAG.match(page, start)
        if tag is None:
            if page[start + 1 : start + 2] in ("!", "?", "/"):
                end = page.find(">", start)
                at = len(page) if end < 0 else end + 1
            else:  # a lone sign
                if not hidden:
                    yield "side text" if side else "text", "<", 0, article, side
                at = start + 1
            continue
        at, name = tag.end(), tag[1].lower()
        if page[start + 1] == "/":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                hidden -= sum(open_name in _INVISIBLE for open_name, _, _ in stack[depth:])
                del stack[depth:]
        elif name not in _EMPTY and not tag[2].endswith("/"):
            if name in _RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
                continue
            if name in ("p", "li") and stack and stack[-1][0] == name:
                stack.pop()  # its end tag may be left out
            named = any(_SIDE_NAMES.search(next(filter(None, m.groups()), "")) for m in _CLASSES.finditer(tag[2]))
            aside = side or name in _SIDE or (name == "header" and not article)
            aside = aside or (named and name not in ("html", "body", *_ARTICLE))
            stack.append((name, aside, article or name in _ARTICLE))
            hidden += name in _INVISIBLE
        if not hidden:
            yield name if name in _ELEMENTS else "other", "", 1, article, side or bool(stack and stack[-1][1])


def count_parts(page: str) -> Counter:
    """Words and tags by (class, in the article) of a page that names its article."""
    counts: Counter = Counter()
    for kind, _, n, article, _ in page_parts(page):
        if kind not in _ARTICLE:
            counts[kind, article] += n
    return counts if any(article for _, article in counts) else Counter()


def fit_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Weights from all pages that name their article; fixed ones if there are none."""

    def count(column: pa.Array) -> list[list]:
        total: Counter = Counter()
        for page in column:
            total += count_parts(page.as_py() or "")
        rows = [{"kind": k, "inside": inside, "n": n} for (k, inside), n in total.items()]
        return [[rows] + [None] * (len(column) - 1)] if len(column) else [[]]

    parts = map_column(
        pages, html_col, count, "counts array<struct<kind: string, inside: boolean, n: long>>", keep=[]
    )
    rows = (
        parts.select(F.inline("found.counts"))
        .groupBy("kind")
        .agg(
            F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
            F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"),
        )
        .collect()  # one row per element of HTML
    )
    inside, outside = sum(r.inside for r in rows), sum(r.outside for r in rows)
    if not inside or not outside:
        return dict(_UNLABELLED)
    weights = {
        r.kind: math.log((r.inside + 1) / (inside + 1)) - math.log((r.outside + 1) / (outside + 1)) for r in rows
    }
    weights = {k: max(-MAX_WEIGHT, min(MAX_WEIGHT, w)) for k, w in weights.items()}
    return weights | {"text": max(weights.get("text", 0), _UNLABELLED["text"])}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best-scoring run of a page; the longest of equals."""
    parts = [part for part in page_parts(page) if part[0] not in _ARTICLE]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, _, n, _, side) in enumerate(parts):
        total += 0 if side else n * weights.get(kind, _OTHER_TAG)
        if total < 0:
            total, start = 0.0, i + 1
        elif total >= best:
            best, region = total, (start, i + 1)
    return " ".join(
        "".join(
            text if kind == "text" else "" if kind in _INLINE or kind == "side text" else " "
            for kind, text, *_ in parts[slice(*region)]
        ).split()
    )


def extract_main_text(
    pages: DataFrame, weights: dict[str, float], html_col: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Extract each page's main text: struct ``row`` as given, ``found.text``."""

    def extract(column: pa.Array) -> list[list[str]]:
        return [[main_text(page.as_py() or "", weights) for page in column]]

    return map_column(pages, html_col, extract, "text string", keep)
