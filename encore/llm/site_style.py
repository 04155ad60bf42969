"""Main text of web pages, by the style tree of each site.

The pages of a host are laid over each other: all elements with the same path
of tags, classes and ids form one style node. The importance of what a page shows
there is its information: how rare it is among the host's pages, from 0 for
a menu that all repeat to 1 for an article of its own. It is judged page by page,
so a notice that most pages show at a node doesn't take the others' stories with
it. Branches that score low go, and so do elements that are never the article,
such as ``nav`` or ``footer``. A class such as ``advert`` or ``sidebar`` is a hint: its
branch goes unless it holds most of the page's text. What is in ``article`` or ``main``
counts double, but a story outside them stays too.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Comments, raw elements with all they hold, and tags. Quoted values may hold ">".
MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[/a-z!?][^>]*>)", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: A new one of these ends an open one of the second set.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements that never belong to the article.
APART = frozenset("nav footer aside form button dialog menu head".split())
#: Sets apart what is inside elements that never belong to the article.
NEVER = (0,)
#: Words in classes, ids and roles of what surrounds an article; "no-sidebar" or "has-sidebar" speak of something else.
APART_WORDS = re.compile(
    r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

#: Content below this importance is taken for repeated page furniture.
LEAST_IMPORTANCE = 0.3
#: Weight of what is inside ``article`` or ``main``, against 1 outside.
ARTICLE_WEIGHT = 2
#: Different pages that a node needs before its importance tells anything.
LEAST_PAGES = 5

#: Parts into which every host's pages are dealt, so that a large site isn't one task's.
HOST_PARTS = 64

Batches = Iterator[pa.RecordBatch]


def blocks(page: str) -> Iterator[tuple[str, tuple[int, ...], str]]:
    """The text blocks of a page in order: style path, what sets it apart, and text."""
    return ((path, apart, text) for path, apart, _, text in article_blocks(page))


def article_blocks(page: str) -> Iterator[tuple[str, tuple[int, ...], int, str]]:
    """The text blocks of a page in order: style path, what sets it apart, number of the outermost ``article`` or ``main`` around it or 0, and text.

    A block is set apart by the branches around it whose classes hint at it, given
    by their numbers, or by ``NEVER`` alone if an element around it never belongs to the article.
    Text keeps character references decoded and white space collapsed.
    Unclosed and crossed tags are tolerated.
    """
    stack: list[tuple[str, str, tuple[int, ...], int]] = [("", "", (), 0)]  # tag, path, what sets it apart, article
    text: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[str, tuple[int, ...], int, str]]:
        if text and (joined := " ".join(html.unescape("".join(text)).split())):
            yield *stack[-1][1:], joined
        text.clear()

    def leave(depth: int) -> None:
        del stack[depth:]

    for tag in MARKUP.finditer(page):
        if at < tag.start():
            text.append(page[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name = tag[3].lower()
        if name == "br":
            text.append(" ")
            continue
        if name in INLINE and not NAMES.search(tag[4]):
            continue
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                yield from flush()
                leave(depth)
            elif name not in INLINE:
                yield from flush()
            continue
        if name not in INLINE:
            yield from flush()
        if name in VOID:
            continue
        if name in BLOCKS and stack[-1][0] == "p":
            leave(len(stack) - 1)
        while stack[-1][0] in CLOSES.get(name, ()):
            leave(len(stack) - 1)
        named = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(tag[4])} if tag[4].strip() else {}
        marks = " ".join(named.get(k, "") for k in ("class", "id", "role"))
        inner = name == "header" and not stack[-1][3]
        apart = stack[-1][2]
        if name in APART or inner or "hidden" in named:
            apart = NEVER
        elif apart != NEVER and marks and name not in ("article", "main", "body", "html") and APART_WORDS.search(marks):
            apart += (at,)
        if name in INLINE and apart == stack[-1][2]:
            continue
        if name in INLINE:
            yield from flush()
        stack.append((name, f"{stack[-1][1]}/{name}" + (f".{re.sub(r'[0-9]+', '0', marks.strip())}" if marks.strip() else ""), apart, stack[-1][3] or (at if name in ("article", "main") else 0)))
    if at < len(page):
        text.append(page[at:])
    yield from flush()


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _contents(parts: Iterable[tuple[str, str]]) -> dict[str, int]:
    """Fingerprint of each path with all text that a page shows there."""
    shown: dict[str, list[str]] = {}
    for path, text in parts:
        shown.setdefault(path, [path]).append(text)
    return {path: xxh3_64_intdigest("\n".join(texts)) - 2**63 for path, texts in shown.items()}


def _show(batches: Batches) -> Batches:
    """What each page shows at each style node, as a fingerprint."""
    for batch in batches:
        rows = []
        for host, page_key, page in zip(batch["host"].to_pylist(), batch["page_key"].to_pylist(), batch["html"].to_pylist()):
            shown = _contents((path, text) for path, apart, text in blocks(page or "") if apart != NEVER)
            rows += [(host, path, page_key, content) for path, content in shown.items()]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["host", "path", "page_key", "content"])


def repeated_content(pages: DataFrame) -> DataFrame:
    """Importance of what several pages of a host show at one style node: ``host``, ``path``, ``content``, ``n_pages`` (with the node), ``importance``.

    Equal pages count once, so copies of an article don't look like furniture.
    What only one page shows has importance 1 and is left out.
    """
    shown = pages.select(_host().alias("host"), F.xxhash64("html").alias("page_key"), "html").mapInArrow(
        _show, "host string, path string, page_key long, content long")
    each = shown.distinct().groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    nodes = each.groupBy("host", "path").agg(F.sum("n").alias("n_pages"))
    return each.where("n > 1").join(nodes, ["host", "path"]).select(
        "host", "path", "content", "n_pages", (1 - F.log("n") / F.log("n_pages")).alias("importance"))


def _main_text(page: str, poor: set[int]) -> str:
    """A page's text without the repeated contents ``poor`` and without what its markup sets apart."""
    parts = [x for x in article_blocks(page) if x[1] != NEVER]
    if poor:
        shown = _contents((path, text) for path, *_, text in parts)
        parts = [x for x in parts if shown[x[0]] not in poor]
    total, held = 0, Counter()
    for _, apart, article, text in parts:
        weight = len(text) * (ARTICLE_WEIGHT if article else 1)
        total += weight
        for branch in apart:
            held[branch] += weight
    parts = [x for x in parts if all(2 * held[branch] > total for branch in x[1])]
    # Many short teasers don't outweigh a story beside them, so each article counts alone against what is outside.
    articles = Counter()
    for _, _, article, text in parts:
        articles[article] += len(text) * (ARTICLE_WEIGHT if article else 1)
    outside = articles.pop(0, 0)
    keep_outside = outside >= LEAST_IMPORTANCE * max(articles.values(), default=0)
    keep_articles = sum(articles.values()) >= LEAST_IMPORTANCE * outside
    return " ".join(text for *_, article, text in parts if (keep_articles if article else keep_outside))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Blocks are joined by one space, in page order. Null or empty html gives an
    empty text; pages without a host form a site of their own.
    """
    weight = F.when(F.col("path").rlike("/(article|main)([./]|$)"), ARTICLE_WEIGHT).otherwise(1)
    poor = (
        repeated_content(pages)
        .where((F.col("n_pages") >= LEAST_PAGES) & (weight * F.col("importance") < LEAST_IMPORTANCE))
        .groupBy("host").agg(F.collect_set("content").alias("poor"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)).cast("array<long>")))
    )

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            texts = [_main_text(page or "", set(poor or ())) for page, poor in zip(batch["html"].to_pylist(), batch["poor"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(np.fromiter(map(len, texts), np.int64, len(texts)))],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html", _host().alias("host"), F.pmod(F.xxhash64("page_id"), F.lit(HOST_PARTS)).alias("part")).join(poor, ["host", "part"], "left").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
