"""Main text of web pages: page furniture goes by its markup, and by recurring on many pages of its host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiframe.session import materialize

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is text, not markup.
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "template"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
# Elements that flow inside a line of text.
INLINE = frozenset((
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"))
# Elements and class, id or role names that mark page furniture.
FURNITURE = frozenset(("nav", "footer", "aside", "button", "select", "dialog", "menu", "head", "svg", "object", "canvas"))
FURNITURE_NAMES = frozenset((
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "footer", "form", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "related", "replies", "reply", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget", "widgets"))
# Words that only tell what such a part looks like or where it stands, as in ad-container or main-navigation.
NEUTRAL_NAMES = frozenset((
    "area", "articles", "bar", "body", "bottom", "box", "buttons", "container", "content", "inner", "items", "left", "links", "list", "main", "outer", "panel",
    "posts", "primary", "right", "secondary", "signup", "site", "slot", "stories", "text", "top", "unit", "wrap", "wrapper"))
# Elements that hold the page whatever their names say.
CONTENT = frozenset(("html", "body", "main"))
# Parts of an article that may well be the same in many articles.
RECURRING = frozenset(("h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "tr", "dt", "dd", "caption", "figcaption"))


def _named_furniture(tag: str, attributes: str) -> bool:
    """Whether a name marks furniture, as ``sidebar`` and ``ad-container`` do but ``has-sidebar`` does not."""
    if tag in CONTENT or not attributes:
        return False
    names = " ".join("".join(found) for found in NAMES.findall(attributes)).lower().split()
    parts = [set(filter(None, re.split(r"[-_]+", name))) for name in names]
    return any(part & FURNITURE_NAMES and part <= FURNITURE_NAMES | NEUTRAL_NAMES for part in parts)


def _without_furniture(blocks: list[list], named: set[int], forms: set[int], articles: set[int]) -> list[list]:
    """Blocks outside elements that are furniture by their names, and outside forms, but never without the main text.

    Some sites wrap whole pages in a form, or the article in an element with a
    misleading name. So if what is left is less than a third of the longest article
    or form that would go, the names of the elements around that one don't count.
    An article that is named like furniture itself counts only if nothing is left.
    """
    def size(chosen: list[list]) -> int:
        return sum(len(block[0]) for block in chosen)

    hiding = named | forms
    left = [block for block in blocks if hiding.isdisjoint(block[1])]
    best, around = 3 * size(left), None
    for number in (articles | forms) - (named if left else set()):
        inside = [block for block in blocks if number in block[1]]
        outer = set(inside[0][1][:inside[0][1].index(number) + 1]) if inside else set()
        # What lies in a comment or a sidebar within that part stays hidden.
        inside = [block for block in inside if (hiding - outer).isdisjoint(block[1])]
        if size(inside) > best:
            best, around = size(inside), outer
    if around is None:
        return left
    return [block for block in blocks if (hiding - around).isdisjoint(block[1])]


def page_blocks(html: str | None) -> list[dict]:
    """Blocks of running text in page order, each with the hashes of the elements around it.

    An element's hash covers its tag and all text below it that is not
    furniture. If an article element is left, only text inside articles counts.
    Headings, list items and table cells of an article get no hash, as they may
    recur. A line keeps what stands before and after an advert or a share link
    within it. Unclosed and stray tags are tolerated, and character references
    are decoded.
    """
    html = html or ""
    blocks: list[list] = []  # text, element numbers around it, inside an article
    tags: list[str] = []
    named: set[int] = set()  # elements that are furniture by their names
    stack: list[tuple[str, bool, bool, int]] = []  # tag, furniture, in an article, element number
    piece: list[str] = []
    muted: list = []  # of a named element within a line: its tag, how many of them are open, elements open around it

    def flush() -> None:
        words = " ".join(unescape("".join(piece)).split())
        piece.clear()
        if words:
            blocks.append([words, [entry[3] for entry in stack], bool(stack) and stack[-1][2]])

    at, end = 0, len(html)
    while at < end:
        token = TOKEN.search(html, at)
        hidden = bool(muted) or (bool(stack) and stack[-1][1])
        if not hidden:
            piece.append(html[at:token.start() if token else end])
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.group(1), (token.group(2) or "").lower(), token.group(3)
        if not tag:
            continue
        if tag in INLINE:
            if muted and tag == muted[0]:
                muted[1] += -1 if closing else 1
                if not muted[1]:
                    muted = []
            elif tag == "br" and not hidden:
                piece.append(" ")
            elif not hidden and not closing and tag not in VOID and _named_furniture(tag, attributes):
                muted = [tag, 1, len(stack)]
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                if muted and depth < muted[2]:
                    muted = []  # it was never closed
                if not (stack[-1][1] or muted):
                    flush()
                del stack[depth:]
            continue
        if tag == "article":
            muted = []
        if not (muted or (stack and stack[-1][1])):
            flush()
        if tag in ("p", "li") and stack and stack[-1][0] == tag:
            stack.pop()
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not attributes.endswith("/"):
            in_article = tag == "article" or (bool(stack) and stack[-1][2])
            hidden = (bool(stack) and stack[-1][1]) or tag in FURNITURE or (tag == "header" and not in_article)
            if _named_furniture(tag, attributes):
                named.add(len(tags))
            stack.append((tag, hidden, in_article, len(tags)))
            tags.append(tag)
    flush()
    numbers = {name: {n for n, tag in enumerate(tags) if tag == name} for name in ("form", "article")}
    blocks = _without_furniture(blocks, named, numbers["form"], numbers["article"])
    digests = [blake2b(tag.encode(), digest_size=8) for tag in tags]
    for text, around, _ in blocks:
        for number in around:
            digests[number].update(text.encode("utf-8", "replace") + b"\n")
    if any(block[2] for block in blocks):
        blocks = [block for block in blocks if block[2]]
    hashes = [int.from_bytes(d.digest(), "little", signed=True) for d in digests]
    return [{"text": text, "elements": [hashes[n] for n in around if not (in_article and tags[n] in RECURRING)]} for text, around, in_article in blocks]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(blocks=batch.pop("html").map(page_blocks))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", row_id: str = "page_id",
                      least_pages: int = 10, least_share: float = 0.5, many_pages: int = 50) -> DataFrame:
    """One row per page: its id, ``url`` and ``text``.

    Menus, adverts, forms and the like are left out by their markup. What is
    left of the site's template is found by its recurrence: an element is deleted
    whose subtree appears unchanged on at least ``least_pages`` pages of its host
    that are also ``least_share`` of the host's pages or ``many_pages``. Pages
    with equal text count once, so copies of a page keep it. White space inside a
    block becomes one space, and blocks are joined by an empty line. Null and
    empty pages give an empty text; pages without a URL count as one host, and
    repeated rows are kept.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    rows = pages.select(F.col(row_id).alias("id"), F.col(url).alias("url"), host.alias("host"), F.monotonically_increasing_id().alias("row"), F.col(html).alias("html"))
    kind = pages.schema[row_id].dataType.simpleString()
    parsed = rows.mapInPandas(_parse, f"id {kind}, url string, host string, row long, blocks array<struct<text:string,elements:array<long>>>")
    parsed = materialize(parsed, "page-blocks")

    page = F.xxhash64(F.transform("blocks", lambda b: b["text"])).alias("page")
    elements = parsed.select("row", "host", page, F.explode(F.array_distinct(F.flatten("blocks.elements"))).alias("element"))
    sizes = parsed.select("host", page).groupBy("host").agg(F.countDistinct("page").alias("pages"))
    recurring = elements.groupBy("host", "element").agg(F.countDistinct("page").alias("seen")).where(F.col("seen") >= least_pages)
    enough = (F.col("seen") >= many_pages) | (F.col("seen") >= least_share * F.col("pages"))
    recurring = materialize(recurring.join(sizes, "host").where(enough).select("host", "element"), "site-templates")
    deleted = elements.join(recurring, ["host", "element"]).groupBy("row").agg(F.collect_set("element").alias("deleted"))
    # Written first, so that Spark knows its size and leaves the texts in place where it is small.
    deleted = materialize(deleted, "deleted-elements")

    left = parsed.join(deleted, "row", "left")
    kept = F.filter("blocks", lambda b: F.col("deleted").isNull() | ~F.arrays_overlap(b["elements"], F.col("deleted")))
    return left.select(F.col("id").alias(row_id), "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))
