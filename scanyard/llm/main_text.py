"""The main text of web pages: the stretch of a page in which words outweigh tags.

A page is a sequence of words and tags.  Words score positive and tags negative, and the best
scoring contiguous stretch, found in one linear scan, is the article.  How much a tag costs is
learned from pages whose own markup names the article: tags common inside articles are cheap,
tags common around them are dear.  Menus, forms, comments and the like are left out wherever
they stand, since an article may contain them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.llm.texts import map_texts

SAMPLE_PAGES = 2000
LEAST_COST, MOST_COST, NEW_TAG_COST = 0.05, 8.0, 1.0

# Elements whose text is never read.
UNREAD = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "object", "svg", "canvas"}
# Elements and roles that surround the article or interrupt it.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head", "fieldset"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "menu", "menubar", "dialog",
         "alert", "alertdialog"}
# Words in class names and ids that mark such parts.
NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "aside", "banner", "breadcrumb",
         "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "discussion", "disqus", "footer",
         "form", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted", "promotion", "reactions",
         "recommended", "related", "replies", "reply", "respond", "responses", "search", "share", "sharing",
         "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "br"}
# An opening tag of these ends an open element of the same group.
REOPENED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}

_PARTS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<close2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<rest2>[^>]*)>", re.DOTALL)
_NAMED = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _stands_apart(tag: str, rest: str) -> bool:
    """Whether an element is no part of an article's text, by its tag, role, class or id."""
    if tag in AROUND:
        return True
    for name, value in _NAMED.findall(rest) if rest else ():
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true" \
                or name == "style" and re.search(r"display\s*:\s*none", value, re.I) \
                or name == "role" and value.lower() in ROLES \
                or name in ("class", "id") and tag != "body" and NAMES & {w.lower() for w in _WORDS.findall(value)}:
            return True
    return False


def page_parts(page: str):
    """The page as ``(text, tag, in_article, apart)`` in page order; each part has a text or a tag.

    ``tag`` is the tag's name, with a slash in front if it closes.  ``apart`` marks what can't be
    article text.
    """
    open_tags: list[tuple[str, bool, bool]] = []  # name, in article, apart
    opened: Counter = Counter()  # how many of them have each name

    def close(first: int) -> None:
        opened.subtract(name for name, _, _ in open_tags[first:])
        del open_tags[first:]

    at, last = 0, page.rfind(">") + 1  # no tag ends after the last ">", so none is looked for there
    while match := _PARTS.search(page, at, last):
        _, article, apart = open_tags[-1] if open_tags else ("", False, False)
        if match.start() > at:
            yield page[at:match.start()], None, article, apart
        at = match.end()
        if page.startswith("<!--", match.start()) and not match[0].endswith("-->"):
            at = len(page)  # a comment that never ends
        tag = (match["tag"] or match["tag2"] or "").lower()
        if not tag:
            continue
        if match["close"] or match["close2"]:
            if opened[tag]:
                close(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag))
            yield None, "/" + tag, article, apart
            continue
        ends = REOPENED.get(tag, set()) | (set() if tag in INLINE else {"p"})
        for i in range(len(open_tags) - 1, -1, -1) if any(opened[name] for name in ends) else ():
            if open_tags[i][0] in ends:
                close(i)
                break
            if open_tags[i][0] not in INLINE and open_tags[i][0] != "p":
                break
        _, article, apart = open_tags[-1] if open_tags else ("", False, False)
        rest = match["rest"] or match["rest2"] or ""
        article = article or tag in ("article", "main")
        apart = apart or _stands_apart(tag, rest)
        yield None, tag, article, apart
        if tag in UNREAD:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif tag not in EMPTY and not rest.endswith("/"):
            open_tags.append((tag, article, apart))
            opened[tag] += 1
    comment = page.find("<!--", at)
    if at < (end := len(page) if comment < 0 else comment):
        _, article, apart = open_tags[-1] if open_tags else ("", False, False)
        yield page[at:end], None, article, apart


def learn_tag_costs(pages: DataFrame, row_id: str = "page_id") -> dict[str, float]:
    """What each tag costs, from a hash-drawn sample of at most ``SAMPLE_PAGES`` labelled pages.

    Labelled pages mark their article with an ``article`` or ``main`` element.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select(
        F.col(row_id).alias("_id"), F.xxhash64("html").alias("_draw"), "html")
    # Ids and hashes alone are sorted; the drawn pages stay where they are read.
    chosen = labelled.groupBy("_draw").agg(F.min("_id").alias("_id")).orderBy("_draw").limit(SAMPLE_PAGES)
    drawn = labelled.join(F.broadcast(chosen), ["_draw", "_id"]).select("html")

    def count(batches):
        for batch in batches:
            seen = Counter((tag, article and not apart) for page in batch["html"]
                           for _, tag, article, apart in page_parts(page) if tag)
            yield batch.head(0).assign(tag=[], inside=[], n=[])[["tag", "inside", "n"]] if not seen else \
                batch.__class__([(t, i, n) for (t, i), n in seen.items()], columns=["tag", "inside", "n"])

    # One row per tag name: bounded by the sample.
    rows = drawn.mapInPandas(count, "tag string, inside boolean, n long") \
        .groupBy("tag").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                            F.sum("n").alias("n")).collect()
    return {r["tag"]: min(MOST_COST, max(LEAST_COST, math.log((r["n"] - r["inside"] + 1) / (r["inside"] + 1)) * 2))
            for r in rows}


def main_text(page: str | None, cost: dict[str, float]) -> str:
    """The article's blocks, one per line; empty if the page has no text of its own."""
    if not page:
        return ""
    parts = list(page_parts(page))
    named = any(article and text for text, _, article, _ in parts)
    best = score = 0.0
    begin, span = 0, (0, 0)
    for i, (text, tag, article, apart) in enumerate(parts):
        if tag:
            # Parts that are left out anyway don't tear an article in two, nor do the tags inside
            # an article that the page names.
            if not apart and tag.lstrip("/") not in UNREAD:
                score -= LEAST_COST if article else cost.get(tag, NEW_TAG_COST)
        elif not apart:
            # Where the page names its article, words elsewhere speak against their place.
            score += len(text.split()) * (1 if article or not named else -1)
        if score <= 0:
            score, begin = 0.0, i + 1
        elif score > best:
            best, span = score, (begin, i + 1)
    blocks, current = [], []
    for text, tag, _, apart in parts[span[0]:span[1]]:
        if tag:
            if tag.lstrip("/") not in INLINE:
                blocks.append(current)
                current = []
            elif tag == "br":
                current.append(" ")
        elif not apart:
            current.append(text)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, current])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, cost: dict[str, float]) -> DataFrame:
    """Replace ``html`` by the ``main_text`` of the whole page; a null page has an empty one."""
    def start():
        return lambda found: [[main_text(page, cost) for page in found]]

    return map_texts(pages, "main_text string", start, column="html")
