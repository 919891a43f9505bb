"""Extract the main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^<>]*(?:>|\Z)""", re.S)
WORD = re.compile(r"[a-z]+")
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
SENTENCE = re.compile(r"\w\W*\s.*[.!?…]|[。！？]")
UNSEEN = re.compile(r"display\s*:\s*none")

#: Elements whose text is not shown or never part of an article.
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "textarea", "title", "math", "object"}
AROUND = {"nav", "footer", "aside", "form", "head", "select", "button", "menu", "dialog"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose start ends an open paragraph, and those whose start ends open siblings, if no element of BOUNDS lies between.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption",
          "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
          "summary", "table", "ul"}
ROWS = {"tr", "td", "th"}
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": ROWS,
        "thead": ROWS | {"thead", "tbody", "tfoot"}, "tbody": ROWS | {"thead", "tbody", "tfoot"}, "tfoot": ROWS | {"thead", "tbody", "tfoot"}}
BOUNDS = {"ul", "ol", "dl", "menu", "table", "td", "th", "caption", "button", "select"}
#: Words in an element's class, id or role that mark reader comments, and those that mark other surroundings.
COMMENTS = {"comment", "comments", "disqus", "replies", "respond"}
SURROUNDINGS = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie", "cookies",
                "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
                "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                "toolbar", "widget"}
CONTENT = {"article", "body", "content", "entry", "main", "post", "story", "text"}


def _surrounds(name: str, attributes: str, in_article: bool) -> str:
    """Why an element is no part of the article: ``comments``, ``around`` or nothing."""
    if name in AROUND or name == "header" and not in_article:
        return "around"
    if not attributes or name in ("html", "body", "main"):
        return ""
    given = {key.lower(): value.lower() for key, value in reversed(ATTRIBUTE.findall(attributes))}
    names = [set(WORD.findall(name)) for key in ("class", "id", "role") for name in given.get(key, "").split()]
    if any(words & COMMENTS for words in names):
        return "comments"
    hidden = "hidden" in given or UNSEEN.search(given.get("style", ""))
    # Beside a name of its own for the content, "has-sidebar" and the like tell of what the element holds or stands by.
    content = any(words & CONTENT and not words & SURROUNDINGS - {"header"} for words in names)
    return "around" if any(words & SURROUNDINGS for words in names) and not content or hidden else ""


class _Open:
    """The open elements of a page, where end tags may be left out."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.counts: Counter[str] = Counter()

    def _cut(self, size: int) -> None:
        self.counts.subtract(self.names[size:])
        del self.names[size:]

    def start(self, name: str) -> None:
        """End the elements that the start of ``name`` ends, and open it."""
        for ended in (ENDS.get(name, ()), ("p",) if name in ENDS_P else ()):
            if any(self.counts[x] > 0 for x in ended):
                at, found = len(self.names), None
                while at and (self.names[at - 1] in ended or self.names[at - 1] not in BOUNDS):
                    at -= 1
                    found = at if self.names[at] in ended else found
                if found is not None:
                    self._cut(found)
        if name not in VOID:
            self.names.append(name)
            self.counts[name] += 1

    def end(self, name: str) -> None:
        """Close the last open ``name`` and all in it."""
        if self.counts[name] > 0:
            at = len(self.names) - 1
            while self.names[at] != name:
                at -= 1
            self._cut(at)


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The page's blocks without surroundings: text, length outside links, and whether an article holds it."""
    lines, parts, at, plain = [], [], 0, 0
    skipped, why, depth, article, link, opened = "", "", 0, 0, 0, _Open()

    def end_line() -> None:
        nonlocal plain
        if text := " ".join(html.unescape("".join(parts)).split()):
            lines.append((text, plain, article > 0))
        parts.clear()
        plain = 0

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else None]
        if text and not skipped:
            parts.append(text)
            plain += 0 if link else len(text.strip())
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in RAW and not closing:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        before = len(opened.names)
        if closing:
            opened.end(name)
        else:
            opened.start(name)
        if skipped and name in ("article", "main") and not closing and why == "around" and not _surrounds(name, tag[3], False):
            skipped = ""
        if skipped:
            # The skipped element is the one at ``depth``; a start tag that ended it stands in its place or before it.
            size = len(opened.names) - (not closing and name not in VOID)
            if size >= depth:
                continue
            whole = closing and size == depth - 1 and name == skipped and before >= depth
            skipped = ""
            if whole:
                continue
        if name in INLINE:
            parts.append(" " if name == "br" else "")
            link = 0 if closing else 1 if name == "a" else link
        else:
            end_line()
            link = 0
        if not closing and name not in VOID and (why := _surrounds(name, tag[3], article > 0)):
            end_line()
            skipped, depth = name, len(opened.names)
        elif name in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
    end_line()
    return lines


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The main text of one page, one line for each block.

    Text lengths are summed over windows of ``window`` lines. Text starts where
    the sum surges to ``surge`` characters outside links and ends where it dives
    to nothing; lines between that are wholly links belong to it. If no text
    surges, the longest one that holds a sentence is taken. An article element fixes these points by itself: all lines from
    its first to its last are kept.
    """
    lines = page_lines(page or "")
    if any(inside for *_, inside in lines):
        return "\n".join(text for text, _, inside in lines if inside)
    sums = [sum(n for _, n, _ in lines[i:i + window]) for i in range(len(lines))]
    texts, i = [], 0
    while i < len(lines):
        if not lines[i][1]:
            i += 1
            continue
        end = i
        while end < len(lines) and sums[end]:
            end += 1
        last = max(k for k in range(i, end) if lines[k][1])
        texts.append((max(sums[i:end]), [text for text, *_ in lines[i:last + 1]]))
        i = end
    kept = [text for most, text in texts if most >= surge]
    if not kept:
        kept = [text for _, text in sorted(texts, key=lambda x: -x[0]) if any(SENTENCE.search(line) for line in text)][:1]
    return "\n".join(line for text in kept for line in text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, one row for each input row.

    White space inside a block becomes one space and character references are
    decoded. A null or empty page, or one without main text, gives an empty text.
    Cut-off pages are read to their end; other columns are ignored.
    """
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
