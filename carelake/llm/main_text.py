"""Find the article in a web page by how much text its elements hold per tag.

Each element gets a composite text density: characters per tag, lowered where the text stands in links. The part of the page whose children's densities add up to the
most is the article. Its thinnest element on the way up to the body sets a threshold, and
every other branch that reaches it adds its own best part, so that an article in several
sections stays whole. Where the best part lies in an <article> or <main>, that element is
the article.
"""

from __future__ import annotations

import html
import math
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import text_or_empty
from carelake.session import ship_package

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
                 r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
# Elements whose content is never parsed as tags.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that never belong to an article, by tag and role; by class or id only if they do not hold most of the text.
DROPPED = RAW | {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "svg", "object"}
DROPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "form"}
DROPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|gdpr|notice|"
    r"popup|modal|newsletter|subscribe|sidebar|side-bar|widget|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"masthead|site-header|page-header|share|sharing|social|related|comments?|respond|disqus|reviews?|login|search)"
    r"(?:$|[\s_-])", re.I)
# Words that say nothing about content, as in "comment-list": a name made of these and dropped names is an extra for sure.
PLAIN_NAMES = re.compile(
    r"(?:list|section|box|area|wrap(?:per)?|container|content|inner|outer|posts?|articles?|stories|links?|buttons?|slot|"
    r"block|unit|bar|thread|form|signup|items?|icons?|top|bottom|left|right|media|site|page|\d+)", re.I)
RAW_END = {tag: re.compile(f"</{tag}[^>]*(?:>|$)", re.I) for tag in RAW}
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)


def _is_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body") or not attributes.strip():
        return False
    return any(name.lower() == "hidden" or name.lower() == "role" and "".join(values).lower() in DROPPED_ROLES
               for name, *values in ATTRIBUTE.findall(attributes))


def _suspicion(tag: str, attributes: str) -> int:
    """2 for an element whose class or id is the name of an extra, 1 if it only holds such a word, else 0."""
    if tag in ("html", "body"):
        return 0
    names = [n for name, *values in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id")
             for n in "".join(values).split() if DROPPED_NAMES.search(n)]
    sure = any(all(PLAIN_NAMES.fullmatch(part) or DROPPED_NAMES.search(part) for part in re.split("[_-]+", n) if part)
               for n in names)
    return 2 if sure else int(bool(names))


class Page:
    """The elements of a page in document order, and its text in runs that belong to them."""

    def __init__(self, source: str):
        self.tags, self.parents = ["body"], [0]
        self.runs: list[tuple[int, str | None]] = []  # (element, text); None ends a block
        self.suspects: dict[int, int] = {}  # element: how sure its name makes it an extra
        self._read(source)
        if self.suspects:
            self._drop_suspects()

    def _read(self, source: str) -> None:
        stack, dropped, at, articles = [0], None, 0, 0
        while True:
            m = TAG.search(source, at)
            if dropped is None:
                text = source[at:m.start() if m else len(source)]
                if text:
                    self.runs.append((stack[-1], text))
            if not m:
                return
            at = m.end()
            tag = (m[2] or m[5] or "").lower()
            if not tag:
                continue
            if m[1] or m[4]:  # an end tag closes all that is open inside its element
                k = next((k for k in range(len(stack) - 1, 0, -1) if self.tags[stack[k]] == tag), 0)
                if k:
                    articles -= sum(self.tags[i] in ("article", "main") for i in stack[k:])
                    del stack[k:]
                    if dropped is not None and k <= dropped:
                        dropped = None
                if dropped is None and tag not in INLINE:
                    self.runs.append((stack[-1], None))
                continue
            attributes = m[3] or m[6] or ""
            if tag in RAW:
                end = RAW_END[tag].search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag not in INLINE:
                if dropped is None:
                    self.runs.append((stack[-1], None))
                if self.tags[stack[-1]] == "p" or tag == "p" and "p" in (self.tags[i] for i in stack[-4:]):
                    k = max(k for k in range(len(stack)) if self.tags[stack[k]] == "p")
                    if tag != "br" and (dropped is None or k > dropped):
                        del stack[k:]  # a paragraph ends where the next block begins
            if tag in VOID or attributes.endswith("/"):
                self._add(tag, stack[-1], dropped is None)
                continue
            if dropped is None and _is_dropped(tag, attributes, articles > 0):
                dropped = len(stack)
            articles += tag in ("article", "main")
            stack.append(self._add(tag, stack[-1], True))
            if dropped is None and attributes.strip() and (sure := _suspicion(tag, attributes)):
                self.suspects[stack[-1]] = sure

    def _add(self, tag: str, parent: int, wanted: bool) -> int:
        if wanted:
            self.tags.append(tag)
            self.parents.append(parent)
        return len(self.tags) - 1

    def _drop_suspects(self) -> None:
        """Drop what stands in elements with a suspect name, unless they hold most of the text outside links.

        On a page with <article> or <main>, only elements around or inside one are spared: a long
        advertisement beside a short article goes. Inside one, a name that only holds a suspect word,
        such as "related-work", counts only if most of the text stands in links.
        """
        n = len(self.tags)
        chars, links, linked, dropped = [0] * n, [0] * n, [False] * n, [False] * n
        for i in range(1, n):
            linked[i] = self.tags[i] == "a" or linked[self.parents[i]]
        for i, text in self.runs:
            (links if linked[i] else chars)[i] += len(text.strip()) if text else 0
        marked = [tag in ("article", "main") for tag in self.tags]
        around = marked[:]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            links[self.parents[i]] += links[i]
            around[self.parents[i]] |= around[i]
        for i in range(1, n):
            marked[i] |= marked[self.parents[i]]
            spared = 2 * chars[i] > chars[0] and (around[i] or marked[i] or not around[0])
            extra = self.suspects.get(i, 0) > (marked[i] and links[i] <= chars[i])
            dropped[i] = dropped[self.parents[i]] or extra and not spared
        self.runs = [run for run in self.runs if not dropped[run[0]]]

    def article(self) -> list[int]:
        """The elements that hold the article."""
        n = len(self.tags)
        chars, tags, link_chars, link_tags = [0] * n, [1] * n, [0] * n, [0] * n
        for i, text in self.runs:
            chars[i] += len(text.strip()) if text else 0
        for i in range(n - 1, 0, -1):  # children come after their parents
            if self.tags[i] == "a":
                link_chars[i], link_tags[i] = chars[i], 1
            for total in (chars, tags, link_chars, link_tags):
                total[self.parents[i]] += total[i]
        share = link_chars[0] / max(1, chars[0])

        def density(i: int) -> float:
            if not chars[i]:
                return 0.0
            c, linked = chars[i], max(1, link_chars[i])
            base = math.log(c / max(1, c - link_chars[i]) * link_chars[i] + share * c + math.e)
            return c / tags[i] * math.log(max(1.0, c / linked * tags[i] / max(1, link_tags[i]))) / max(1.0, math.log(base + 1))

        dense, sums = [density(i) for i in range(n)], [0.0] * n
        for i in range(1, n):
            sums[self.parents[i]] += dense[i]
        top = list(range(n))  # per element, the block inside it with the largest sum
        for i in range(n - 1, 0, -1):
            k = self.parents[i]
            if self.tags[i] not in INLINE and (sums[top[i]], -top[i]) > (sums[top[k]], -top[k]):
                top[k] = top[i]
        i = marked = top[0]
        while marked and self.tags[marked] not in ("article", "main"):
            marked = self.parents[marked]
        if marked:
            return [marked]
        least = dense[i]
        while i:
            i = self.parents[i]
            least = min(least, dense[i])
        passes = [True] + [False] * (n - 1)
        for i in range(1, n):
            passes[i] = passes[self.parents[i]] and chars[i] > 0 and dense[i] >= least and self.tags[i] not in INLINE
        return sorted({top[i] for i in range(n) if passes[i]})

    def text(self, roots: list[int]) -> str:
        inside, blocks, block = [False] * len(self.tags), [], []
        for i in roots:
            inside[i] = True
        for i in range(1, len(self.tags)):
            inside[i] = inside[i] or inside[self.parents[i]]
        for i, text in [*self.runs, (0, None)]:
            if text is None:
                blocks += html.unescape("".join(block)).split()
                block = []
            elif inside[i]:
                block.append(text)
        return " ".join(blocks)


def main_text(source: str | None) -> str:
    """The article of a page as plain text, its blocks joined by blanks; empty if there is none."""
    page = Page(source or "")
    return page.text(page.article())


def _texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` with the article of each whole ``html``; a NULL or empty page gives an empty text."""
    ship_package(pages.sparkSession)
    return pages.withColumn(name, F.pandas_udf(_texts, "string")(text_or_empty("html")))


def main_text_report(spark: SparkSession, root: str) -> DataFrame:
    """Every page's article and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
