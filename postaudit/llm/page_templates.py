"""Main text of web pages, by deducing each site's template.

Pages of one host come from one template. Elements and lines of text that occur
equally often on every page of the host (the same occurrence vector) form an
equivalence class. The classes nest as their elements do: a line in one class with
an element around it stands in that element on every page, so it is template. All
other lines of the article are its slots. Occurrence vectors are compared by an
order-free fingerprint, so a host with a third of all pages is summed up map-side
and never gathered in one task.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import saved, ship_package, without
from postaudit.llm.url_rules import host_of

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # Only after an equals sign does a quote open a value; elsewhere it is part of the tag like any other character.
    r"|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
ROLE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements of page parts that are not article text, and words in the class, id or role names of such parts.
ASIDE_TAGS = set("nav header footer aside form head menu dialog select button iframe object".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header login masthead menu nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that begin so tell what a page has or lacks, as in has-sidebar.
LAYOUT_WORDS = set("has is no with without".split())


#: Number of what is around a page's outermost elements.
ROOT = 0
#: A template shows on pages with this many different stories or more.
FEWEST = 5


@lru_cache(4096)
def label_of(name: str, attributes: str) -> str:
    """Element name with its class, id and role names, all numbers in them alike."""
    if name in ("html", "body"):
        return name
    return " ".join([name, *sorted({re.sub("[0-9]+", "0", w) for r in ROLE.findall(attributes) for w in " ".join(r).lower().split()})])


@lru_cache(4096)
def is_aside(label: str, in_article: bool) -> bool:
    name, *roles = label.split(" ")
    if name in ("html", "body", "main", "article"):
        return False
    # An article's own header holds its title.
    own = {"header"} if in_article else set()
    if name in ASIDE_TAGS - own:
        return True
    parts = (re.split("[-_]+", r) for r in roles)
    return any(p[0] not in LAYOUT_WORDS and not (ASIDE_WORDS - own).isdisjoint(p) for p in parts)


@lru_cache(65536)
def inner_id(outer: int, label: str) -> int:
    """Number of an element or line by its label or text and the element around it."""
    return int.from_bytes(hashlib.blake2b(f"{outer} {label}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def read_page(page: str, spared: frozenset[int] = frozenset()) -> tuple[list[tuple[int, str]], list[tuple[int, int]]]:
    """Lines of the page's article as ``(element, text)``, and all elements as ``(element, element around it)``.

    Scripts, styles, titles, comments and asides are left out. A closing tag also
    closes what was left open inside its element, and a new block closes an open
    paragraph. Where article and main elements hold most of the text, they and the
    first-level headings are the article, else all text is.

    An aside that holds the article is none: the page is read again with its position
    in ``spared``. That is one around an article or main element with more text than
    the page shows, or, if the page has no such element and shows nothing, the form or
    named element with the most text.
    """
    elements = [(ROOT, ROOT)]
    # Name, number, position of the innermost aside around it, part of the page, position of an article inside that aside.
    stack: list[tuple[str, int, int, str, int]] = [("", ROOT, 0, "rest", 0)]
    # How many elements of each name are open, and where in the stack the blocks are.
    opened: Counter[str] = Counter()
    blocks: list[int] = []
    asides: dict[int, tuple[int, bool]] = {0: (0, True)}
    unseen: Counter[tuple[int, int]] = Counter()
    plain = True
    lines: list[tuple[int, str, str]] = []
    words: list[str] = []
    first = (ROOT, "rest")
    at = 0

    def end_line() -> None:
        if words and (text := " ".join(html.unescape("".join(words)).split())):
            lines.append((*first, text))
        words.clear()

    def close() -> str:
        name = stack.pop()[0]
        opened[name] -= 1
        if blocks and blocks[-1] == len(stack):
            blocks.pop()
        return name

    def add(text: str) -> None:
        nonlocal first
        _, element, aside, part, article = stack[-1]
        if aside:
            unseen[article, aside] += len(text.strip())
            return
        if not words:
            first = element, part
        words.append(text)

    for m in TOKEN.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if not (name := m[3]):
            continue
        name = name.lower()
        if name in BLOCKS:
            end_line()
        elif name == "br" and words:
            words.append(" ")
        if not m[2]:
            if name in BLOCKS and blocks and stack[blocks[-1]][0] == "p":
                while close() != "p":
                    pass
            _, outer, aside, part, article = stack[-1]
            label = label_of(name, m[4]) if m[4] else name
            here = len(elements)
            elements.append((inner_id(outer, label), outer))
            if name in VOID:
                continue
            if name in ("article", "main"):
                plain = False
                # What is hidden inside an article, such as its comments, does not hold the article.
                article = here if aside and part != "article" else article
                part = name if part != "article" else part
            elif name == "h1" and part == "rest":
                part = "title"
            if here not in spared and is_aside(label, part in ("article", "main")):
                asides[here] = aside, asides[aside][1] and (name == "form" or name not in ASIDE_TAGS)
                aside, article = here, 0
            opened[name] += 1
            if name in BLOCKS:
                blocks.append(len(stack))
            stack.append((name, elements[-1][0], aside, part, article))
        elif opened[name]:
            while close() != name:
                pass
    add(page[at:])
    end_line()
    size = Counter()
    for _, part, text in lines:
        size[part] += len(text)
    shown = size.total()
    for (article, aside), n in unseen.most_common():
        if n > shown and (article or (plain and not shown and asides[aside][1])):
            holders = set(spared)
            while aside:
                holders.add(aside)
                aside = asides[aside][0]
            return read_page(page, frozenset(holders))
    whole = size["article"] + size["main"] < size["rest"]
    return [(element, text) for element, part, text in lines if whole or part != "rest"], elements


def main_text(page: str, template: set[int]) -> str:
    """Lines of the page's article that are not in ``template``; all of them if nothing else is left."""
    lines, _ = read_page(page)
    slots = [text for element, text in lines if inner_id(element, "=" + text) not in template]
    return "\n".join(slots or [text for _, text in lines])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)`` from ``pages(host, page_hash, html)``: the numbers of each host's template lines.

    A template line stands on half of the host's pages and beside half of its stories, of which there are
    ``FEWEST`` or more; so many copies of one page have none of their text taken away. A page's story is told
    by its longest line. Stories are counted by a bit each of a 63-bit map, so the counts of both sides stop there.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            # Fingerprint of the pages' hashes and counts, number of pages, map of stories.
            table: dict[tuple[str, int, int, bool], list[int]] = {}
            for host, key, page in zip(rows["host"], rows["page_hash"], rows["html"], strict=True):
                lines, elements = read_page(page)
                story = 1 << inner_id(0, max((text for _, text in lines), key=lambda t: (len(t), t), default="")) % 63
                found = Counter((*e, False) for e in elements)
                found.update((inner_id(element, "=" + text), element, True) for element, text in lines)
                for token, n in found.items():
                    t = table.setdefault((host, *token), [0, 0, 0])
                    t[0] ^= (key * (2 * n + 1)) & 0x7FFFFFFFFFFFFFFF
                    t[1] += 1
                    t[2] |= story
            yield pd.DataFrame([(*k, *v) for k, v in table.items()], columns=["host", "token", "outer", "line", "vector", "pages", "stories"])

    def nest(tokens: pd.DataFrame) -> pd.DataFrame:
        classes = list(zip(tokens["vector"], tokens["pages"], strict=True))
        around = {t: (o, c) for t, o, c, line in zip(tokens["token"], tokens["outer"], classes, tokens["line"], strict=True) if not line}
        template = []
        for token, outer, own, line in zip(tokens["token"], tokens["outer"], classes, tokens["line"], strict=True):
            while line and outer in around:
                above, its = around[outer]
                if its == own:
                    template.append(token)
                    break
                if above == outer:
                    break
                outer = above
        return pd.DataFrame({"host": tokens["host"].iloc[:1], "template": [template]})

    tokens = (
        pages.select("host", "page_hash", "html")
        .mapInPandas(tally, "host string, token long, outer long, line boolean, vector long, pages long, stories long")
        .groupBy("host", "token", "outer", "line")
        .agg(F.bit_xor("vector").alias("vector"), F.sum("pages").alias("pages"), F.bit_count(F.bit_or("stories")).alias("stories"))
        .where(F.col("stories") >= FEWEST)
    )
    # Every page has the root, so its counts are those of the host. What half of the pages share is few tokens a host.
    root = tokens.where(F.col("token") == ROOT).select("host", F.col("pages").alias("all_pages"), F.col("stories").alias("all_stories"))
    common = tokens.join(root, "host").where("pages * 2 >= all_pages and stories * 2 >= all_stories")
    return common.select("host", "token", "outer", "line", "vector", "pages").groupBy("host").applyInPandas(nest, "host string, template array<long>")


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: article blocks in page order, one per line, without the site's template.

    Null html and pages without article text give an empty string. Pages without a
    host share one template. Whole pages are read; repeated rows are kept; a column
    called main_text is replaced.
    """
    ship_package(pages.sparkSession)
    rows = without(pages, "main_text").select(
        F.struct("*").alias("row"), host_of(F.coalesce(F.col(url), F.lit(""))).alias("host"),
        F.xxhash64(page_id, page).alias("page_hash"), F.coalesce(F.col(page), F.lit("")).alias("html"),
    )
    # One short row per host with a template; read back from files, so Spark broadcasts it only if it is small.
    templates = saved(deduce_templates(rows), "page-templates")

    @F.pandas_udf("string")
    def text_of(page: pd.Series, template: pd.Series) -> pd.Series:
        known = (set() if t is None else set(t.tolist()) for t in template)
        return pd.Series([main_text(p, t) for p, t in zip(page, known, strict=True)], dtype=object)

    return rows.join(templates, "host", "left").select("row.*", text_of("html", "template").alias("main_text"))
