"""Main text of web pages by template deduction.

Pages of one host share a template. Every tag is a token, told apart by its path of open
elements, and so is the text that stands directly in a container. Tokens that occur on the same
pages form an equivalence class. Text in the class of its own container is on every page that has
the container: menus, notices and legal lines of the host, whatever their elements are called.
The text that varies fills the template's slots. The innermost slot that holds nearly all of it
is where the host keeps its articles, and the text of that slot is extracted from each page.

Hosts with few pages don't show what repeats, so tags and the words in class, id and role serve
as hints too. A hint is ignored where the element holds the page's main heading or only article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prunewood.llm.tables import saved

TAG = re.compile(
    r"<(?:!--.*?(?:-->|$)|(script|style|noscript|template|textarea|svg)\b[^>]*>.*?(?:</\1\s*>|$)|[!?][^>]*>"
    r"|(/?)([a-z][a-z0-9:-]*)([^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>)", re.I | re.S)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# elements that may hold an article as a whole
CONTAINERS = frozenset("article body div main section table td".split())

# hints, the weakest first: a form or sidebar may wrap the article, a menu never does
LOOSE, NAMED_SO, CERTAIN = 1, 2, 3
HINTS = dict.fromkeys("form aside dialog".split(), LOOSE) | dict.fromkeys(
    "head title nav header footer button select option iframe object menu".split(), CERTAIN)
FURNITURE_WORDS = dict.fromkeys(
    "ad ads advert advertisement advertising banner complementary consent cookie cookies disclaimer modal newsletter notice "
    "notification popup promo promoted related search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split(), LOOSE) | dict.fromkeys(
    "breadcrumb breadcrumbs comment comments contentinfo footer header masthead menu nav navbar navigation pagination "
    "respond".split(), NAMED_SO)
LAYOUT = frozenset("has no not with without".split())  # "has-sidebar" names what stands beside the element
HEADED = frozenset(("article", "main"))                # a header in here belongs to the article

SHARE = 0.9      # of the varying text that the articles' slot must hold, over all pages that have it
MIN_PAGES = 4    # that must agree before repeated text counts as template


@lru_cache(maxsize=10_000)
def _read_tag(tag: str, attributes: str) -> tuple[str, int]:
    """How a tag is written in paths, and how strongly its names hint at furniture."""
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower().split()
    hint = 0
    if tag not in ("html", "body"):
        for name in names:
            words = re.split(r"[^a-z]+", name)
            if words[0] not in LAYOUT:
                hint = max([hint, *(FURNITURE_WORDS.get(w, 0) for w in words)])
    return ".".join([tag, *(re.sub(r"[\d/]+", "", name) for name in names)]), hint


@dataclass
class Page:
    """The elements of a page in page order, and its text in pieces between tags.

    Element 0 stands for the page itself. ``home`` is an element's innermost container, itself
    included.
    """

    parent: list[int] = field(default_factory=lambda: [0])
    path: list[str] = field(default_factory=lambda: [""])
    home: list[int] = field(default_factory=lambda: [0])
    hint: list[int] = field(default_factory=lambda: [0])
    main: list[bool] = field(default_factory=lambda: [False])        # holds the heading or the article
    paragraphs: list[bool] = field(default_factory=lambda: [False])  # holds a paragraph
    pieces: list[tuple[int, int, str]] = field(default_factory=list)  # block, element, raw text

    def mark(self, marks: list[bool], element: int) -> None:
        while element and not marks[element]:
            marks[element] = True
            element = self.parent[element]

    def blocks(self, released: bool = False) -> list[tuple[str, int]]:
        """Text blocks outside furniture, each with its container; ``released`` lets loose hints
        on elements with paragraphs go."""
        hidden = [False] * len(self.parent)
        for n in range(1, len(hidden)):
            hint = self.hint[n]
            free = hint < CERTAIN and self.main[n] or released and hint == LOOSE and self.paragraphs[n]
            hidden[n] = hidden[self.parent[n]] or bool(hint) and not free
        found: dict[int, tuple[list[str], int]] = {}
        for block, element, text in self.pieces:
            if not hidden[element]:
                found.setdefault(block, ([], self.home[element]))[0].append(text)
        decoded = ((" ".join(html.unescape("".join(texts)).split()), home) for texts, home in found.values())
        return [(words, home) for words, home in decoded if words]


def read_page(source: str | None) -> Page:
    """Take a page apart.

    Open tags are closed by the end of an element around them, as browsers do; an end without a
    start is ignored.
    """
    source, page = source or "", Page()
    stack: list[tuple[str, int]] = [("", 0)]
    block, at, articles = 0, 0, []
    for match in TAG.finditer(source):
        if match.start() > at:
            page.pieces.append((block, stack[-1][1], source[at:match.start()]))
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in BLOCKS:
            block += 1
        elif tag == "br":
            page.pieces.append((block, stack[-1][1], " "))
        if not tag:
            continue
        if match[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and not match[4].endswith("/"):
            if tag in ("p", "li", "td", "tr", "option", "dt", "dd") and stack[-1][0] == tag:
                stack.pop()
            step, hint = _read_tag(tag, match[4])
            above, number = stack[-1][1], len(page.parent)
            if not (tag == "header" and any(open_tag in HEADED for open_tag, _ in stack)):
                hint = max(hint, HINTS.get(tag, 0))
            page.parent.append(above)
            page.path.append(f"{page.path[above]}/{step}")
            page.home.append(number if tag in CONTAINERS else page.home[above])
            page.hint.append(hint)
            page.main.append(False)
            page.paragraphs.append(False)
            if tag in ("h1", "main"):
                page.mark(page.main, number)
            elif tag == "p":
                page.mark(page.paragraphs, number)
            elif tag == "article" and not hint:
                articles.append(number)
            stack.append((tag, number))
    page.pieces.append((block, stack[-1][1], source[at:]))
    if len(articles) == 1:
        page.mark(page.main, articles[0])
    return page


def _direct_text(page: Page, blocks: list[tuple[str, int]]) -> dict[int, int]:
    """For each container with text of its own, a number that stands for its path and that text."""
    texts: dict[int, list[str]] = {}
    for words, home in blocks:
        texts.setdefault(home, []).append(words)
    return {home: int.from_bytes(hashlib.blake2b("\n".join([page.path[home], *own]).encode("utf-8", "replace"), digest_size=8)
                                 .digest(), "big", signed=True) for home, own in texts.items()}


def varying_blocks(page: Page, template: frozenset[int]) -> list[tuple[str, int]]:
    """Text blocks outside furniture and outside the host's template."""
    for released in (False, True):
        blocks = page.blocks(released)
        if template:
            digests = _direct_text(page, blocks)
            blocks = [(words, home) for words, home in blocks if digests[home] not in template]
        if blocks:
            return blocks
    return []


def _held(page: Page, blocks: list[tuple[str, int]]) -> list[int]:
    """Characters of text in each element, those further in included."""
    held = [0] * len(page.parent)
    for words, home in blocks:
        held[home] += len(words)
    for number in range(len(held) - 1, 0, -1):
        held[page.parent[number]] += held[number]
    return held


def _text_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """On how many pages of a host each container and each container's text occurs, with a sum
    that tells on which; ``digest`` is null for the container itself."""
    for batch in batches:
        sums: dict[tuple, list[int]] = {}
        for host, mark, source in zip(batch["host"], batch["mark"], batch["html"]):
            page = read_page(source)
            texts = _direct_text(page, page.blocks(released=True))
            for path, digest in {(page.path[home], d) for home, own in texts.items() for d in (own, None)}:
                row = sums.setdefault((host, path, digest), [0, 0])
                row[0] += 1
                row[1] += mark
        yield pd.DataFrame({"host": [k[0] for k in sums], "path": [k[1] for k in sums],
                            "digest": pd.array([k[2] for k in sums], "Int64"),
                            "pages": [v[0] for v in sums.values()], "vector": [v[1] for v in sums.values()]})


def template_texts(pages: DataFrame) -> DataFrame:
    """(host, template): the texts that belong to each host's template, as numbers.

    Copies of one page tell nothing apart, so a class counts only if other text in its containers
    varies. A host's list is no longer than the text of a few pages.
    """
    tokens = saved(pages.mapInPandas(_text_occurrences, "host string, path string, digest long, pages long, vector long")
                   .groupBy("host", "path", "digest").agg(F.sum("pages").alias("pages"), F.sum("vector").alias("vector")),
                   "page-text-counts")
    containers = (tokens.filter(F.col("digest").isNull() & (F.col("pages") >= MIN_PAGES))
                  .select("host", "path", F.col("pages").alias("on"), F.col("vector").alias("those")))
    same = (F.col("pages") == F.col("on")) & (F.col("vector") == F.col("those"))
    return (tokens.filter(F.col("digest").isNotNull()).join(containers, ["host", "path"])
            .groupBy("host", "on", "those").agg(F.max(~same).alias("varies"), F.collect_list(F.when(same, F.col("digest"))).alias("fixed"))
            .filter("varies").groupBy("host").agg(F.flatten(F.collect_list("fixed")).alias("template")))


def _template(numbers) -> frozenset[int]:
    return frozenset() if numbers is None else frozenset(int(n) for n in numbers)


def _tag_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each tag token of each batch and host: its pages, a sum that tells its occurrence
    vector, and the varying text held where it is a container."""
    for batch in batches:
        sums: dict[tuple, list[int]] = {}
        for host, mark, source, template in zip(batch["host"], batch["mark"], batch["html"], batch["template"]):
            page = read_page(source)
            held = _held(page, varying_blocks(page, _template(template)))
            tokens: dict[str, list[int]] = {}
            for number in range(1, len(held)):
                token = tokens.setdefault(page.path[number], [0, 0])
                token[0] += 1
                token[1] += held[number] if page.home[number] == number else 0
            for path, (times, inside) in tokens.items():
                row = sums.setdefault((host, path), [0, 0, 0, 0, 0])
                for k, value in enumerate((1, times, mark * times, inside, held[0])):
                    row[k] += value
        yield pd.DataFrame([(*key, *row) for key, row in sums.items()],
                           columns=["host", "token", "pages", "times", "vector", "inside", "text"])


def article_slots(pages: DataFrame) -> DataFrame:
    """(host, slots): the containers that hold each host's articles, the innermost first.

    ``pages`` has host, mark (a number that tells pages apart), html and template. There is one
    slot for each template of the host, so for each class of tokens with the same occurrence vector.
    """
    tokens = (pages.mapInPandas(_tag_occurrences, "host string, token string, pages long, times long, vector long, inside long, text long")
              .groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in ("pages", "times", "vector", "inside", "text")]))
    tokens = saved(tokens, "page-tag-counts")
    template = ["host", "vector", "times", "pages"]
    classes = tokens.groupBy(template).agg(F.count("*").alias("size"))
    depth = F.size(F.split("token", "/"))
    innermost = Window.partitionBy("host", "vector").orderBy(depth.desc(), "token")
    return (tokens.filter((F.col("times") == F.col("pages")) & (F.col("inside") >= SHARE * F.col("text")) & (F.col("text") > 0))
            .join(classes.filter("size > 1"), template)
            .withColumn("place", F.row_number().over(innermost)).filter("place = 1")
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct(depth.alias("depth"), "pages", "token")), False).alias("slots"))
            .select("host", F.col("slots.token").alias("slots")))


def main_text(source: str | None, template: frozenset[int] = frozenset(), slots: tuple[str, ...] = ()) -> str:
    """The text of the first slot that has any on this page, or else all text that varies."""
    page = read_page(source)
    blocks = varying_blocks(page, template)
    for slot in slots:
        inside = [False] * len(page.parent)
        for number in range(1, len(inside)):
            inside[number] = inside[page.parent[number]] or page.path[number] == slot
        if found := [words for words, home in blocks if inside[home]]:
            return "\n\n".join(found)
    return "\n\n".join(words for words, _ in blocks)


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(source, _template(template), () if slots is None else tuple(slots))
                 for source, template, slots in zip(batch["html"], batch["template"], batch["slots"])]
        yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts,
                            "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page: the article alone.

    ``pages`` has page_id, url and html; other columns are ignored. White space inside a block
    becomes one space, and blocks are joined by an empty line. Null and empty pages have an empty
    text; pages without a readable address share one template. A page that none of its host's
    slots fits keeps all text outside furniture and template. Repeated rows come back repeated.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    mark = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 31))
    keyed = pages.select("page_id", "url", "html", host.alias("host"), mark.alias("mark"))
    templates = saved(template_texts(keyed.select("host", "mark", "html")), "page-templates")
    known = keyed.join(templates, "host", "left")
    slots = saved(article_slots(known.select("host", "mark", "html", "template")), "page-slots")
    return (known.join(slots, "host", "left").select("page_id", "url", "html", "template", "slots")
            .mapInPandas(_extract, "page_id long, url string, text string, n_chars long"))
