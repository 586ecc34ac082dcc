"""Main text of web pages, by a tree-structured model over the page's blocks.

Every block element is a node with two states, content or not. A node's own evidence comes from its class and
ID names and from the length and share of link text of what it says itself. Its tag is no evidence: a list is a menu on one
site and part of the article on another. Potentials between parent and child say how often a state passes on.
Messages go up the tree and down again, which gives each block's exact probability of being content; blocks
above one half are the main text.

Evidence and potentials are counted on labelled pages: those that mark their main text with ``article`` or
``main``. Blocks that a page itself names as a part, such as ``footer`` or ``class="comment-list"``, have strong fixed
evidence for all they hold and tell nothing about the blocks around them. A name counts if at least half of its
words are such words, so ``content-with-sidebar`` is not a sidebar.

Text: character references are decoded, white space within a block becomes one space, and blocks are
joined in page order by a blank line. Defined results for odd rows: null, empty and text-free pages
give an empty text. Cut-off and badly nested markup is read as far as it goes. Without labelled
pages only such names decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from math import exp, log, log1p

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that run within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark picture q ruby rt s samp small source span strike strong sub sup time tt u var wbr".split())
# Elements without content and end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that close an open paragraph or an open element of the same name.
CLOSES_ITSELF = frozenset("dd dt li option p td th tr".split())
# Tags, class words and ID words of parts that are not main text.
OTHER_PARTS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie cookies copyright dialog disqus fieldset footer form"
    " header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion recommended related replies reply"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_PARTS = frozenset("article main".split())
WHOLE_PAGE = frozenset("html body".split())  # their names describe the layout
PRIOR = 200
RAREST = 5  # blocks that must show a piece of evidence before it counts
LONGEST_STEP = 1.5  # how far one piece of evidence may move the log-odds; they overlap, so each counts for little
MARKED_STEP = 12.0  # what a name that marks a part of the page moves them
LEAST_ENTRY = 0.2  # chance that main text starts below another part, at least; many pages do not mark where
LEAST_EXIT = 0.01  # chance that an unnamed block within the main text is something else, at least
TRAINING_PAGES = 5000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"  # ends at its own tag
    r"|<(?P<skip>script|style|title|noscript|template|textarea|select|iframe|svg|object)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_]", re.IGNORECASE)  # what a block holds or lacks, not what it is


@lru_cache(1 << 12)
def names_other_part(name: str) -> bool:
    """Whether a class or ID says that its element is not main text."""
    words = _NAME_WORD.findall(name)
    return 2 * sum(x.lower() in OTHER_PARTS for x in words) >= max(1, len(words)) and not _LAYOUT.search(name)


@dataclass
class Block:
    """A block element of a page. ``other`` says that it is, or lies in, a part named as other than main text."""

    parent: int
    tag: str
    names: tuple[str, ...] = ()
    other: bool = False
    length: int = 0
    linked: int = 0

    def evidence(self) -> list[str]:
        found = [f"name {x}" for x in self.names]
        return [*found, f"text {self.length.bit_length() // 2} {4 * self.linked // self.length}"] if self.length else found

    def mark(self) -> int:
        """1 if the page names this block as main text, -1 if as another part."""
        return -1 if self.other else int(self.tag in MAIN_PARTS)


@dataclass
class Page:
    """Blocks in page order, parents first, and the runs of text that belong to them."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "page")])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)


def read_page(html: str | None) -> Page:
    page, html = Page(), html or ""
    stack, links, fresh, done = [("page", 0)], 0, True, 0

    def add(text: str) -> None:
        nonlocal fresh
        if not text or fresh and text.isspace():
            return
        owner = stack[-1][1]
        if fresh:
            page.runs.append((owner, []))
            fresh = False
        page.runs[-1][1].append(unescape(text) if "&" in text else text)
        size = len(text.strip())
        page.blocks[owner].length += size
        page.blocks[owner].linked += size if links else 0

    def close(tag: str) -> None:
        nonlocal links, fresh
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                links -= sum(name == "a" for name, _ in stack[depth:])
                fresh = fresh or any(name not in INLINE for name, _ in stack[depth:])
                del stack[depth:]
                return

    for token in _TOKEN.finditer(html):
        add(html[done : token.start()])
        done = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if token["end"]:
            close(tag)
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            fresh = True
            if any(name == "p" for name, _ in stack[-4:]):
                close("p")
            if tag in CLOSES_ITSELF and stack[-1][0] == tag:
                close(tag)
        if tag in VOID or token["attributes"].endswith("/") and tag in INLINE:
            continue
        owner = stack[-1][1]
        if tag not in INLINE:
            named = token["attributes"] and tag not in WHOLE_PAGE
            names = tuple(dict.fromkeys(" ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"])).split())) if named else ()
            other = tag in OTHER_PARTS or any(map(names_other_part, names)) or page.blocks[owner].other and tag not in MAIN_PARTS
            page.blocks.append(Block(owner, tag, names, other))
            owner = len(page.blocks) - 1
        links += tag == "a"
        stack.append((tag, owner))
    add(html[done:])
    return page


def label_blocks(page: Page) -> list[bool] | None:
    """Which blocks belong to the marked main text; None if the page marks none."""
    labels: list[bool] = []
    for block in page.blocks:
        inside = block.parent >= 0 and labels[block.parent]
        labels.append((inside or block.tag in MAIN_PARTS) and not block.other)
    return labels if any(labels) else None


@dataclass(frozen=True)
class PageModel:
    """Log-odds of content for every piece of evidence, and how states pass from parent to child.

    ``entry`` is the chance that an unnamed block below another part is content, ``leave`` the chance that one within the
    main text is not. Where a page does not mark its main text, it may start anywhere, with a chance of ``LEAST_ENTRY``.
    """

    evidence: dict[str, float]
    start: float
    entry: float
    leave: float

    def factors(self, page: Page) -> tuple[list[float], list[tuple[float, float, float, float]]]:
        """Each block's own log-odds, and the chances that it is other or content, below an other parent and below content."""
        marks = [block.mark() for block in page.blocks]
        entry = self.entry if 1 in marks else max(self.entry, LEAST_ENTRY)
        own = [MARKED_STEP * mark + sum(self.evidence.get(x, 0.0) for x in block.evidence()) for mark, block in zip(marks, page.blocks)]
        own[0] += self.start
        return own, [(0.5,) * 4 if mark else (1 - entry, entry, self.leave, 1 - self.leave) for mark in marks]

    def content(self, page: Page) -> list[float]:
        """Each block's probability of being content: one pass up the tree, one down."""
        own, potentials = self.factors(page)
        upward, below = [0.0] * len(own), own.copy()
        for i in range(len(own) - 1, 0, -1):
            nn, ny, yn, yy = potentials[i]
            odds = exp(max(-500.0, min(500.0, below[i])))
            upward[i] = log((yn + yy * odds) / (nn + ny * odds))
            below[page.blocks[i].parent] += upward[i]
        total = below.copy()
        for i in range(1, len(own)):
            parent = page.blocks[i].parent
            nn, ny, yn, yy = potentials[i]
            odds = exp(max(-500.0, min(500.0, total[parent] - upward[i])))
            total[i] += log((ny + yy * odds) / (nn + yn * odds))
        return [1 / (1 + exp(-max(-500.0, min(500.0, x)))) for x in total]

    def text(self, html: str | None) -> str:
        """The page's main text."""
        page = read_page(html)
        if not page.runs:
            return ""
        content = self.content(page)
        runs = (" ".join("".join(parts).split()) for owner, parts in page.runs if content[owner] > 0.5)
        return "\n\n".join(filter(None, runs))


def fit_page_model(counts: dict[tuple[str, bool], int]) -> PageModel:
    """Turn counts of evidence by state, as ``learn_pages`` gathers them, into a model."""
    counts = Counter(counts)
    blocks = {state: counts["blocks", state] + PRIOR for state in (False, True)}
    evidence = {}
    for name in {name for name, _ in counts if name.startswith(("name ", "text "))}:
        odds = log((counts[name, True] + 1) / blocks[True]) - log((counts[name, False] + 1) / blocks[False])
        evidence[name] = max(-LONGEST_STEP, min(LONGEST_STEP, odds))
    entry, leave = (
        (counts[f"under {parent}", child] + 1) / (counts[f"under {parent}", child] + counts[f"under {parent}", not child] + PRIOR)
        for parent, child in (("other", True), ("content", False))
    )
    return PageModel(evidence, -log1p(blocks[False]), entry, max(leave, LEAST_EXIT))


def count_evidence(pages: list[str | None]) -> Counter:
    """Evidence and parent-child states of the labelled ones among these pages."""
    counts: Counter = Counter()
    for page in map(read_page, pages):
        if labels := label_blocks(page):
            for block, label in zip(page.blocks, labels):
                counts.update((x, label) for x in (*block.evidence(), "blocks"))
                if block.parent >= 0 and not block.mark():
                    counts[f"under {'content' if labels[block.parent] else 'other'}", label] += 1
    return counts


def learn_pages(pages: DataFrame, html: str = "html", most_pages: int = TRAINING_PAGES) -> PageModel:
    """Count evidence on the labelled pages with the smallest hashes, at most ``most_pages`` different ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_evidence(batch.column(0).to_pylist())
            names, labels = zip(*counts) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(labels, pa.bool_()), pa.array(counts.values(), pa.int64())], ["name", "label", "n"])

    labelled = pages.select(html).where(F.col(html).rlike(rf"(?i)<({'|'.join(sorted(MAIN_PARTS))})[\s/>]"))
    share = min(1.0, most_pages / max(1, labelled.count()))
    place = F.shiftrightunsigned(F.xxhash64(html), 1)
    near = labelled.withColumn("place", place).where(F.col("place") <= min(2**63 - 1, int(share * 1.2 * 2**63)))  # a few too many
    picked = near.groupBy("place").agg(F.first(html).alias("page")).orderBy("place").limit(most_pages).select("page")
    found = picked.mapInArrow(count, "name string, label boolean, n long").groupBy("name", "label").agg(F.sum("n").alias("n"))
    counts = found.where(F.col("n") >= RAREST)
    return fit_page_model({(name, label): n for name, label, n in counts.collect()})


def main_text(spark: SparkSession, model: PageModel, html: Column) -> Column:
    """The main text of each page."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(shared.value.text, na_action=None)

    return extract(html)
