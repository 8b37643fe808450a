"""Main text of web pages: flat text blocks, classified by a small decision tree.

A block is the text between two block-level tags. The tree looks at a block's
word count and link density, those of its neighbours, and whether the page's
markup names the region it stands in.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinereview.llm.page_examples import LABELLED_PAGES

#: Elements whose content is never page text.
_UNSEEN = "script|style|noscript|template|svg|iframe|select|textarea|button|title|canvas|object"
#: A tag's attributes end at > or, if it is broken off, at the next tag.
_MORE = r"""(?=[\s/>])(?:(?:"[^"]*"|'[^']*'|[^'"<>])*+(?=>)|[^<>]*+)"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{_UNSEEN}){_MORE}(?:(?<=/)>|>.*?(?:</(?P=unseen)\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>{_MORE})>|<[!?][^<>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("div section nav article main aside header footer form ul ol dl table body menu dialog details fieldset figure center".split())
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Names, in tags, classes, ids and roles, of regions around an article.
FURNITURE = frozenset(
    """nav navigation navbar menu breadcrumb breadcrumbs pagination pager header masthead topbar footer contentinfo copyright
    aside sidebar complementary widget related recommended share sharing social toolbar form search login signup newsletter
    subscribe subscription notice alert banner cookie cookies consent gdpr modal popup overlay dialog ad ads advert adverts
    advertisement sponsor sponsored promo promotion comment comments respond disqus replies""".split()
)
#: Parts of names such as no-sidebar, which tell of a region elsewhere or of none.
DENIALS = frozenset("no not has have with without hide hidden show".split())
#: Regions by their own tag, which an article's name can't take back.
_ARTICLES = ("article", "main")
FEATURES = ("words", "link_density", "words_before", "density_before", "words_after", "density_after", "in_furniture", "in_article")


def _furniture(tag: str, more: str) -> tuple[bool, bool]:
    """Whether a tag opens a region around an article: by its own or a whole name, and by a part of a name only."""
    names = {name for given in _NAMES.findall(more) for name in "".join(given).lower().split()}
    if tag == "body":
        return False, False
    whole = tag in FURNITURE or bool(names & FURNITURE)
    parts = [set(re.split(r"[^a-z]+", name)) for name in names]
    return whole, tag not in _ARTICLES and any(part & FURNITURE and not part & DENIALS for part in parts)


def text_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The page's text blocks in order, and a row of FEATURES for each."""
    blocks: list[str] = []
    counts: list[tuple[int, int, bool, bool]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    # Open containers: tag, whether furniture by a whole name, by part of one, and in an article.
    open_tags: list[tuple[str, bool, bool, bool]] = []
    how_many: Counter[str] = Counter()
    furniture = partly = article = False

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def end_block() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append(" ".join(words))
            counts.append((len(words), linked, furniture or partly, article))
        parts.clear()
        linked = 0

    at = 0
    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            parts.append(" ")
        if tag in _INLINE:
            continue
        end_block()
        if tag not in _CONTAINERS:
            continue
        if m["close"]:
            while how_many[tag]:
                closed = open_tags.pop()[0]
                how_many[closed] -= 1
                if closed == tag:
                    break
        elif not m["more"].endswith("/"):
            whole, part = _furniture(tag, m["more"])
            # An article's own header holds its headline; what holds an article isn't furniture for part of its name.
            whole = whole and not (tag == "header" and article)
            open_tags.append((tag, furniture or whole, part or partly and tag not in _ARTICLES, article or tag in _ARTICLES))
            how_many[tag] += 1
        _, furniture, partly, article = open_tags[-1] if open_tags else ("", False, False, False)
    add(page[at:])
    end_block()
    rows = np.array(counts, dtype=np.float64).reshape(-1, 4)
    size = np.pad(rows[:, 0], 1)
    density = np.pad(rows[:, 1] / np.maximum(rows[:, 0], 1), 1)
    return blocks, np.column_stack([size[1:-1], density[1:-1], size[:-2], density[:-2], size[2:], density[2:], rows[:, 2:]])


class Tree:
    """A binary decision tree that splits where it lowers Gini impurity most."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, depth: int = 5):
        self.share = float(labels.mean()) if len(labels) else 0.0
        self.feature = None
        if not depth or self.share in (0.0, 1.0):
            return
        best = len(labels) * self.share * (1 - self.share)
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for cut in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] < cut
                impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
                if impurity < best - 1e-9:
                    best, self.feature, self.cut = impurity, feature, cut
        if self.feature is not None:
            low = rows[:, self.feature] < self.cut
            self.low, self.high = Tree(rows[low], labels[low], depth - 1), Tree(rows[~low], labels[~low], depth - 1)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Whether each row is more likely than not to be main text."""
        if self.feature is None:
            return np.full(len(rows), self.share >= 0.5)
        low = rows[:, self.feature] < self.cut
        out = np.empty(len(rows), dtype=bool)
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def labelled_blocks(pages: list[list[tuple[int, str]]]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of pages given as labelled pieces of markup."""
    rows, labels = [], []
    for page in pages:
        _, features = text_blocks("".join(piece for _, piece in page))
        labels += [label for label, piece in page for _ in text_blocks(piece)[0]]
        rows.append(features)
    return np.concatenate(rows), np.array(labels)


@cache
def block_tree() -> Tree:
    """The tree trained on the labelled example pages."""
    return Tree(*labelled_blocks(LABELLED_PAGES))


def main_text(page: str | None) -> str:
    """The page's main text: one line per block, character references decoded, white space runs made one space."""
    blocks, features = text_blocks(page or "")
    return "\n".join(b for b, keep in zip(blocks, block_tree().predict(features)) if keep) if blocks else ""


def with_main_text(pages: DataFrame) -> DataFrame:
    """pages with the column text, the main text of html; null and empty pages have an empty one.

    Every row is handled on its own, so repeated rows and null ids stay as they are.
    """

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text)

    return pages.withColumn("text", extract(F.coalesce(F.col("html").cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = with_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
