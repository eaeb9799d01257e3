"""Main text of web pages by a linear-chain conditional random field.

A page is read as its leaf blocks: runs of text between block-level tags. Each
block is described by its ancestors' tags and class names and by its text. The
field scores every block as main text or not, with weights for two labels in a
row, and the Viterbi path picks the labels of the whole page at once.

The field is trained on labelled pages that ``training_pages`` lays out: regions
of many site layouts, marked as main text or not, around invented words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = {"script", "style"}  # without text of their own; a block goes on after them
HIDDEN = set("head title noscript template svg math iframe object select textarea button audio video canvas".split())
# Tags that an opening tag of the named kind closes if they are still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME = re.compile(r"[a-z]+")
SPACES = re.compile(r"\s+")


@dataclass(frozen=True)
class Block:
    """Text of a leaf block, its ancestors' names, and the share of its text inside links."""

    text: str
    names: frozenset[str]
    linked: float


class _Reader(HTMLParser):
    """Collects the leaf blocks of a page; open or misplaced tags do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.hidden = 0
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append(Block(text, self.open[-1][1], min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.hidden += 1
            return
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.links += 1
        if tag in VOID or tag in INLINE:
            if tag not in INLINE:
                self.flush()
            return
        self.flush()
        if tag == "body":
            self.hidden, self.open = 0, self.open[:1]
        ended = {"p"} | CLOSED_BY.get(tag, set())
        while self.open[-1][0] in ended:
            self.leave()
        names = {f"tag:{tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role", "aria-label") and value:
                names |= {f"name:{word}" for word in NAME.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value).lower())}
            elif name == "hidden" or name == "style" and value and re.search(r"display:\s*none", value):
                names.add("hidden")
        self.open.append((tag, self.open[-1][1] | names))
        self.hidden += tag in HIDDEN

    def leave(self) -> None:
        tag, _ = self.open.pop()
        self.hidden -= tag in HIDDEN and self.hidden > 0

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT:
            self.hidden = max(0, self.hidden - 1)
            return
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        if any(tag == name for name, _ in self.open):
            while self.open[-1][0] != tag:
                self.leave()
            self.leave()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """Leaf blocks in page order; an empty or null page has none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def features(block: Block) -> list[str]:
    """What the field knows of a block."""
    words = block.text.count(" ") + 1
    found = [*block.names, f"words:{min(words, 64).bit_length()}", f"linked:{round(block.linked * 4)}", "any"]
    if "©" in block.text:
        found.append("copyright")
    if block.text[-1] in ".!?…\"'”":
        found.append("sentence")
    return found


def _main_layout(rng: random.Random) -> tuple[str, str]:
    tag, name = rng.choice(
        [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"), ("div", "post-content"),
         ("div", "entry-content"), ("section", "story"), ("div", "main"), ("div", "text"), ("section", "article"), ("div", "body"), ("td", "content")]
    )
    return tag, name


# Regions around the main text: tag, names, and the kind of text within.
FRAMES = [
    ("nav", "", "links"), ("div", "menu", "links"), ("ul", "nav navbar", "links"), ("div", "navigation", "links"), ("div", "breadcrumb breadcrumbs", "links"),
    ("header", "", "short"), ("div", "header site-header", "short"), ("div", "top banner masthead", "short"), ("footer", "", "notice"), ("div", "footer", "notice"),
    ("div", "copyright legal", "notice"), ("aside", "", "any"), ("div", "sidebar", "any"), ("aside", "widget", "links"), ("div", "related recommended", "links"),
    ("div", "cookie cookies consent notice", "any"), ("div", "gdpr privacy banner", "any"), ("div", "notice alert", "any"), ("div", "ad", "any"), ("div", "ads advert", "any"),
    ("div", "advertisement sponsored", "any"), ("div", "promo promotion", "any"), ("form", "", "short"), ("form", "newsletter subscribe signup", "any"),
    ("div", "search login", "short"), ("div", "share social", "links"), ("section", "comments", "any"), ("div", "comment reply", "any"), ("ol", "comment-list", "any"),
    ("div", "popup modal overlay", "any"), ("div", "tags meta", "links"), ("div", "author bio", "short"), ("div", "pagination pager", "links"),
]


def training_pages(count: int = 600, seed: int = 5) -> list[tuple[str, str]]:
    """Labelled pages as (html, main text), laid out by rule from invented words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "ter", "lo", "min", "sa", "re", "tu", "kel"]) for _ in range(rng.randint(1, 4)))
    sentence = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize() + rng.choice([".", ".", ".", "!", ""])

    def region(tag: str, names: str, kind: str) -> str:
        name = " ".join(rng.sample(names.split(), rng.randint(1, len(names.split())))) if names and rng.random() < 0.9 else names
        attribute = f' {rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        kind = rng.choice(["links", "short", "long"]) if kind == "any" else kind
        if kind == "links":
            inner = "<ul>" + "".join(f'<li><a href="/">{sentence(1, 4)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
        elif kind == "short":
            inner = rng.choice(["<h2>{}</h2>", "<p>{}</p>", "{}"]).format(sentence(1, 6))
        elif kind == "notice":
            inner = f"&copy; {word()} &middot; {sentence(2, 12)}"
        else:
            inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "{}"]).format(sentence(4, 50)) for _ in range(rng.randint(1, 3)))
        return f"<{tag}{attribute}>{inner}</{tag}>"

    pages = []
    for _ in range(count):
        tag, name = _main_layout(rng)
        lines, body = [], []
        for at in range(rng.randint(1, 12)):
            text = sentence(3, 60) if at else sentence(2, 10)
            lines.append(text)
            shape = "<h1>{}</h1>" if not at else rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>"])
            body.append(shape.format(text))
            if rng.random() < 0.08:
                body.append(region(*rng.choice(FRAMES)))
        before, after = (rng.choices(FRAMES, k=rng.randint(0, 4)) for _ in range(2))
        attribute = f' class="{name}"' if name else ""
        main = f"<{tag}{attribute}>" + "".join(body) + f"</{tag}>"
        html = "".join(region(*f) for f in before) + main + "".join(region(*f) for f in after)
        wrapped = f'<div class="{rng.choice(["page", "wrapper", "container"])}">{html}</div>' if rng.random() < 0.4 else html
        pages.append((f"<html><head><title>{lines[0]}</title></head><body>{wrapped}</body></html>", "\n".join(lines)))
    return pages


@dataclass(frozen=True)
class Field:
    """Weights of the two labels (0 other, 1 main) by feature, and of label pairs."""

    weights: dict[str, tuple[float, float]]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks (Viterbi)."""
        none, back, best = (0.0, 0.0), [], (0.0, 0.0)
        for at, block in enumerate(blocks):
            own = [self.weights.get(f, none) for f in features(block)]
            score = (sum(w[0] for w in own), sum(w[1] for w in own))
            if at:
                ways = [[best[a] + self.steps[a][b] for a in (0, 1)] for b in (0, 1)]
                back.append([int(w[1] > w[0]) for w in ways])
                score = (score[0] + max(ways[0]), score[1] + max(ways[1]))
            best = score
        path = [int(best[1] > best[0])] if blocks else []
        for choice in reversed(back):
            path.append(choice[path[-1]])
        return path[::-1]


@lru_cache(maxsize=2)
def trained_field(pages: int = 600, epochs: int = 250, penalty: float = 0.002) -> Field:
    """A field fitted to ``training_pages`` by gradient ascent on the pages' likelihood."""
    read = []
    for html, main in training_pages(pages):
        left, labels = main.split("\n"), []
        blocks = read_blocks(html)
        for block in blocks:
            labels.append(int(bool(left) and block.text == left[0]))
            left = left[labels[-1] :]
        read.append((blocks, labels))
    names = sorted({f for blocks, _ in read for block in blocks for f in features(block)})
    place = {name: at for at, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in read)
    x = np.zeros((len(read), longest, len(names)), dtype=np.float32)
    y, real = np.zeros((len(read), longest), dtype=int), np.zeros((len(read), longest), dtype=bool)
    for page, (blocks, labels) in enumerate(read):
        for at, block in enumerate(blocks):
            x[page, at, [place[f] for f in features(block)]] = 1
        y[page, : len(labels)], real[page, : len(labels)] = labels, True
    flat, truth = x[real], np.eye(2)[y]
    weights, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    pairs = np.einsum("pta,ptb,pt->ab", truth[:, :-1], truth[:, 1:], real[:, 1:].astype(float))
    rate = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(epochs):
        score = np.zeros((*real.shape, 2))
        score[real] = flat @ weights
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead = np.logaddexp(forward[:, t - 1, 0, None] + steps[0], forward[:, t - 1, 1, None] + steps[1]) + score[:, t]
            forward[:, t] = np.where(real[:, t, None], ahead, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind = score[:, t + 1] + backward[:, t + 1]
            back = np.logaddexp(steps[:, 0] + behind[:, 0, None], steps[:, 1] + behind[:, 1, None])
            backward[:, t] = np.where(real[:, t + 1, None], back, 0)
        whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])[:, None, None]
        chance = np.exp(forward + backward - whole)
        between = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - whole[..., None]
        expected = (np.exp(np.minimum(between, 0)) * real[:, 1:, None, None]).sum(axis=(0, 1))
        gradients = (flat.T @ (truth - chance)[real] / len(read) - penalty * weights, (pairs - expected) / len(read) - penalty * steps)
        for total, gradient in zip(rate, gradients):
            total += gradient**2
        weights = weights + 0.3 * gradients[0] / (np.sqrt(rate[0]) + 1e-8)
        steps = steps + 0.3 * gradients[1] / (np.sqrt(rate[1]) + 1e-8)
    kept = {name: (float(a), float(b)) for name, (a, b) in zip(names, weights)}
    return Field(kept, tuple(tuple(map(float, row)) for row in steps))


def extract_main_text(df: DataFrame, field: Field | None = None, html: str = "html", out: str = "main_text") -> DataFrame:
    """All rows and columns with ``out``: the main blocks in page order, one per line.

    White space inside a block becomes one space and character references are
    decoded. Null, empty and unreadable pages, and pages without main text, give an
    empty text. An existing column named ``out`` is replaced.
    """
    field = field or trained_field()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, field))

    return df.withColumn(out, extract(F.col(html)))


def main_text(page: str | None, field: Field) -> str:
    """The main text of one page."""
    blocks = read_blocks(page)
    return "\n".join(block.text for block, label in zip(blocks, field.labels(blocks)) if label)
