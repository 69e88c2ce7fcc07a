"""Main text of web pages: a linear-chain conditional random field over the page's text blocks.

A block is the text between two tags that break the flow. The model knows a block by the tags, classes, ids and roles of its
ancestors and by its text (length, share of links, how it ends), and its neighbours' labels through transition
weights. It learns from the labelled layouts in :mod:`settlekit.llm.labelled_pages`, and the most
likely labels of a whole page are found by the Viterbi algorithm.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from settlekit.llm.labelled_pages import filled_pages
from settlekit.llm.tables import slices

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|iframe|svg|select|textarea"
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag of the first kind ends an open element of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_START = re.compile(rf"<(?:(?P<comment>!--)|(?P<hidden>{HIDDEN})\b|(?P<close>/?)(?P<tag>[a-z][^\s/>*]*)(?P<star>\*?)|[!?/a-z])", re.I)
_ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    marked: bool


class Tag(NamedTuple):
    start: int
    end: int
    #: Lower-case name; empty for comments, declarations and hidden elements, which end here with all they hold.
    name: str = ""
    closes: bool = False
    marked: bool = False
    attributes: str = ""


def read_tags(page: str) -> Iterator[Tag]:
    """Tags of a page in one pass. A ``<`` without any ``>`` after it is text.

    A ``>`` in quotes does not end a tag, unless a quote stays open up to the page's end: from there on, quotes mean nothing.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while head := _START.search(page, at):
        start, at = head.span()
        if head["comment"]:
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            yield Tag(start, at)
        elif start < last:
            end = page.find(">", at) + 1
            if head["hidden"]:
                closing = re.compile(rf"</{head['hidden']}\s*>", re.I).search(page, end)
                at = closing.end() if closing else len(page)
                yield Tag(start, at)
            elif head["tag"] and (whole := _ATTRIBUTES.match(page, at) if quotes else True):
                end = whole.end() if quotes else end
                yield Tag(start, end, head["tag"].lower(), bool(head["close"]), bool(head["star"]), page[at : end - 1])
                at = end
            else:
                quotes = quotes and not head["tag"]
                yield Tag(start, end)
                at = end


class OpenElements:
    """The elements around a place in a page, with what blocks inside inherit from them. Every step takes constant time per element opened or closed."""

    def __init__(self, known: Collection[str] | None):
        self._known = known
        self._path: list[tuple[str, list[str], bool]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._blocks: list[int] = []
        #: Features from block elements, with the number of elements that have them.
        self.features: Counter[str] = Counter()

    def open(self, name: str, words: Iterable[str], marked: bool) -> None:
        features = []
        if name not in INLINE:
            features = [f for f in (f"in {name}", *(f"named {word}" for word in words)) if self._known is None or f in self._known]
            self._blocks.append(len(self._path))
        self.features.update(features)
        self._places[name].append(len(self._path))
        self._path.append((name, features, marked))

    def _cut(self, place: int) -> None:
        while len(self._path) > place:
            name, features, _ = self._path.pop()
            self._places[name].pop()
            if name not in INLINE:
                self._blocks.pop()
            for feature in features:
                self.features[feature] -= 1
                if not self.features[feature]:
                    del self.features[feature]

    def close(self, name: str) -> None:
        """End the innermost element of this name and all inside it. An inline element ends no block element."""
        if (places := self._places[name]) and (name not in INLINE or not self._blocks or places[-1] > self._blocks[-1]):
            self._cut(places[-1])

    def end_before(self, name: str) -> None:
        """End an element that an opening block tag ends without a tag of its own."""
        if self._blocks and self.block()[0] in ENDS.get(name, set()) | {"p"}:
            self._cut(self._blocks[-1])

    def block(self) -> tuple[str, bool]:
        """Name and mark of the innermost block element."""
        if not self._blocks:
            return "", False
        name, _, marked = self._path[self._blocks[-1]]
        return name, marked

    def in_link(self) -> bool:
        return bool(self._places["a"])


def _features(around: OpenElements, text: str, linked: int) -> tuple[str, ...]:
    n = len(text)
    found = {*around.features, f"is {around.block()[0]}", f"size {min(8, n.bit_length())}", f"links {3 * linked // n}", "always"}
    if text[-1] in ".!?:;\"'":
        found.add("ends as a sentence")
    if text[0] == "©":
        found.add("copyright")
    return tuple(sorted(found))


def read_blocks(page: str | None, known: Collection[str] | None = None) -> list[Block]:
    """Text blocks of a page in order, with character references decoded and white space collapsed. Unclosed tags are allowed.

    With ``known``, blocks inherit no other features from the elements around them, so that time grows with the page's length only.
    """
    page = page or ""
    around = OpenElements(known)
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, _features(around, text, min(linked, len(text))), around.block()[1]))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(html.unescape(text))
            linked += len(parts[-1]) * around.in_link()

    for tag in read_tags(page):
        take(page[at : tag.start])
        at = tag.end
        if not tag.name:
            continue
        if tag.name not in INLINE:
            end_block()
        elif tag.name == "br":
            parts.append(" ")
        if tag.closes:
            around.close(tag.name)
        elif tag.name not in VOID:
            if tag.name not in INLINE:
                around.end_before(tag.name)
            words = (w for m in _NAMES.finditer(tag.attributes) for w in _WORD.findall((m[1] or m[2] or m[3] or "").lower()))
            around.open(tag.name, words, tag.marked)
    take(page[at:])
    end_block()
    return blocks


class Model(NamedTuple):
    #: Weight of each feature for main text against other text.
    weights: dict[str, float]
    #: Score of each label (0 other, 1 main) after each label.
    transitions: np.ndarray


def _forward(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    out = np.zeros((len(scores), 2))
    out[0, 1] = scores[0]
    for i in range(1, len(scores)):
        out[i] = np.logaddexp(out[i - 1, 0] + transitions[0], out[i - 1, 1] + transitions[1]) + (0, scores[i])
    return out


@lru_cache(maxsize=1)
def train_model(rounds: int = 8, rate: float = 0.3, shrink: float = 1e-4) -> Model:
    """Maximise the likelihood of the labelled pages by stochastic gradients with per-weight step sizes."""
    pages = [read_blocks(p) for p in filled_pages()]
    names = sorted({f for page in pages for block in page for f in block.features})
    number = {f: i for i, f in enumerate(names)}
    tables = []
    for page in pages:
        table = np.zeros((len(page), len(names)))
        for row, block in zip(table, page):
            row[[number[f] for f in block.features]] = 1
        tables.append((table, np.array([b.marked for b in page], dtype=int)))
    weights, transitions = np.zeros(len(names)), np.zeros((2, 2))
    squares, pair_squares = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(7)
    for _ in range(rounds):
        for k in order.permutation(len(tables)):
            table, labels = tables[k]
            scores = table @ weights
            ahead = _forward(scores, transitions)
            # The backward pass is a forward pass over the reversed page, which counts each block's own score too.
            behind = _forward(scores[::-1], transitions.T)[::-1] - np.stack([np.zeros(len(scores)), scores], axis=1)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + behind - total)[:, 1]
            slope = table.T @ (labels - chance) - shrink * weights
            own = np.stack([np.zeros(len(scores)), scores], axis=1)
            pairs = np.exp(ahead[:-1, :, None] + transitions + (own + behind)[1:, None, :] - total).sum(axis=0)
            pair_slope = -pairs - shrink * transitions
            np.add.at(pair_slope, (labels[:-1], labels[1:]), 1)
            squares += slope**2
            pair_squares += pair_slope**2
            weights += rate * slope / np.sqrt(squares)
            transitions += rate * pair_slope / np.sqrt(pair_squares)
    return Model(dict(zip(names, weights.tolist())), transitions)


def label_blocks(blocks: list[Block], model: Model) -> list[bool]:
    """Most likely labels of a page's blocks."""
    (stay, enter), (leave, keep) = model.transitions.tolist()
    other = main = 0.0
    back: list[tuple[bool, bool]] = []
    for i, block in enumerate(blocks):
        score = sum(model.weights.get(f, 0.0) for f in block.features)
        if not i:
            other, main = 0.0, score
            continue
        back.append((main + leave > other + stay, main + keep >= other + enter))
        other, main = max(other + stay, main + leave), max(other + enter, main + keep) + score
    labels = [main >= other][: len(blocks)]
    for from_other, from_main in reversed(back):
        labels.append(from_main if labels[-1] else from_other)
    return labels[::-1]


def main_text(page: str | None, model: Model) -> str:
    """Main blocks of a page, one per line; empty if there is none."""
    blocks = read_blocks(page, model.weights.keys())
    return "\n".join(b.text for b, main in zip(blocks, label_blocks(blocks, model)) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (also with ``html``; other columns are ignored).

    A null or empty page, or one without main text, has an empty text.
    """
    model = train_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(p, model) for p in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, type=pa.string()), pa.array(map(len, texts), type=pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
