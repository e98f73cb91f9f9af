"""Main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks, the stretches of text
between block-level tags. Each block is described by its ancestors (tags, class
and id words) and its text (length, links, punctuation). The field scores every
block as main text or not, together with the step from the block before, and
the best labelling of the whole page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa

from ovenline.llm.labelled_pages import labelled_pages
from ovenline.llm.texts import text_function

#: Elements that stay within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title svg math iframe object select option textarea button".split())
#: Elements that may stand in a page's head; any other one ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
#: Drawings, whose tags may close themselves.
DRAWN = frozenset({"svg", "math"})
#: Controls that end before the next block if their end tag is missing.
CONTROLS = frozenset({"button", "select", "option"})
CLOSED_BY_NEXT = {"p": frozenset({"p"}), "li": frozenset({"li"}), "td": frozenset({"td", "th"}), "tr": frozenset({"tr"})}
NAME_WORD = re.compile(r"[a-z]+")
#: A tag that the end of the page cuts off; it is no text.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


@dataclass
class Block:
    text: str
    link_share: float
    ancestors: tuple[str, ...]
    main: bool


class BlockReader(HTMLParser):
    """Splits a page into leaf blocks; copes with unclosed tags and pages cut off anywhere."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        lowered = html.lower()
        self.ends_ahead = {tag: lowered.count(f"</{tag}") for tag in CONTROLS}
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.in_link = self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = tuple(dict.fromkeys(name for _, own, _ in self.open for name in own))
            share = min(1.0, self.linked / len(text))
            self.blocks.append(Block(text, share, names, any(main for _, _, main in self.open)))
        self.parts, self.linked = [], 0

    def leave_head(self) -> None:
        """End a head whose closing tag is left out, as HTML allows."""
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_block()
        self.in_link = 0
        while self.open and tag not in CONTROLS and not self.ends_ahead.get(self.open[-1][0], 1):
            self.open.pop()
        if tag in EMPTY:
            return
        if self.open and self.open[-1][0] in CLOSED_BY_NEXT.get(tag, ()):
            self.open.pop()
        given = dict(attrs)
        names = NAME_WORD.findall(f"{given.get('class') or ''} {given.get('id') or ''} {given.get('role') or ''}".lower())
        labelled = "data-main" in given  # wraps main text in training pages and must not show in the features
        self.open.append((tag, () if labelled else (f"<{tag}>", *names), labelled))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in DRAWN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in CONTROLS:
            self.ends_ahead[tag] -= 1
        if tag in INLINE:
            self.in_link -= tag == "a" and self.in_link > 0
            return
        self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if not any(tag in UNSEEN for tag, _, _ in self.open):
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data)


def read_blocks(html: str) -> list[Block]:
    whole = CUT_TAG.sub("", html)
    reader = BlockReader(whole)
    reader.feed(whole)
    reader.close()
    reader.end_block()
    return reader.blocks


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    text, size = block.text, len(block.text)
    own = next((name for name in reversed(block.ancestors) if name[0] == "<"), "none")
    return [
        "always", *block.ancestors, f"in {own}", f"length {min(size, 2000).bit_length()}",
        f"links {round(block.link_share * 4)}", "sentence" if text[-1] in ".!?…”\"" else "no sentence",
    ]


@dataclass
class Extractor:
    """Weights for main text of every feature, and of the steps between labels (from, to)."""

    weights: dict[str, float]
    steps: list[list[float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The best sequence of labels by the Viterbi algorithm."""
        best, paths = [0.0, 0.0], []
        for block in blocks:
            score = sum(self.weights.get(name, 0.0) for name in features(block))
            came = [max((0, 1), key=lambda old: best[old] + self.steps[old][new]) for new in (0, 1)]
            best = [best[came[new]] + self.steps[came[new]][new] + new * score for new in (0, 1)]
            paths.append(came)
        label, labels = int(best[1] > best[0]), []
        for came in reversed(paths):
            labels.append(bool(label))
            label = came[label]
        return labels[::-1]

    def extract(self, html: str) -> str:
        """Blocks of main text, one a line; white space within a block is one space."""
        blocks = read_blocks(html)
        return "\n".join(block.text for block, main in zip(blocks, self.label(blocks)) if main)


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def train_extractor(pages: list[str], rounds: int = 200, rate: float = 0.1, decay: float = 1e-3, least: int = 5) -> Extractor:
    """Maximum likelihood by gradient steps; main text is inside elements with ``data-main``.

    Feature names seen in fewer than ``least`` blocks are left out.
    """
    sequences = [blocks for blocks in map(read_blocks, pages) if blocks]
    counts = Counter(name for blocks in sequences for block in blocks for name in set(features(block)))
    names = {name: i for i, name in enumerate(sorted(name for name, count in counts.items() if count >= least))}
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, len(names)), np.float32)
    y = np.zeros((len(sequences), longest), int)
    real = np.zeros((len(sequences), longest), bool)
    for row, blocks in enumerate(sequences):
        for at, block in enumerate(blocks):
            x[row, at, [names[name] for name in features(block) if name in names]] = 1
            y[row, at], real[row, at] = block.main, True
    follows = real[:, 1:]
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (y[:, :-1][follows], y[:, 1:][follows]), 1)
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros_like(steps)]
    spread = [np.zeros_like(weights), np.zeros_like(steps)]
    for turn in range(1, rounds + 1):
        score = np.stack([np.zeros(y.shape), x @ weights], axis=2)
        forward, backward = score.copy(), np.zeros_like(score)
        for at in range(1, longest):
            step = log_sum(forward[:, at - 1, :, None] + steps, 1) + score[:, at]
            forward[:, at] = np.where(real[:, at, None], step, forward[:, at - 1])
        for at in range(longest - 2, -1, -1):
            step = log_sum(steps + (score[:, at + 1] + backward[:, at + 1])[:, None, :], 2)
            backward[:, at] = np.where(real[:, at + 1, None], step, backward[:, at + 1])
        total = log_sum(forward[:, -1], 1)
        chance = np.exp(forward[..., 1] + backward[..., 1] - total[:, None]) * real
        pair = forward[:, :-1, :, None] + steps + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected_steps = np.exp(np.where(follows[..., None, None], pair, -np.inf)).sum((0, 1))
        slopes = [np.tensordot((y - chance) * real, x, 2), seen_steps - expected_steps]
        for i, value in enumerate((weights, steps)):
            slope = slopes[i] / len(sequences) - decay * value
            momentum[i] = 0.9 * momentum[i] + 0.1 * slope
            spread[i] = 0.99 * spread[i] + 0.01 * slope**2
            value += rate * (momentum[i] / (1 - 0.9**turn)) / (np.sqrt(spread[i] / (1 - 0.99**turn)) + 1e-8)
    return Extractor({name: float(weights[i]) for name, i in names.items()}, steps.tolist())


@lru_cache(maxsize=1)
def default_extractor() -> Extractor:
    """An extractor trained on the made-up labelled pages."""
    return train_extractor(labelled_pages())


def main_text(extractor: Extractor | None = None):
    """Column function: main text of an HTML page; empty if it has none, null counts as empty."""
    trained = extractor or default_extractor()
    return text_function(lambda pages: pa.array([trained.extract(page) for page in pages], pa.string()), "string")
