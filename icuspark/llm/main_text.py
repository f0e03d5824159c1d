"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A leaf block is a run of text between the borders of block elements; inline
elements and line breaks do not end it.  Each block has features of its
ancestors (element names, words of class and id names, once more for the
innermost that names a part of the page) and of its text (length,
share of links, punctuation).  The field weighs these together with the labels
of neighbouring blocks and is decoded by Viterbi's algorithm, so a short line
between two paragraphs stays in the article, and a long one among comments does not.

The field is fitted on the driver to labelled pages, 1,000 made-up ones by
default (see :mod:`icuspark.llm.labelled_pages`), and travels to the tasks as a table
of some hundred weights.  Pages are then extracted one by one.

Character references are decoded, white space inside a block becomes one space,
and the article's blocks are joined in page order by an empty line.

Edge cases: a NULL or empty page, and one without an article, gives an empty
text; pages cut in the middle are read as far as they go; repeated rows are
extracted alike; other columns are kept by the caller.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from icuspark.session import let_workers_import

from .labelled_pages import made_up_pages

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img kbd label mark q ruby rt s samp small "
             "span strike strong sub sup time tt u var wbr br".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style noscript template svg math select textarea option iframe object button".split())
PARTS = {"article", "aside", "footer", "form", "header", "main", "nav"}
# Everything up to the closing tag of these is text, whatever it looks like.
RAW = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}
# Each alternative matches wherever it starts, up to the end of a page cut short, so reading takes one pass.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)
    |(?P<text>[^<]++|<)""", re.DOTALL | re.VERBOSE)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?+""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LABEL = "data-main"
STEPS, RATE, PENALTY = 150, 0.1, 1e-3


@dataclass
class Block:
    text: str
    features: tuple[str, ...]
    label: int


class _Element(NamedTuple):
    tag: str
    around: frozenset[str]  # features of it and of all elements around it
    part: tuple[str, ...]  # features of the innermost element that names a part of the page
    label: int
    unseen: bool


class _Blocks:
    """Collects the leaf blocks of a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [_Element("", frozenset(), (), 0, False)]
        self.parts: list[str] = []
        self.linked, self.in_link = 0, False

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element = self.open[-1]
            features = (*element.around, *element.part, f"own {element.tag}", *_text_features(text, self.linked))
            self.blocks.append(Block(text, features, element.label))
        self.parts, self.linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        if tag in INLINE:
            return
        self._end_block()
        if tag in VOID:
            return
        if self.open[-1].tag == "p" or tag == self.open[-1].tag in ("li", "dt", "dd", "tr", "td"):
            self.open.pop()
        _, around, part, label, unseen = self.open[-1]
        found = {f"in {tag}"}
        for name, value in ATTRIBUTE.findall(attributes):
            value = value.strip("\"'")
            if name.lower() in ("class", "id", "role"):
                words = [w.lower() for w in NAME_WORD.findall(value)]
                found.update(f"name {w}" for w in words)
                found.update(f"name {w[:5]}~" for w in words if len(w) >= 5)
            elif name == LABEL:
                label = int(value == "1")
        if tag in PARTS or len(found) > 1:
            part = tuple(f"part {f}" for f in sorted(found))
        around = around if found <= around else around | found
        self.open.append(_Element(tag, around, part, label, unseen or tag in UNSEEN))

    def _end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in INLINE or all(element.tag != tag for element in self.open):
            return
        self._end_block()
        while self.open.pop().tag != tag:
            pass

    def read(self, html: str) -> list[Block]:
        at = 0
        while at < len(html):
            token = TOKEN.match(html, at)
            at = token.end()
            if token["text"]:
                if not self.open[-1].unseen:
                    self.parts.append(unescape(token["text"]))
                    self.linked += self.in_link * len(self.parts[-1])
            elif token["tag"] and token["close"]:
                self._end(token["tag"].lower())
            elif token["tag"]:
                tag = token["tag"].lower()
                self._start(tag, token["attrs"])
                if tag in RAW:
                    end = RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self._end_block()
        return self.blocks


def _text_features(text: str, linked: int) -> list[str]:
    size = text.count(" ") + 1
    return ["text", f"words {min(size, 64).bit_length()}", f"linked {min(4, 4 * linked // len(text))}",
            f"ends {'stop' if text[-1] in '.!?…:;"”»' else 'letter' if text[-1].isalnum() else 'other'}",
            f"stops {min(3, text.count('. '))}", *(["mark of rights"] if "©" in text else [])]


def leaf_blocks(html: str | None) -> list[Block]:
    return _Blocks().read(html or "")


@dataclass
class Field:
    """Weights of the features in favour of the article, and of the labels (before, after) of neighbours."""
    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi's algorithm."""
        (out_out, out_in), (in_out, in_in) = self.steps.tolist()
        out_score, in_score, came_from = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            gain = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                to_out = (out_score + out_out, in_score + in_out)
                to_in = (out_score + out_in, in_score + in_in)
                came_from.append((to_out[1] > to_out[0], to_in[1] > to_in[0]))
                out_score, in_score = max(to_out), max(to_in)
            in_score += gain
        labels = [in_score > out_score]
        for before in reversed(came_from):
            labels.append(before[labels[-1]])
        return labels[::-1] if blocks else []


def fit(pages: Iterable[str]) -> Field:
    """Fits the field to labelled pages by gradient steps on their mean log-likelihood."""
    read = [b for b in map(leaf_blocks, pages) if b]
    names = {f: i for i, f in enumerate(sorted({f for blocks in read for b in blocks for f in b.features}))}
    longest = max(map(len, read))
    y = np.zeros((longest, len(read)), int)
    real = np.zeros((longest, len(read)), bool)
    for p, blocks in enumerate(read):
        y[:len(blocks), p], real[:len(blocks), p] = [b.label for b in blocks], True
    x = np.zeros((real.sum(), len(names)), np.float32)
    for row, (t, p) in enumerate(np.argwhere(real)):
        x[row, [names[f] for f in read[p][t].features]] = 1
    both = real[1:]
    seen = np.array([[np.sum(both & (y[:-1] == a) & (y[1:] == b)) for b in (0, 1)] for a in (0, 1)]) / len(read)
    params = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        gain = np.zeros(real.shape)
        gain[real] = x @ params[:-4].astype(np.float32)
        inside, pairs = _marginals(gain, real, params[-4:].reshape(2, 2))
        slope = np.concatenate([(y - inside)[real].astype(np.float32) @ x / len(read),
                                (seen - pairs / len(read)).ravel()]) - PENALTY * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field({f: float(params[i]) for f, i in names.items()}, params[-4:].reshape(2, 2))


def _marginals(gain: np.ndarray, real: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the article for every block, and expected pairs of neighbouring labels, by forward-backward."""
    score = np.stack([np.zeros_like(gain), gain], axis=-1)
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    for t in range(1, len(gain)):
        new = score[t] + np.logaddexp(ahead[t - 1, :, :1] + steps[0], ahead[t - 1, :, 1:] + steps[1])
        ahead[t] = np.where(real[t, :, None], new, ahead[t - 1])
    for t in range(len(gain) - 2, -1, -1):
        after = score[t + 1] + behind[t + 1]
        new = np.logaddexp(steps[:, 0] + after[:, :1], steps[:, 1] + after[:, 1:])
        behind[t] = np.where(real[t + 1, :, None], new, 0)
    total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])[:, None]
    inside = np.exp(ahead + behind - total)[:, :, 1]
    pairs = np.exp(ahead[:-1, :, :, None] + steps + (score + behind)[1:, :, None, :] - total[:, :, None])
    return inside, (pairs * real[1:, :, None, None]).sum(axis=(0, 1))


def main_text(html: str | None, field: Field) -> str:
    blocks = leaf_blocks(html)
    return "\n\n".join(b.text for b, keep in zip(blocks, field.decode(blocks)) if keep)


def extractor(spark: SparkSession, field: Field | None = None) -> Callable[[Column | str], Column]:
    """A column function from HTML to main text; without a field, one is fitted to made-up pages."""
    let_workers_import(spark)
    field = field or fit(made_up_pages())

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py(), field) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")
