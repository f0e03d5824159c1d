"""Byte-pair encoding and decoding with forced cuts.

A pair of neighbouring bytes that stands in no token of the vocabulary can never
be merged, so a text may be cut between the two with certainty.  The cuts used
are those before white space, where the vocabulary's own word pattern ends a
word too.  Which bytes allow them is read off the vocabulary: some tokens hold a
space behind a no-break space, for example, so behind its last byte there is no
cut.  A text is cut at the first such place behind every ``FRAGMENT`` characters,
its fragments are encoded independently, and their ids are concatenated.  So the
encoder never holds more than a piece of a very long text.

Texts are independent rows: there is no shuffle.

Edge cases: a NULL or empty text has no ids and decodes to the empty text;
special tokens found in a text become their own ids, as the vocabulary file says.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from icuspark.session import let_workers_import

SPACES = b" \t\n\v\f\r"
FRAGMENT = 20_000
# The word pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """Letter of the vocabulary file -> byte: visible Latin-1 characters stand for themselves,
    the other bytes for the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def joined_pairs(tokens: list[bytes]) -> np.ndarray:
    """Which pairs of bytes (first, second) stand next to each other inside some token."""
    joined = np.zeros((256, 256), bool)
    for token in tokens:
        joined[list(token[:-1]), list(token[1:])] = True
    return joined


def certain_cuts(joined: np.ndarray) -> re.Pattern:
    """Matches the empty string at certain cuts before white space.

    There is none behind characters whose last byte allows no cut.  Characters
    beyond the basic plane count as such.
    """
    unsure = {b for b in range(256) if b not in SPACES and joined[b, list(SPACES)].any()}
    behind = "".join(re.escape(chr(c)) for c in range(0x10000)
                     if not 0xD800 <= c < 0xE000 and chr(c).encode()[-1] in unsure)
    return re.compile(rf"(?<=[^\s{behind}\U00010000-\U0010ffff])(?=[ \t-\r])")


class ByteBPE:
    """Encoder and decoder for the text of one vocabulary file."""

    def __init__(self, vocabulary: str):
        letters, parsed = _byte_letters(), json.loads(vocabulary)
        ids = {bytes(letters[c] for c in t): i for t, i in parsed["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        tokens = {i: t for t, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_binary())
        self.cuts = certain_cuts(joined_pairs(list(ids)))
        for special in self.special:
            ids.pop(special.encode(), None)
        # Merges run in the order of their ids, as byte-level vocabularies number them.
        self.merges = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ids, special_tokens=self.special)

    def fragments(self, text: str, size: int = FRAGMENT) -> Iterator[str]:
        """Cuts a text at the first certain cut behind every ``size`` characters."""
        at = 0
        while at < len(text):
            cut = self.cuts.search(text, at + size)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def encode(self, text: str, size: int = FRAGMENT) -> list[np.ndarray]:
        """The ids of each fragment, in order."""
        return [self.merges.encode_to_numpy(f, allowed_special="all") for f in self.fragments(text, size)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become replacement characters."""
        ends = np.cumsum(np.append(0, ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.tokens.take(ids.flatten()))
        joined = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> ByteBPE:
    return ByteBPE(vocabulary)


def codec(spark: SparkSession, vocabulary_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions (encode: text -> array of ids, decode: array of ids -> text) for a vocabulary file.

    The file is read on the driver and sent to the workers once; its size is
    that of the vocabulary, whatever the data.
    """
    let_workers_import(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(shared.value)
        parts = [bpe.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(sum(map(len, p)) for p in parts)])
        ids = np.concatenate([np.zeros(0, np.uint32), *chain.from_iterable(parts)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _loaded(shared.value).decode(ids)

    return encode, decode
