"""Byte-level BPE as a finite-state transducer, and streaming decoding.

A sequence of tokens is the BPE encoding of a piece of text exactly if no merge
could cross any border between two neighbours.  So the last token is all that a
reader needs to know: it is the state of a machine that reads a token's bytes and
emits its id, if that token may follow.  Exactly one way leads to the end of a
piece.  Longer tokens are tried first; where no token leads on, the reader goes
back and never comes to that place again.  States and steps are built when texts
need them.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDE_PATTERN = regex.compile(SPLIT_PATTERN)
#: Characters of which the standard library's matcher, which is faster, does not know the kind.
HIGH = re.compile("[\U00010000-\U0010ffff]")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces and pairs of neighbouring tokens kept before their tables start anew.
MAX_PIECES, MAX_PAIRS = 100_000, 300_000
#: Bytes by which it is looked up how long a token can be.
HEAD = 4
#: Pieces or tokens handled at once within one long text.
RUN = 100_000


def rank_file(folder: str | None = None) -> str:
    """Path of the default rank file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _low_pattern() -> re.Pattern:
    """``SPLIT_PATTERN`` for the standard library's matcher, for texts without ``HIGH`` characters."""
    low = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    runs = (regex.findall(kind, low) for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    letter, number, space = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in found) for found in runs)
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+")


LOW_PATTERN = _low_pattern()


class _Made(dict):
    """Values are made when they are first asked for."""

    __slots__ = ("make",)

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class Transducer:
    """Encodes pieces of text; its machine grows as texts need it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: The length of the longest token that begins with these bytes.
        self.reach: dict[bytes, int] = {}
        for token in ranks:
            if len(token) >= HEAD:
                self.reach[token[:HEAD]] = max(len(token), self.reach.get(token[:HEAD], 0))
        self.edges = _Made(self.edge)
        #: For each last token, which ones may follow; any token may be the first.
        self.start, self.states, self.pairs = _Made(lambda token: True), _Made(lambda last: _Made(partial(self.fit, last))), 0

    def halves(self, token: bytes) -> list[bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, rank: int) -> tuple[list, list]:
        """The parts of a token that touch its right and its left end while it is built, each with the rank of the merge that uses it up."""
        found = []
        for side in (1, 0):
            part, until, parts = self.tokens[rank], 1 << 60, []
            while True:
                parts.append((part, until))
                if len(part) == 1:
                    break
                until = self.ranks[part]
                part = self.halves(part)[side]
            found.append(parts[::-1])
        return found[0], found[1]

    def fit(self, last: int, token: int) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone."""
        self.pairs += 1
        if self.pairs > MAX_PAIRS:
            self.states.clear()
            self.pairs = 0
        lefts, rights = iter(self.edges[last][0]), iter(self.edges[token][1])
        left, right = next(lefts), next(rights)
        while left:
            (a, a_until), (b, b_until) = left, right
            # Of equal merges the leftmost comes first: the left token's own, then the crossing one.
            rank = self.ranks.get(a + b)
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            if a_until <= b_until:
                left = next(lefts, None)
            else:
                right = next(rights)
        return True

    def encode(self, piece: bytes) -> bytes:
        """Packed token ids of one piece."""
        rank, reach, states, size = self.ranks.get, self.reach.get, self.states, len(piece)
        out, state, at, closed = array("I"), self.start, 0, set()
        longest = min(size, reach(piece[:HEAD], HEAD - 1))
        while at < size:
            for end in range(longest, at, -1):
                token = rank(piece[at:end])
                if token is not None and end not in closed and state[token]:
                    out.append(token)
                    state, at = states[token], end
                    longest = min(size, at + reach(piece[at : at + HEAD], HEAD - 1))
                    break
            else:
                # No token leads on from here, so the one before must be shorter.
                closed.add(at)
                longest, at = at - 1, at - len(self.tokens[out.pop()])
                state = states[out[-1]] if out else self.start
        return out.tobytes()


class _Pieces(dict):
    """Packed token ids of pieces met before; of those met long ago only the ones met again are kept."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine, self.older = machine, {}

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            packed = self.machine.encode(piece.encode())
        if len(piece) <= 64:
            if len(self) >= MAX_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=2)
def _loaded(path: str) -> _Pieces:
    return _Pieces(Transducer(read_ranks(path)))


def encode_text(text: str, pieces: _Pieces) -> bytes:
    """Packed token ids of a whole text; long texts are split piece by piece."""
    pattern = LOW_PATTERN if text.isascii() or not HIGH.search(text) else WIDE_PATTERN
    if len(text) <= 8 * RUN:
        return b"".join(map(pieces.__getitem__, pattern.findall(text)))
    found = (m[0] for m in pattern.finditer(text))
    return b"".join(iter(lambda: b"".join(map(pieces.__getitem__, islice(found, RUN))), b""))


def encode(text: Column | str, ranks: str | None = None) -> Column:
    """Token ids of each whole text as little-endian unsigned 32-bit integers in one binary value.

    Null and empty texts have no tokens (an empty value).  Strings that look like
    special tokens are ordinary text.  ``ranks`` is the path of a rank file that
    every executor can read; by default that in the folder ``TOKENIZER_DIR``."""
    path = ranks or rank_file()

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        pieces = _loaded(path)
        return pa.array((encode_text(x.as_py() or "", pieces) for x in texts), pa.binary())

    return packed(text)


class Vocabulary(NamedTuple):
    """The bytes of all tokens, one after the other, and where each id's begin and how many they are; ids without a token have none."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    tokens = _loaded(path).machine.tokens
    held = [tokens.get(n, b"") for n in range(max(tokens) + 1)]
    sizes = np.array([len(token) for token in held])
    return Vocabulary(np.frombuffer(b"".join(held), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes)


def _token_bytes(ids: np.ndarray, known: Vocabulary) -> bytes:
    sizes = known.sizes[ids]
    if not sizes.all():
        raise ValueError(f"no token has the id {ids[sizes == 0][0]}")
    ends = np.cumsum(sizes)
    return known.data[np.arange(sizes.sum()) + np.repeat(known.starts[ids] - ends + sizes, sizes)].tobytes()


def decode_tokens(packed: bytes, known: Vocabulary) -> str:
    """Text of packed ids, read in runs: a character whose bytes are spread over tokens appears with its last byte."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = np.frombuffer(packed, dtype="<u4")
    out = [machine.decode(_token_bytes(ids[i : i + RUN], known)) for i in range(0, len(ids), RUN)]
    return "".join(out) + machine.decode(b"", final=True)


def decode(packed: Column | str, ranks: str | None = None, *, keep: bool = False) -> Column:
    """The text that packed token ids stand for; null and empty values give an empty text.

    With ``keep``, a structure of the ids (``tokens``) and the ``text``: if both are
    wanted of texts that ``encode`` reads in the same job, each is then encoded only once.
    Bytes that are no UTF-8 become U+FFFD; an id outside the vocabulary fails the job."""
    path = ranks or rank_file()

    def decoded(values: pa.Array) -> pa.Array:
        known = _vocabulary(path)
        return pa.array((decode_tokens(x.as_py() or b"", known) for x in values), pa.string())

    @F.arrow_udf("string")
    def texts(values: pa.Array) -> pa.Array:
        return decoded(values)

    @F.arrow_udf("struct<tokens:binary,text:string>")
    def both(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([values, decoded(values)], ["tokens", "text"])

    return both(packed) if keep else texts(packed)
