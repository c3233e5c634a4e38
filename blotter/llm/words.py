"""Words of many texts at once as numpy arrays of 64-bit hashes.

Texts of an Arrow column are joined into one byte buffer per block, so that the numpy work runs
over about half a megabyte at a time however long or short the single texts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_LETTERS = {b: b + 32 for b in range(65, 91)}
_BLANKS = {0x20, *range(0x09, 0x0E)}
# Byte translations, applied to UTF-8 (bytes of characters beyond ASCII are 0x80 and above).
# KEEP: words are runs without ASCII white space. LOWER: the same with A-Z lowered.
# ALNUM: A-Z lowered; words are runs of ASCII letters, digits and characters beyond ASCII.
KEEP = bytes(32 if b in _BLANKS else b for b in range(256))
LOWER = bytes(32 if b in _BLANKS else _LETTERS.get(b, b) for b in range(256))
ALNUM = bytes(
    _LETTERS.get(b, b) if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)
)

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalizer: spreads every input bit over the whole output."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), seed=1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            factors = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.multiply.accumulate(factors)
    return _POWERS["up"][:n], _POWERS["down"][:n]


@dataclass
class Words:
    """The words of a block of texts, in order. ``text`` gives each word's text within the block."""

    count: int  # texts in the block
    data: np.ndarray  # the translated bytes, texts separated by one blank
    text_starts: np.ndarray  # byte at which each text begins, and one past the last
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        up, down = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * up[1:], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts], seed=2)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a per-word value over each text."""
        return np.bincount(self.text, weights=values, minlength=self.count).astype(np.int64)

    def first_words(self) -> np.ndarray:
        """Index of each text's first word, and one past the last word."""
        return np.searchsorted(self.text, np.arange(self.count + 1))


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """Cut a column into lists of texts of about ``most`` characters (one longer text stays whole);
    nulls become empty."""
    held: list[str] = []
    size = 0
    # A few texts at a time become Python strings: an Arrow batch may hold ten thousand.
    for text in (t for low in range(0, len(texts), 64) for t in texts.slice(low, 64).to_pylist()):
        text = text or ""
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def words_of(texts: list[str], table: bytes) -> Words:
    parts = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(parts).translate(table), dtype=np.uint8)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    text_starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = data != 32
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    text = np.searchsorted(text_starts, starts, side="right") - 1
    return Words(len(texts), data, text_starts, starts, np.flatnonzero(edges == -1), text)


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hash of every ``n`` neighbouring words (also across texts: callers drop
    those windows)."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total = total * _BASE + hashes[k : k + size]
    return mix(total, seed=3)
