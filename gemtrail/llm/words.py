"""Words of whole Arrow text columns as NumPy arrays, hashed without a Python loop.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D. Texts are UTF-8, so a word's bytes never split a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # texts handled at once; one longer text is handled alone
PAD = 8
LANES = 32  # words of over 8 * LANES bytes are hashed one by one

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
MARKS = np.ones(256, bool)  # every ASCII character but digits and lower-case letters
MARKS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the 64-bit range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from its head's and its last item's hash."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


@dataclass
class Words:
    """Words of a run of texts: byte spans, the text each is in, and the texts' bounds in words."""

    data: np.ndarray  # the texts' bytes, with PAD zero bytes before and after
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]
    byte_bounds: np.ndarray  # and the bytes byte_bounds[i] to byte_bounds[i + 1] of data

    def load(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each position as one number."""
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, 0, (1,))
        return eight[at] & _MASK[size]

    def hashes(self) -> np.ndarray:
        size = self.end - self.start
        out = mix(size.astype(np.uint64) + np.uint64(0x51ED270B))
        live = np.arange(len(size))
        for lane in range(LANES):
            live = live[size[live] > 8 * lane]
            if not len(live):
                return out
            part = self.load(self.start[live] + 8 * lane, np.minimum(size[live] - 8 * lane, 8))
            out[live] = join_hashes(out[live], part)
        for i in live[size[live] > 8 * LANES]:
            word = self.data[self.start[i] : self.end[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out


def slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column with about SLICE_BYTES of text each."""
    offsets = _offsets(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def _offsets(column: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def words_of(column: pa.Array, lower: bool, apart: np.ndarray = _SPACE) -> Words:
    """Words of a text column (null: none), with A-Z in lower case if asked for.

    ``apart`` says which bytes part words; it must part at none of 0x80 and above.
    """
    texts = column.fill_null("")
    bounds = _offsets(texts)
    raw = b"".join(texts.cast(pa.binary()).to_pylist())
    data = np.frombuffer(bytes(PAD) + (raw.lower() if lower else raw) + bytes(PAD), np.uint8)
    bounds = bounds + PAD
    solid = ~apart[data]
    solid[:PAD] = solid[len(data) - PAD :] = False
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    edges = bounds[1:-1]  # neighbouring texts touch: a word ends where its text ends
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    start = np.flatnonzero(first)
    end = np.flatnonzero(last) + 1
    cuts = np.searchsorted(start, bounds)
    return Words(data, start, end, np.repeat(np.arange(len(texts)), np.diff(cuts)), cuts, bounds)
