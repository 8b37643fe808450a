"""Words of whole text columns as flat arrays: positions and 64-bit hashes, without a per-word loop.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All functions work on the UTF-8 buffer of an
Arrow string column, so a batch of texts costs a few passes over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_PRIME = np.uint64(0x9E3779B97F4A7C15)
#: Random 64-bit value of each byte, so that equal sums of bytes don't collide.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
#: Texts are hashed in runs of about this many bytes, which bounds the working arrays.
RUN_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    have = _POWERS.get(int(base))
    if have is None or len(have) < n:
        have = _POWERS[int(base)] = _powers(base, max(n, RUN_BYTES + 1))
    return have[:n]


_INVERSE = np.uint64(pow(int(_PRIME), -1, 2**64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[s:e] for every (s, e), equal for equal sequences, from one running sum."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_PRIME, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts])


def token_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """The value that each byte has in hashes; with lower, A-Z have those of a-z."""
    table = _BYTE_VALUE
    if lower:
        table = table.copy()
        table[65:91] = table[97:123]
    return table[data]


@dataclass
class Words:
    """Words of a run of texts: byte spans in `data`, their hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # len(texts) + 1 offsets into starts

    def text(self, i: int) -> slice:
        return slice(self.first[i], self.first[i + 1])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts end to end, and where each begins and ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    bytes_ = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return bytes_[at[0] : at[-1]], at - at[0]


def runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges (i, j) of consecutive texts, each of about run_bytes bytes or one longer text."""
    _, at = buffers(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + run_bytes, side="right")) - 1)
        yield i, j
        i = j


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Words of the texts; null counts as empty. With lower, A-Z hash like a-z."""
    data, at = buffers(texts)
    # A gap is put before each text, so that a word never runs on into the next text.
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~space
    begins = word[1:-1] & ~word[:-2]
    inner = at[:-1][at[:-1] < len(data)]
    begins[inner] = ~space[inner]
    stops = word[1:-1] & ~word[2:]
    last = at[1:][at[1:] > 0] - 1
    if len(last):
        stops[last] = ~space[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, span_hashes(token_values(data, lower), starts, ends), np.searchsorted(starts, at))
