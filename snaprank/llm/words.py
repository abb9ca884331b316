"""Words and word shingles of many texts at once, as arrays of 64-bit hashes.

Texts are joined into one byte buffer and hashed with array operations, so a task handles
a block of documents without a Python step per word. A word's hash depends on its bytes
alone, with A-Z read as a-z; two different words share one with probability about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Bytes that separate words: white space only, or everything but letters, digits and
#: the bytes of non-ASCII characters.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = np.array(
    [b < 0x80 and not chr(b).isalnum() for b in range(256)], dtype=bool
)

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Block(NamedTuple):
    """Words of texts `start` up to `stop`: text i has words first[i-start]:first[i-start+1]."""

    start: int
    stop: int
    first: np.ndarray
    words: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=None)
def _byte_codes() -> np.ndarray:
    letters = np.arange(256)
    letters[65:91] += 32
    return mix(letters.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=None)
def _block_powers(base: int) -> np.ndarray:
    return _powers(base, BLOCK_BYTES + 1)


def _hash_block(texts: list[bytes], breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    size = len(buffer)
    if size <= BLOCK_BYTES:
        up, down = _block_powers(_BASE)[:size], _block_powers(_INVERSE)
    else:
        up, down = _powers(_BASE, size), _powers(_INVERSE, size)
    inside = np.zeros(size + 1, dtype=np.int8)
    inside[1:] = ~breaks[buffer]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[buffer] * up, out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return np.searchsorted(starts, offsets), words


def word_blocks(texts: Iterable[str | None], breaks: np.ndarray) -> Iterator[Block]:
    """Hash the words of `texts` in blocks of about BLOCK_BYTES; a longer text is a block of
    its own. A null text has no words."""
    held: list[bytes] = []
    size = start = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) >= BLOCK_BYTES:
            yield Block(start, start + len(held), *_hash_block(held, breaks))
            start, held, size = start + len(held), [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield Block(start, start + len(held), *_hash_block(held, breaks))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words from each position on; positions too near the end are left
    out. Runs across texts are included: callers keep those inside one text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, size, dtype=np.uint64)
    for k, factor in enumerate(mix(np.arange(1, size + 1)) | np.uint64(1)):
        total += words[k : k + n] * factor
    return mix(total)
