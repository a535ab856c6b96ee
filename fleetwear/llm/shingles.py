"""Vectorised word and shingle hashing over the raw bytes of text columns.

Words are runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Every word gets a 64-bit polynomial hash of its UTF-8
bytes, every window of five words a 64-bit hash of its word hashes. All steps are array
operations over whole blocks of text, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Bytes of text hashed at once; longer texts are cut at white space, so memory stays bounded.
BLOCK_BYTES = 1 << 20

_SEPARATORS = b" \t\n\x0b\x0c\r"
_MASK = (1 << 64) - 1


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values() -> np.ndarray:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix64(folded + np.uint64(0x9E3779B97F4A7C15))


_VALUES = _byte_values()
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[list(_SEPARATORS)] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_MAX_POWER = 64


def _powers(base: int, n: int) -> np.ndarray:
    out, value = np.empty(n, dtype=np.uint64), 1
    for i in range(n):
        out[i] = value
        value = value * base & _MASK
    return out


_BYTE_POWERS = _powers(_BASE, _MAX_POWER)
_WORD_POWERS = _powers(0xD6E8FEB86659FD93, SHINGLE_WORDS)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every word in a block of bytes."""
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not(_IS_SEPARATOR[data], out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64), starts
    lengths = ends - starts
    body = data[inside[1:-1]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(body), dtype=np.int64) - np.repeat(first, lengths)
    # Beyond the table of powers a byte's place is mixed in, so long words stay distinct.
    weight = _BYTE_POWERS[place % _MAX_POWER]
    if lengths.max() > _MAX_POWER:
        weight = weight * (mix64(place // _MAX_POWER) | np.uint64(1))
    sums = np.add.reduceat(_VALUES[body] * weight, first)
    return mix64(sums + lengths.astype(np.uint64)), starts


def _blocks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about BLOCK_BYTES together."""
    start, size = 0, 0
    for i, n in enumerate(lengths):
        if size and size + n > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += int(n)
    if start < len(lengths):
        yield start, len(lengths)


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """Word hashes of one text, block by block, each cut after white space."""
    found, start = [], 0
    while start < len(data):
        stop = min(len(data), start + BLOCK_BYTES)
        if stop < len(data):
            cuts = np.flatnonzero(_IS_SEPARATOR[data[start:stop]])
            step = BLOCK_BYTES
            while not len(cuts) and stop < len(data):
                step *= 2
                stop = min(len(data), start + step)
                cuts = np.flatnonzero(_IS_SEPARATOR[data[start:stop]])
            if stop < len(data):
                stop = start + int(cuts[-1]) + 1
        found.append(_word_hashes(data[start:stop])[0])
        start = stop
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; none for a null text."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    lengths = np.array([len(r) + 1 for r in raw], dtype=np.int64)
    for lo, hi in _blocks(lengths):
        if hi - lo == 1 and lengths[lo] > BLOCK_BYTES:
            yield _long_text_words(np.frombuffer(raw[lo], dtype=np.uint8))
            continue
        data = np.frombuffer(b"\n".join(raw[lo:hi]), dtype=np.uint8)
        hashes, starts = _word_hashes(data)
        borders = np.searchsorted(starts, np.cumsum(lengths[lo:hi]))
        previous = 0
        for border in borders:
            yield hashes[previous:border]
            previous = int(border)


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The distinct, sorted hashes of a text's five-word windows.

    A text with fewer words has its whole word sequence as its only shingle; one without
    words has none.
    """
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total += words[i : len(words) - width + 1 + i] * _WORD_POWERS[i]
    return np.unique(mix64(total + np.uint64(width)))


HASHES = 128


def multipliers(seed: int = 7, count: int = HASHES) -> np.ndarray:
    """Odd 64-bit factors, one for each multiply-and-shift hash function."""
    return mix64(np.arange(count, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest 32-bit hash of a set under each function (a MinHash signature)."""
    lowest = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), 1024):
        hashed = (shingles[at : at + 1024, None] * factors) >> np.uint64(32)
        np.minimum(lowest, hashed.min(axis=0).astype(np.uint32), out=lowest)
    return lowest
