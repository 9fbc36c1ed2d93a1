"""Word shingles of texts as sorted sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SIZE = 5
#: Bytes of text that are hashed together; bounds the memory of a task.
BATCH_BYTES = 500_000

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64
)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(texts: list[bytes]) -> list[np.ndarray]:
    """Hashes of the shingles of each text, in order, repeated ones included."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[data]
    start = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    if not len(start):
        return [np.zeros(0, np.uint64)] * len(texts)
    # A word's hash is a polynomial of its bytes; blanks add nothing to it.
    length = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]])) - start
    place = np.arange(len(data)) - np.repeat(start, np.diff(np.append(start, len(data)))) if start[0] == 0 else None
    if place is None:
        data, blank = data[start[0] :], blank[start[0] :]
        place = np.arange(len(data)) - np.repeat(start - start[0], np.diff(np.append(start, len(data) + start[0])))
    powers = np.cumprod(np.full(int(length.max()) + 1, _BASE))
    terms = np.where(blank, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * powers[np.where(blank, 0, place)])
    word = mixed(np.add.reduceat(terms, start - start[0]))
    owner = np.searchsorted(np.cumsum(sizes), start, "right")
    count = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(count) - count
    padded = np.concatenate([word, np.zeros(SIZE, np.uint64)])
    whole = mixed(sum(padded[i : i + len(word)] * _PLACES[i] for i in range(SIZE)))
    found = []
    for a, n in zip(first.tolist(), count.tolist(), strict=True):
        if n >= SIZE:
            found.append(whole[a : a + n - SIZE + 1])
        else:  # too few words: all of them make one shingle, marked with their number
            found.append(mixed(np.sum(word[a : a + n] * _PLACES[:n], keepdims=True) + np.uint64(n)) if n else word[:0])
    return found


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    Words are split at U+0009 to U+000D and the space, and A to Z count as a to
    z.  A text of fewer than ``SIZE`` words is one shingle; a text without words has none.
    """
    part: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()  # of bytes: A to Z only
        part.append(data)
        held += len(data)
        if held >= BATCH_BYTES:
            yield from map(np.unique, _hashes(part))
            part, held = [], 0
    if part:
        yield from map(np.unique, _hashes(part))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions that ``factors`` name."""
    values, factors = ((x >> np.uint64(32)).astype(np.uint32) for x in (shingles, factors))
    factors = factors | np.uint32(1)
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    held = np.empty((128, len(factors)), np.uint32)  # small enough for the processor's cache
    for a in range(0, len(values), len(held)):
        part = values[a : a + len(held), None]
        np.minimum(low, np.multiply(part, factors, out=held[: len(part)]).min(0), out=low)
    return low


def hash_factors(count: int) -> np.ndarray:
    """Multipliers, the same on every machine."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
