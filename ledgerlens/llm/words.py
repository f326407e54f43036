"""Words of whole text columns as numpy arrays.

A text column arrives in a Spark task as one Arrow buffer of UTF-8 bytes. Its
words are found and hashed to 64 bits there, for many texts at once and without
a Python string per word. Every byte of a non-ASCII character counts as a word
character wherever a word may hold such characters, so cutting bytes equals
cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone.
BLOCK_BYTES = 1 << 20
# Bytes hashed at once inside a block.
HASH_BYTES = 1 << 17


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values one-to-one over their range."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


PLACE = _powers(0x9E3779B97F4A7C15, HASH_BYTES)
_STEP = _powers(0xD6E8FEB86659FD93, 64)


class Alphabet(NamedTuple):
    """``kinds``: per byte 0 for a separator, else the kind of word it belongs
    to (a change of kind ends a word); ``codes``: per byte its hashed value."""

    kinds: np.ndarray
    codes: np.ndarray


def alphabet(*kinds: str | bytes, lower: bool = True, non_ascii: int = 1) -> Alphabet:
    """Words made of the ASCII characters in each of ``kinds``, letters A-Z read
    as a-z if ``lower``; other characters belong to kind ``non_ascii``."""
    table = np.zeros(256, np.uint8)
    table[128:] = non_ascii
    for k, chars in enumerate(kinds, 1):
        table[[ord(c) for c in chars]] = k
    values = np.arange(256, dtype=np.uint64)
    if lower:
        values[65:91] += np.uint64(32)
    codes = mix64(values + np.uint64(0x51ED270B))
    codes[table == 0] = 0
    return Alphabet(table, codes)


_ASCII = "".join(map(chr, range(128)))
_LETTERS_DIGITS = "".join(c for c in _ASCII if c.isalnum())
_WHITE = " \t\n\v\f\r"

#: Runs of anything but white space (space, \t, \n, \v, \f, \r), lower-cased.
SPACED = alphabet("".join(c for c in _ASCII if c not in _WHITE))
#: Runs of letters, digits and non-ASCII characters, lower-cased.
PLAIN = alphabet(_LETTERS_DIGITS)
#: As PLAIN, and runs of punctuation as words of their own.
MARKED = alphabet(_LETTERS_DIGITS, "".join(c for c in _ASCII if c not in _WHITE and not c.isalnum()))


class Words(NamedTuple):
    """Words of consecutive texts: ``hashes`` and the byte ``starts`` of each
    word, and ``bounds``: text i has the words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column (null: empty) into runs of whole texts of about
    ``size`` bytes: their bytes, and where each text starts (and the last ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, content = texts.buffers()
    ends = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words_of(data: np.ndarray, texts: np.ndarray, letters: Alphabet) -> Words:
    """The words of a run of texts, as ``text_blocks`` gives it."""
    kinds = letters.kinds[data]
    begins = np.empty(len(kinds), bool)
    begins[:1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=begins[1:])
    begins[texts[:-1][texts[:-1] < len(kinds)]] = True
    starts = np.flatnonzero(begins & (kinds > 0))
    return Words(_hashes(data, starts, texts, letters), starts, np.searchsorted(starts, texts))


def _hashes(data: np.ndarray, starts: np.ndarray, texts: np.ndarray, letters: Alphabet) -> np.ndarray:
    # A word reaches to the next change of kind; separators add nothing, and no
    # word lies between two starts but the first one.
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + HASH_BYTES)))
        lo, hi = starts[i], starts[j] if j < len(starts) else len(data)
        at = starts[i:j] - lo
        place = np.arange(hi - lo) - np.repeat(at, np.diff(at, append=hi - lo))
        out[i:j] = np.add.reduceat(letters.codes[data[lo:hi]] * PLACE[place & (HASH_BYTES - 1)], at)
        i = j
    return mix64(out)


def beginnings(data: np.ndarray, texts: np.ndarray, words: Words, letters: Alphabet, size: int) -> np.ndarray:
    """One hash for the first ``size`` bytes of each word (a shorter word: all of it)."""
    ends = np.repeat(texts[1:], np.diff(words.bounds))
    total, inside = np.full(len(words.starts), 1, np.uint64), np.ones(len(words.starts), bool)
    for k in range(size):
        at = np.minimum(words.starts + k, len(data) - 1)
        inside &= (words.starts + k < ends) & (letters.kinds[data[at]] > 0)
        total += np.where(inside, letters.codes[data[at]] * PLACE[k], 0)
    return mix64(total)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += hashes[k : k + size] * _STEP[k % 64]
    return mix64(total)


def as_longs(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's 64-bit integers."""
    return hashes.view(np.int64)
