"""Words of a text and 64-bit hashes of words and word sequences, computed with numpy on UTF-8 bytes.

A word is a run of bytes of one class. Both classes used here (everything but
white space; letters, digits and all non-ASCII characters) can be told from
single bytes, because every byte of a multi-byte character is 128 or more.
"""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256, dtype=np.uint8)
#: Bytes with A-Z in lower case; all others stay.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: All bytes as they are.
AS_WRITTEN = _BYTES
#: Word bytes of ``[^\x20\x09-\x0D]+``.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Word bytes of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]+``, after lower-casing.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_OF_BYTE = mix(np.arange(256, dtype=np.uint64))


def find_words(text: str | None, word_bytes: np.ndarray, folded: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of ``text``, each replaced by its entry in ``folded``, and start and end offsets of its words; all empty for null."""
    data = folded[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return data, edges[0::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word: a sum of byte hashes, each times a random factor of its place in the word."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    factors = mix(np.arange(int(lengths.max()), dtype=np.uint64) + np.uint64(1 << 40)) | np.uint64(1)
    return mix(np.add.reduceat(_OF_BYTE[data[place + np.repeat(starts, lengths)]] * factors[place], first))


def hash_sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; with fewer words, one hash of them all; none without words."""
    n = min(n, len(hashes))
    if not n:
        return np.empty(0, dtype=np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last] + np.uint64(n)
    for k in range(1, n):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15 | 1) + hashes[k : k + last])
    return out
