"""Word shingles of whole texts, hashed in numpy straight from Arrow buffers.

Words are maximal runs of bytes other than ASCII white space, with A-Z
lower-cased. A text's shingles are its distinct runs of five words; a text of
one to four words has one shingle, the whole sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
_SLICE_BYTES = 1 << 19
_powers: dict[int, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of MurmurHash3."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, _SLICE_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= _SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as (UTF-8 bytes, text offsets), about half a
    megabyte each; a longer text comes alone. A null text is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + _SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """A hash for each word, where it starts and ends, and where each text's
    words begin among them."""
    if not len(data):
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 2, np.zeros(len(offsets), np.int64)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(in_word & (cut[:-1] | ~np.r_[False, in_word[:-1]]))
    ends = np.flatnonzero(in_word & (cut[1:] | ~np.r_[in_word[1:], False])) + 1
    # A polynomial hash of any range of bytes, from one running sum.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts]
    return mixed(hashes), starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text's words begin among them."""
    hashes, _, _, first = find_words(data, offsets)
    return hashes, first


def _sequence_hash(words: list[np.ndarray]) -> np.ndarray:
    h = np.full(len(words[0]), len(words), np.uint64)
    for w in words:
        h = mixed(h * np.uint64(_BASE) + w)
    return h


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    for data, offsets in slices(texts):
        words, first = word_hashes(data, offsets)
        n = max(len(words) - WORDS_PER_SHINGLE + 1, 0)
        runs = _sequence_hash([words[k:k + n] for k in range(WORDS_PER_SHINGLE)]) \
            if n else words[:0]
        for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
            if hi - lo >= WORDS_PER_SHINGLE:
                yield np.unique(runs[lo:hi - WORDS_PER_SHINGLE + 1])
            elif hi > lo:
                yield _sequence_hash([words[k:k + 1] for k in range(lo, hi)])
            else:
                yield words[:0]
