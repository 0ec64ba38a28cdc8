"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pieces (words, numbers, runs of signs or white space) and
every piece is merged on its own: the adjacent pair whose joined bytes have
the lowest rank merges first, the leftmost on ties. A segment tree over the
piece's byte positions holds the lowest (rank, position) of every range, so
its root names the next merge, and a merge changes three leaves and their
ancestors: O(log n) even for pieces of many thousand bytes. Pieces of similar
length share one matrix of trees and merge in step, in numpy.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.workers import Task, returns_memory


def split_pattern(letter: str = r"\p{L}", number: str = r"\p{N}", sign: str = r"[^\s\p{L}\p{N}]") -> str:
    """The split pattern that the rank files were made for, with the given classes."""
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+"


# Letters and numbers that Unicode got after version 16, which the vocabularies' own
# library doesn't know yet and splits like signs.
NEWER_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 16FF4-16FF6 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NO_PAIR = np.int64(1) << 62
_MATRIX_CELLS = 1 << 20
_KNOWN_PIECES = 300_000
_TEXTS_AT_ONCE = 200


def splitter() -> Callable[[str], list[str]]:
    """The function that splits a text into the pieces that are merged."""
    newer = "".join("-".join(chr(int(end, 16)) for end in run.split("-"))
                    for run in NEWER_CHARACTERS.split())
    has_newer = re.compile(f"[{newer}]").search
    usual = regex.compile(split_pattern()).findall
    exact = regex.compile(split_pattern(
        rf"(?:(?![{newer}])\p{{L}})", rf"(?:(?![{newer}])\p{{N}})",
        rf"(?:[^\s\p{{L}}\p{{N}}]|[{newer}])")).findall
    return lambda text: (exact if not text.isascii() and has_newer(text) else usual)(text)


class Vocabulary:
    """Token bytes by rank, and the ranks of adjacent pairs."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(a): int(b)
                      for a, b in map(bytes.split, rank_file.splitlines())}
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        self._pairs = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pairs.tolist()], np.int64)
        self._bytes = np.array([self.ranks[bytes([k])] for k in range(256)], np.int64)
        self._known: dict[str, bytes] = {}
        self._split = splitter()

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """(rank, position) of the pairs as one number; _NO_PAIR if they don't
        merge or a side is missing (-1)."""
        wanted = (left << 32) | (right & 0xFFFFFFFF)
        k = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        found = (self._pairs[k] == wanted) & (left >= 0) & (right >= 0)
        return np.where(found, (self._pair_ranks[k] << 32) | at, _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            step = max(1, _MATRIX_CELLS // width)
            for k in range(0, len(own), step):
                part = own[k:k + step]
                for i, ids in zip(part.tolist(), self._merge_matrix(
                        [pieces[i] for i in part], sizes[part], width)):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes], sizes: np.ndarray,
                      width: int) -> list[bytes]:
        n = len(pieces)
        at = np.arange(width, dtype=np.int64)
        live = at < sizes[:, None]
        # One spare column on each side stands for "no neighbour".
        ids = np.full((n, width + 2), -1, np.int64)
        ids[:, 1:-1][live] = self._bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 3, dtype=np.int64), (n, 1))
        before = np.tile(np.arange(-1, width + 1, dtype=np.int64), (n, 1))
        tree = np.full((n, 2 * width), _NO_PAIR, np.int64)
        tree[:, width:] = self._leaf(ids[:, 1:-1], ids[:, 2:], at)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2],
                                                   tree[:, level + 1:2 * level:2])
            level //= 2

        ids, after, before, tree = (x.reshape(-1) for x in (ids, after, before, tree))
        rows = np.arange(n, dtype=np.int64)
        while True:
            best = tree[rows * (2 * width) + 1]
            rows, best = rows[best < _NO_PAIR], best[best < _NO_PAIR]
            if not len(rows):
                break
            row = rows * (width + 2)
            left = (best & 0xFFFFFFFF) + 1
            gone = after[row + left]
            right = after[row + gone]
            prior = before[row + left]
            ids[row + left] = best >> 32
            ids[row + gone] = -1
            after[row + left] = right
            before[row + right] = left
            # The merged pair's leaf empties; those of its neighbours change.
            node = np.stack([gone, left, np.maximum(prior, 1)]) - 1 + width
            root = rows * (2 * width)
            tree[root + node[0]] = _NO_PAIR
            tree[root + node[1]] = self._leaf(ids[row + left], ids[row + right], left - 1)
            has_prior = prior > 0
            tree[(root + node[2])[has_prior]] = self._leaf(
                ids[row + prior], ids[row + left], prior - 1)[has_prior]
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])
        ids = ids.reshape(n, -1)
        kept = ids >= 0
        coded = ids[kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [coded[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        texts = [self._split(t) for t in texts]
        new = set().union(*texts) - self._known.keys()
        if len(self._known) > _KNOWN_PIECES:
            self._known = {}
            new = set().union(*texts)
        unmerged = {}
        for piece in new:
            coded = piece.encode()
            if (rank := self.ranks.get(coded)) is not None:
                self._known[piece] = rank.to_bytes(4, "little")
            else:
                unmerged[piece] = coded
        self._known.update(zip(unmerged, self.merge(list(unmerged.values()))))
        for pieces in texts:
            yield b"".join(map(self._known.__getitem__, pieces))


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """A rank file's bytes: one base64 token and its rank a line. They are a
    parameter of bounded size and travel with the tasks."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, rank_file.splitlines())}


ENCODED = "doc_id bigint, ids array<int>"
DECODED = f"{ENCODED}, ids_sha256 string, data binary"


def _encoding(ranks: bytes) -> Task:
    """Turns batches of ids and texts into small batches of token ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            for k in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(k, _TEXTS_AT_ONCE)
                coded = list(vocabulary.encode(part.column(1).fill_null("").to_pylist()))
                offsets = np.cumsum([0, *(len(x) // 4 for x in coded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(coded), "<u4").astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])
    return encode


def _decoding(ranks: bytes) -> Task:
    """Adds a digest of the ids and the bytes they stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks).__getitem__
        for batch in batches:
            for k in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(k, _TEXTS_AT_ONCE)
                rows = [x.values.to_numpy(zero_copy_only=False) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1),
                     pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest()
                               for x in rows], pa.string()),
                     pa.array([b"".join(map(token, x.tolist())) for x in rows], pa.binary())],
                    ["doc_id", "ids", "ids_sha256", "data"])
    return decode


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids``: each row's whole text as token ids.

    A null or empty text has no ids. Special tokens' strings are ordinary
    text. Other columns of ``docs`` are ignored; repeated rows are kept.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        returns_memory(_encoding(ranks)), ENCODED)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, ids, ids_sha256, data``: ``data`` are the bytes that the ids
    stand for, ``ids_sha256`` a digest of the ids as little-endian unsigned
    32-bit integers."""
    return encoded.select("doc_id", "ids").mapInArrow(returns_memory(_decoding(ranks)), DECODED)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``decode_ids`` of ``encode_texts``, in one Python worker a task instead of two."""
    encode, decode = _encoding(ranks), _decoding(ranks)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        returns_memory(lambda batches: decode(encode(batches))), DECODED)
