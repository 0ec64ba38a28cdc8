"""Token ids in binary files, with document boundaries in Elias-Fano code.

A file holds the ids of many documents as one array of whole numbers, two or
four bytes each, and two rising sequences: where each document starts in the
array, and the documents' ids. Elias-Fano code keeps a rising sequence of n
numbers below u in about 2 + log2(u / n) bits a number: the low bits as they
are, the high ones as the gaps between the ones of a bit string. The places of
every 128th one are kept beside it, so any single number is found without
decoding the others. A reader maps a file into memory and picks documents from
it; no table of 64-bit offsets is needed.

Files lie in folders that name their place in the order of documents and their
number of ids (``file=3/ids=81234/part-...``), so where a file starts in the
whole corpus is known from the listing alone. Spark's text writer writes them
(it writes a string's bytes as they are) and its binary reader reads them, so
they can be in any store that Spark reaches, and a lost task leaves no part.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm.shingles import find_words, slices
from tallyline.llm.workers import returns_memory

MAGIC = b"TLTOKEN1"
# Magic, documents, documents without an id, the first id, ids, bytes an id.
HEADER = struct.Struct("<8sqqqqq")
FILE_BYTES = 32 << 20  # of text in a file, about
SELECT_STEP = 128
_WORDS_AT_ONCE = 10_000
_KNOWN_IDS = 12_000_000
_IDS_AT_ONCE = 2_000_000


class RisingNumbers:
    """A rising sequence of whole numbers from 0, in Elias-Fano code."""

    _HEADER = struct.Struct("<qqq")  # numbers, low bits of each, bytes of high bits

    def __init__(self, data: memoryview | bytes):
        self.n, self.low_bits, size = self._HEADER.unpack_from(data)
        at = self._HEADER.size
        self._ones = np.frombuffer(data, "<u4", -(-self.n // SELECT_STEP), at)
        at += self._ones.nbytes
        self._high = np.frombuffer(data, np.uint8, size, at)
        at += size
        self._low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at)
        self.n_bytes = at + len(self._low)

    @classmethod
    def encode(cls, numbers: np.ndarray) -> bytes:
        """``numbers`` (unsigned 64-bit, rising) as bytes for this class."""
        n = len(numbers)
        spread = (int(numbers[-1]) + 1) // n if n else 0
        low_bits = max(0, spread.bit_length() - 1)
        ones = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((numbers[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        high = np.packbits(high, bitorder="little")
        return b"".join([cls._HEADER.pack(n, low_bits, len(high)),
                         ones[::SELECT_STEP].astype("<u4").tobytes(), high.tobytes(),
                         np.packbits(low.ravel(), bitorder="little").tobytes()])

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, k: int) -> int:
        """The k-th number, from the nearest known one of the high bits on."""
        if not 0 <= k < self.n:
            raise IndexError(k)
        one, left = int(self._ones[k // SELECT_STEP]), k % SELECT_STEP
        byte, skip = divmod(one, 8)
        while True:
            bits = np.unpackbits(self._high[byte:byte + 64], bitorder="little")
            places = np.flatnonzero(bits[skip:])
            if left < len(places):
                high = byte * 8 + skip + int(places[left]) - k
                break
            left, byte, skip = left - len(places), byte + 64, 0
        first = k * self.low_bits
        bits = np.unpackbits(self._low[first // 8:(first + self.low_bits + 7) // 8],
                             bitorder="little")[first % 8:first % 8 + self.low_bits]
        return high << self.low_bits | sum(1 << j for j in np.flatnonzero(bits).tolist())

    def all(self) -> np.ndarray:
        """All numbers, unsigned 64-bit."""
        high = np.flatnonzero(np.unpackbits(self._high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self._low, count=self.n * self.low_bits, bitorder="little")
        low = np.zeros(self.n, np.uint64)
        for j, column in enumerate(bits.reshape(self.n, self.low_bits).T):
            low |= column.astype(np.uint64) << np.uint64(j)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low


class TokenFile:
    """One file's documents, picked without copying or decoding the others."""

    def __init__(self, data: memoryview | bytes):
        magic, self.n, self._without_id, self._first_id, n_ids, width = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        view = memoryview(data)[HEADER.size:]
        self.starts = RisingNumbers(view)
        self._doc_ids = RisingNumbers(view[self.starts.n_bytes:])
        self.ids = np.frombuffer(view, f"<u{width}", n_ids,
                                 self.starts.n_bytes + self._doc_ids.n_bytes)

    @staticmethod
    def encode(doc_ids: list[int | None], sizes: np.ndarray, ids: Iterable[bytes],
               width: int) -> bytes:
        """A file's bytes: documents in rising order of their ids, those without
        one first; ``sizes`` and ``ids`` are of the documents' tokens."""
        known = [i for i in doc_ids if i is not None]
        first = known[0] if known else 0
        starts = np.cumsum(np.r_[0, sizes]).astype(np.uint64)
        apart = np.array([i - first for i in known], np.uint64)
        return b"".join([
            HEADER.pack(MAGIC, len(doc_ids), len(doc_ids) - len(known), first, int(starts[-1]), width),
            RisingNumbers.encode(starts), RisingNumbers.encode(apart), *ids])

    def __len__(self) -> int:
        return self.n

    def doc_id(self, k: int) -> int | None:
        return None if k < self._without_id else \
            self._first_id + self._doc_ids[k - self._without_id]

    def tokens(self, k: int) -> np.ndarray:
        """The k-th document's ids."""
        return self.ids[self.starts[k]:self.starts[k + 1]]

    def doc_ids(self) -> pa.Array:
        """All documents' ids."""
        known = self._doc_ids.all() + np.uint64(self._first_id % (1 << 64))
        return pa.array(np.r_[np.zeros(self._without_id, np.int64), known.view(np.int64)],
                        mask=np.arange(self.n) < self._without_id)


class _Encoder:
    """Texts to ids, each different word once: the tokenizer puts white space
    aside, never joins words across it and ignores case, so a word's ids are
    always the same. Words are known by 64-bit hashes."""

    def __init__(self, tokenizer: str, end_id: int):
        # Spark runs one worker for each core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self.width = 2 if max(self._tokenizer.get_vocab_size(), end_id) < 1 << 16 else 4
        self._end_id = end_id
        self._forget()

    def _forget(self) -> None:
        """Know no words; the first place is that of a document's end."""
        self._hashes, self._places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._ends = np.array([self._end_id], f"<u{self.width}"), np.array([0, 1])

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self._ids) > _KNOWN_IDS:
            self._forget()
        hashes, at = np.unique(hashes, return_index=True)
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        hashes, at = hashes[new], at[new]
        ids, sizes = [self._ids], []
        for k in range(0, len(at), _WORDS_AT_ONCE):
            some = at[k:k + _WORDS_AT_ONCE]
            words = [data[a:b].tobytes().decode() for a, b in zip(start[some].tolist(), end[some].tolist())]
            coded = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            sizes += map(len, coded)
            ids.append(np.fromiter(chain.from_iterable(coded), f"<u{self.width}"))
        places = np.r_[self._places, np.arange(len(at), dtype=np.int32) + np.int32(len(self._ends) - 1)]
        self._ids = np.concatenate(ids)
        self._ends = np.r_[self._ends, self._ends[-1] + np.cumsum(np.array(sizes, np.int64))]
        hashes = np.r_[self._hashes, hashes]
        order = np.argsort(hashes)
        self._hashes, self._places = hashes[order], places[order]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes]]:
        """For runs of texts: their numbers of ids, and all these ids."""
        for data, offsets in slices(texts):
            hashes, start, end, first = find_words(data, offsets)
            self._learn(hashes, data, start, end)
            places = self._places[np.searchsorted(self._hashes, hashes)] if len(hashes) \
                else np.zeros(0, np.int32)
            # After each text's words comes its end.
            places = np.insert(places, first[1:], 0)
            begin = self._ends[places]
            sizes = self._ends[places + 1] - begin
            done = np.cumsum(sizes)
            ids = self._ids[np.repeat(begin - done + sizes, sizes) + np.arange(done[-1])]
            yield np.diff(done[first[1:] + np.arange(len(first) - 1)], prepend=0), ids.tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> _Encoder:
    """Kept by each Python worker from task to task."""
    return _Encoder(tokenizer, end_id)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Write every row's whole text as token ids, in rising order of ``doc_id``.

    ``tokenizer`` is the definition (JSON) of a tokenizer that splits at white
    space and lower-cases; special tokens' strings count as ordinary text. ``end_id`` follows
    each document. A null text is empty. Rows without an id come first, rows of
    one id in an order that depends only on their texts. Other columns of
    ``docs`` are ignored. ``folder`` must be new; an empty table leaves it empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // FILE_BYTES))

    @returns_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, doc_ids, coded = _encoder(tokenizer, end_id), [], []
        for batch in batches:
            doc_ids += batch.column(0).to_pylist()
            coded += encoder.encode(batch.column(1))
        if doc_ids:
            sizes = np.concatenate([x for x, _ in coded])
            data = TokenFile.encode(doc_ids, sizes, [x for _, x in coded], encoder.width)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()]), pa.array([sizes.sum()]), pa.array([data])],
                ["file", "ids", "data"])

    order = ["doc_id", "turn", "text"]
    (docs.withColumn("turn", F.xxhash64("text")).repartitionByRange(files, "doc_id", "turn")
     .sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(pack, "file bigint, ids bigint, data binary")
     .withColumn("data", F.col("data").cast("string"))
     .write.partitionBy("file", "ids").text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files under ``folder``.

    ``start`` is the number of ids before the document in the whole corpus;
    ``ids`` are its token ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    place = [F.regexp_extract("path", f"/{name}=([0-9]+)/", 1).cast("bigint").alias(name)
             for name in ("file", "ids")]
    # Two numbers a file, from the listing that Spark's driver holds anyway.
    before, total = {}, 0
    for file, ids in sorted(files.select(*place).collect()):
        before[file], total = total, total + ids

    @returns_memory
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(*batch.columns):
                file = TokenFile(data.as_buffer())
                starts, doc_ids = file.starts.all().astype(np.int64), file.doc_ids()
                first = 0
                while first < len(file):
                    last = max(first + 1, int(np.searchsorted(
                        starts, starts[first] + _IDS_AT_ONCE, "right")) - 1)
                    ids = file.ids[starts[first]:starts[last]].astype("<u4")
                    offsets = (starts[first:last + 1] - starts[first]) * 4
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids[first:last], pa.array(starts[first:last] + before[number.as_py()]),
                         pa.LargeBinaryArray.from_buffers(
                             pa.large_binary(), last - first,
                             [None, pa.py_buffer(offsets), pa.py_buffer(ids)]).cast(pa.binary())],
                        ["doc_id", "start", "ids"])
                    first = last

    return files.select(place[0], "content").mapInArrow(
        unpack, "doc_id bigint, start bigint, ids binary")
