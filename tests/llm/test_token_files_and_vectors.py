"""Token files, whitening and vector codes against plain versions of each.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import glob
import hashlib
import mmap
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import queries
from tallyline.llm.nearest import top_of_block
from tallyline.llm.token_files import (RisingNumbers, TokenFile, read_token_files,
                                       write_token_files)
from tallyline.llm.vector_codes import encode_vectors, fit_codebooks, nearest_entries, walsh_hadamard
from tallyline.llm.whitening import eigen, fit_whitening, whitened

_rng = np.random.default_rng(3)
VECTORS = "vec_id bigint, embedding array<float>, label int, vector string"


def rising(kind):
    if kind == "empty":
        return np.zeros(0, np.uint64)
    if kind == "equal":
        return np.full(1000, 7, np.uint64)
    if kind == "wide":
        return np.array([0, 1, 2 ** 40, 2 ** 64 - 1], np.uint64)
    if kind == "one gap":
        return np.r_[np.arange(500), 10 ** 6 + np.arange(500)].astype(np.uint64)
    return np.sort(_rng.integers(0, 10 ** 7, 3000)).astype(np.uint64)


@pytest.mark.parametrize("kind", ["empty", "equal", "wide", "one gap", "even"])
def test_rising_numbers(kind):
    numbers = rising(kind)
    data = RisingNumbers.encode(numbers)
    read = RisingNumbers(data)
    assert read.n_bytes == len(data) and len(read) == len(numbers)
    assert read.all().tolist() == numbers.tolist()
    assert [read[k] for k in range(len(numbers))] == numbers.tolist()
    with pytest.raises(IndexError):
        read[len(numbers)]
    if kind == "even":
        # 2 bits and the low ones a number, and a 32-bit place for every 128th.
        assert len(data) < 3000 * (2 + 12 + 32 / 128) / 8 + 40


TEXTS = ["A tale of  two cities\n\nit's 1859", "", None, "É́tude\tnaïve ΣΑΣ ß", " ́x",
         "<|endoftext|> is text", "漢字" * 40, "x" * 3000, "a b\u0085c\rd", "same", "same"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER), encoding="utf-8") as f:
        return f.read()


def test_token_files(spark, scratch, tokenizer):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choice(["one", "two,", "Three", "\n"]) for _ in range(rng.randint(0, 900)))
                     for _ in range(200)]
    rows = [(10 * k - 300, t, "x", 1) for k, t in enumerate(texts)] + [(None, "lost", "x", 1)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, start int")
    write_token_files(docs, tokenizer, 2, f"{scratch}/tokens")
    found = read_token_files(spark, f"{scratch}/tokens").collect()

    whole = Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    start, expected = 0, []
    for doc_id, text in [(None, "lost")] + [(10 * k - 300, t) for k, t in enumerate(texts)]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected

    # Any one document is read from a mapped file alone.
    by_id = {doc_id: ids for doc_id, _, ids in expected}
    names = sorted(glob.glob(f"{scratch}/tokens/*/*/part-*"))
    assert len(names) > 1
    for name in names:
        with open(name, "rb") as f:
            file = TokenFile(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ))
        k = rng.randrange(len(file))
        assert file.tokens(k).astype("<u4").tobytes() == by_id[file.doc_id(k)]


def test_token_files_of_nothing(spark, scratch, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(docs, tokenizer, 2, f"{scratch}/tokens")
    assert read_token_files(spark, f"{scratch}/tokens").collect() == []


def test_token_files_of_a_table(spark, tiny, tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    start, expected = 0, set()
    for doc_id, text in sorted(queries.read_documents(spark, tiny).select("doc_id", "text").collect()):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.add((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert set(map(tuple, queries.token_files(spark, tiny).collect())) == expected


def from_spectrum(values):
    q = np.linalg.qr(_rng.normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(3):  # a rotation to more than double precision
        q = q + q @ (np.eye(len(q)) - q.T @ q) / 2
    return q * np.array(values, np.longdouble) @ q.T


@pytest.mark.parametrize("values", [
    [9, 5, 2, 1], [1, 1, 1, 1, 1], [3, 3, 2, 0, 0], [0, 0, 0], [7],
    [1e6, 2 + 1e-9, 2, 2 - 1e-9, 1e-3], [*(1 + 1e-8 * np.arange(8)), 5, *(3 + 1e-12 * np.arange(4))]])
def test_eigenvectors_to_double_precision(values):
    a = from_spectrum(values)
    found, x = eigen(a)
    size = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=4e-15 * size)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 2e-15
    x = x.astype(np.longdouble)
    assert np.abs(a @ x - x * found).max() < 2e-15 * size


def made_up_vectors(spark, rows=300, width=10):
    x = _rng.normal(size=(rows, width)) * np.linspace(1, 3, width) + 5
    x[:, 1] += x[:, 0]
    rows = [(k, [float(c) for c in v], k % 3 if k % 4 else None, "x") for k, v in enumerate(x)]
    odd = [(1001, None, 1, "x"), (1002, [float("nan")] * width, 1, "x"),
           (1003, [float("inf")] * width, 1, "x"), (1004, [None] * width, None, "x"),
           (1005, rows[5][1], 2, "x"), (1006, rows[5][1], None, "x"), (1007, [-0.0] * width, 1, "x")]
    return spark.createDataFrame(rows + odd, VECTORS)


@pytest.fixture()
def embeddings(spark, scratch):
    made_up_vectors(spark).write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def plain_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    return [(r.vec_id, r.label, [int(np.floor(c * 256)) for c in r.embedding]) for r in rows
            if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding)]


def test_whitened_vectors(spark, embeddings):
    rows = plain_vectors(spark, embeddings)
    fitted = np.array(sorted({tuple(v) for _, _, v in rows}))
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.cov(fitted.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    got = {(r.vec_id, r.component): r for r in queries.whitened_vectors(spark, embeddings).collect()}
    assert len(got) == 4 * len(rows) and {k for k, _ in got} == {k for k, _, _ in rows}
    for c in range(1, 5):
        w = directions[:, -c] / np.sqrt(values[-c])
        plain = np.array([(np.array(v) - sums / n) @ w for _, _, v in rows])
        found = np.array([got[k, c].whitened for k, _, _ in rows])
        assert min(np.abs(found - plain).max(), np.abs(found + plain).max()) < 1e-9
        assert np.isclose(got[0, c].explained, values[-c] / np.trace(covariance), rtol=1e-9)
    for k, _, v in rows:
        assert got[k, 1].deviation == sum((n * x - int(s)) ** 2 for x, s in zip(v, sums))
        assert got[k, 1].n == n and got[k, 1].identity_error < 1e-9


def test_whitening_without_variance(spark):
    vectors = spark.createDataFrame([(1, [4, 5]), (2, [4, 5]), (None, [4, 5])], "vec_id bigint, vector array<bigint>")
    found = fit_whitening(vectors)
    assert found.n == 1 and found.identity_error == 0
    assert [r.whitened for r in whitened(vectors, found).collect()] == [[0, 0]] * 3
    nothing = vectors.where("vec_id > 5")
    assert whitened(nothing, fit_whitening(nothing)).collect() == []


def plain_codes(rows, parts=16, entries=64):
    width = -(-len(rows[0][2]) // parts)
    x = [[*v, *[0] * (parts * width - len(v))] for _, _, v in rows]
    x = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in x]
    books = [[v[p] for v in x[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(2):
        found = [[nearest(v[p], books[p])[1] for p in range(parts)] for v in x]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for v, f in zip(x, found) if f[p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return books, [[nearest(v[p], books[p]) for p in range(parts)] for v in x]


def test_vector_codes(spark, embeddings):
    rows = plain_vectors(spark, embeddings)
    books, found = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    by_label = {}
    for (_, label, _), some in zip(rows, found):
        by_label[label] = by_label.get(label, 0) + sum(d for d, _ in some)
    expected = {(k, "".join(f"{c:02x}" for _, c in some), sum(d for d, _ in some), by_label[label], digest)
                for (k, label, _), some in zip(rows, found)}
    got = queries.vector_codes(spark, embeddings).collect()
    assert len(got) == len(rows) and set(map(tuple, got)) == expected


def test_nearest_entries_are_exact():
    for width, size in ((1, 3), (3, 4), (5, 1000), (8, 10 ** 7)):
        parts, entries = (_rng.integers(-size, size, (n, width)).astype(object) for n in (200, 30))
        got = nearest_entries(parts, entries)
        plain = np.square(parts[:, None] - entries).sum(axis=2)
        assert got[0].tolist() == plain.argmin(axis=1).tolist()
        assert got[1].tolist() == plain.min(axis=1).tolist()
    changes = [sum(a != b for a, b in zip(c[1:], c)) for c in walsh_hadamard(8).T.tolist()]
    assert changes == list(range(8))


def test_codes_of_large_and_few_vectors(spark):
    vectors = spark.createDataFrame(
        [(1, [2 ** 40, 3, 5]), (2, [-2 ** 62, 1]), (3, []), (4, [2 ** 40, 3, 5])],
        "vec_id bigint, vector array<bigint>")
    found = encode_vectors(vectors, fit_codebooks(vectors, parts=2, entries=2)).collect()
    assert [r.codes for r in found] == [[0, 0], [1, 1], [0, 1], [0, 0]]
    assert found[1].error == 0 and found[2].error is None  # beyond 64 bits
    nothing = vectors.where(F.col("vec_id") > 5)
    assert encode_vectors(nothing, fit_codebooks(nothing)).collect() == []


def test_nearest_vectors_round_down_and_pass_over_unusable_ones(spark, embeddings):
    rows = {}
    for r in spark.read.parquet(f"{embeddings}/embeddings.parquet").collect():
        if r.embedding and all(c is not None and np.isfinite(c) for c in r.embedding):
            rows[r.vec_id] = [int(np.floor(c * 64)) for c in r.embedding]
    expected = set()
    for q in (k for k in rows if k % 20 == 0):
        best = sorted((-sum(a * b for a, b in zip(rows[q], v)), k) for k, v in rows.items() if k != q)
        expected |= {(q, n, k, -s) for n, (s, k) in enumerate(best[:20], 1)}
    got = queries.nearest_vectors(spark, embeddings).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


@pytest.mark.parametrize("size", [50, 10 ** 8])
def test_best_of_a_block_of_clusters(size):
    rng = np.random.default_rng(8)
    centres = rng.integers(-size, size, (6, 12))
    x = np.concatenate([centres[rng.integers(0, 6, 3000)] + rng.integers(-9, 9, (3000, 12)),
                        np.tile(centres[:1], (40, 1))])  # ties
    ids = rng.permutation(len(x))
    q = np.arange(0, len(x), 37)
    longest = np.sqrt(np.square(x.astype(float)).sum(axis=1).max())
    query, found, scores = top_of_block((ids[q], x[q]), (ids, x), x[:32], longest, 20)
    for i, at in enumerate(q):
        plain = x @ x[at]
        best = [k for k in np.lexsort((ids, -plain)) if k != at][:20]
        assert found[query == i].tolist() == best and scores[query == i].tolist() == plain[best].tolist()
