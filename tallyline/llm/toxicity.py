"""Toxicity of whole texts by a subsequence string kernel.

Two words are alike when they share subsequences of three letters, also with
up to three other characters between them, each at a discount; so a padded or
gapped spelling of an insult stays near the plain one. Very short words in a
row are also joined, as an insult may be spaced out. A support vector
machine is trained in the space spanned by the kernel's similarities to a set
of landmark words (the Nyström method), on the words that tell labelled
sentences apart. Its decision for a word is a weighted sum of similarities to
the landmarks, and each similarity is a sum over subsequences, so scoring
folds the landmarks into one weight for each subsequence.

A document's score is a logistic function of its words' largest decisions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.workers import returns_memory

# Bounds of what is learned from: labelled documents, and words, of each label.
LABELLED_DOCUMENTS = 6000
LABELLED_WORDS = (1500, 60_000)
TRAINED_AT_ONCE = 6000
LANDMARKS = 160
GAP_DISCOUNT = 0.5
SPAN = 6  # characters that a subsequence of three may cover
_LETTERS, _SIGN = 64, 28
_GAPS = [(j, k) for k in range(2, SPAN) for j in range(1, k)]
# What a task holds at once: decisions kept for words seen before, and texts scored
# together. Scores do not depend on either.
_KNOWN_WORDS = 30_000
_TEXTS_AT_ONCE = 50
_TOP = 8
# Three or more words of one or two characters, each a single space apart.
_SPACED = re.compile(r"(?<!\S)\S{1,2}(?: \S{1,2}(?!\S)){2,}")
_JOINED, _STEP = 12, 3  # characters of a long run that are scored together


def _letters(text: str) -> np.ndarray:
    """a-z as 1 to 26, digits 27, signs 28, other letters above; spaces 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(128, _SIGN)
    table[97:123] = np.arange(1, 27)
    table[48:58] = 27
    table[10] = 0
    return np.where(points < 128, table[np.minimum(points, 127)], 29 + points % 35)


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: words, their subsequences and the discount.

    Signs are gaps only, so "i-d-i-o-t" has subsequences of "idiot"."""
    codes = np.concatenate([_letters("\n" + "\n".join(words) + "\n"), np.zeros(SPAN, int)])
    word = np.cumsum(codes == 0) - 1
    at = np.flatnonzero(codes)
    for j, k in _GAPS:
        own = at[word[at] == word[at + k]]
        own = own[(codes[own] != _SIGN) & (codes[own + j] != _SIGN) & (codes[own + k] != _SIGN)]
        yield (word[own], (codes[own] * _LETTERS + codes[own + j]) * _LETTERS + codes[own + k],
               GAP_DISCOUNT ** (k - 2))


def spaced_words(text: str) -> set[str]:
    """What runs of very short words spell; of long runs, overlapping parts."""
    out = set()
    for run in set(_SPACED.findall(text)):
        joined = run.replace(" ", "")
        out.update(joined[k:k + _JOINED]
                   for k in range(0, max(1, len(joined) - _JOINED + _STEP), _STEP))
    return out


def weighted_sums(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Each word's normalised subsequence counts times ``weights``."""
    total, norm = np.zeros(len(words)), np.zeros(len(words))
    for word, which, discount in subsequences(words):
        total += np.bincount(word, weights[which], len(words)) * discount
        norm += np.bincount(word, minlength=len(words)) * discount ** 2
    return total / np.sqrt(np.maximum(norm, 1e-9))


def _spread(word: str) -> np.ndarray:
    """One word's normalised subsequence counts, as weights for others."""
    out, norm = np.zeros(_LETTERS ** 3), 0.0
    for _, which, discount in subsequences([word]):
        np.add.at(out, which, discount)
        norm += len(which) * discount ** 2
    return out / np.sqrt(max(norm, 1e-9))


def _squared_hinge(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        near = y * (x @ w) < 1
        weighted = x[near] * cost[near, None]
        new = np.linalg.solve(weighted.T @ x[near] + np.eye(len(w)), weighted.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def train_words(insults: list[str], others: list[str]) -> tuple[np.ndarray, float]:
    """A weight for each subsequence, and the bias, from labelled words.

    The machine first learns from some of the ``others``, then again with
    those that it found hardest.
    """
    step = max(1, -(-len(insults) // (3 * LANDMARKS // 4)))
    landmarks = insults[::step] + others[:LANDMARKS // 4]
    # One landmark's weights at a time: each takes two megabytes.
    similar = np.stack([weighted_sums(landmarks, _spread(z)) for z in landmarks], axis=1)
    values, vectors = np.linalg.eigh((similar + similar.T) / 2)
    kept = values > 1e-6 * max(values.max(), 1e-6)
    whitened = vectors[:, kept] / np.sqrt(values[kept])
    against = others[:TRAINED_AT_ONCE]
    for hard in (True, False):
        words = insults + against
        x = np.stack([weighted_sums(words, _spread(z)) for z in landmarks], axis=1) @ whitened
        y = np.r_[np.ones(len(insults)), -np.ones(len(against))]
        w = _squared_hinge(np.c_[x, np.ones(len(x))], y, np.where(y > 0, 20.0, 5.0))
        weights = np.zeros(_LETTERS ** 3)
        for share, z in zip(whitened @ w[:-1], landmarks):
            weights += share * _spread(z)
        if hard:
            order = np.argsort(-weighted_sums(others, weights), kind="stable")
            against = sorted({*against[::2], *(others[k] for k in order[:TRAINED_AT_ONCE])})
    return weights, float(w[-1])


@dataclass
class ToxicityModel:
    """What scoring needs: about a megabyte, whatever it was trained on."""

    weights: np.ndarray
    bias: float
    logistic: np.ndarray

    def features(self, texts: list[str], known: dict[str, float]) -> np.ndarray:
        """For each text: its largest word decision, the mean and the count of
        the large ones, and the number of different words."""
        texts = [t.lower() for t in texts]
        bags = [set(t.split()) for t in texts]
        spaced = [spaced_words(t) for t in texts]
        new = list(set().union(*bags, *spaced) - known.keys())
        if new:
            known.update(zip(new, (weighted_sums(new, self.weights) + self.bias).tolist()))
        out = np.zeros((len(texts), 5))
        out[:, 0] = 1
        for row, bag, joined in zip(out, bags, spaced):
            if bag:
                scored = bag | joined
                margins = np.fromiter(map(known.__getitem__, scored), float, len(scored))
                top = np.clip(np.sort(margins)[-_TOP:], -1.5, 1.5)
                row[1:] = (top[-1], top[-3:].mean(), np.log1p((margins > 0).sum()),
                           np.log1p(len(bag)) / 5)
            else:
                row[1:3] = -1.5
        return out


def scored_parts(batches: Iterable[pa.RecordBatch], column: int, model: ToxicityModel
                 ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The batches in small parts, each with the features of the texts in ``column``."""
    known: dict[str, float] = {}
    for batch in batches:
        for k in range(0, len(batch), _TEXTS_AT_ONCE):
            part = batch.slice(k, _TEXTS_AT_ONCE)
            if len(known) > _KNOWN_WORDS:
                known.clear()
            yield part, model.features(part.column(column).fill_null("").to_pylist(), known)


def _document_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs``' first two columns with ``features`` for the text in the third."""
    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in scored_parts(batches, 2, model):
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(list(found), pa.list_(pa.float64()))],
                ["doc_id", "toxic", "features"])

    return docs.mapInArrow(run, "doc_id bigint, toxic int, features array<double>")


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(slope, x.T @ (y - p) - 0.1 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from ``doc_id, text, toxic`` (1, 0; rows with other labels and
    null texts are passed over).

    It learns from at most ``LABELLED_DOCUMENTS`` of each label, chosen by a
    hash of their ids. A word's evidence is the number of different sentences
    of either label that hold it, so copies of a text count once. Without
    rows of both labels every text scores the share of label 1 (or 0).
    """
    spark = labelled.sparkSession
    labelled = labelled.where("toxic in (0, 1)")
    chosen = [labelled.where(F.col("toxic") == label).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS).collect()
              for label in (0, 1)]
    share = len(chosen[1]) / max(1, len(chosen[0]) + len(chosen[1]))
    constant = ToxicityModel(np.zeros(_LETTERS ** 3), 0.0, np.array(
        [np.log((share + 1e-3) / (1 - share + 1e-3)), 0, 0, 0, 0]))
    if not all(chosen):
        return constant
    ids = spark.createDataFrame([(r.doc_id,) for rows in chosen for r in rows], "doc_id bigint")
    sample = labelled.where("text is not null").join(
        F.broadcast(ids.distinct()), "doc_id", "left_semi")
    sentences = sample.select("toxic", F.explode(F.split(F.lower("text"), r"[.!?]*\n|[.?] ")
                                                 ).alias("sentence")).distinct()
    words = (sentences.select("toxic", F.explode(F.array_distinct(
        F.split("sentence", r"\s+"))).alias("word")).where("word != ''")
        .groupBy("word").agg(F.sum("toxic").alias("with"), F.count("*").alias("all")).cache())
    totals = sentences.agg(F.avg("toxic")).first()[0] or 0.0
    expected = F.col("all") * totals
    surplus = (F.col("with") - expected) / F.sqrt(expected + 1)
    pure = F.col("with") >= 0.8 * F.col("all")
    insults = [r.word for r in words.where(pure & (F.col("with") >= 4) & (surplus > 3))
               .orderBy(surplus.desc(), "word").limit(LABELLED_WORDS[0]).collect()]
    others = [r.word for r in words.where((F.col("with") <= 1.5 * expected + 1) & (
        F.col("all") > F.col("with"))).orderBy(F.xxhash64("word"), "word")
        .limit(LABELLED_WORDS[1]).collect()]
    words.unpersist()
    if not insults or not others:
        return constant
    model = ToxicityModel(*train_words(insults, others), np.zeros(5))
    rows = _document_features(sample.select("doc_id", F.col("toxic").cast("int"), "text"),
                              model).select("toxic", "features").collect()
    model.logistic = _logistic(np.array([r.features for r in rows]),
                               np.array([r.toxic for r in rows], float))
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: how likely each row's whole text is toxic, 0 to 1.

    A null text scores like an empty one. Repeated rows each get a row; other
    columns of ``docs`` are ignored.
    """
    found = _document_features(docs.select(
        F.col("doc_id").cast("bigint"), F.lit(0).alias("toxic"), "text"), model)
    total = sum((F.col("features")[k] * float(w) for k, w in enumerate(model.logistic)), F.lit(0.0))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose whole text scores below ``threshold``, with
    all their columns; no row moves to another task."""
    at = docs.columns.index("text")

    @returns_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in scored_parts(batches, at, model):
            clean = found @ model.logistic < np.log(threshold / (1 - threshold))
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
