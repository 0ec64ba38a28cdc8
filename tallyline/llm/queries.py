"""Corpus queries over the tables of a folder, one function for each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.byte_pairs import encode_and_decode, read_ranks
from tallyline.llm.fingerprints import edited_fingerprints
from tallyline.llm.licenses import find_licenses
from tallyline.llm.mixing import mix_sources
from tallyline.llm.near_duplicates import near_duplicates
from tallyline.llm.nearest import top_inner_products
from tallyline.llm.personal_data import KINDS, find_personal_data, span_list
from tallyline.llm.repeats import without_repeats
from tallyline.llm.token_files import read_token_files, write_token_files
from tallyline.llm.toxicity import ToxicityModel, toxicity_scores, train_toxicity
from tallyline.llm.vector_codes import encode_vectors, fit_codebooks
from tallyline.llm.vectors import scaled_vectors
from tallyline.llm.whitening import fit_whitening, whitened
from tallyline.session import materialize, work_dir
from tallyline.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER, END_OF_DOCUMENT = "word_bpe_49k.json", 2
TOXIC_FROM = 0.3
NEAR_PERCENT = 85


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def held_out() -> Column:
    """A quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Trained on the labelled rows of ``docs`` outside the held-out quarter."""
    labels = spark.read.parquet(table_path(folder, "labels")).select(
        F.col("doc_id").alias("of"), "toxic")
    return train_toxicity(docs.select("doc_id", "text").where(~held_out()).join(
        labels, F.col("doc_id") == F.col("of")).select("doc_id", "text", "toxic"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: toxicity of each document."""
    docs = read_documents(spark, folder)
    return toxicity_scores(docs, toxicity_model(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: the mix by source weight."""
    return mix_sources(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded
    and decoded with the ranks in the ``tokenizers`` folder (TOKENIZER_DIR)."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = encode_and_decode(read_documents(spark, folder), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids_sha256",
                          F.sha2("data", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the entities found by form (a count for each kind and a
    digest of their list), and the list of all ``spans``."""
    found = find_personal_data(read_documents(spark, folder))

    def count(k: int) -> Column:
        # One argument: a second one would be given the place in the array.
        return F.size(F.filter("seeds", lambda s: s["kind"] == k)).cast("bigint")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("seeds")), 256)
                        .alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` at a similarity of 0.85."""
    return near_duplicates(read_documents(spark, folder), NEAR_PERCENT)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 best partners of every
    twentieth vector, with components rounded down to 64ths."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", F.transform(
        "embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")),
                                      F.floor(x.cast("double") * 64))).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), 20)


def token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: every document's place and token
    ids, read back from the binary files that they were written to."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    with open(path, encoding="utf-8") as f:
        tokenizer = f.read()
    target = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), tokenizer, END_OF_DOCUMENT, target)
    return read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``:
    each vector, with components rounded down to 256ths, along the four
    directions of most variance."""
    vectors = scaled_vectors(spark.read.parquet(table_path(folder, "embeddings")), "embedding", 256)
    found = fit_whitening(vectors, 4)
    sums = F.array(*(F.lit(int(s)) for s in found.sums)).cast("array<bigint>")
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(found.n)), s))
    share = F.array(*(F.lit(float(v / (found.total_variance or 1))) for v in found.variances))
    return whitened(vectors.select("vec_id", "vector"), found).select(
        "vec_id", F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: F.try_add(
            total, F.try_multiply(d, d))).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("bigint").alias("n"),
        "deviation", "whitened", F.get(share, "at").alias("explained"),
        F.lit(found.identity_error).alias("identity_error"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256``: each vector, with
    components rounded down to 256ths, as 16 codebook entries."""
    vectors = scaled_vectors(spark.read.parquet(table_path(folder, "embeddings")), "embedding", 256
                             ).select("vec_id", "label", "vector")
    codebooks = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = materialize(encode_vectors(vectors, codebooks).drop("vector"), "vector-codes")
    totals = materialize(coded.groupBy(F.col("label").alias("of")).agg(
        F.sum("error").alias("label_error")), "label-errors")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
        .alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, license, coverage, start, end``: licence notices in texts."""
    return find_licenses(read_documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how near an edited copy and the next
    document come to it."""
    return edited_fingerprints(read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: documents without
    50-byte strings that an earlier document has."""
    return without_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
