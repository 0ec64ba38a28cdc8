"""Prepares a corpus for language-model training, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents; the last returns their tokens. Between stages the documents are
written as Parquet under the session's shared folder and read again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.byte_pairs import encode_and_decode, read_ranks
from tallyline.llm.mixing import mixed_documents
from tallyline.llm.near_duplicates import without_near_duplicates
from tallyline.llm.personal_data import mask_personal_data
from tallyline.llm.toxicity import without_toxic
from tallyline.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the folder's labels finds clean."""
    return without_toxic(docs, queries.toxicity_model(spark, docs, sf_dir), queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, queries.NEAR_PERCENT)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their sources' weights ask for."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded_sha256``: the texts' token ids, and a
    digest of what they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return encode_and_decode(docs, ranks).select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids",
        F.sha2("data", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_private),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the last one's result."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
