"""Reading the input tables of a folder.

Each input table is one Parquet dataset named ``<table>.parquet`` inside a
folder. Readers return plain DataFrames so Catalyst can prune columns and
push filters into the scan.

A scan split into fewer partitions than half the cluster's cores (a small
table stored as one row group, say) is spread round-robin over the cores,
so the per-row parsing that follows is not left to one task. Large inputs
already have many partitions and are never reshuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned over the cores if its scan is too coarse."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spread(spark.read.parquet(table_path(folder, name)))


def visit_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_messages")


def ip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ip_bounds")


def statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_lines")


def shop_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_accounts")


def cell_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_writes")


def hash_writes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hash_writes")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")
