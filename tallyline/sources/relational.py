"""Importing a relational table into the warehouse: full, filtered and
incremental.

The source is described by ``RelationalSource``: a JDBC table (read in
parallel ranges of a numeric key with ``partitionColumn`` /
``lowerBound`` / ``upperBound`` / ``numPartitions``) or any file table.
Filters are applied with ``DataFrame.where`` so Spark pushes them into the
source: a JDBC ``WHERE`` clause or Parquet/ORC predicate pushdown, never a
filter after the transfer. Key bounds for the parallel ranges come from a
``min``/``max`` aggregate that is also pushed to the source.

An incremental import takes rows with ``last <= check_column < upper``
(half-open, rows with a NULL check value never qualify), merges them into
the target by key (the newer row replaces the older one) and stores
``upper`` as the new mark only after the merge is committed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.key_ranges import KeyRange, key_ranges
from tallyline.sources.sinks import KeyedStore, ensure_database, sql_identifier


@dataclass(frozen=True)
class RelationalSource:
    """``format`` is ``jdbc`` (``options`` hold url, dbtable, credentials)
    or a file format with ``path``."""

    format: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def jdbc_source(url: str, table: str, **options: str) -> RelationalSource:
    return RelationalSource("jdbc", None, {"url": url, "dbtable": table, **options})


def _key_bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def read_source(spark: SparkSession, source: RelationalSource,
                key: str | None = None, num_partitions: int | None = None
                ) -> DataFrame:
    """Read the source; a JDBC source is split into ``num_partitions``
    (default: the cluster's parallelism) ranges of the numeric ``key``."""
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    if source.format != "jdbc":
        return spark.read.format(source.format).options(**source.options) \
            .load(source.path)
    reader = spark.read.format("jdbc").options(**source.options)
    if key is None:
        return reader.load()
    lo, hi = _key_bounds(reader.load(), key)
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", lo)
            .option("upperBound", hi + 1).option("numPartitions", num_partitions)
            .load())


def import_table(spark: SparkSession, source: RelationalSource, database: str,
                 table: str, key: str, where=None,
                 num_partitions: int | None = None,
                 location: str | None = None) -> DataFrame:
    """Copy the source (optionally filtered) into the warehouse table
    ``database.table`` (Parquet, replaced), creating the database if needed.

    The copy is range-partitioned on ``key`` so the warehouse files hold
    disjoint key ranges. Returns the written table.
    """
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    df = read_source(spark, source, key, num_partitions)
    if where is not None:
        df = df.where(where)
    ensure_database(spark, database, location)
    name = f"{sql_identifier(database)}.{sql_identifier(table)}"
    (df.repartitionByRange(num_partitions, key).write.format("parquet")
     .mode("overwrite").saveAsTable(name))
    return spark.table(name)


def read_ranges(spark: SparkSession, source: RelationalSource, key: str,
                ranges: list[KeyRange]) -> DataFrame:
    """The source's rows, with one reader for each range; the ranges' conditions
    are evaluated in the source."""
    if source.format == "jdbc":
        options = dict(source.options)
        return spark.read.jdbc(options.pop("url"), options.pop("dbtable"), properties=options,
                               predicates=[r.predicate(key) for r in ranges])
    df = read_source(spark, source)
    out = df.where(ranges[0].holds(key))
    for r in ranges[1:]:
        out = out.unionByName(df.where(r.holds(key)))
    return out


def import_in_ranges(spark: SparkSession, source: RelationalSource, database: str, table: str,
                     key: str, most: int = 16, location: str | None = None
                     ) -> tuple[DataFrame, list[KeyRange]]:
    """Copy the source into ``database.table`` (Parquet, replaced) by at most
    ``most`` ranges of ``key`` of similar size, however uneven its values are.

    Each range is written by the task that reads it, without a shuffle. Returns
    the written table and the ranges.
    """
    ranges = key_ranges(read_source(spark, source), key, most)
    ensure_database(spark, database, location)
    name = f"{sql_identifier(database)}.{sql_identifier(table)}"
    (read_ranges(spark, source, key, ranges).write.format("parquet")
     .mode("overwrite").saveAsTable(name))
    return spark.table(name), ranges


class IncrementalImport:
    """Incremental import by a temporal check column with a stored mark."""

    def __init__(self, spark: SparkSession, target: str, key: str,
                 check_column: str):
        self.spark = spark
        self.store = KeyedStore(spark, f"{target.rstrip('/')}/rows", [key])
        self.mark_path = f"{target.rstrip('/')}/mark"
        self.key = key
        self.check_column = check_column

    def stored_mark(self) -> dt.datetime | None:
        batches = self.store.committed_batches()
        if not batches:
            return None
        marks = self.spark.read.parquet(self.mark_path).where(
            F.col("batch_id").isin(batches))
        row = marks.agg(F.max_by("mark", "batch_id").alias("mark")).first()
        return row["mark"]

    def run(self, source: DataFrame, upper: dt.datetime,
            last: dt.datetime | None = None) -> DataFrame:
        """Import rows with ``last <= check < upper`` (``last`` defaults to
        the stored mark; none means every row below ``upper``), merge them
        by key and store ``upper`` as the mark. Returns the increment."""
        if last is None:
            last = self.stored_mark()
        check = F.col(self.check_column)
        cond = check < F.lit(upper)
        if last is not None:
            cond = (check >= F.lit(last)) & cond
        increment = source.where(cond)
        batch_id = self.store.next_batch_id()
        # Rows first, then the new mark; both count only once committed.
        self.store.write_batch(increment, batch_id, commit=False)
        (self.spark.createDataFrame([(upper,)], "mark timestamp").write
         .mode("overwrite").parquet(f"{self.mark_path}/batch_id={batch_id}"))
        self.store.commit_batch(batch_id)
        return self.spark.read.parquet(
            f"{self.store.path}/batches/batch_id={batch_id}")

    def current(self) -> DataFrame | None:
        """The merged warehouse copy: the newest row per key."""
        return self.store.read()
