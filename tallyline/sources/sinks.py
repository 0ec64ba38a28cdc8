"""Sinks: append tables, warehouse (catalog) tables and keyed stores.

``KeyedStore`` is an upsert table without a table format. Every write is a
batch folder ``batches/batch_id=<n>`` holding the new rows of the keys it
touches; a reader takes, per key, the row of the highest committed batch. A row
whose other columns are all null removes its key.
Writing a batch replaces its folder and a batch counts only after its
commit marker is written, so a replayed or half-written batch never shows
twice, and a reader between batches always sees a complete snapshot.
``snapshot(n)`` folds everything up to batch ``n`` into
``snapshots/as_of=<n>``; later reads start from the newest snapshot, so the
files read per batch stay bounded however long a stream runs.

A streaming query numbers its batches from 0, and does so again when it gets a
new checkpoint. ``place_of`` puts the batches of each checkpoint after what the
store already holds, so a restart without the old checkpoint replaces nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path``."""
    df.write.mode("append").parquet(path)


def sql_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def ensure_database(spark: SparkSession, database: str,
                    location: str | None = None) -> None:
    """Create ``database`` if missing, optionally at ``location``."""
    stmt = f"CREATE DATABASE IF NOT EXISTS {sql_identifier(database)}"
    if location:
        stmt += f" LOCATION '{location}'"
    spark.sql(stmt)


def save_orc_table(df: DataFrame, database: str, table: str) -> str:
    """Write ``df`` as the ORC catalog table ``database.table``, replacing it."""
    name = f"{sql_identifier(database)}.{sql_identifier(table)}"
    df.write.format("orc").mode("overwrite").saveAsTable(name)
    return name


def save_lookup_table(df: DataFrame, database: str, table: str, key: str,
                      buckets: int = 64) -> str:
    """Write ``df`` as the Parquet catalog table ``database.table``, laid out for
    look-ups by ``key``.

    Rows are dealt into ``buckets`` files by the key's hash and sorted in each,
    so a filter on one key opens one file and, within it, few row groups.
    """
    name = f"{sql_identifier(database)}.{sql_identifier(table)}"
    (df.repartition(buckets, key).write.format("parquet").mode("overwrite")
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return name


class MarkedFolder:
    """A folder whose content counts by marker files, which appear at once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def _names(self, folder: str) -> list[str]:
        fs, p = self._fs_path(folder)
        return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []

    def list_markers(self, folder: str) -> list[int]:
        return sorted(map(int, self._names(folder)))

    def touch_marker(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.create(p, True).close()


class KeyedStore(MarkedFolder):
    """Upsert table of rows keyed by ``keys``, stored as batch folders.

    Readers see each key's newest row, or with ``least`` the one that is
    smallest in those columns, nulls first.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 least: Sequence[str] = ()):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.least = list(least)

    # -- batches ------------------------------------------------------------
    def committed_batches(self) -> list[int]:
        """Ids of committed batches, ascending."""
        return self.list_markers(f"{self.path}/_commits")

    def _plan(self, before_batch: int | None) -> tuple[int | None, list[int]]:
        """Newest usable snapshot and the committed batches after it."""
        batches = [b for b in self.committed_batches()
                   if before_batch is None or b < before_batch]
        snaps = [s for s in self.list_markers(f"{self.path}/_snapshots")
                 if before_batch is None or s < before_batch]
        snap = snaps[-1] if snaps else None
        if snap is not None:
            batches = [b for b in batches if b > snap]
        return snap, batches

    def visible(self) -> tuple[int | None, list[int]]:
        """The snapshot a reader starts from and the batches it adds."""
        return self._plan(None)

    # -- reading ------------------------------------------------------------
    def _raw(self, before_batch: int | None) -> DataFrame | None:
        snap, batches = self._plan(before_batch)
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(
                f"{self.path}/snapshots/as_of={snap}")
                .withColumn("batch_id", F.lit(snap)))
        if batches:
            root = f"{self.path}/batches"
            parts.append(self.spark.read.option("basePath", root).parquet(
                *[f"{root}/batch_id={b}" for b in batches]))
        if not parts:
            return None
        raw = parts[0]
        for extra in parts[1:]:
            raw = raw.unionByName(extra, allowMissingColumns=True)
        return raw

    def raw_rows(self, before_batch: int | None = None) -> DataFrame | None:
        """Every stored row version visible to a reader, with ``batch_id``."""
        return self._raw(before_batch)

    def _latest(self, raw: DataFrame) -> DataFrame:
        value_cols = [c for c in raw.columns if c not in self.keys
                      and c != "batch_id"]
        chosen = (F.min_by(F.struct(*value_cols), F.struct(*self.least, "batch_id"))
                  if self.least else F.max_by(F.struct(*value_cols), "batch_id"))
        latest = raw.groupBy(*self.keys).agg(chosen.alias("_v"))
        if value_cols:
            latest = latest.where(reduce(or_, [F.col("_v." + c).isNotNull() for c in value_cols]))
        return latest.select(*self.keys,
                             *[F.col("_v." + c).alias(c) for c in value_cols])

    def read(self, before_batch: int | None = None) -> DataFrame | None:
        """Latest row per key over committed batches (below ``before_batch``)."""
        raw = self._raw(before_batch)
        return None if raw is None else self._latest(raw)

    def read_keys(self, keys: DataFrame,
                  before_batch: int | None = None) -> DataFrame | None:
        """Latest rows of the keys in ``keys`` only; other keys are dropped
        before the reduction."""
        raw = self._raw(before_batch)
        return None if raw is None else self.latest_of_keys(raw, keys)

    def latest_of_keys(self, raw: DataFrame, keys: DataFrame) -> DataFrame:
        """Latest rows in ``raw`` (from ``raw_rows``) of the keys in ``keys``."""
        wanted = keys.select(*[F.col(k).alias("_k_" + k) for k in self.keys]).distinct()
        cond = None
        for k in self.keys:
            term = raw[k].eqNullSafe(wanted["_k_" + k])
            cond = term if cond is None else cond & term
        return self._latest(raw.join(wanted, cond, "left_semi"))

    # -- writing ------------------------------------------------------------
    def write_batch(self, rows: DataFrame, batch_id: int,
                    commit: bool = True) -> None:
        """Replace batch ``batch_id`` with ``rows`` and commit it (or leave
        the commit to ``commit_batch`` when other writes must come first)."""
        (rows.write.mode("overwrite")
         .parquet(f"{self.path}/batches/batch_id={batch_id}"))
        if commit:
            self.commit_batch(batch_id)

    def commit_batch(self, batch_id: int) -> None:
        """Make batch ``batch_id`` visible to readers."""
        self.touch_marker(f"{self.path}/_commits/{batch_id}")

    def next_batch_id(self) -> int:
        batches = self.committed_batches()
        return batches[-1] + 1 if batches else 0

    def place_of(self, batch: DataFrame, batch_id: int) -> tuple[int, int]:
        """Where the batches of the streaming query that made ``batch`` begin in
        this store, and where this one belongs.

        A query keeps its id, and so its place, as long as it has its
        checkpoint. A new one begins after the stored batches, which are folded
        into a snapshot for it to go on from.
        """
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query is None:
            return 0, batch_id
        known = dict(name.rsplit("_", 1) for name in self._names(f"{self.path}/_queries"))
        if query not in known:
            known[query] = self.next_batch_id()
            if known[query]:
                self.snapshot(known[query] - 1)
            self.touch_marker(f"{self.path}/_queries/{query}_{known[query]}")
        first = int(known[query])
        return first, first + batch_id

    def snapshot(self, as_of: int) -> None:
        """Fold every committed batch up to ``as_of`` into one snapshot."""
        current = self.read(before_batch=as_of + 1)
        if current is None:
            return
        current.write.mode("overwrite").parquet(
            f"{self.path}/snapshots/as_of={as_of}")
        self.touch_marker(f"{self.path}/_snapshots/{as_of}")

    def compact(self) -> None:
        """Snapshot the store as of its latest committed batch."""
        batches = self.committed_batches()
        if batches:
            self.snapshot(batches[-1])
