"""A log written in many small batches, kept as few files per day.

The visit application adds a folder ``batch_id=<n>`` to its log every few
seconds. ``DayLog.compact`` rewrites the rows of new batches into one folder per
day, ``day=<d>/run=<name>``, together with what that day held before. A run counts
from the moment its marker appears, which also names the last batch it took in, so

* readers see each row either in its batch or in its day, never in both;
* a run that is stopped leaves files nobody reads, and the next one starts over;
* days without new rows keep their files.

Nothing is deleted, as readers may still use the old files: ``replaced_folders``
lists what can go once they are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.visits import utc_day_key
from tallyline.sources.sinks import MarkedFolder

# Size that the files of a day are cut to.
FILE_BYTES = 256 * 1024 * 1024


class DayLog(MarkedFolder):
    """The log whose batches lie in ``batches``, compacted into ``path``.

    ``time`` names the column with a row's time in epoch milliseconds. One
    compaction may run at a time, beside any number of readers and one writer of
    batches, whose ids ascend.
    """

    def __init__(self, spark: SparkSession, batches: str, path: str, time: str = "time"):
        super().__init__(spark, path)
        self.batches = batches.rstrip("/")
        self.time = time

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``; writing it again replaces it."""
        rows.write.mode("overwrite").parquet(f"{self.batches}/batch_id={batch_id}")

    # -- what counts ----------------------------------------------------------
    def _runs(self) -> dict[str, int]:
        """Finished runs in their order, each with the last batch it took in."""
        marks = [name.rsplit("_", 1) for name in sorted(self._names(f"{self.path}/_runs"))]
        return {run: int(last) for run, last in marks}

    def _day_folders(self, runs: dict[str, int]) -> dict[int, list[str]]:
        """Each day's folders written by ``runs``, the one in force last."""
        fs, pattern = self._fs_path(f"{self.path}/days/day=*/run=*")
        found: dict[int, list[str]] = {}
        for status in fs.globStatus(pattern) or []:
            folder = status.getPath()
            run = folder.getName().removeprefix("run=")
            if run in runs:
                day = int(folder.getParent().getName().removeprefix("day="))
                found.setdefault(day, []).append(run)
        return {day: [f"{self.path}/days/day={day}/run={run}" for run in sorted(names)]
                for day, names in found.items()}

    def _new_batches(self, runs: dict[str, int]) -> list[int]:
        """Finished batches that no run has taken in, up to the first unfinished one."""
        last = max(runs.values(), default=-1)
        ids = sorted(int(name.removeprefix("batch_id=")) for name in self._names(self.batches)
                     if name.startswith("batch_id="))
        finished = []
        for batch_id in (i for i in ids if i > last):
            fs, mark = self._fs_path(f"{self.batches}/batch_id={batch_id}/_SUCCESS")
            if not fs.exists(mark):
                break
            finished.append(batch_id)
        return finished

    # -- reading --------------------------------------------------------------
    def _read_days(self, folders: list[str]) -> DataFrame | None:
        if not folders:
            return None
        rows = self.spark.read.option("basePath", f"{self.path}/days").parquet(*folders)
        return rows.withColumn("day", F.col("day").cast("bigint")).drop("run")

    def _read_batches(self, ids: list[int]) -> DataFrame | None:
        if not ids:
            return None
        rows = self.spark.read.parquet(*[f"{self.batches}/batch_id={i}" for i in ids])
        return rows.withColumn("day", utc_day_key(F.timestamp_millis(F.col(self.time))))

    def read(self) -> DataFrame | None:
        """Every logged row once, with its UTC ``day``; None before the first batch.

        A filter on ``day`` opens only that day's files and the new batches.
        """
        runs = self._runs()
        return _union(self._read_days([f[-1] for f in self._day_folders(runs).values()]),
                      self._read_batches(self._new_batches(runs)))

    # -- compaction -----------------------------------------------------------
    def compact(self, file_bytes: int = FILE_BYTES) -> list[int]:
        """Take the new batches into their days; returns the days rewritten.

        Rows are ranged by day and time over as many tasks as their size fills
        files, so a large day is written by several tasks and a small one is a
        single file, however many batches it came in.
        """
        runs = self._runs()
        ids = self._new_batches(runs)
        if not ids:
            return []
        new = self._read_batches(ids)
        days = sorted(r["day"] for r in new.select("day").distinct().collect())
        run = f"{len(runs):08d}-{uuid.uuid4().hex[:12]}"
        if days:
            current = self._day_folders(runs)
            old = [current[day][-1] for day in days if day in current]
            size = sum(map(self._bytes, [*old, *(f"{self.batches}/batch_id={i}" for i in ids)]))
            (_union(self._read_days(old), new).withColumn("run", F.lit(run))
             .repartitionByRange(-(-size // file_bytes) or 1, "day", self.time)
             .sortWithinPartitions("day", self.time)
             .write.mode("append").partitionBy("day", "run").parquet(f"{self.path}/days"))
        self.touch_marker(f"{self.path}/_runs/{run}_{ids[-1]}")
        return days

    def _bytes(self, folder: str) -> int:
        fs, p = self._fs_path(folder)
        return fs.getContentSummary(p).getLength()

    def replaced_folders(self) -> list[str]:
        """Folders of batches and days that newer runs have replaced."""
        runs = self._runs()
        last = max(runs.values(), default=-1)
        batches = [f"{self.batches}/{name}" for name in self._names(self.batches)
                   if name.startswith("batch_id=") and int(name.removeprefix("batch_id=")) <= last]
        return sorted(batches) + [old for f in self._day_folders(runs).values() for old in f[:-1]]


def _union(a: DataFrame | None, b: DataFrame | None) -> DataFrame | None:
    return a.unionByName(b) if a is not None and b is not None else a if b is None else b
