"""The visit log compacted by day, on made-up rows."""

from __future__ import annotations

import glob
import os

import pytest

from tallyline.sources.day_log import DayLog

DAY = 86_400_000


def batch(spark, *times):
    return spark.createDataFrame([(f"http://h/{t}", t) for t in times], "url string, time bigint")


def times(log):
    return sorted((r.day, r.time) for r in log.read().collect())


def files(log):
    """Data files of each day, by name of the day's folder in force."""
    return {day: sorted(map(os.path.basename, glob.glob(f"{folders[-1]}/*.parquet")))
            for day, folders in log._day_folders(log._runs()).items()}


@pytest.fixture()
def log(spark, scratch):
    return DayLog(spark, f"{scratch}/batches", f"{scratch}/compacted")


def test_late_rows_join_their_day_and_other_days_stay(spark, log):
    assert log.read() is None and log.compact() == []
    for k in range(6):
        log.append(batch(spark, k, k, DAY + k), k)
    expected = sorted([(19700101, k) for k in range(6)] * 2 + [(19700102, DAY + k) for k in range(6)])
    assert times(log) == expected
    assert log.compact() == [19700101, 19700102] and times(log) == expected
    before = files(log)
    assert {day: len(names) for day, names in before.items()} == {19700101: 1, 19700102: 1}
    assert log.compact() == [] and files(log) == before

    log.append(batch(spark, DAY + 99), 6)
    expected.append((19700102, DAY + 99))
    assert times(log) == expected
    assert log.compact() == [19700102] and times(log) == expected
    assert files(log)[19700101] == before[19700101] and files(log)[19700102] != before[19700102]
    assert len(log.replaced_folders()) == 7 + 1


def test_a_stopped_run_neither_loses_nor_doubles_rows(spark, log, monkeypatch):
    log.append(batch(spark, 1, 2), 0)
    log.compact()
    log.append(batch(spark, 3, DAY), 1)
    expected = [(19700101, 1), (19700101, 2), (19700101, 3), (19700102, DAY)]

    def stop(path):
        raise KeyboardInterrupt

    # The run ends after its files are written and before they count.
    with monkeypatch.context() as patch:
        patch.setattr(log, "touch_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            log.compact()
    assert times(log) == expected
    assert log.compact() == [19700101, 19700102] and times(log) == expected


def test_a_reader_keeps_its_rows_during_a_run(spark, log):
    log.append(batch(spark, 1, 2), 0)
    log.compact()
    log.append(batch(spark, 3), 1)
    begun = log.read()
    log.compact()
    log.append(batch(spark, 4), 2)
    log.compact()
    assert sorted(r.time for r in begun.collect()) == [1, 2, 3]


def test_unfinished_batches_wait(spark, log):
    for k in range(3):
        log.append(batch(spark, k), k)
    # As if the second batch were being written.
    os.rename(f"{log.batches}/batch_id=1/_SUCCESS", f"{log.batches}/batch_id=1/_started")
    log.compact()
    assert times(log) == [(19700101, 0)]
    log.append(batch(spark, 1), 1)
    log.compact()
    assert times(log) == [(19700101, k) for k in range(3)]


def test_large_days_get_several_files(spark, log):
    log.append(batch(spark, *range(3000), DAY), 0)
    size = log._bytes(f"{log.batches}/batch_id=0")
    log.compact(file_bytes=size // 4)
    found = files(log)
    assert 3 <= len(found[19700101]) <= 6 and len(found[19700102]) == 1
    assert len(times(log)) == 3001
