"""The log of changes gives the same history however it was delivered, and compaction survives a stop."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest

from gridcast import config as C
from gridcast.streaming import history
from gridcast.streaming.feeds import READINGS_SCHEMA, UPLOAD_SCHEMA

T0 = datetime(2026, 3, 1, 12)
HEADER = "timestamp,entity_id," + ",".join(C.MEASURES)
NAN = float("nan")


def reading(hours: int, *measures: float | None, meter: str = "a", day: int = 0) -> tuple:
    return (meter, T0 + timedelta(days=day), *measures, T0 + timedelta(hours=hours))


# Made-up readings: a re-delivery, a correction and its repeat, a return to the first value, two rows at one instant.
FEED = [
    [reading(1, 1.0, None, 3.0, 4.0), reading(2, 1.0, NAN, 3.0, 4.0), reading(1, 5.0, 5.0, 5.0, 5.0, meter="b", day=1)],
    [reading(6, 1.0, None, 3.0, 4.0), reading(3, 2.0, None, 3.0, 4.0), reading(4, 2.0, None, 3.0, 4.0)],
    [reading(1, 5.0, 5.0, 5.0, None, meter="b", day=1), reading(1, 1.0, None, 3.0, 4.0)],
]
LINES = ["2026-03-01 12:00:00,a,7,,3,4", "2026-03-02 12:00:00,b,5,5,5,5", "2026-03-01 12:00:00,a,ERR,,3,4"]
VERSIONS = {
    ("a", 1.0, 1, 3), ("a", 2.0, 3, 5), ("a", 7.0, 5, 6), ("a", 1.0, 6, None), ("b", 5.0, 1, None),
}


def land(spark, folder: str, name: str, rows: list, schema) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def record(spark, root: str, max_files: int | None = None) -> str:
    log = os.path.join(root, "history")
    history.record_readings(spark, os.path.join(root, "feed", "*"), log, os.path.join(root, "cp-feed"), max_files)
    history.record_uploads(spark, os.path.join(root, "uploads", "*"), log, os.path.join(root, "quarantine"), os.path.join(root, "cp-uploads"), max_files)
    return log


def land_uploads(spark, root: str) -> None:
    lines = [(i, "f.csv", T0 + timedelta(hours=5), i + 1, line) for i, line in enumerate([HEADER, *LINES])]
    land(spark, os.path.join(root, "uploads"), "0", lines, UPLOAD_SCHEMA)


def hours(moment: datetime | None) -> int | None:
    return None if moment is None else int((moment - T0).total_seconds() // 3600)


def found(spark, log: str) -> list[tuple]:
    rows = history.readings_history(spark, log).collect()
    return sorted(((r[C.KEY], r["activepower"], hours(r["valid_from"]), hours(r["valid_to"])) for r in rows), key=str)


def assert_current(spark, log: str) -> None:
    """The compacted table holds the open versions of the history."""
    columns = [C.KEY, C.TS, *C.MEASURES]
    open_versions = history.readings_history(spark, log).where("valid_to is null").select(columns)
    assert sorted(map(str, history.current_readings(spark, log).select(columns).collect())) == sorted(map(str, open_versions.collect()))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_history_does_not_depend_on_the_batches(spark, scratch, order):
    land_uploads(spark, scratch)
    for i in order:
        land(spark, os.path.join(scratch, "feed"), str(i), FEED[i], READINGS_SCHEMA)
        log = record(spark, scratch, max_files=1)
        history.compact(spark, log)
        assert_current(spark, log)
    assert found(spark, log) == sorted(VERSIONS, key=str)
    known = history.known_at(history.readings_history(spark, log), T0 + timedelta(hours=5)).collect()
    assert sorted((r[C.KEY], r["activepower"]) for r in known) == [("a", 7.0), ("b", 5.0)]
    assert [r["line_no"] for r in spark.read.parquet(os.path.join(scratch, "quarantine")).collect()] == [4]


def test_a_stopped_compaction_is_finished_before_later_changes(spark, scratch, monkeypatch):
    land_uploads(spark, scratch)
    land(spark, os.path.join(scratch, "feed"), "0", FEED[0], READINGS_SCHEMA)
    log = record(spark, scratch)
    history.compact(spark, log)
    land(spark, os.path.join(scratch, "feed"), "1", FEED[1], READINGS_SCHEMA)
    record(spark, scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(history, "mark_completed", stop)
        with pytest.raises(KeyboardInterrupt):
            history.compact(spark, log)
    shutil.rmtree(os.path.join(log, "current", "day=2026-03-01"))  # as when the swap had removed the old day only
    land(spark, os.path.join(scratch, "feed"), "2", FEED[2], READINGS_SCHEMA)
    record(spark, scratch)
    history.compact(spark, log)
    history.compact(spark, log)
    assert_current(spark, log)
