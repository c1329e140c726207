"""Series filled piece by piece against the same series filled as a whole."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.operators.fill import fill_gaps
from gridcast.operators.pieces import filled_series, filled_steps, on_pieces

START = dt.datetime(2026, 2, 10)
STEPS = 60
SEGMENTS = ((0, 44), (45, STEPS - 1))


def gappy_series(spark):
    """Grid rows with long gaps; voltage is never observed after the first segment."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(STEPS):
        power, factor = (float(rng.normal()) if rng.random() < share else None for share in (0.15, 0.5))
        rows.append(("m", i, 0 if i < 45 else 45, power, factor, 2.0 * i if i in (7, 30) else None))
    return spark.createDataFrame(rows, f"{C.KEY} string, idx bigint, seg_lo bigint, {', '.join(f'{g} double' for g in C.GAUGES)}")


def segments(spark):
    rows = [("m", START, STEPS, lo, hi) for lo, hi in SEGMENTS]
    return spark.createDataFrame(rows, f"{C.KEY} string, start timestamp_ntz, n bigint, seg_lo bigint, seg_hi bigint")


def readings_of(grid):
    return grid.where(F.coalesce(*C.GAUGES).isNotNull())


@pytest.mark.parametrize("piece_steps", [4096, 7])
def test_pieces_fill_like_the_whole_series(spark, piece_steps):
    grid = gappy_series(spark)
    want = fill_gaps(grid, C.GAUGES, (C.KEY, "seg_lo")).orderBy("idx").select("idx", *C.GAUGES).collect()
    found = filled_series(readings_of(grid), segments(spark), piece_steps).orderBy("idx").collect()
    assert [tuple(r[c] for c in ("idx", *C.GAUGES)) for r in found] == [tuple(r) for r in want]
    assert [r[C.TS] for r in found] == [START + dt.timedelta(minutes=10 * i) for i in range(STEPS)]


def test_a_piece_sees_its_surroundings_filled_and_only_its_own_readings(spark):
    """Steps before and after a piece have the same values there as in the pieces that they belong to."""
    grid = gappy_series(spark)

    def steps(facts, readings):
        values = filled_steps(facts, readings, "activepower")
        at = range(facts["lo"], facts["hi"] + 1)
        return pa.table({"piece": pa.array([facts["piece"]] * len(at), pa.int64()), "idx": pa.array(at, pa.int64()), "value": values,
                         "readings": pa.array([readings.num_rows] * len(at), pa.int64())})

    rows = on_pieces(readings_of(grid), segments(spark), steps, "piece bigint, idx bigint, value double, readings bigint", piece_steps=7, before=10, after=5).collect()
    want = {r["idx"]: r["activepower"] for r in fill_gaps(grid, C.GAUGES, (C.KEY, "seg_lo")).collect()}
    assert [r["value"] for r in rows] == [want[r["idx"]] for r in rows]
    assert max(r["readings"] for r in rows) <= 7 + 10 + 5
    for lo, hi in SEGMENTS:
        reached = {(p, i) for p in range(lo // 7, hi // 7 + 1) for i in range(max(lo, p * 7 - 10), min(hi, p * 7 + 11) + 1)}
        assert reached <= {(r["piece"], r["idx"]) for r in rows}


def test_pieces_are_dealt_over_the_tasks_asked_for(spark):
    """A few readings that take long to work on don't end up in one task."""

    def where(facts, readings):
        return pa.table({"piece": pa.array([facts["piece"]], pa.int64()), "task": pa.array([TaskContext.get().partitionId()], pa.int64())})

    grid = gappy_series(spark)
    rows = on_pieces(readings_of(grid), segments(spark), where, "piece bigint, task bigint", piece_steps=2, tasks=6).collect()
    assert sorted(r["piece"] for r in rows) == sorted(p for lo, hi in SEGMENTS for p in range(lo // 2, hi // 2 + 1))
    assert 3 < len({r["task"] for r in rows}) <= 6
