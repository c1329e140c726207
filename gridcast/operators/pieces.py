"""Filled series, cut into pieces that are worked on one by one.

Only readings are moved: each piece of a meter's grid gets the readings
inside it and the nearest observation on either side, and its empty steps first
exist in the task that works on it.  A long series takes more pieces and not
larger ones, and a gap of any length costs one row for each piece.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gridcast import config as C
from gridcast import config as config_module
from gridcast.functions.shipping import ship_with_tasks

PIECE_STEPS = 4096
PIECE = (C.KEY, "seg_lo", "piece")


def _piece_of(shift: int, piece_steps: int):
    return F.floor((F.col("idx") + F.lit(shift)) / F.lit(piece_steps)).cast("bigint")


def _with_nearest(observed: DataFrame, segments: DataFrame, columns: Sequence[str], piece_steps: int, before: int, after: int) -> DataFrame:
    """One row per piece with its steps lo..hi and, for each column, the last observation before them and the first after them."""
    found = []
    for c in columns:
        at = F.when(F.col(c).isNotNull(), F.col("idx"))
        found += [F.max_by(c, at).alias(f"before_{c}"), F.max(at).alias(f"before_at_{c}"), F.min_by(c, at).alias(f"after_{c}"), F.min(at).alias(f"after_at_{c}")]
    # Readings between the starts of two pieces, and between their ends, precede or follow the same pieces.
    seen = observed.groupBy(C.KEY, "seg_lo", _piece_of(before, piece_steps).alias("started"), _piece_of(-after, piece_steps).alias("ended")).agg(*found)
    size = F.lit(piece_steps)
    numbers = F.sequence(F.floor(F.col("seg_lo") / size).cast("bigint"), F.floor(F.col("seg_hi") / size).cast("bigint"))
    pieces = segments.select("*", F.explode(numbers).alias("piece")).withColumns({"started": F.col("piece"), "ended": F.col("piece")})
    rows = pieces.unionByName(seen, allowMissingColumns=True)
    # A piece comes before the readings that share its number, so it only sees those of other pieces.
    is_piece = F.col("piece").isNotNull()
    around = {
        "before": (F.asc("started"), is_piece.desc(), F.asc("ended")),
        "after": (F.desc("ended"), is_piece.desc(), F.desc("started")),
    }
    for side, order in around.items():
        so_far = Window.partitionBy(C.KEY, "seg_lo").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({f"{name}_{c}": F.last(f"{name}_{c}", ignorenulls=True).over(so_far) for c in columns for name in (side, f"{side}_at")})
    return rows.where(is_piece).drop("started", "ended").withColumns({
        "lo": F.greatest("seg_lo", F.col("piece") * size - before),
        "hi": F.least("seg_hi", (F.col("piece") + 1) * size + (after - 1)),
    })


def filled_steps(facts: dict, readings: pa.Table, column: str) -> np.ndarray | None:
    """A column's values at the steps lo..hi of a piece; gaps lie on the line between the observations around them.

    Steps before the first observation of a segment take it and steps after
    the last take the last.  None if the segment has no observation at all.
    """
    steps = np.arange(facts["lo"], facts["hi"] + 1)
    seen = readings.select(["idx", column]).drop_null()
    at, values = seen["idx"].to_numpy(), seen[column].to_numpy()
    order = np.argsort(at, kind="stable")
    at, values = at[order], values[order]
    for side in ("before", "after"):
        if facts[f"{side}_at_{column}"] is not None:
            place = 0 if side == "before" else len(at)
            at, values = np.insert(at, place, facts[f"{side}_at_{column}"]), np.insert(values, place, facts[f"{side}_{column}"])
    if not len(at):
        return None
    left = np.searchsorted(at, steps, side="right") - 1
    right = np.minimum(np.searchsorted(at, steps), len(at) - 1)
    left = np.maximum(left, 0)
    a, b, a_at, b_at = values[left], values[right], at[left], at[right]
    with np.errstate(all="ignore"):
        line = a + (b - a) * (steps - a_at) / (b_at - a_at)
    return np.where(b_at > a_at, line, a)


def on_pieces(observed: DataFrame, segments: DataFrame, work: Callable[[dict, pa.Table], pa.Table], schema: T.StructType | str,
              columns: Sequence[str] = C.GAUGES, piece_steps: int = PIECE_STEPS, before: int = 0, after: int = 0,
              tasks: int | None = None) -> DataFrame:
    """Calls ``work`` with each piece of each segment: a dict of its facts and a table of its readings.

    ``segments`` has entity_id and the grid steps seg_lo..seg_hi that are
    filled on their own; its other columns are among the facts.  ``observed``
    has entity_id, the seg_lo of the row's segment, idx and ``columns``.  A piece
    covers ``piece_steps`` steps, and up to ``before`` and ``after`` steps of its
    segment around them.  The pieces are dealt over ``tasks`` tasks.  By default
    Spark sizes the tasks by their bytes, which are few even where the work takes long.
    """
    observed = observed.select(C.KEY, "seg_lo", "idx", *columns)
    facts = _with_nearest(observed, segments, columns, piece_steps, before, after)
    first = F.greatest(F.lit(0).cast("bigint"), _piece_of(-after, piece_steps))
    inside = observed.withColumn("piece", F.explode(F.sequence(first, _piece_of(before, piece_steps))))

    def run(piece: pa.Table, readings: pa.Table) -> pa.Table:
        if not piece.num_rows:  # readings near a segment's end also reach for the piece after it
            return empty
        return work(piece.to_pylist()[0], readings)

    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    empty = to_arrow_schema(schema).empty_table()
    ship_with_tasks(config_module, sys.modules[__name__])
    # Both sides may come from one table; new columns keep them apart.
    facts, inside = (df.toDF(*df.columns) for df in (facts, inside))
    if tasks:
        facts, inside = (df.repartition(tasks, *PIECE) for df in (facts, inside))
    return facts.groupBy(*PIECE).cogroup(inside.groupBy(*PIECE)).applyInArrow(run, schema)


FILLED_SCHEMA = T.StructType([
    T.StructField(C.KEY, T.StringType()), T.StructField(C.TS, T.TimestampNTZType()), T.StructField("idx", T.LongType()), T.StructField("n", T.LongType()),
    *[T.StructField(g, T.DoubleType()) for g in C.GAUGES],
])


def _filled_rows(facts: dict, readings: pa.Table, carried: Sequence[str] = ()) -> pa.Table:
    steps = np.arange(facts["lo"], facts["hi"] + 1)
    times = np.datetime64(facts["start"], "us") + steps * np.timedelta64(C.STEP_MICROS, "us")
    values = [filled_steps(facts, readings, g) for g in C.GAUGES]
    return pa.table({
        C.KEY: pa.repeat(facts[C.KEY], len(steps)), C.TS: pa.array(times), "idx": pa.array(steps), "n": pa.repeat(facts["n"], len(steps)),
        **{g: pa.nulls(len(steps), pa.float64()) if v is None else pa.array(v) for g, v in zip(C.GAUGES, values, strict=True)},
        **{name: pa.repeat(pa.scalar(facts[name], pa.float64()), len(steps)) for name in carried},
    })


def filled_series(observed: DataFrame, segments: DataFrame, piece_steps: int = PIECE_STEPS, carried: Sequence[str] = ()) -> DataFrame:
    """Every grid step of ``segments`` (with start and n) with its gauges filled: entity_id, timestamp, idx, n and the gauges.

    ``carried`` names columns of doubles in ``segments`` that each of its steps gets
    as well, which spares a join of all steps with facts of their meters.
    """
    schema = T.StructType([*FILLED_SCHEMA, *[T.StructField(name, T.DoubleType()) for name in carried]])
    segments = segments.select(C.KEY, "start", "n", "seg_lo", "seg_hi", *carried)
    return on_pieces(observed, segments, partial(_filled_rows, carried=tuple(carried)), schema, piece_steps=piece_steps)
