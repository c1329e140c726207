"""Ranges of meters' grids, read from the raw feed without touching the rest of their history.

A forecast reads the last days of a series, and filling their gaps takes one
observation more on each side.  One aggregation gives both: readings inside a
meter's range are grouped by grid step, those before and those after it reduce
to their nearest values, already before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps, epoch_micros, every_part, part_of
from gridcast.operators.fill import line_between

# Stand for everything before and after a range; grid steps count from 0.
BEFORE, AFTER = -1, -2


def _observed(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per meter and step of its range, and once for each side: every measure's nearest value and its step.

    Only meters on a regular grid have bounds, so repeated readings are equal
    and need no collapsing first.
    """
    meters = bounds.select(C.KEY, epoch_micros("start").alias("first"), "lo", "hi", "seg_lo", "seg_hi", every_part().alias("part"))
    rows = clean.withColumn("part", part_of()).join(meters, [C.KEY, "part"])
    rows = rows.withColumn("idx", F.floor((epoch_micros(C.TS) - F.col("first")) / F.lit(C.STEP_MICROS)).cast("bigint"))
    slot = F.when(F.col("idx") < F.col("lo"), BEFORE).when(F.col("idx") > F.col("hi"), AFTER).otherwise(F.col("idx"))
    nearest = F.when(F.col("idx") > F.col("hi"), -F.col("idx")).otherwise(F.col("idx"))
    found = []
    for m in C.MEASURES:
        at = F.when(F.col(m).isNotNull(), nearest)
        found += [F.max_by(m, at).alias(f"raw_{m}"), F.abs(F.max(at)).alias(f"at_{m}")]
    return rows.where("idx between seg_lo and seg_hi").groupBy(C.KEY, slot.cast("bigint").alias("slot")).agg(*found)


def with_neighbours(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Grid rows lo <= idx <= hi of each meter in ``bounds`` with the observations around them.

    ``bounds`` has entity_id, start, lo, hi and the segment that the range lies
    in, seg_lo <= idx <= seg_hi; its other columns are carried along.  Each
    measure m comes as ``raw_m``, NULL where nothing was observed.  For each
    gauge g, ``before_g`` at step ``before_at_g`` is its latest value up to the
    row and ``after_g`` at ``after_at_g`` its first from the row on, inside the
    segment.
    """
    steps = F.concat(F.sequence("lo", "hi"), F.array(F.lit(BEFORE), F.lit(AFTER)).cast("array<bigint>"))
    rows = bounds.where("lo <= hi").select("*", F.explode(steps).alias("slot")).join(_observed(clean, bounds), [C.KEY, "slot"], "left")
    slot = F.col("slot")
    rows = rows.withColumn("place", F.when(slot == BEFORE, F.col("lo") - 1).when(slot == AFTER, F.col("hi") + 1).otherwise(slot))
    for side, order in (("before", F.asc("place")), ("after", F.desc("place"))):
        so_far = Window.partitionBy(C.KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = rows.withColumns({
            name: F.last(source, ignorenulls=True).over(so_far)
            for g in C.GAUGES for name, source in ((f"{side}_{g}", f"raw_{g}"), (f"{side}_at_{g}", f"at_{g}"))
        })
    return rows.where(slot >= 0).withColumn("idx", slot).withColumn(C.TS, add_steps("start", "idx")).drop("slot", "place", *[f"at_{m}" for m in C.MEASURES])


def filled(gauge: str, since: Column | None = None, until: Column | None = None) -> Column:
    """The gauge's value in a row of :func:`with_neighbours`, with gaps filled.

    Only observations at ``since`` or later, and before ``until``, count.
    """
    before, before_at, after, after_at = (F.col(f"{side}_{gauge}") for side in ("before", "before_at", "after", "after_at"))
    if since is not None:
        before, before_at = F.when(before_at >= since, before), F.when(before_at >= since, before_at)
    if until is not None:
        after, after_at = F.when(after_at < until, after), F.when(after_at < until, after_at)
    return line_between(F.col(f"raw_{gauge}"), F.col("idx"), before, before_at, after, after_at)


def range_rows(clean: DataFrame, bounds: DataFrame) -> DataFrame:
    """Grid rows of each meter's range: gauges filled within their segment, the counter and ``raw_<gauge>`` as observed."""
    rows = with_neighbours(clean, bounds).withColumns({g: filled(g) for g in C.GAUGES})
    around = [f"{side}_{g}" for side in ("before", "before_at", "after", "after_at") for g in C.GAUGES]
    return rows.withColumnRenamed(f"raw_{C.COUNTER}", C.COUNTER).drop(*around)
