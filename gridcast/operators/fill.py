"""Linear gap filling per meter and segment, with nearest-value edges.

Each gap value is v_i + (v_j - v_i) * (k - i) / (j - i) between the observed
values at positions i < k < j; steps before the first observed value take
it and steps after the last take the last.  No gap is too long to bridge.

The previous and next observations come from a chunked two-level scan, so
one meter with a huge series is spread over many tasks instead of one:

1. per (group, chunk of ``chunk_steps`` positions): the first and last
   observed value and position of each column (an aggregation);
2. per group, over those chunk summaries only: the last observation of the
   chunks before and the first observation of the chunks after (a window
   over n / chunk_steps rows);
3. per (group, chunk): running ``last`` over an ascending and a descending
   frame, falling back to the carried values from step 2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config as C


def line_between(value: Column, at: Column, before: Column, before_at: Column, after: Column, after_at: Column) -> Column:
    """``value``, or else the line between the observations before and after, or else the only one there is."""
    line = before + (after - before) * (at - before_at) / (after_at - before_at)
    inner = F.when(before_at.isNotNull() & after_at.isNotNull() & (after_at > before_at), line)
    return F.coalesce(value, inner, before, after)


def fill_gaps(
    df: DataFrame,
    columns: Sequence[str] = C.GAUGES,
    by: Sequence[str] = (C.KEY,),
    order: str = "idx",
    chunk_steps: int = 4096,
) -> DataFrame:
    """Fill NULLs of ``columns`` within each ``by`` group, ordered by ``order``."""
    by = list(by)
    pos = F.col(order)
    chunked = df.withColumn("_chunk", F.floor(pos / F.lit(chunk_steps)).cast("bigint"))
    aggs = []
    for c in columns:
        has = F.when(F.col(c).isNotNull(), pos)
        aggs += [
            F.max_by(F.col(c), has).alias(f"_lv_{c}"), F.max(has).alias(f"_li_{c}"),
            F.min_by(F.col(c), has).alias(f"_fv_{c}"), F.min(has).alias(f"_fi_{c}"),
        ]
    summary = chunked.groupBy(*by, "_chunk").agg(*aggs)
    before = Window.partitionBy(*by).orderBy(F.col("_chunk").asc()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*by).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for c in columns:
        carry_cols += [
            F.last(f"_lv_{c}", ignorenulls=True).over(before).alias(f"_cpv_{c}"),
            F.last(f"_li_{c}", ignorenulls=True).over(before).alias(f"_cpi_{c}"),
            F.last(f"_fv_{c}", ignorenulls=True).over(after).alias(f"_cnv_{c}"),
            F.last(f"_fi_{c}", ignorenulls=True).over(after).alias(f"_cni_{c}"),
        ]
    carry = summary.select(*by, "_chunk", *carry_cols)
    out = chunked.join(carry, [*by, "_chunk"])
    part = [F.col(b) for b in by] + [F.col("_chunk")]
    up = Window.partitionBy(*part).orderBy(pos.asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*part).orderBy(pos.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in columns:
        v = F.col(c)
        out = out.withColumn(f"_pv_{c}", F.coalesce(F.last(v, ignorenulls=True).over(up), F.col(f"_cpv_{c}"))).withColumn(
            f"_pi_{c}", F.coalesce(F.last(F.when(v.isNotNull(), pos), ignorenulls=True).over(up), F.col(f"_cpi_{c}"))
        )
    for c in columns:
        v = F.col(c)
        out = out.withColumn(f"_nv_{c}", F.coalesce(F.last(v, ignorenulls=True).over(down), F.col(f"_cnv_{c}"))).withColumn(
            f"_ni_{c}", F.coalesce(F.last(F.when(v.isNotNull(), pos), ignorenulls=True).over(down), F.col(f"_cni_{c}"))
        )
    for c in columns:
        out = out.withColumn(c, line_between(F.col(c), pos, *[F.col(f"_{t}_{c}") for t in ("pv", "pi", "nv", "ni")]))
    temp = ["_chunk"] + [f"_{t}_{c}" for c in columns for t in ("pv", "pi", "nv", "ni", "cpv", "cpi", "cnv", "cni")]
    return out.drop(*temp)
