"""Built-in column expressions (JVM-side, codegen-friendly) used by operators.

All time arithmetic works on ``timestamp_ntz`` wall-clock values without any
time-zone conversion, so a daylight-saving change in the session time zone
never shifts a grid position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast import config as C

_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    x = col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True when a measure is NULL or NaN."""
    x = col(c)
    return x.isNull() | F.isnan(x)


def epoch_micros(c: str | Column) -> Column:
    """Exact microseconds since 1970-01-01 of a ``timestamp_ntz`` value."""
    delta = col(c) - F.expr(_NTZ_EPOCH)
    return (delta.cast("decimal(24,6)") * F.lit(1_000_000)).cast("bigint")


def add_steps(ts: str | Column, steps: str | Column, step_minutes: int = C.STEP_MINUTES) -> Column:
    """``ts`` plus ``steps`` grid steps, as plain wall-clock arithmetic."""
    s = col(steps).cast("int") * F.lit(step_minutes)
    return col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), s, F.lit(0).cast("decimal(18,6)"))


# Parts that the rows of one meter are spread over in a join on meter id.
METER_PARTS = 64


def part_of(ts: str | Column = C.TS) -> Column:
    """The part of its meter's rows that a row belongs to, taken from its timestamp."""
    return F.pmod(F.xxhash64(col(ts)), F.lit(METER_PARTS)).cast("int")


def every_part() -> Column:
    """One row for each part: lets a row of meter facts join on (meter, part)."""
    return F.explode(F.sequence(F.lit(0), F.lit(METER_PARTS - 1)))


def step_interval(step_minutes: int = C.STEP_MINUTES) -> Column:
    return F.expr(f"make_dt_interval(0, 0, {int(step_minutes)}, 0)")


def block_of(entity: str | Column, prefix: str = C.ENTITY_PREFIX) -> Column:
    """Short building name: the id with a leading prefix removed, never split."""
    e = col(entity)
    return F.when(e.startswith(prefix), F.substring(e, len(prefix) + 1, 1 << 30)).otherwise(e)


def entity_of(block: str | Column, prefix: str = C.ENTITY_PREFIX) -> Column:
    return F.concat(F.lit(prefix), col(block))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(ts)).cast("int")


def confidence_label(wape: str | Column) -> Column:
    """Confidence word for an unrounded active-power WAPE; bands are inclusive."""
    w = col(wape)
    return (
        F.when(w.isNull() | F.isnan(w), F.lit(C.LABEL_NO_DATA))
        .when(w <= C.CONFIDENCE_HIGH_MAX, F.lit(C.LABEL_HIGH))
        .when(w <= C.CONFIDENCE_MEDIUM_MAX, F.lit(C.LABEL_MEDIUM))
        .otherwise(F.lit(C.LABEL_LIMITED))
    )


def scaled(x: str | Column, shift: str | Column, span: str | Column) -> Column:
    """(x - shift) / span; NULL when span is 0 or any input is NULL."""
    return F.try_divide(col(x) - col(shift), col(span))


def unscaled(y: str | Column, shift: str | Column, span: str | Column) -> Column:
    return col(y) * col(span) + col(shift)
