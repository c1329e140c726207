"""From the raw feed to one clean reading per meter and ten minutes, and daily figures on top of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import epoch_micros

DAY_MICROS = 24 * 3600 * 1_000_000


def in_period(start: str = C.PERIOD_START, end: str = C.PERIOD_END) -> Column:
    """Whether a reading's time lies in the period; ``end`` doesn't belong to it."""
    return (F.col(C.TS) >= F.lit(start).cast("timestamp_ntz")) & (F.col(C.TS) < F.lit(end).cast("timestamp_ntz"))


def clean_slots(clean: DataFrame) -> DataFrame:
    """One row per meter and whole ten minutes of the clock with a reading.

    Each measure is chosen by itself: of its values in the slot the one with the
    latest time, then the latest arrival, then the greatest.  So a correction of
    one measure leaves the others as they are.  NULL if the slot has no value.
    """
    in_slot = F.pmod(epoch_micros(C.TS), F.lit(C.STEP_MICROS)) / 1_000_000
    slot = F.col(C.TS) - F.make_dt_interval(secs=in_slot.cast("decimal(18,6)"))
    # Rows carry their time inside the slot, since the slot itself takes the column's name.
    rows = clean.select(C.KEY, slot.alias("slot"), C.TS, C.RECEIVED, *C.MEASURES)
    latest = [F.max(F.when(F.col(m).isNotNull(), F.struct(C.TS, C.RECEIVED, m))).alias(m) for m in C.MEASURES]
    return rows.groupBy(C.KEY, "slot").agg(*latest).select(C.KEY, F.col("slot").alias(C.TS), *[F.col(f"{m}.{m}").alias(m) for m in C.MEASURES])


def daily_energy(slots: DataFrame) -> DataFrame:
    """Energy used per meter and calendar day, from the counter in :func:`clean_slots` rows: ``entity_id, day, energy_kwh``.

    What the counter gained between two values is spread evenly over the time
    between them, across midnights too; where it fell, nothing was used.
    A meter has at most one row for every ten minutes, so its rows in order fit
    one task, also for an id that many devices share.
    """
    in_order = Window.partitionBy(C.KEY).orderBy(C.TS)
    values = slots.where(F.col(C.COUNTER).isNotNull()).select(C.KEY, C.TS, C.COUNTER)
    pairs = values.select(
        C.KEY, F.lag(C.TS).over(in_order).alias("since"), F.col(C.TS).alias("until"),
        F.greatest(F.lit(0.0), F.col(C.COUNTER) - F.lag(C.COUNTER).over(in_order)).alias("used"),
    ).where("since is not null")
    days = pairs.select("*", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))).alias("day"))
    midnight, seconds = F.col("day").cast("timestamp_ntz"), lambda a, b: (epoch_micros(b) - epoch_micros(a)) / 1_000_000
    shared = seconds(F.greatest("since", midnight), F.least("until", midnight + F.expr("interval 1 day")))
    days = days.withColumn("shared", shared).where("shared > 0")
    energy = F.when(F.col("shared") == seconds("since", "until"), F.col("used")).otherwise(F.col("used") * F.col("shared") / seconds("since", "until"))
    return days.groupBy(C.KEY, "day").agg(F.sum(energy).alias("energy_kwh"))


def atypical_days(slots: DataFrame) -> DataFrame:
    """How far each day's load was from usual: ``entity_id, day, steps, power, usual, deviation``.

    Usual is the median at the same time of day on the meter's other days of the
    same weekday.  ``deviation`` is the sum of absolute differences in percent of
    the usual load, NULL where that is 0.  Steps without another such day are
    left out, and so are days without a step left.
    """
    rows = slots.where("activepower is not null").select(C.KEY, C.TS, "activepower")
    alike = rows.groupBy(C.KEY, F.weekday(C.TS).alias("weekday"), F.pmod(epoch_micros(C.TS), F.lit(DAY_MICROS)).alias("time")).agg(
        # One value for each week of the period.
        F.sort_array(F.collect_list(F.struct("activepower", F.to_date(C.TS).alias("day")))).alias("values")
    )
    n, place = F.size("values"), F.col("place")
    each = alike.where(n > 1).select(C.KEY, "values", F.posexplode("values").alias("place", "own"))

    def other(i: Column) -> Column:
        """The value at place ``i`` of the sorted others."""
        return F.col("values")[F.when(i < place, i).otherwise(i + 1)]["activepower"]

    median = (other(F.floor((n - 2) / 2).cast("int")) + other(F.floor((n - 1) / 2).cast("int"))) / 2
    days = each.select(C.KEY, "own.day", F.col("own.activepower").alias("power"), median.alias("usual")).groupBy(C.KEY, "day")
    return days.agg(
        F.count("*").alias("steps"), F.avg("power").alias("power"), F.avg("usual").alias("usual"),
        F.try_divide(100 * F.sum(F.abs(F.col("power") - F.col("usual"))), F.sum(F.abs("usual"))).alias("deviation"),
    )
