"""Regular time grids, positions, the holdout split and future indexes.

A meter's grid runs from its first to its last timestamp in whole 10-minute
steps on the meter's own clock.  One meter's grid can be far larger than its
readings (a lone reading years before the rest), so nothing here puts a
whole meter into one task: steps are generated per (meter, chunk), readings
are joined on (meter, idx), and ranks and gap runs are chunked prefix scans
whose cross-chunk carry is a window over one summary row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps, epoch_micros, every_part, part_of


# Grid steps per chunk: the unit of parallel work inside one meter's series.
CHUNK_STEPS = 4096


def chunk_of(idx: str = "idx", chunk_steps: int = CHUNK_STEPS):
    return F.floor(F.col(idx) / F.lit(chunk_steps)).cast("bigint")


def regular_grid(distinct: DataFrame, profile: DataFrame, step_minutes: int = C.STEP_MINUTES,
                 chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """One row per grid step of every regular meter.

    Columns: entity_id, timestamp, four measures (NULL on inserted steps),
    idx (0-based step), n (grid rows of the meter), observed (a reading
    exists at that step, even one whose measures are all NULL).
    Meters with duplicate or off-grid timestamps give no rows.

    The steps are generated in chunks of ``chunk_steps``: one row per
    (meter, chunk) is spread over the cluster first and only then expanded,
    so a meter whose grid is huge (a lone reading years before the rest)
    is generated by many tasks.  Readings are joined on (meter, timestamp):
    a regular meter's timestamps are exactly steps of its grid, and the rows
    of an id that many devices share stay spread over the cluster.
    """
    regular = profile.where(F.col("regular")).select(C.KEY, "start", "n")
    r = distinct.select(C.KEY, C.TS, *C.MEASURES, F.lit(True).alias("observed"))
    chunks = regular.select(
        C.KEY, "start", "n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n") - 1) / F.lit(chunk_steps)).cast("bigint"))).alias("chunk"),
    ).repartition(C.KEY, "chunk")
    lo = F.col("chunk") * F.lit(chunk_steps)
    hi = F.least(lo + F.lit(chunk_steps), F.col("n")) - 1
    skeleton = chunks.select(C.KEY, "start", "n", F.explode(F.sequence(lo, hi)).alias("idx")).select(
        C.KEY, add_steps(F.col("start"), F.col("idx"), step_minutes).alias(C.TS), "idx", "n"
    )
    g = skeleton.join(r, [C.KEY, C.TS], "left")
    return g.select(
        C.KEY,
        C.TS,
        *C.MEASURES,
        F.col("idx").cast("bigint").alias("idx"),
        F.col("n").cast("bigint").alias("n"),
        F.coalesce(F.col("observed"), F.lit(False)).alias("observed"),
    )


def series_extent(profile: DataFrame, step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """Length, start, end, observed steps and forecast start of each regular meter.

    For a regular meter every distinct timestamp is one observed grid step,
    so the profile alone answers this without touching the grid.
    """
    return profile.where(F.col("regular")).select(
        C.KEY,
        F.col("n").cast("bigint").alias("n"),
        "start",
        "end",
        F.col("timestamps").cast("bigint").alias("observed"),
        add_steps(F.col("end"), F.lit(1), step_minutes).alias("forecast_start"),
    )


def order_series(grid: DataFrame, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Observed readings of regular meters with grid position and time rank.

    The rank is a chunked prefix count: readings are counted per (meter,
    chunk), chunk offsets come from a running sum over those counts, and the
    rank inside a chunk from a window partitioned by (meter, chunk).
    """
    obs = grid.where(F.col("observed")).select(C.KEY, C.TS, "idx").withColumn("chunk", chunk_of("idx", chunk_steps))
    counts = obs.groupBy(C.KEY, "chunk").agg(F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy(C.KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(C.KEY, "chunk", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"))
    w = Window.partitionBy(C.KEY, "chunk").orderBy("idx")
    return obs.join(offsets, [C.KEY, "chunk"]).select(
        C.KEY, C.TS, "idx", (F.col("offset") + F.row_number().over(w) - 1).cast("bigint").alias("seq")
    )


def split_columns(n: str = "n", idx: str = "idx", test_fraction: float | Column = C.TEST_FRACTION):
    """(n_test, n_train, segment, step) expressions of the chronological holdout."""
    n_test = F.floor(F.lit(test_fraction) * F.col(n)).cast("bigint")
    n_train = F.col(n) - n_test
    is_train = F.col(idx) < n_train
    segment = F.when(is_train, F.lit("train")).otherwise(F.lit("test"))
    step = F.when(~is_train, F.col(idx) - n_train + 1).cast("bigint")
    return n_test, n_train, segment, step


def holdout_split(grid: DataFrame, test_fraction: float | Column = C.TEST_FRACTION) -> DataFrame:
    """Grid rows marked train or test, with the 1-based test step.

    The last floor(fraction * n) rows are test; gaps count in n.
    """
    n_test, n_train, segment, step = split_columns(test_fraction=test_fraction)
    return grid.withColumn("n_test", n_test).withColumn("n_train", n_train).withColumn(
        "segment", segment
    ).withColumn("step", step)


def split_summary(profile: DataFrame, test_fraction: float = C.TEST_FRACTION,
                  min_rows: int = C.MIN_BACKTEST_ROWS, horizon: int = C.HORIZON,
                  step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """Per regular meter: split sizes, boundary times, scored steps, backtestable."""
    n_test, n_train, _, _ = split_columns(test_fraction=test_fraction)
    p = profile.where(F.col("regular")).select(C.KEY, "start", "n").withColumn("n_test", n_test)
    p = p.withColumn("n_train", F.col("n") - F.col("n_test"))
    return p.select(
        C.KEY,
        F.col("n").cast("bigint").alias("n"),
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.when(F.col("n_train") > 0, add_steps(F.col("start"), F.col("n_train") - 1, step_minutes)).alias("train_end"),
        F.when(F.col("n_test") > 0, add_steps(F.col("start"), F.col("n_train"), step_minutes)).alias("test_start"),
        F.least(F.lit(horizon).cast("bigint"), F.col("n_test")).cast("bigint").alias("scored"),
        (F.col("n") >= min_rows).alias("backtestable"),
    )


def future_index(profile: DataFrame, horizon: int = C.HORIZON, step_minutes: int = C.STEP_MINUTES) -> DataFrame:
    """The ``horizon`` timestamps after each regular meter's last grid step."""
    p = profile.where(F.col("regular")).select(C.KEY, "end")
    return p.select(
        C.KEY, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "end"
    ).select(C.KEY, F.col("step").cast("int").alias("step"), add_steps(F.col("end"), F.col("step"), step_minutes).alias(C.TS))


def gap_runs(grid: DataFrame, step_minutes: int = C.STEP_MINUTES, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Maximal runs of consecutive inserted (unobserved) grid steps per meter.

    A run sits between two consecutive observed steps more than one step
    apart, so it is read off the observed rows: the next observed step is
    found inside the (meter, chunk) window, or else is the first observed
    step of the next chunk that has one.  The empty steps themselves are
    never scanned.
    """
    obs = grid.where(F.col("observed")).select(C.KEY, C.TS, "idx").withColumn("chunk", chunk_of("idx", chunk_steps))
    firsts = obs.groupBy(C.KEY, "chunk").agg(F.min("idx").alias("first_idx"))
    after = Window.partitionBy(C.KEY).orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = firsts.select(C.KEY, "chunk", F.last("first_idx", ignorenulls=True).over(after).alias("next_chunk_idx"))
    w = Window.partitionBy(C.KEY, "chunk").orderBy("idx")
    j = obs.join(carry, [C.KEY, "chunk"])
    j = j.withColumn("next_idx", F.coalesce(F.lead("idx").over(w), F.col("next_chunk_idx")))
    steps = F.col("next_idx") - F.col("idx") - 1
    return j.where(steps > 0).select(
        C.KEY,
        add_steps(F.col(C.TS), F.lit(1), step_minutes).alias("gap_start"),
        add_steps(F.col(C.TS), steps, step_minutes).alias("gap_end"),
        steps.cast("bigint").alias("steps"),
    )


def counter_resets(grid: DataFrame, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """Steps where a meter's cumulative energy counter falls below its previous value.

    A cumulative counter only grows, so a fall marks a meter swap or a
    counter restart; drift fitted across it is meaningless.  The previous
    observed value comes from a lag inside the (meter, chunk) window, or
    else from the last observed value of the nearest earlier chunk.
    Columns: entity_id, timestamp, idx, previous, value, drop.
    """
    v = F.col(C.COUNTER)
    obs = grid.where(v.isNotNull()).select(C.KEY, C.TS, "idx", v.alias("value")).withColumn(
        "chunk", chunk_of("idx", chunk_steps)
    )
    lasts = obs.groupBy(C.KEY, "chunk").agg(F.max_by("value", "idx").alias("last_value"))
    before = Window.partitionBy(C.KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(C.KEY, "chunk", F.last("last_value", ignorenulls=True).over(before).alias("carried"))
    w = Window.partitionBy(C.KEY, "chunk").orderBy("idx")
    j = obs.join(carry, [C.KEY, "chunk"]).withColumn("previous", F.coalesce(F.lag("value").over(w), F.col("carried")))
    return j.where(F.col("value") < F.col("previous")).select(
        C.KEY, C.TS, "idx", "previous", "value", (F.col("previous") - F.col("value")).alias("drop")
    )


def observed_positions(distinct: DataFrame, profile: DataFrame, step_micros: int = C.STEP_MICROS) -> DataFrame:
    """The readings of regular meters with their grid position.

    Columns: entity_id, timestamp, idx, four measures, observed (always
    true), so it can stand in for the observed rows of a grid, and the
    meter's start and n (grid rows).  The join is on meter and part, so an id
    that many devices share isn't one task's work.
    """
    regular = profile.where(F.col("regular")).select(C.KEY, "first_us", "start", "n", every_part().alias("part"))
    return distinct.withColumn("part", part_of()).join(regular, [C.KEY, "part"]).select(
        C.KEY,
        C.TS,
        "start",
        "n",
        F.floor((epoch_micros(C.TS) - F.col("first_us")) / F.lit(step_micros)).cast("bigint").alias("idx"),
        *C.MEASURES,
        F.lit(True).alias("observed"),
    )
