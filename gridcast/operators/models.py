"""Model catalog operators: what is stored per meter and whether a forecast can run.

Everything is keyed by exact ``entity_id`` text.  The per-meter tables here
hold a handful of rows per meter, so full outer joins between them are cheap
next to anything that touches readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import block_of
from gridcast.operators.ranking import global_position


def model_bundle(scalers: DataFrame, networks: DataFrame, drift: DataFrame) -> DataFrame:
    """One row per meter in any model table, with what is present."""
    aggs = []
    for g in C.GAUGES:
        is_g = (F.col("kind") == "target") & (F.col("variable") == g)
        aggs += [F.max(F.when(is_g, F.col("shift"))).alias(f"shift_{g}"), F.max(F.when(is_g, F.col("span"))).alias(f"span_{g}")]
    sc = scalers.groupBy(C.KEY).agg(
        *aggs,
        F.countDistinct(F.when((F.col("kind") == "target") & F.col("variable").isin(*C.GAUGES), F.col("variable"))).alias("targets"),
        F.max((F.col("kind") == "covariate").cast("int")).alias("_cov"),
        F.countDistinct(F.when((F.col("kind") == "covariate") & F.col("variable").isin(*C.CALENDAR), F.col("variable"))).alias("calendar_rows"),
    )
    nw = networks.select(C.KEY, "input_len", "output_len", "hidden", "n_inputs", F.lit(True).alias("_nw"))
    dr = drift.select(C.KEY, "anchor", "slope", F.lit(True).alias("_dr"))
    j = sc.join(nw, C.KEY, "full").join(dr, C.KEY, "full")
    complete = (F.coalesce(F.col("targets"), F.lit(0)) == len(C.GAUGES)) & F.col("_nw").isNotNull() & F.col("_dr").isNotNull()
    return j.select(
        C.KEY,
        *[F.col(f"{p}_{g}") for g in C.GAUGES for p in ("shift", "span")],
        (F.coalesce(F.col("_cov"), F.lit(0)) == 1).alias("has_covariates"),
        "anchor",
        "slope",
        F.col("input_len").cast("int").alias("input_len"),
        F.col("output_len").cast("int").alias("output_len"),
        F.col("hidden").cast("int").alias("hidden"),
        F.col("n_inputs").cast("int").alias("n_inputs"),
        complete.alias("complete"),
        F.coalesce(F.col("calendar_rows"), F.lit(0)).alias("calendar_rows"),
    )


def usable_model(bundle: DataFrame) -> "F.Column":
    """A complete bundle whose network input width matches its covariates."""
    cov_ok = ((F.col("n_inputs") == 5) & F.col("has_covariates") & (F.col("calendar_rows") == len(C.CALENDAR))) | (
        (F.col("n_inputs") == 3) & ~F.col("has_covariates")
    )
    return F.col("complete") & F.coalesce(cov_ok, F.lit(False))


def model_ids(scalers: DataFrame, networks: DataFrame, drift: DataFrame) -> DataFrame:
    return scalers.select(C.KEY).unionByName(networks.select(C.KEY)).unionByName(drift.select(C.KEY)).distinct()


def model_catalog(scalers: DataFrame, networks: DataFrame, drift: DataFrame, reading_ids: DataFrame) -> DataFrame:
    """Buildings with any stored model, ranked by code point, with a readings flag.

    Spark orders strings by their UTF-8 bytes, which is code-point order.
    The rank comes from a distributed sort, not a single-partition window.
    """
    ids = model_ids(scalers, networks, drift)
    has = reading_ids.select(C.KEY).distinct().withColumn("_r", F.lit(True))
    j = ids.join(has, C.KEY, "left").select(block_of(C.KEY).alias("block"), F.col("_r").isNotNull().alias("has_readings"))
    # Two ids could strip to the same block only if one lacks the prefix;
    # keep one row per block, true if any of them has readings.
    j = j.groupBy("block").agg(F.max("has_readings").alias("has_readings"))
    return global_position(j, "block", "position").select("block", F.col("position").cast("int"), "has_readings")


def model_reconciliation(reading_ids: DataFrame, scalers: DataFrame, networks: DataFrame, drift: DataFrame) -> DataFrame:
    """Every meter id found in readings or a model table, with where it appears."""
    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select(C.KEY).distinct().withColumn(name, F.lit(True))

    j = (
        flag(reading_ids, "in_readings")
        .join(flag(scalers, "in_scalers"), C.KEY, "full")
        .join(flag(networks, "in_networks"), C.KEY, "full")
        .join(flag(drift, "in_drift"), C.KEY, "full")
    )
    return j.select(C.KEY, *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("in_readings", "in_scalers", "in_networks", "in_drift")])


def meter_status(
    reading_ids: DataFrame,
    profile: DataFrame,
    bundle: DataFrame,
    test_fraction: float = C.TEST_FRACTION,
    min_rows: int = C.MIN_BACKTEST_ROWS,
) -> DataFrame:
    """Per meter and mode (backtest, future): whether a forecast can run, and why not.

    ``profile`` is the clock profile (with ``counter_values``); ``bundle``
    comes from :func:`model_bundle`.  First match wins: no_data, no_model,
    bad_timestamps, too_short, all_missing (future only), ok.
    """
    ids = (
        reading_ids.select(C.KEY).distinct().unionByName(bundle.select(C.KEY)).distinct()
    )
    p = profile.select(C.KEY, F.lit(True).alias("_has"), "regular", "n", "counter_values")
    b = bundle.select(C.KEY, usable_model(bundle).alias("_usable"), "input_len")
    j = ids.join(p, C.KEY, "left").join(b, C.KEY, "left")
    n = F.col("n")
    n_train = n - F.floor(F.lit(float(test_fraction)) * n)
    rows = []
    for mode in (C.MODE_BACKTEST, C.MODE_FUTURE):
        if mode == C.MODE_BACKTEST:
            short = (n < min_rows) | (n_train < F.col("input_len"))
            missing = F.lit(False)
        else:
            short = n < F.col("input_len")
            missing = F.coalesce(F.col("counter_values"), F.lit(0)) == 0
        status = (
            F.when(F.col("_has").isNull(), F.lit(C.STATUS_NO_DATA))
            .when(~F.coalesce(F.col("_usable"), F.lit(False)), F.lit(C.STATUS_NO_MODEL))
            .when(~F.col("regular"), F.lit(C.STATUS_BAD_TIMESTAMPS))
            .when(short, F.lit(C.STATUS_TOO_SHORT))
            .when(missing, F.lit(C.STATUS_ALL_MISSING))
            .otherwise(F.lit(C.STATUS_OK))
        )
        rows.append(
            j.select(
                F.lit(mode).alias("mode"),
                C.KEY,
                block_of(C.KEY).alias("block"),
                status.alias("status"),
                F.when(F.col("regular"), n).cast("bigint").alias("grid_rows"),
            )
        )
    return rows[0].unionByName(rows[1])
