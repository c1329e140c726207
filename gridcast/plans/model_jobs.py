"""Jobs over the stored model tables and the per-meter forecast pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import add_steps, scaled
from gridcast.operators import metrics, models
from gridcast.operators.grid import holdout_split
from gridcast.plans.fleet import Fleet
from gridcast.plans.meter_facts import fleet_with_facts


def model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's stored artifacts in one row, with a completeness flag."""
    return Fleet(spark, tables_dir).bundle.drop("calendar_rows")


def model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buildings with a stored model, ranked by name, with a readings flag."""
    f = Fleet(spark, tables_dir)
    return models.model_catalog(f.scalers, f.networks, f.drift, f.reading_ids)


def model_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters with readings against meters with stored models, both ways."""
    f = Fleet(spark, tables_dir)
    return models.model_reconciliation(f.reading_ids, f.scalers, f.networks, f.drift)


def meter_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and mode: ok, or why a fleet forecast cannot run."""
    return Fleet(spark, tables_dir).status


def fitted_lines(train: DataFrame, by: tuple[str, ...] = (C.KEY,)) -> DataFrame:
    """anchor (last counter value) and slope per step between the first and the last value of observed train rows.

    The slope is NULL with fewer than two values.  The output also has the
    time of the last train step, train_end, which need not be observed.
    """
    v = F.col(C.COUNTER)
    at = F.when(v.isNotNull(), F.col("idx"))
    t = train.groupBy(*by).agg(
        F.max_by(v, at).alias("v_last"),
        F.max(at).alias("i_last"),
        F.min_by(v, at).alias("v_first"),
        F.min(at).alias("i_first"),
        F.min("start").alias("start"),
        F.min("n_train").alias("n_train"),
    )
    slope = (F.col("v_last") - F.col("v_first")) / (F.col("i_last") - F.col("i_first"))
    return t.select(
        *by,
        F.col("v_last").alias("anchor"),
        F.when(F.col("i_last") > F.col("i_first"), slope).alias("slope"),
        add_steps("start", F.col("n_train") - 1).alias("train_end"),
    )


def fitted_drift(fleet: Fleet) -> DataFrame:
    """entity_id, anchor, slope, train_end of every regular meter, fitted on train rows."""
    return fitted_lines(fleet.observed_split.where(F.col("segment") == "train"))


def drift_anchor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored drift anchors against the counter the data now shows at train end."""
    f = Fleet(spark, tables_dir)
    stored = f.drift.select(C.KEY, F.col("anchor").alias("stored"))
    fit = fitted_drift(f).select(C.KEY, F.col("anchor").alias("fitted"), "train_end")
    return stored.join(fit, C.KEY).select(
        C.KEY, "stored", "fitted", (F.col("stored") - F.col("fitted")).alias("difference"), "train_end"
    )


def scaler_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of training gauge values the stored scaler maps outside [0, 1]."""
    f = Fleet(spark, tables_dir)
    tr = f.observed_split.where(F.col("segment") == "train").select(C.KEY, *C.GAUGES)
    longv = tr.unpivot([C.KEY], list(C.GAUGES), "variable", "x").where(F.col("x").isNotNull())
    t = f.targets.select(
        C.KEY,
        F.explode(F.array(*[F.struct(F.lit(g).alias("variable"), F.col(f"shift_{g}").alias("shift"), F.col(f"span_{g}").alias("span")) for g in C.GAUGES])).alias("p"),
    ).select(C.KEY, "p.variable", "p.shift", "p.span")
    j = longv.join(t, [C.KEY, "variable"])
    s = scaled("x", "shift", "span")
    outside = (F.col("span") == 0) | (s < 0) | (s > 1)
    g = j.groupBy(C.KEY, "variable").agg(F.count(F.lit(1)).alias("values"), F.count_if(outside).alias("outside"))
    # Meters with a grid and a full scaler but no train value of a gauge.
    base = f.regular_ids.join(t.select(C.KEY, "variable"), C.KEY)
    out = base.join(g, [C.KEY, "variable"], "left")
    values = F.coalesce(F.col("values"), F.lit(0)).cast("bigint")
    outside_n = F.coalesce(F.col("outside"), F.lit(0)).cast("bigint")
    return out.select(C.KEY, "variable", values.alias("values"), outside_n.alias("outside"),
                      F.when(values > 0, outside_n / values).alias("share"))


def last_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest non-missing counter value of each regular meter."""
    return Fleet(spark, tables_dir).last_observed


def drift_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest energy forecast from the stored anchor and slope."""
    return Fleet(spark, tables_dir).drift_stored


def drift_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day energy forecast from the last observed counter and stored slope."""
    return Fleet(spark, tables_dir).drift_latest


def model_input_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scaled rows the next-day network reads for each meter."""
    return fleet_with_facts(spark, tables_dir, C.MODE_FUTURE).input_window(C.MODE_FUTURE)


def lstm_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 144 steps of the three gauges per meter from its stored network."""
    return fleet_with_facts(spark, tables_dir, C.MODE_FUTURE).gauge_forecast(C.MODE_FUTURE)


def backtest_gauge_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First holdout day of the three gauges forecast from the train end."""
    return fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST).gauge_forecast(C.MODE_BACKTEST)


def aligned_pairs(fleet: Fleet) -> DataFrame:
    """entity_id, variable, step, timestamp, actual, predicted for backtest-ok meters."""
    head = fleet.horizon_head.join(fleet.ok(C.MODE_BACKTEST), C.KEY, "left_semi")
    actual = head.unpivot([C.KEY, "step", C.TS], list(C.MEASURES), "variable", "actual")
    gauges = fleet.gauge_forecast(C.MODE_BACKTEST).select(C.KEY, "variable", "step", F.col("value").alias("predicted"))
    energy = fleet.drift_stored.select(C.KEY, F.lit(C.COUNTER).alias("variable"), "step", F.col("value").alias("predicted"))
    predicted = gauges.unionByName(energy)
    return actual.join(predicted, [C.KEY, "variable", "step"], "left").select(
        C.KEY, "variable", "step", C.TS, "actual", "predicted"
    )


def align_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backtest forecast value paired with the actual at the same step."""
    return aligned_pairs(fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST))


def holdout_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE of the backtest day per meter and measure."""
    return metrics.mape(aligned_pairs(fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST)))


def holdout_wape(spark: SparkSession, tables_dir: str, models_dir: str | None = None, profile: DataFrame | None = None) -> DataFrame:
    """WAPE of backtest active power per meter."""
    pairs = aligned_pairs(fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST, models_dir, profile)).where(F.col("variable") == "activepower")
    return metrics.wape(pairs)


def confidence_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest active-power WAPE translated into a confidence word."""
    return metrics.with_confidence(holdout_wape(spark, tables_dir))


def annotate_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each backtest meter's building caveat, matched by exact block name."""
    f = Fleet(spark, tables_dir)
    st = f.status.where(F.col("mode") == C.MODE_BACKTEST).select(C.KEY, "block")
    return st.join(f.notes, "block", "left").select(C.KEY, "block", "note")


def energy_fit_errors(fleet: Fleet, fractions: Sequence[float]) -> DataFrame:
    """entity_id, fraction, mape, actuals of a fitted-drift forecast of the first test steps.

    One pass serves all fractions.  Only observed rows count, so a meter
    without a reading on its test day has no row.
    """
    each = F.explode(F.array(*[F.lit(float(x)) for x in fractions])).alias("fraction")
    rows = fleet.positions.select(C.KEY, "start", "idx", "n", C.COUNTER, each)
    rows = holdout_split(rows, F.col("fraction"))
    by = (C.KEY, "fraction")
    lines = fitted_lines(rows.where(F.col("segment") == "train"), by)
    test = rows.where((F.col("segment") == "test") & (F.col("step") <= fleet.horizon))
    pairs = test.join(lines, list(by)).select(
        *by, F.col(C.COUNTER).alias("actual"), (F.col("anchor") + F.col("slope") * F.col("step")).alias("predicted")
    )
    counts = pairs.groupBy(*by).agg(F.count("actual").cast("int").alias("actuals"))
    return metrics.mape(pairs, by).join(counts, list(by)).select(*by, "mape", "actuals")


def energy_holdout_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, MAPE of a fitted-drift 24-hour energy forecast on the holdout day."""
    f = Fleet(spark, tables_dir)
    long_enough = f.profile.where(F.col("n") >= C.MIN_BACKTEST_ROWS).select(C.KEY)
    errors = energy_fit_errors(f, [f.test_fraction])
    return long_enough.join(errors, C.KEY, "left").select(
        C.KEY, "mape", F.coalesce(F.col("actuals"), F.lit(0)).alias("actuals")
    )


def energy_mape_by_fraction(spark: SparkSession, tables_dir: str, fractions=(0.05, 0.10, 0.15)) -> DataFrame:
    """The fitted-drift energy backtest at several holdout fractions."""
    f = Fleet(spark, tables_dir)
    each = F.explode(F.array(*[F.lit(float(x)) for x in fractions])).alias("fraction")
    meters = f.profile.where(F.col("regular")).select(C.KEY, "n", each)
    return meters.join(energy_fit_errors(f, fractions), [C.KEY, "fraction"], "left").select(
        C.KEY,
        "fraction",
        F.floor(F.col("fraction") * F.col("n")).cast("bigint").alias("n_test"),
        F.when(F.floor(F.col("fraction") * F.col("n")) >= f.horizon, F.col("mape")).alias("mape"),
    )
