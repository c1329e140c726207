"""Fleet roll-ups of the backtest: status and confidence bands, error quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.operators import metrics
from gridcast.plans.meter_facts import fleet_with_facts
from gridcast.plans.fleet_run import read_scorecard, run_fleet
from gridcast.plans.model_jobs import aligned_pairs

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Rank accuracy of the quantile sketch: rank error at most N / 10000.
QUANTILE_ACCURACY = 10_000


def confidence_summary(scorecard: DataFrame) -> DataFrame:
    """Meters per (status, confidence) with their mean WAPE and energy MAPE."""
    return scorecard.groupBy("status", "confidence").agg(
        F.count(F.lit(1)).cast("bigint").alias("meters"),
        F.avg("wape_activepower").alias("mean_wape"),
        F.avg(f"mape_{C.COUNTER}").alias("mean_mape_energy"),
    )


def fleet_confidence_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many meters of the fleet backtest fall in each status and confidence band."""
    return confidence_summary(read_scorecard(spark, run_fleet(spark, tables_dir, C.MODE_BACKTEST)))


def error_quantiles(per_meter: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of per-meter MAPE for each measure (mergeable sketch)."""
    g = per_meter.where(F.col("mape").isNotNull()).groupBy("variable").agg(
        F.percentile_approx("mape", list(quantiles), accuracy).alias("qs")
    )
    return g.select(
        "variable",
        F.posexplode("qs").alias("i", "value"),
    ).select(
        "variable",
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        "value",
    )


def fleet_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet distribution of backtest errors: MAPE quantiles per measure."""
    return error_quantiles(metrics.mape(aligned_pairs(fleet_with_facts(spark, tables_dir, C.MODE_BACKTEST))))
