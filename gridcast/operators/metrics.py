"""Backtest error metrics: MAPE per measure, active-power WAPE, confidence word.

NaN never reaches these aggregates (it is read as NULL), so the places where
a missing value must spoil a result are stated with explicit counts instead
of relying on NaN propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast import config as C
from gridcast.functions.columns import confidence_label


def mape(pairs: DataFrame, by=(C.KEY, "variable"), eps: float = C.MAPE_EPS) -> DataFrame:
    """100 * mean(|a - p| / |a|) over pairs with a non-NULL actual above ``eps``.

    NULL when no pair is kept or a kept pair has a NULL prediction.  ``kept``
    counts the kept pairs.  Uncapped.
    """
    a, p = F.col("actual"), F.col("predicted")
    keep = a.isNotNull() & (F.abs(a) > F.lit(eps))
    ratio = F.abs(a - p) / F.abs(a)
    g = pairs.groupBy(*by).agg(
        F.avg(F.when(keep, ratio)).alias("_m"),
        F.count_if(keep).alias("kept"),
        F.count_if(keep & p.isNull()).alias("_bad"),
    )
    value = F.when((F.col("kept") > 0) & (F.col("_bad") == 0), F.lit(100.0) * F.col("_m"))
    return g.select(*by, value.alias("mape"), F.col("kept").cast("int").alias("kept"))


def wape(pairs: DataFrame, by=(C.KEY,)) -> DataFrame:
    """100 * sum|a - p| / sum|a|; NULL if any value is NULL or the total is 0."""
    a, p = F.col("actual"), F.col("predicted")
    g = pairs.groupBy(*by).agg(
        F.sum(F.abs(a - p)).alias("_err"),
        F.sum(F.abs(a)).alias("_tot"),
        F.count_if(a.isNull() | p.isNull()).alias("_null"),
        F.count(F.lit(1)).alias("_n"),
    )
    ok = (F.col("_null") == 0) & (F.col("_n") > 0) & (F.col("_tot") != 0)
    return g.select(*by, F.when(ok, F.lit(100.0) * F.col("_err") / F.col("_tot")).alias("wape_activepower"))


def with_confidence(df: DataFrame, wape_col: str = "wape_activepower") -> DataFrame:
    return df.withColumn("confidence", confidence_label(wape_col))
