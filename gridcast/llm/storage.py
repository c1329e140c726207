"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import new_run_dir

# Has Spark delete the shuffle files of each query as it ends.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Applies Spark SQL settings to the queries that run inside this block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` under the shared checkpoint folder and returns the written table.

    This cuts the lineage: a lost executor later costs only a new read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with settings(spark, _FREE_SHUFFLES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
