"""Where jobs keep their intermediate and output tables.

Jobs that write tables (fleet runs, model fitting, ingestion, streams) put
them under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
so a lost executor or a restarted driver finds them again.  On a local
master without that setting a private folder is created for the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when unset and the master is local does this create one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="gridcast-")
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return os.path.join(shared_root(spark), "gridcast-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def completed_steps(spark: SparkSession, run_dir: str) -> set[str]:
    """Names of the steps of a run that finished (read from its progress table)."""
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.parquet(os.path.join(run_dir, "_progress")).select("step").distinct().collect()
    except AnalysisException:
        return set()
    return {r["step"] for r in rows}


def mark_completed(spark: SparkSession, run_dir: str, step: str) -> None:
    """Records that ``step`` finished; written only after its outputs committed."""
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(
        os.path.join(run_dir, "_progress")
    )
