"""Where jobs write their tables: the cluster's shared checkpoint folder.

Jobs that materialise tables (cleaned plays, quarantine, stream state and
results) write under the folder named by `spark.checkpoint.dir`, which
every executor can reach.  Each run takes a fresh sub-folder, so runs never
overwrite each other and nothing written by another run is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    try:
        base = spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a SparkContext (Spark Connect) expose only the conf.
        base = None
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/tunetrail/{job}/{uuid.uuid4().hex}"


def written(rows: DataFrame, job: str) -> DataFrame:
    """Write a table to a fresh folder and read it again.

    Unlike a checkpoint, whose size estimate is the product of all joins before it
    and so gains digits with every step, a written table has its true size.
    """
    path = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
