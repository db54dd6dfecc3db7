"""Cutting lineage with checkpoints in the folder that the whole cluster shares."""

from __future__ import annotations

import gc
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of the session's `spark.checkpoint.dir`, which all executors share.

    Where none is set, a session whose tasks run inside the driver's own process gets a
    temporary one; on a cluster that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None and spark.conf.get("spark.checkpoint.dir", None):
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    if context.getCheckpointDir() is None:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="runtally-checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """Compute `df` once and go on from its checkpoint, so that a lost executor costs no recomputation.

    Spark deletes shuffle files when the garbage collector of its driver finds their plan unused.
    That may take longer than a whole job, so each checkpoint asks for it: the files
    of the steps before it then go.
    """
    spark = df.sparkSession
    shared_folder(spark)
    done = df.checkpoint()
    del df  # so that its own shuffles can go as well, unless the caller still holds it
    free_shuffles(spark)
    return done


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark find the shuffle files of plans that nothing refers to any more, and delete them.

    Python's handles of Java objects refer to themselves, so only Python's own collector lets go of them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def sent_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A computed table of a few narrow columns, marked for broadcast if it has at most `rows` rows.

    Larger tables are left to the planner, which then moves both sides of the join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
