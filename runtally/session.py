"""Session helpers: building a session and finding the shared scratch folder."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "runtally", master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with adaptive execution on and the UI off, plus any extra ``conf`` settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Tasks that list files together.  Spark's default starts one task for every folder or file to list.
LISTING_TASKS = 64
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Files that are listed in this block are listed by :data:`LISTING_TASKS` tasks at most."""
    before = spark.conf.get(_LISTING)
    list_in_few_tasks(spark)
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list files with :data:`LISTING_TASKS` tasks at most from now on.

    A stream copies the session's settings some time after its start, so for streams the setting stays.
    """
    spark.conf.set(_LISTING, str(min(int(spark.conf.get(_LISTING)), LISTING_TASKS)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Stream checkpoints, staged inputs and lineage cuts go below it, so that every
    executor and a restarted driver see them.  The setting must exist.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return path
