"""Writing labelled lines as UTF-8 text files, optionally one folder per hour.

Batch writes go to a hidden sibling folder first and are committed by renaming
it once every output of the job is written, so a failed job leaves no output
behind (and a job with two outputs commits both or neither).  Part files roll by
size: one that grew beyond ``max_part_bytes`` is dealt out over several before the
commit.  A stream writes each micro-batch like a batch, so its parts also roll with every
trigger.  Existing outputs are never overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally import fs
from runtally.session import few_listing_tasks

DEFAULT_MAX_PART_BYTES = 128 << 20
_FOLDER = r"/bucket=([^/]+)/[^/]*$"


def _writer_frame(df: DataFrame, value: str, bucket: str | None) -> DataFrame:
    return df.select(F.col(value).alias("value"), *([F.col(bucket).alias("bucket")] if bucket else []))


def write_lines(
    df: DataFrame,
    path: str,
    *,
    value: str = "value",
    bucket: str | None = "bucket",
    max_part_bytes: int = DEFAULT_MAX_PART_BYTES,
    gathered: bool = False,
) -> None:
    """Write ``value`` as one line per row into ``path`` (``bucket=...`` sub-folders if given).

    ``path`` must not exist yet.  The lines are written directly; use
    :func:`commit_outputs` to commit several outputs together.  ``gathered`` says that few
    tasks hold lines of the same bucket, as after a running total over whole files.
    """
    frame = _writer_frame(df, value, bucket)
    if bucket and not gathered:
        # One shuffle that gathers each hour's lines into few tasks (few files per
        # folder); adaptive execution splits an oversized hour over several tasks.
        frame = frame.hint("rebalance", "bucket")
    writer = frame.write.mode("errorifexists")
    if bucket:
        writer = writer.partitionBy("bucket")
    writer.text(path)
    split_large_parts(df.sparkSession, path, max_part_bytes, bucket is not None)


def split_large_parts(spark: SparkSession, path: str, max_part_bytes: int, bucketed: bool = True) -> None:
    """Deal out every text file below ``path`` that is larger than ``max_part_bytes`` over several.

    Call it on a folder that this run has just written and nobody reads yet.  Spark reads each
    large file in stretches of that size and writes every stretch as a part of its own, so
    a part exceeds the size by one line at most.
    """
    if fs.total_bytes(spark, path) <= max_part_bytes:
        return
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    large = [row.path for row in files.where(F.col("length") > max_part_bytes).select("path").collect()]
    if not large:
        return
    session = spark.newSession()  # with a split size of its own
    session.conf.set("spark.sql.files.maxPartitionBytes", str(max_part_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", str(max_part_bytes))  # never two stretches in one task
    lines = session.read.option("recursiveFileLookup", "true").text(large)
    if bucketed:
        folder = F.regexp_extract("_metadata.file_path", _FOLDER, 1).alias("bucket")
        lines.select("value", folder).write.mode("append").partitionBy("bucket").text(path)
    else:
        lines.write.mode("append").text(path)
    for name in large:
        fs.remove_own(spark, name)


def commit_folders(spark: SparkSession, outputs: Sequence[tuple[Callable[[str], None], str]]) -> None:
    """Let every function write its new folder, then commit all of them, or none if any write or commit fails.

    Each function gets a hidden sibling of its path to write to.
    """
    folders = [path.rstrip("/") + "/" for _, path in outputs]
    for i, folder in enumerate(folders):
        if any(folder.startswith(other) for j, other in enumerate(folders) if i != j):
            raise ValueError(f"outputs need separate folders, none inside another: {folder}")
    for _, path in outputs:
        if fs.exists(spark, path):
            raise FileExistsError(path)
    pending: list[tuple[str, str]] = []
    committed: list[tuple[str, str]] = []
    try:
        for write, path in outputs:
            tmp = fs.pending_path(path)
            pending.append((tmp, path))
            write(tmp)
        for tmp, path in pending:
            fs.rename(spark, tmp, path)
            committed.append((tmp, path))
    except Exception:
        for tmp, path in committed:
            fs.rename(spark, path, tmp)
        for tmp, _ in pending:
            fs.remove_own(spark, tmp)
        raise


def commit_outputs(
    spark: SparkSession,
    outputs: Sequence[tuple[DataFrame, str]],
    *,
    value: str = "value",
    bucket: str | None = "bucket",
    max_part_bytes: int = DEFAULT_MAX_PART_BYTES,
    gathered: bool = False,
) -> None:
    """Write the lines of every (frame, path) pair with :func:`write_lines` and commit them together."""
    options = {"value": value, "bucket": bucket, "max_part_bytes": max_part_bytes, "gathered": gathered}
    commit_folders(spark, [(lambda tmp, df=df: write_lines(df, tmp, **options), path) for df, path in outputs])


def publish(spark: SparkSession, written: str, path: str) -> None:
    """Move the files and folders below ``written`` to the same places below ``path``.

    Whatever ``path`` does not have yet moves as a whole.  Where an earlier call was
    stopped, the next one moves what is left.
    """
    if not fs.exists(spark, path):
        if fs.exists(spark, written):
            fs.rename(spark, written, path)
        return
    found = [name for name in fs.names(spark, written) if not name.startswith(("_", "."))]
    there = set(fs.names(spark, path)) if found else set()
    fs.move_into(spark, written, path, [name for name in found if name not in there])
    for name in found:
        if name in there:
            publish(spark, f"{written}/{name}", f"{path}/{name}")


def read_written_lines(spark: SparkSession, path: str, *, bucket: bool = True) -> DataFrame:
    """Lines written by :func:`write_lines` or a line stream, with ``bucket`` from the folder name."""
    with few_listing_tasks(spark):
        df = spark.read.text(path)
    if not bucket:
        return df.select("value")
    folder = F.regexp_extract("_metadata.file_path", _FOLDER, 1)
    return df.select(folder.alias("bucket"), "value")

