"""Consecutive places for the rows of a table, group by group, without gathering a group in one task."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.llm.checkpoints import sent_if_small, shared_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` computed once into a new Parquet table in the shared folder, and read from there.

    Later steps neither repeat the work nor depend on the executors that did it, and the planner knows the table's size.
    """
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(rows: DataFrame, group: str, order: list[str | Column]) -> DataFrame:
    """`rows` with `place`, from 0 in `order` within each `group`, and `members`, the group's number of rows.

    The whole table is sorted by range, which splits a large group over many tasks; a row's place
    is its place in its task plus the rows of its group in earlier tasks.  Rows that are equal in `order` keep some fixed
    order; null groups and values sort first.  `group` may not be null.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    numbered = stored(ordered.withColumn("__row", F.monotonically_increasing_id()), "ranked")
    numbered = numbered.withColumn("__task", F.shiftright("__row", 33))
    counts = numbered.groupBy(group, "__task").agg(F.count("*").alias("__count"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        group, "__task", (F.coalesce(F.sum("__count").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__count").over(Window.partitionBy(group)).alias("members"),
    )
    placed = numbered.join(sent_if_small(stored(counts, "counts")), [group, "__task"])
    return placed.withColumn("place", F.col("__row") + F.col("__shift")).drop("__row", "__task", "__shift")
