"""Keyed running totals on tables.

``running_total`` attaches to every row the sum of a measure over the rows of the
same key up to and including itself, in a given order.  N rows in give N rows
out; it is a keyed prefix sum, not an aggregation.  Semantics follow SQL:
``sum`` skips nulls, so the total is null until the key's first non-null value
and is carried unchanged over later nulls.  A null key is an ordinary group.

A single window ``partitionBy(key).orderBy(...)`` sorts all rows of a key in one
task, so a key holding most rows serialises the job.  ``levels`` split the work
into blocks (the two-level prefix sum of Blelloch, 1990, applied recursively):

1. running sums within each (key, block) run in parallel over many small windows;
2. each (key, block) is summed (map-side partial aggregation, one row per block);
3. the block sums get their own running total per key, which can itself be
   split by the next, coarser level;
4. what came before a block enters the block's own window as one more row, ahead of the others.

The rows cross the network once, dealt out by block.

The result is exactly the single window's, for any spread of rows over keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runtally.functions.fields import wrap_int32
from runtally.schema import TOTAL_COLUMN

_S, _C = "__rt_s", "__rt_c"  # sum and count of non-nulls of one block
_PS, _PC = "__rt_ps", "__rt_pc"  # inclusive running sum and running count of non-nulls
_BASE = "__rt_base"  # true for a row that stands for all that came before its block
_BS, _BC = "__rt_bs", "__rt_bc"  # the sum and count of such a row

ColumnLike = str | Column


@dataclass(frozen=True)
class Level:
    """One way of cutting the running order into consecutive blocks.

    ``group`` names the block columns: existing column names, or a mapping of new
    names to expressions over the rows of this level.  Block columns must be
    non-null, and the rows of one (key, block) must be consecutive in the running
    order.  ``order`` sorts the blocks at the next level up; it may use the block
    columns and the columns of ``info``, a table joined onto the per-block sums on
    ``info_on`` (for instance the arrival time of each file).
    """

    group: Sequence[str] | Mapping[str, Column]
    order: Sequence[ColumnLike]
    info: DataFrame | None = None
    info_on: Sequence[str] = field(default_factory=tuple)

    def names(self) -> list[str]:
        return list(self.group.keys()) if isinstance(self.group, Mapping) else list(self.group)

    def attach(self, df: DataFrame) -> DataFrame:
        if isinstance(self.group, Mapping):
            return df.withColumns(dict(self.group))
        return df


def _frame(partition: Sequence[str], order: Sequence[ColumnLike]):
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sums(
    df: DataFrame, bases: DataFrame | None, partition: list[str], order: Sequence[ColumnLike], s: Column, c: Column, spread: Sequence[str] = (),
    in_ranges: bool = False,
) -> DataFrame:
    """Adds the inclusive running sum ``_PS`` and count ``_PC`` of (s, c) per ``partition``.

    ``bases`` holds what came before: rows with the partition's columns, ``_BS`` and ``_BC``, which are
    summed first and then dropped, so nothing is joined to the rows afterwards.  ``spread`` names
    those of the partition's columns that decide which task gets a row (default: all); ``in_ranges``
    gives each task neighbouring values of them.
    """
    if bases is not None:
        df = df.withColumn(_BASE, F.lit(False)).unionByName(bases.withColumn(_BASE, F.lit(True)), allowMissingColumns=True)
        order = [F.col(_BASE).desc(), *order]
        s, c = F.when(F.col(_BASE), F.col(_BS)).otherwise(s), F.when(F.col(_BASE), F.col(_BC)).otherwise(c)
    if spread:
        df = df.repartitionByRange(*spread) if in_ranges else df.repartition(*spread)
    w = _frame(partition, order)
    df = df.withColumn(_PS, F.sum(s).over(w)).withColumn(_PC, F.sum(c).over(w))
    return df if bases is None else df.where(~F.col(_BASE))


def _block_bases(df: DataFrame, part: list[str], levels: list[Level], initial: DataFrame | None, s: Column, c: Column) -> DataFrame | None:
    """What came before each (``part``, block) of the finest level, as ``_sums`` takes it.

    ``df`` has the block columns of that level.
    """
    if not levels:
        return initial
    level, rest = levels[0], levels[1:]
    inner = _joined(part, level)
    blocks = df.groupBy(*inner).agg(F.sum(s).alias(_S), F.sum(c).alias(_C))
    if level.info is not None:
        blocks = blocks.join(level.info, on=list(level.info_on), how="left")
    if rest:
        blocks = rest[0].attach(blocks)
    s, c = F.col(_S), F.col(_C)
    before = _block_bases(blocks, part, rest, initial, s, c)
    blocks = _sums(blocks, before, _joined(part, *rest[:1]), level.order, s, c)
    return blocks.select(*inner, (F.col(_PS) - s).alias(_BS), (F.col(_PC) - c).alias(_BC))


def _joined(part: list[str], *levels: Level) -> list[str]:
    return list(dict.fromkeys([*part, *(name for level in levels for name in level.names())]))


def running_total(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    order: Sequence[ColumnLike],
    *,
    levels: Sequence[Level] = (),
    output: str = TOTAL_COLUMN,
    overflow: str = "long",
    initial: DataFrame | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """``df`` with ``output``: the running total of ``value`` per ``keys`` in ``order``.

    ``order`` must be unique within a key for the totals to be reproducible.
    ``levels`` (finest first) split the work into blocks as described in the
    module docstring; with none, one window per key is used.  ``overflow`` is
    ``"long"`` (a 64-bit total) or ``"wrap32"`` (folded into a signed 32-bit int).
    ``initial`` holds totals to go on from, one row per key (``keys`` and ``output``), as
    :func:`key_totals` gives them for the rows that came before.
    ``in_ranges`` deals out neighbouring blocks of the finest level together, in equal shares of rows, for writers that make a
    file per task and stretch of the order.  It reads ``df`` once more, so ``df`` should be cached.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if overflow not in ("long", "wrap32"):
        raise ValueError(f"overflow must be 'long' or 'wrap32', not {overflow!r}")
    columns = df.columns
    if initial is not None:
        before = F.col(output).cast("long")
        initial = initial.select(*keys, F.coalesce(before, F.lit(0).cast("long")).alias(_BS), before.isNotNull().cast("long").alias(_BC))
    s, c = F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long")), F.col(value).isNotNull().cast("long")
    work = levels[0].attach(df) if levels else df
    bases = _block_bases(work, keys, list(levels), initial, s, c)
    # A block goes to one task with all its keys, so what is written from there makes few files.
    result = _sums(work, bases, _joined(keys, *levels[:1]), order, s, c, spread=levels[0].names() if levels else (), in_ranges=in_ranges)
    total = F.when(F.col(_PC) > 0, F.col(_PS))
    total = wrap_int32(total) if overflow == "wrap32" else total.cast("long")
    return result.withColumn(output, total).select(*columns, output)


def key_totals(
    df: DataFrame, keys: str | Sequence[str], value: str, output: str = TOTAL_COLUMN
) -> DataFrame:
    """One row per key with the sum of its non-null ``value`` (null if it has none).

    This is the state a stream keeps per key, and every running total's last value.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("long")).alias(output))
