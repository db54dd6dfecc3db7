"""Changing a dataset's number of shards while moving as few bytes as possible.

Shards receive the same number of rows, give or take one.  That makes a flow problem: the old shards' rows are the
supply, the new shards' capacities the demand, and a row costs its bytes unless it stays where it is.  The largest old shards live on
as the first new ones, so the cheapest flow keeps their largest rows up to capacity; what is
left moves in blocks of consecutive rows to the places that are free.  Only these blocks, a few numbers for every
shard, are worked out centrally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.ranks import with_places

SHARDS = 24


@dataclass(frozen=True)
class Block:
    """Rows `first` to `last` (exclusive) of old shard `old`, largest row first, which go to `shard` from `slot` on."""

    old: str
    first: int
    last: int
    shard: int
    slot: int
    moved: bool
    rewritten: bool = True


def cheapest_blocks(sizes: dict[str, int], held: dict[str, int], spared: dict[str, int], shards: int) -> list[Block]:
    """The blocks that fill `shards` shards evenly and move the fewest bytes.

    `sizes` holds each old shard's rows; `held` the bytes that it keeps at the even share, rounded down; and `spared` those of
    the next row, which stays as well where the shard is one of those that take a row more.  With more old shards
    than new ones, the flow may exceed the cheapest by one row a shard.
    """
    share, more = divmod(sum(sizes.values()), shards)
    heirs = dict(enumerate(sorted(sizes, key=lambda old: (-held.get(old, 0), old))[:shards]))
    gain = {j: spared.get(heirs[j], 0) if j in heirs and sizes[heirs[j]] > share else -1 for j in range(shards)}
    larger = set(sorted(range(shards), key=lambda j: (-gain[j], j))[:more])
    room = {j: share + (j in larger) for j in range(shards)}
    kept = {old: min(sizes[old], room[j]) for j, old in heirs.items()}
    blocks = [
        Block(old, 0, kept[old], j, 0, moved=False, rewritten=not kept[old] == sizes[old] == room[j])
        for j, old in heirs.items() if kept[old]
    ]
    free = [(j, kept.get(heirs.get(j), 0)) for j in range(shards)]
    free = [(j, slot) for j, slot in free if slot < room[j]]
    for old in sorted(sizes):
        first = kept.get(old, 0)
        while first < sizes[old]:
            shard, slot = free[0]
            last = min(sizes[old], first + room[shard] - slot)
            blocks.append(Block(old, first, last, shard, slot, moved=True))
            free[0] = (shard, slot + last - first)
            if free[0][1] == room[shard]:
                free.pop(0)
            first = last
    return blocks


def reshard(rows: DataFrame, old: Column, size: Column, id_col: str = "doc_id", shards: int = SHARDS) -> DataFrame:
    """`rows` with the `shard` that each goes to and its `slot` there, from 0 without gaps.

    `moved` tells whether the row leaves its shard, and `rewritten` whether any row enters or leaves the new one.
    `old` is the row's present shard, any value; null is a shard like others.  There should be some thousands at most,
    since the blocks are worked out centrally.  `size` is a row's bytes, null for none.  Equal sizes are ordered by id, null first;
    repeated rows are rows of their own.  An empty table gives an empty result.  All columns of `rows`
    are kept and travel in one sort, so pass thin rows if only the places matter.
    """
    named = F.coalesce(F.concat(F.lit("="), old.cast("string")), F.lit(""))
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")  # so that no name clashes with those used here
    cost = -F.coalesce(size.cast("long"), F.lit(0))
    placed = with_places(rows.select(named.alias("old"), cost.alias("cost"), F.col(f"`{id_col}`").alias("key"), kept), "old", ["cost", "key"])
    sizes = {r.old: r.members for r in placed.where("place = 0").select("old", "members").collect()}
    share = sum(sizes.values()) // shards
    bytes_of = placed.where(F.col("place") <= share).groupBy("old").agg(
        F.sum(F.when(F.col("place") < share, -F.col("cost"))).alias("held"), F.sum(F.when(F.col("place") == share, -F.col("cost"))).alias("spared")
    ).collect()
    blocks = cheapest_blocks(sizes, {r.old: r.held or 0 for r in bytes_of}, {r.old: r.spared or 0 for r in bytes_of}, shards)
    flow = rows.sparkSession.createDataFrame(
        [(b.old, b.first, b.last, b.shard, b.slot, b.moved, b.rewritten) for b in blocks],
        "old string, first long, last long, shard int, start long, moved boolean, rewritten boolean",
    )
    # One row per block: at most one for every old and two for every new shard.
    found = placed.join(F.broadcast(flow), "old").where("place >= first and place < last")
    names = [F.col("row").getField(c).alias(c) for c in rows.columns]
    return found.select(*names, "shard", (F.col("start") + F.col("place") - F.col("first")).alias("slot"), "moved", "rewritten")


def write_changed_shards(placed: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write the shards that rows enter or leave into `folder`, as `shard=` folders with rows in slot order.

    `placed` comes from :func:`reshard` over whole rows.  The files of all other shards stay valid as they are.
    """
    changed = placed.where("rewritten").drop("moved", "rewritten").withColumn("__file", F.floor(F.col("slot") / rows_per_file))
    files = changed.repartition("shard", "__file").sortWithinPartitions("shard", "slot").drop("__file")
    files.write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, so far in one shard per source, in 24 shards of equal row counts."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    thin = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = reshard(thin, F.col("source"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved")
