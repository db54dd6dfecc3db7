"""New shards are even and gapless, and no other even placement moves fewer bytes."""

import itertools
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from runtally.llm.resharding import cheapest_blocks, reshard, sharded_documents, write_changed_shards


def fewest_bytes(old, shards):
    """The least bytes that any even placement moves, over all heirs and all choices of larger shards."""
    share, more = divmod(sum(map(len, old)), shards)
    padded = [sorted(sizes, reverse=True) for sizes in old] + [[]] * (shards - len(old))
    kept = (
        sum(sum(sizes[: share + (j in larger)]) for j, sizes in enumerate(heirs))
        for heirs in set(itertools.permutations(map(tuple, padded), shards)) for larger in itertools.combinations(range(shards), more)
    )
    return sum(map(sum, old)) - max(kept)


@pytest.mark.parametrize("seed", range(30))
def test_no_even_placement_moves_less(seed):
    rng = random.Random(seed)
    shards = rng.randint(2, 4)
    old = [sorted((rng.randint(0, 9) for _ in range(rng.randint(0, 9))), reverse=True) for _ in range(rng.randint(1, shards))]
    share = sum(map(len, old)) // shards
    sizes = {str(i): len(rows) for i, rows in enumerate(old) if rows}
    blocks = cheapest_blocks(sizes, {k: sum(old[int(k)][:share]) for k in sizes}, {k: sum(old[int(k)][share : share + 1]) for k in sizes}, shards)
    assert sum(sum(old[int(b.old)][b.first : b.last]) for b in blocks if b.moved) == fewest_bytes(old, shards)
    slots = {}
    for b in blocks:
        slots.setdefault(b.shard, []).extend(range(b.slot, b.slot + b.last - b.first))
    counts = [len(slots.get(j, [])) for j in range(shards)]
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and max(counts) - min(counts) <= 1
    assert sorted((b.old, r) for b in blocks for r in range(b.first, b.last)) == sorted((k, r) for k in sizes for r in range(sizes[k]))


def test_whole_rows_are_rewritten_only_where_needed(spark, scratch):
    """Made-up rows, some twice and without an id, with columns named like the operator's own."""
    rows = [(i % 50 or None, "a" if i < 40 else "b" if i < 60 else None, i % 7, "x") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, old string, size int, shard string").withColumnRenamed("shard", "place").repartition(4)
    placed = reshard(df, F.col("old"), F.col("size"), shards=4)
    found = placed.collect()
    assert sorted(map(str, (r[:4] for r in found))) == sorted(map(str, rows))
    assert sorted((r.shard, r.slot) for r in found) == [(j, k) for j in range(4) for k in range(20)]
    assert {r.old for r in found if not r.rewritten} == {"b", None} and sum(r.moved for r in found) == 20
    write_changed_shards(placed, os.path.join(scratch, "new"))
    again = spark.read.parquet(os.path.join(scratch, "new")).groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()
    assert len(again) == 2 and all(r.slots == list(range(20)) for r in again)
    assert reshard(df.limit(0), F.col("old"), F.col("size")).count() == 0


def test_documents(spark, scratch):
    rows = [(i, [None, "", "é" * i][i % 3], f"s{i % 3 if i % 2 else 0}") for i in range(100)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in sharded_documents(spark, scratch).collect()}
    counts = [sum(r.shard == j for r in found.values()) for j in range(24)]
    assert len(found) == 100 and sorted(set(counts)) == [4, 5]
    for i, text, _ in rows:
        data = (text or "").encode()
        assert (found[i].size, found[i].text_crc32) == (len(data) + 8, zlib.crc32(data))
