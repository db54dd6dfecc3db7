"""Grouped prefix join: documents whose sets of word n-grams have a high Jaccard similarity.

Under any common order of the n-grams, two similar sets share one among their first few,
their prefixes.  Rare n-grams come first in that order, so few documents meet without being
similar.  Documents with the same prefix and set size form a group and meet others as one;
only then are a group's members compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut, sent_if_small
from runtally.llm.components import connected_components
from runtally.llm.shingles import in_slices, shingle_sets


def similarity_classes(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents linked by sets of `width`-word shingles with a Jaccard similarity of `percent` or more.

    Returns `doc_id`, `n_shingles` (set size) and `component_id` (smallest id reachable by
    links, its own included), one row per row of `docs`.  A text with fewer words has one
    shingle, its whole sequence; null texts and texts without words have none and link with
    nothing.  Rows that share an id count as one document with several texts; other columns
    are not read.

    Equal sets are compared once, as one.  No link is missed: whatever the first comparisons
    with one document per group leave apart is compared in full.
    """

    def least(n: Column) -> Column:
        return F.floor((n * percent + 99) / 100)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, starts = shingle_sets(batch.column(1), width)
            keys = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(starts)), pa.array(keys, pa.binary())], ["id", "n", "key"])

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, starts = shingle_sets(batch.column(1), width)
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(starts)), lists], ["id", "n", "tokens"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = cut(texts.mapInArrow(sketch, "id long, n long, key binary"))
    equal = cut(sketched.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("same_as")))
    likely = _with_common_hashes(texts, sketched.select("id", "n"), percent, width).join(equal, F.col("id") == F.col("same_as"), "left_semi")
    likely = cut(likely)
    sets = cut(texts.join(sent_if_small(likely), "id", "left_semi").mapInArrow(full_sets, "id long, n long, tokens array<long>"))

    links = _links(sets, _prefix_groups(sets, least), percent)
    classes = equal.join(links.withColumnRenamed("node", "same_as"), "same_as", "left").select(
        "key", F.coalesce("component", "same_as").alias("component")
    )
    return sketched.select("id", "n", "key").join(classes, "key", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def _with_common_hashes(texts: DataFrame, sizes: DataFrame, percent: int, width: int, extra: int = 6) -> DataFrame:
    """The ids of documents that share enough of their smallest hashes with others to have a partner at all.

    Most documents have none and end here.  In the order of their hashes, two similar sets
    share at least `extra` percent of the smaller one within their first 100 - `percent` + `extra`
    percent.  The hashes are computed in both branches of the join, which costs less than
    keeping them; 48 bits are enough, since equal ones only let a document pass.
    """

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            shingles, starts = shingle_sets(batch.column(1), width)
            sizes = np.diff(starts)
            sure = (sizes * percent + 99) // 100
            take = np.minimum(sizes, sizes - sure + np.maximum(1, sizes * extra // 100))
            ends = np.concatenate([[0], np.cumsum(take)])
            at = np.repeat(starts[:-1] - ends[:-1], take) + np.arange(ends[-1])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((shingles[at] >> np.uint64(16)).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["id", "first"])

    hashes = texts.where("id is not null").mapInArrow(smallest, "id long, first array<long>")
    hashes = hashes.select("id", F.explode("first").alias("token"))
    repeated = hashes.groupBy("token").count().where("count > 1").select("token")
    shared = hashes.join(repeated, "token", "left_semi").groupBy("id").agg(F.count("*").alias("shared"))
    need = F.greatest(F.lit(1), F.floor(F.floor((F.col("n") * percent + 99) / 100) * extra / 100))
    return shared.join(sizes, "id").where(F.col("shared") >= need).select("id").distinct()


def _prefix_groups(sets: DataFrame, least) -> DataFrame:
    """Every document with its prefix, rarest n-grams first, and the group of those with the same prefix and size.

    N-grams found in one document only come first of all, but nobody can meet there, so the
    prefix lists just the others and `skipped` counts those before them.  An n-gram is
    written as one number, its number of documents (2^15 - 1 at most) above 48 bits of its hash;
    two that fall together only cost a comparison.
    """
    tokens = sets.select("id", F.explode(F.transform("tokens", lambda t: F.shiftrightunsigned(t, 16))).alias("token"))
    counts = tokens.groupBy("token").agg(F.least(F.count("*"), F.lit(2**15 - 1)).alias("docs")).where("docs > 1")
    place = F.shiftleft("docs", 48).bitwiseOR(F.col("token"))
    ranked = tokens.join(counts, "token").groupBy("id").agg(F.array_sort(F.array_distinct(F.collect_list(place))).alias("common"))
    ranked = ranked.join(sets.select("id", "n").distinct(), "id")
    skipped = F.col("n") - F.size("common")
    length = F.col("n") - least(F.col("n")) + 1 - skipped
    prefixes = ranked.where(length > 0).select(
        "id", "n", skipped.alias("skipped"), F.slice("common", F.lit(1), length.cast("int")).alias("prefix")
    )
    prefixes = cut(prefixes.withColumn("same", F.sha2(F.array_join(F.col("prefix").cast("array<string>"), ","), 256)))
    # The member with the fewest n-grams of its own is the likeliest to resemble the others.
    heads = prefixes.groupBy("same", "n").agg(F.min(F.struct("skipped", "id"))["id"].alias("head"))
    return cut(prefixes.join(heads, ["same", "n"]).select("id", "n", "skipped", "prefix", "head"))


def _links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Components of the similar documents among those that share a prefix n-gram."""

    def similar(pairs: DataFrame) -> DataFrame:
        one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
        two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
        both = F.size(F.array_intersect("t_a", "t_b"))
        return pairs.join(one, "a").join(two, "b").where(both * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")

    groups = members.where("id = head").select("head", "n", "skipped", F.posexplode("prefix").alias("at", "token"))
    groups = groups.withColumn("at", F.col("at") + F.col("skipped"))
    centre = groups.groupBy("token").agg(F.min(F.struct(F.col("skipped") / F.col("n"), "head"))["head"].alias("centre"))
    stars = (
        groups.join(centre, "token").where("head <> centre").select(F.col("head").alias("a"), F.col("centre").alias("b"))
        .union(members.where("id <> head").select(F.col("id").alias("a"), F.col("head").alias("b")))
        .distinct()
    )

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select("token", *[F.col(c).alias(f"{c}_{name}") for c in table.columns if c != "token"])

    def possible(left_a: str, n_a: str, left_b: str, n_b: str) -> Column:
        """Whether enough n-grams are left from the place where two documents meet."""
        return F.least(left_a, left_b) * (100 + percent) >= percent * (F.col(n_a) + F.col(n_b))

    def meetings(found: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Every document's part (component so far), the heads at each n-gram, and the parts that may still be linked there."""
        known = connected_components(found).withColumnRenamed("node", "id")
        placed = cut(members.join(known, "id", "left").select("id", "head", F.coalesce("component", "id").alias("part")))
        present = placed.groupBy("head", "part").agg(F.min("id").alias("one"))
        met = groups.join(present, "head").withColumn("left", F.col("n") - F.col("at"))
        # The most that is left and the smallest size in a part of a token's documents rule out most pairs of parts.
        any_one = F.min(F.struct(F.xxhash64("token", "one"), "one"))["one"]
        parts = met.groupBy("token", "part").agg(F.max("left").alias("most"), F.min("n").alias("least"), any_one.alias("any"))
        apart = side("a", parts).join(side("b", parts), "token").where("part_a < part_b").where(possible("most_a", "least_a", "most_b", "least_b"))
        return placed, met.select("token", "part", "head", "n", "left"), apart

    # First every member meets the head of its group, and every head one head per n-gram.  Then parts
    # that meet at an n-gram try one member each, another one at every n-gram: a document that resembles
    # many of a large part is nearly always linked by one of these few comparisons.
    found = cut(similar(stars))
    tried = meetings(found)[2].select(F.col("any_a").alias("a"), F.col("any_b").alias("b")).distinct()
    found = cut(found.union(similar(tried)))

    # Last, all pairs that may still be similar but are not yet known to be connected.
    placed, docs, apart = meetings(found)
    pairs = (
        apart.join(side("a", docs), ["token", "part_a"]).where(possible("left_a", "n_a", "most_b", "least_b"))
        .join(side("b", docs), ["token", "part_b"]).where(possible("left_a", "n_a", "left_b", "n_b"))
        .select("head_a", "part_a", "head_b", "part_b").distinct()
    )
    one = placed.select(F.col("id").alias("a"), F.col("head").alias("head_a"), F.col("part").alias("part_a"))
    two = placed.select(F.col("id").alias("b"), F.col("head").alias("head_b"), F.col("part").alias("part_b"))
    rest = pairs.join(one, ["head_a", "part_a"]).join(two, ["head_b", "part_b"]).select("a", "b")
    return connected_components(found.union(similar(rest)))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its class of near-duplicates."""
    return similarity_classes(spark.read.parquet(f"{tables}/documents.parquet"))
