"""Merkle manifests: one digest for a whole dataset, and a short proof for every row of it.

Rows are the leaves of one tree per group, and the groups' digests are the leaves of the tree above.  Every level of a
tree joins its nodes with their siblings by computed index (in a binary tree the index with its last bit
flipped, otherwise the run's next slots), and the rows in slot 0 then give the parents.  A level is a table with
a third of the rows below it, so no task ever holds a tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.ranks import stored, with_places

_PATH = "array<struct<before:binary,after:binary>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts end to end, as bytes."""
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(value: Column) -> Column:
    """A binary digest, or several end to end, as lower-case hexadecimal text."""
    return F.lower(F.hex(value))


def leaf_digest(*columns: Column) -> Column:
    """A row's leaf: the digest of its fields, each `-` if null and else its length in bytes, `:` and its text."""
    fields = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields])


def parent_digest(before: Column, own: Column, after: Column) -> Column:
    """The digest of a run of siblings, of which `before` and `after` hold those around `own`."""
    return digest(hex_text(before), hex_text(own), hex_text(after))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """`nodes` with the digests of their run's others, `before` and `after` them."""
    place, slot = F.col("place"), F.col("place") % fanout
    others = nodes.select("tree", F.col("place").alias("at"), F.col("node").alias("other"))
    joined = nodes
    for step in range(1, fanout):
        sibling = place.bitwiseXOR(F.lit(1)) if fanout == 2 else place - slot + (slot + step) % fanout
        shifted = others.select(F.col("tree"), F.col("at").alias("place"), F.col("other").alias(f"other{step}"))
        joined = joined.withColumn("__own", F.col("place")).withColumn("place", sibling).join(shifted, ["tree", "place"], "left")
        joined = joined.withColumn("place", F.col("__own")).drop("__own")
    none = F.lit(b"")
    # The sibling `step` slots on has wrapped around to the left if that passes the run's end.
    found = [(F.coalesce(f"other{step}", none), slot + step >= fanout) for step in range(1, fanout)]
    before = F.concat(*[F.when(wrapped, other).otherwise(none) for other, wrapped in found])
    after = F.concat(*[F.when(wrapped, none).otherwise(other) for other, wrapped in found])
    return joined.withColumns({"before": before, "after": after}).drop(*[f"other{step}" for step in range(1, fanout)])


def build_trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree, and its levels from the leaves up.

    `leaves` has `tree`, `place` (from 0 in each tree), `members` (the tree's leaves) and `node`.  Returns the roots (`tree`,
    `root`) and one table per level with a node's siblings `before` and `after` it; further columns stay on the first level.
    """
    nodes, levels = leaves, []
    roots = nodes.where("members = 1").select("tree", F.col("node").alias("root"))
    size = leaves.agg(F.max("members")).first()[0] or 0
    while size > 1:
        level = stored(_with_siblings(nodes.where("members > 1"), fanout), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), F.ceil(F.col("members") / fanout).alias("members"),
            parent_digest(F.col("before"), F.col("node"), F.col("after")).alias("node"),
        )
        roots = roots.union(nodes.where("members = 1").select("tree", F.col("node").alias("root")))
        size = -(-size // fanout)
    return roots, levels


def _paths(levels: list[DataFrame], above: DataFrame, leaves: DataFrame, fanout: int) -> DataFrame:
    """`leaves` with `path`, the siblings at every level from the leaf up, followed by its tree's own path in `above`."""
    ends = above.select("tree", "path")
    paths = None
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        own = F.array(F.struct("before", "after"))
        keep = leaves.columns if depth == 0 else ["tree", "place"]
        # A run of all of a tree's remaining nodes has the root as its parent.
        top = level.where(F.col("members") <= fanout).join(ends, "tree")
        found = top.select(*keep, F.concat(own, "path").cast(_PATH).alias("path"))
        if paths is not None:
            parent = paths.withColumnsRenamed({"place": "up", "path": "rest"})
            lower = level.where(F.col("members") > fanout).withColumn("up", F.floor(F.col("place") / fanout)).join(parent, ["tree", "up"])
            found = found.union(lower.select(*keep, F.concat(own, "rest").cast(_PATH).alias("path")))
        paths = found
    single = leaves.where("members = 1").join(ends, "tree").select(*leaves.columns, "path")
    return single if paths is None else single.union(paths)


def dataset_manifest(rows: DataFrame, group: str, order: str, fanout: int = 3) -> DataFrame:
    """Every row of `rows` with its group's digest `subroot`, the dataset's `root`, and its `path` to it.

    `rows` has the binary digest `leaf`; other columns are kept, so pass only those that are needed.  Leaves ascend by
    `order` within a group, null first and then by `leaf`; groups ascend bytewise, null first.  Runs of `fanout` neighbours become one node
    until one is left.  `path` holds the siblings before and after, from the leaf up; see :func:`fold` and :func:`proof`.
    An empty table gives an empty manifest.  Repeated rows are leaves of their own.
    """
    names = rows.columns
    kept = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")  # so that no name clashes with those used here
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    # Computed once: sorting by range reads its input twice.
    leaves = stored(rows.select(named.alias("tree"), F.col(f"`{order}`").alias("key"), F.col("leaf").alias("node"), kept), "leaves")
    leaves = with_places(leaves, "tree", ["key", "node"]).select("tree", "place", "members", "node", "row")
    roots, levels = build_trees(leaves, fanout)

    groups = stored(roots.select(F.lit("").alias("all"), "tree", "root"), "groups")
    tops = with_places(groups, "all", ["tree"]).select(F.col("all").alias("tree"), "place", "members", F.col("root").alias("node"), F.col("tree").alias("name"))
    whole, upper = build_trees(tops, fanout)
    nowhere = whole.select("tree", F.array().cast(_PATH).alias("path"), "root")
    named_tops = _paths(upper, nowhere, tops, fanout).join(nowhere.select("tree", "root"), "tree")
    above = stored(named_tops.select(F.col("name").alias("tree"), "path", F.col("node").alias("subroot"), "root"), "groups")
    found = _paths(levels, above, leaves, fanout).join(above.drop("path"), "tree")
    return found.select(*[F.col("row").getField(c).alias(c) for c in names], "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings; it equals the dataset's only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, run: parent_digest(run["before"], node, run["after"]))


def proof(path: Column) -> Column:
    """The digest of all siblings of a path, level by level and from left to right, as hexadecimal text."""
    siblings = F.transform(path, lambda run: hex_text(F.concat(run["before"], run["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def tamper_check(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents, checked against copies of which about half have lost their line breaks.

    Each row tells whether its copy still leads to the dataset's root.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", *[leaf_digest(*fields_of, text).alias(name) for fields_of, text, name in (
        ([F.col(f) for f in fields], F.col("text"), "leaf"), ([F.col(f) for f in fields], copy, "copy"),
    )])
    found = dataset_manifest(leaves, "source", "doc_id")
    folded = found.withColumn("folded", fold(F.col("copy"), F.col("path")))
    return folded.select(
        "doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], proof(F.col("path")).alias("proof_sha256"),
        hex_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
