"""Near-duplicate embeddings: spherical k-means cells, cosines within cells, one vector kept per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut
from runtally.llm.components import connected_components
from runtally.llm.vectors import is_usable, matrix

#: Vectors on which the cell centres are fitted, and the most cells; larger cells are worked on in blocks.
FITTED_ROWS, MOST_CELLS = 20_000, 16_384
BLOCK_ROWS = 2_048
#: Cosines of vectors with cell centres that are held at once.
MATRIX_ENTRIES = 1 << 22


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled by their largest component first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _slices(rows: int, columns: int) -> Iterator[slice]:
    """Runs of rows whose matrix with so many columns stays within `MATRIX_ENTRIES`."""
    step = max(1, MATRIX_ENTRIES // max(1, columns))
    return (slice(a, a + step) for a in range(0, rows, step))


def spherical_kmeans(vectors: np.ndarray, k: int, passes: int = 8, seed: int = 7) -> np.ndarray:
    """At most k unit centres of unit vectors, by Lloyd's passes under the cosine."""
    random = np.random.default_rng(seed)
    centres = vectors[random.permutation(len(vectors))[:k]]
    for _ in range(passes):
        nearest = np.concatenate([np.argmax(vectors[part] @ centres.T, axis=1) for part in _slices(len(vectors), len(centres))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For every node of a symmetric 0/1 matrix the first node of its component."""
    first = np.arange(len(links))
    seen = ~links.any(axis=1)
    for start in np.flatnonzero(~seen):
        if seen[start]:
            continue
        reached = np.zeros(len(links), bool)
        reached[start] = True
        edge = reached.copy()
        while edge.any():
            edge = links[edge].any(axis=0) & ~reached
            reached |= edge
        first[reached] = start
        seen |= reached
    return first


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, probes: int = 8,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Groups of vectors whose cosine reaches `threshold`: one row per row of `vectors`.

    Returns `vec_id`, `n_links` (other vectors linked directly), `component_id` (smallest id
    reachable by links) and `kept` (whether the vector stands for its group).  Every vector
    lives in the cell of its nearest centre and visits the next `probes` - 1 cells; a pair is
    compared where one of the two lives and the other lives or visits.  Pairs whose vectors
    lie further apart than that are missed; every pair reported has been computed in double
    precision.  Equal vectors are compared once, as one.  Vectors that are null, zero or hold null
    or non-finite components, and rows without an id, link with nothing.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v"))
    usable = F.col("vec_id").isNotNull() & is_usable("v") & F.exists("v", lambda x: x != 0)
    equal = rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    equal = cut(equal)
    n = equal.count()
    sample = equal.select("v").orderBy(F.xxhash64("id")).limit(FITTED_ROWS).toArrow()
    k = min(MOST_CELLS, int(n**0.5) + 1)
    centres = spherical_kmeans(unit(matrix(sample["v"])), k) if n else np.zeros((1, 1))
    shared = vectors.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole[part] for part in _slices(whole.num_rows, len(shared.value))):
                near = unit(matrix(batch.column(1), shared.value.shape[1])) @ shared.value.T
                take = min(probes, near.shape[1])
                cells = np.argpartition(-near, take - 1, axis=1)[:, :take]
                cells = np.take_along_axis(cells, np.argsort(-np.take_along_axis(near, cells, 1), axis=1, kind="stable"), 1)
                ends = pa.array(np.arange(0, cells.size + 1, take), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(cells.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "v", "copies", "cells"])

    kind = rows.schema["v"].dataType.simpleString()
    placed = equal.select("id", "v", "copies").mapInArrow(assign, f"id long, v {kind}, copies long, cells array<int>")
    placed = cut(placed)
    # Cells with many vectors are split into parts; every two parts meet in a group of their own.
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    parts = sizes.select("cell", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("parts"))
    meeting = (
        placed.withColumn("cell", F.explode("cells"))
        .join(parts, "cell")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "v", "copies", "cells", "cell", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids, copies = np.asarray(group["id"]), np.asarray(group["copies"], np.float64)
        v, cells, part = unit(matrix(group["v"])), matrix(group["cells"]).astype(np.int64), np.asarray(group["part"])
        cell, home = group["cell"][0].as_py(), cells[:, 0]
        near = v @ v.T >= threshold
        np.fill_diagonal(near, False)
        if group["one"][0].as_py() != group["two"][0].as_py():
            near &= part[:, None] != part
        near &= (home == cell)[:, None] | (home == cell)
        # A pair with two homes that both vectors reach is counted in the lower of the two cells.
        for at in np.flatnonzero((home != cell) & (home < cell) & near.any(axis=1)):
            near[at, near[at] & (cells == home[at]).any(axis=1)] = False
            near[:, at] = near[at]
        linked = near.any(axis=1)
        if not linked.any():
            return pa.table([ids[:0], ids[:0], ids[:0]], ["id", "links", "root"])
        ids, near = ids[linked], near[np.ix_(linked, linked)]
        return pa.table([ids, (near @ copies[linked]).astype(np.int64), ids[linked_groups(near)]], ["id", "links", "root"])

    found = cut(meeting.groupBy("cell", "one", "two").applyInArrow(compare, "id long, links long, root long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (
        equal.select("id", "v", "copies")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    result = rows.withColumn("v", F.when(usable, F.col("v"))).join(by_class, "v", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def distinct_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its near-duplicate group and whether it is the one kept."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
