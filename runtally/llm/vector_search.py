"""Exact top-k inner-product search with vector-approximation files.

Every block of vectors is quantised to a small number of cells per dimension.  A query
first scans the cells, which bound each vector's score from both sides, and then reads
exact vectors in the order of their upper bounds until no bound can beat its kth score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.vectors import is_usable, matrix

#: Vectors in a block, and queries that travel to it together, on average.
BLOCK_ROWS, QUERY_ROWS = 16_384, 32_768
#: Queries whose bounds are held at once.
SCANNED_TOGETHER = 128
CELLS = 64


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For every query the positions and scores of its k best vectors of the block, ties to the smaller id.

    `ids` ascend.  A query never meets the vectors that bear its own id.
    """
    low = vectors.min(axis=0)
    step = np.maximum((vectors.max(axis=0) - low) / CELLS, 1e-300)
    cells = np.minimum((vectors - low) / step, CELLS - 1).astype(np.uint8)
    floor = low + cells * step
    for a in range(0, len(queries), SCANNED_TOGETHER):
        part = slice(a, a + SCANNED_TOGETHER)
        yield from _best_of_cells(queries[part], query_ids[part], floor, step, vectors, ids, k)


def _best_of_cells(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, step: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """As :func:`best_in_block`, for a few queries and the lower corners and widths of all vectors' cells."""
    least = np.maximum(queries, 0) @ floor.T + np.minimum(queries, 0) @ (floor + step).T
    most = least + np.abs(queries) @ step[:, None]
    slack = 1e-9 * (np.abs(most).max(initial=0) + 1)  # rounding of the bounds
    for q, own in enumerate(query_ids):
        others = ids != own
        kth = min(k, int(others.sum()))
        if not kth:
            continue
        certain = np.partition(np.where(others, least[q], -np.inf), -kth)[-kth]
        near = np.flatnonzero(others & (most[q] + slack >= certain - slack))
        near = near[np.argsort(-most[q, near], kind="stable")]
        scores, done = np.empty(0), 0
        while done < len(near):
            if done >= kth and np.partition(scores, -kth)[-kth] > most[q, near[done]] + slack:
                break
            part = near[done : done + 4 * k]
            scores = np.concatenate([scores, vectors[part] @ queries[q]])
            done += len(part)
        seen = near[: len(scores)]
        best = np.lexsort((seen, -scores))[:kth]
        yield own, seen[best], scores[best]


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    Returns `query_id`, `rank` from 1, `vec_id` and `score`; ties go to the smaller id, and
    with fewer than k other rows all are returned.  Rows without an id, and vectors that are
    null or hold null or non-finite components, take no part; where lengths differ, missing
    components count as 0.  Scores are exact for whole numbers up to 2^53.

    Vectors and queries are dealt into blocks whose size does not depend on the table's, and
    every query block meets every vector block once.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & is_usable(vector_col))
    usable = usable.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), is_query.alias("q"))
    n, n_queries = usable.agg(F.count("*"), F.count_if("q")).first()
    blocks, chunks = n // BLOCK_ROWS + 1, n_queries // QUERY_ROWS + 1

    def dealt(into: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(into)).cast("int")

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = usable.select("id", "v", dealt(blocks, 1).alias("block"), everywhere(chunks).alias("chunk"))
    queries = usable.where("q").select("id", "v", dealt(chunks, 2).alias("chunk"), everywhere(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        if left.num_rows and right.num_rows:
            left = left.sort_by("id")
            ids, query_ids = np.asarray(left["id"]), np.asarray(right["id"])
            one, two = matrix(left["v"]), matrix(right["v"])
            width = max(one.shape[1], two.shape[1])
            one, two = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, two))
            for own, at, scores in best_in_block(two, query_ids, one, ids, k):
                found.append((np.full(len(at), own), ids[at], scores))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "vec_id", "score"])

    best = (
        rows.groupBy("block", "chunk")
        .cogroup(queries.groupBy("block", "chunk"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by inner product of components in 64ths."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    usable = F.when(is_usable("embedding"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))))
    whole = vectors.select("vec_id", usable.alias("embedding"))
    found = top_k(whole, F.col("vec_id") % 20 == 0, 20)
    return found.withColumn("score", F.col("score").cast("long"))
