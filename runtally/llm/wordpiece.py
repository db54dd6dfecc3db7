"""Word-piece token counts by a linear longest-match automaton.

Greedy longest-match splitting needs no pieces to be built when only their number is asked
for.  The automaton is the vocabulary's trie with failure links: where a byte leads nowhere,
the pieces that are then certain are popped and counted, and the match goes on from the
failure link.  Those counts are worked out beforehand, so every byte costs one step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm import bpe
from runtally.llm.shingles import in_slices, text_bytes, word_bounds

#: Node 0 opens a word, node 1 a piece within one; node 2 is where words without pieces end.
WORD, INNER, LOST = 0, 1, 2


def piece_trie(first: list[bytes], inner: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes in order of depth as (parent, byte, failure link, pieces popped on it).

    `first` are the pieces that may open a word, `inner` those that may follow another.  An
    empty piece in `first` opens words that no other one opens.
    """
    children: list[dict[int, int]] = [{}, {}, {}]
    is_piece = [False, False, False]
    for root, pieces in ((WORD, first), (INNER, inner)):
        for piece in filter(None, pieces):
            node = root
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
    fail, pops = [LOST] * len(children), [0] * len(children)
    if b"" in first:
        fail[WORD], pops[WORD] = INNER, 1
    order, level = [], [WORD, INNER]
    while level:
        following = []
        for parent in level:
            for byte, node in children[parent].items():
                if is_piece[node]:
                    fail[node], pops[node] = INNER, 1
                else:
                    back, popped = fail[parent], pops[parent]
                    while back != LOST and byte not in children[back]:
                        popped += pops[back]
                        back = fail[back]
                    if back != LOST:
                        fail[node], pops[node] = children[back][byte], popped
                order.append((node, parent, byte))
                following.append(node)
        level = following
    nodes = np.array(order, np.int32).reshape(-1, 3)
    return nodes, np.array(fail, np.int32), np.array(pops, np.int32), np.array([len(children)])


def automaton(nodes: np.ndarray, fail: np.ndarray, pops: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every node and byte the next node and the pieces popped on the way, and the pieces popped at a word's end."""
    following = np.full((int(size[0]), 256), LOST, np.int32)
    popped = np.zeros((int(size[0]), 256), np.uint8)
    at_end = np.zeros(int(size[0]), np.int32)
    at_end[[WORD, LOST]] = -1
    for root in (INNER, WORD):
        if fail[root] == INNER:
            following[root] = following[INNER]
            popped[root] = np.where(following[INNER] == LOST, 0, pops[root])
        own = nodes[nodes[:, 1] == root]
        following[root, own[:, 2]] = own[:, 0]
        popped[root, own[:, 2]] = 0
    # After an empty piece a failure link leads to an inner node of the same depth, so those come first.
    depth = np.zeros(int(size[0]), np.int32)
    depth[WORD] = 1
    for node, parent, _ in nodes:
        depth[node] = depth[parent] + 2
    deepest = int(depth.max(initial=0))
    for d in range(2, deepest + 1):
        level = np.flatnonzero(depth == d)
        back = fail[level]
        following[level] = following[back]
        popped[level] = np.where(following[back] == LOST, 0, popped[back] + pops[level, None])
        at_end[level] = np.where(at_end[back] < 0, -1, at_end[back] + pops[level])
        down = nodes[np.isin(nodes[:, 1], level)]
        following[down[:, 1], down[:, 2]] = down[:, 0]
        popped[down[:, 1], down[:, 2]] = 0
    return following, popped, at_end


def count_pieces(texts: pa.Array, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's numbers of tokens, words, and words that no pieces spell (one token each)."""
    following, popped, at_end = tables
    data, starts = text_bytes(texts)
    begin, end, first = word_bounds(data, starts)
    order = np.argsort(begin - end, kind="stable")  # longest words first, so that the live ones lie in front
    begin, sizes = begin[order], (end - begin)[order]
    state, count = np.full(len(begin), WORD, np.int32), np.zeros(len(begin), np.int64)
    for step in range(int(sizes.max(initial=0))):
        live = int(np.searchsorted(-sizes, -step))
        byte = data[begin[:live] + step]
        count[:live] += popped[state[:live], byte]
        state[:live] = following[state[:live], byte]
    lost = at_end[state] < 0
    tokens = np.empty(len(begin), np.int64)
    tokens[order] = np.where(lost, 1, count + at_end[state])
    unknown = np.empty(len(begin), np.int64)
    unknown[order] = lost

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[first[1:]] - sums[first[:-1]]

    return per_text(tokens), np.diff(first), per_text(unknown)


def count_tokens(docs: DataFrame, first: list[bytes], inner: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's number of word-piece tokens: `id_col`, `n_tokens`, `n_words` and `n_unknown`.

    Words are runs without ASCII white space, compared byte by byte as they are written.  A
    word is split greedily into its longest pieces, the first from `first` and the others from
    `inner`; if that fails, the whole word is one unknown token.  An empty piece in `first` counts
    as a token of its own before words that no other one opens.  Null and empty texts count 0.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(piece_trie(first, inner))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = None
        for batch in in_slices(batches):
            tables = tables or automaton(*shared.value)
            counts = count_pieces(batch.column(1), tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts)], ["id", "n_tokens", "n_words", "n_unknown"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, n_tokens long, n_words long, n_unknown long")
    return counted.select(F.col("id").alias(id_col), "n_tokens", "n_words", "n_unknown")


def byte_level_pieces(tokenizer_json: str) -> tuple[list[bytes], list[bytes]]:
    """A byte-level vocabulary as word pieces: tokens led by a blank open words, the others follow.

    The blank alone becomes the empty piece, so that every word can be spelled, by single bytes if need be.
    """
    tokens = [t for t in bpe.vocabulary_bytes(tokenizer_json) if not t.startswith(b"<|")]
    return [t[1:] for t in tokens if t[:1] == b" "], [t for t in tokens if t[:1] != b" "]


def corpus_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word-piece token counts of every document."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), *byte_level_pieces(bpe.read_tokenizer()))
