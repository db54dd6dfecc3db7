"""Ranked lexical search for many queries at once, which share the work on common terms.

Queries with terms in common would add up the same contributions again and again.  So their term sets are
mined for shared subsets first: terms that occur in exactly the same queries form one set, and sets
that meet in several queries are joined into larger ones.  Each document then adds up every set once, as a partial
score, and the queries' scores are sums along that graph of shared sets.  One pass over the texts counts terms, a second one
scores; only each task's best documents per query leave it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runtally.llm.shingles import in_slices

#: Queries that are scored in one pass over the documents.
QUERIES_AT_ONCE = 5_000
#: Documents whose scores are held at once by a task.
DOCUMENTS_AT_ONCE = 256
#: Letters A-Z to lower case, ASCII characters other than letters and digits to blanks, the rest as it is.
_TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms(text: str | None) -> list[bytes]:
    """The runs of letters, digits and non-ASCII characters of a text, in UTF-8 with A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split(b" ") if text else []


@dataclass
class SharedSums:
    """How to add up term contributions so that shared subsets are added once.

    Column `first[t]` takes the contributions of term number t.  Then, in order, each of `joined` adds two columns
    to a new one, and the score of query q is the sum of the columns `queries[q]`.
    """

    first: np.ndarray
    joined: list[tuple[int, int]] = field(default_factory=list)
    queries: list[list[int]] = field(default_factory=list)


def shared_sums(queries: list[set[int]], n_terms: int, rounds: int = 4) -> SharedSums:
    """Mine the term sets of `queries` for what they share; every round may double the size of the shared sets."""
    where: dict[int, list[int]] = defaultdict(list)
    for q, wanted in enumerate(queries):
        for term in wanted:
            where[term].append(q)
    columns: dict[tuple[int, ...], int] = {}
    first = np.zeros(n_terms, np.int64)
    for term in sorted(where):
        first[term] = columns.setdefault(tuple(where[term]), len(columns))
    parts: list[set[int]] = [set() for _ in queries]
    for members, column in columns.items():
        for q in members:
            parts[q].add(column)
    plan, width = SharedSums(first), len(columns)
    for _ in range(rounds):
        pairs = Counter(pair for part in parts for pair in combinations(sorted(part), 2))
        taken: set[int] = set()
        for (a, b), times in sorted(pairs.items(), key=lambda item: (-item[1], item[0])):
            if times < 2:
                break
            if a in taken or b in taken:
                continue
            taken |= {a, b}
            plan.joined.append((a, b))
            for part in parts:
                if a in part and b in part:
                    part -= {a, b}
                    part.add(width)
            width += 1
        if not taken:
            break
    plan.queries = [sorted(part) for part in parts]
    return plan


class _Best:
    """The k best documents of every query so far, equal scores by ascending id."""

    def __init__(self, queries: int, k: int):
        self.k, self.found = k, [[] for _ in range(queries)]
        self.waiting = np.zeros(queries, np.int64)
        self.least = np.ones(queries, np.int64)  # a score of 0 is no match

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """`scores` has a row per query and a column per document."""
        for q in np.flatnonzero((scores >= self.least[:, None]).any(axis=1)).tolist():
            at = np.flatnonzero(scores[q] >= self.least[q])
            self.found[q].append((scores[q, at], ids[at]))
            self.waiting[q] += len(at)
            if self.waiting[q] > 8 * self.k:
                self._trim(q)

    def _trim(self, q: int) -> None:
        scores, ids = (np.concatenate(part) for part in zip(*self.found[q]))
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[q], self.waiting[q] = [(scores[best], ids[best])], len(best)
        if len(best) == self.k:
            self.least[q] = scores[best[-1]]

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for q, found in enumerate(self.found):
            if found:
                self._trim(q)
                scores, ids = self.found[q][0]
                yield q, ids, scores


def _statistics(docs: DataFrame, vocabulary: Mapping[bytes, int]) -> tuple[int, int, np.ndarray]:
    """The number of documents with a term, of all their terms, and of the documents with each term of the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        having = np.zeros(len(known.value), np.int64)
        for batch in in_slices(batches):
            for text in batch.column(1).to_pylist():
                found = Counter(terms(text))
                found.pop(b"", None)
                if found:
                    documents += 1
                    length += found.total()
                    for term in found.keys() & known.value.keys():
                        having[known.value[term]] += 1
        used = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used]), pa.array([documents, length, *having[used]])], ["term", "n"])

    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    known.destroy()
    totals = {row.term: row.n for row in counted}
    having = np.array([totals.get(t, 0) for t in range(len(vocabulary))], np.int64)
    return totals.get(-2, 0), totals.get(-1, 0), having


def _best_documents(docs: DataFrame, queries: list[set[int]], vocabulary: dict[bytes, int], statistics: tuple, k: int) -> DataFrame:
    """Every task's best k documents: `query` (its number), `doc_id` and `score`."""
    n_docs, length, having = statistics
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in having], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, shared_sums(queries, len(vocabulary))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, plan = shared.value
        start = int(plan.first.max(initial=-1)) + 1
        best = _Best(len(plan.queries), k)

        def add(group: list[tuple]) -> None:
            ids, sizes, found = zip(*group)
            column = np.repeat(np.arange(len(group)), [len(f) for f in found])
            term = np.array([t for f in found for t, _ in f], np.int64)
            times = np.array([n for f in found for _, n in f], np.int64)
            norm = 50 + (50 * np.array(sizes, np.int64) * n_docs) // length
            partial = np.zeros((start + len(plan.joined), len(group)), np.int64)
            np.add.at(partial, (plan.first[term], column), weights[term] * (10**9 * times // (1000 * times + 20 * norm[column])))
            for at, (a, b) in enumerate(plan.joined, start):
                np.add(partial[a], partial[b], out=partial[at])
            best.add(np.array(ids, np.int64), np.stack([partial[columns].sum(axis=0) for columns in plan.queries]))

        group: list[tuple] = []
        for batch in in_slices(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Counter(terms(text))
                found.pop(b"", None)
                wanted = [(vocabulary[term], found[term]) for term in found.keys() & vocabulary.keys()]
                if wanted:
                    group.append((doc, found.total(), wanted))
                if len(group) == DOCUMENTS_AT_ONCE:
                    add(group)
                    group = []
        if group:
            add(group)
        for q, ids, scores in best.rows():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(scores)], ["query", "doc_id", "score"])

    return docs.mapInArrow(score, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: Iterable[tuple[int, str | None]], k: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The `k` best documents for each query of (id, text): `item_id`, `rank` from 1, `doc_id` and `score`.

    A document's score adds up, for each different term of the query, the term's rarity times its saturated
    frequency in the document, in whole numbers.  Documents with score 0 are left out, equal scores go by ascending id.
    Null and empty texts match nothing; rows without an id take no part, and rows that share an id are documents of their own.
    Neither an empty table nor a query without terms gives rows.  Queries come as a list, since every task needs them; they are
    scored in groups of `QUERIES_AT_ONCE`.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    asked = [(item, set(terms(text)) - {b""}) for item, text in queries]
    words = sorted(set().union(*(wanted for _, wanted in asked)))
    numbers = {word: i for i, word in enumerate(words)}
    statistics = _statistics(docs, numbers)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long, number long")
    for a in range(0, len(asked) if statistics[0] else 0, QUERIES_AT_ONCE):
        group = asked[a : a + QUERIES_AT_ONCE]
        part = sorted(set().union(*(wanted for _, wanted in group)))
        own = {word: i for i, word in enumerate(part)}
        having = statistics[2][[numbers[word] for word in part]]
        best = _best_documents(docs, [{own[w] for w in wanted} for _, wanted in group], own, (*statistics[:2], having), k)
        items = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], "query long, item_id long")
        found = found.union(best.join(F.broadcast(items), "query").select("item_id", "doc_id", "score", (F.col("query") + a).alias("number")))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_lookups(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that each benchmark item finds, to see which texts come near the benchmark."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text")
    queries = ((row.item_id, row.text) for row in items.toLocalIterator())
    return search(spark.read.parquet(f"{tables}/documents.parquet"), queries)
