"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon's trie is intersected with Levenshtein automata into one table-driven automaton
that reads every word once.  A hit counts as abuse or as quotation by the window of words
around it, and a logistic model turns a document's hits into a score.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import sent_if_small
from runtally.llm.shingles import in_slices, text_bytes, word_bounds

#: Labelled documents of either kind from which the lexicon and the weights are learned, at most.
FITTED_TOXIC, FITTED_CLEAN = 4_000, 8_000
#: Words on either side of a hit that are searched for quotation marks.
WINDOW = 8
_QUOTES = re.compile("[\"“”„«»]".encode())
#: How many times as common a term must be in toxic texts as in clean ones.
CONTRAST = 20
_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[~_WORD_BYTES] = 32


def unquoted_words(text: str) -> set[str]:
    """The words, in small letters, that do not stand within quotation marks."""
    text = text.lower()
    marks = [m.start() for m in re.finditer("[\"“”„«»]", text)]
    if not marks:
        return set(re.findall(r"\w+", text))
    words = list(re.finditer(r"\w+", text))
    found = set()
    for i, word in enumerate(words):
        left = bisect_left(marks, word.start()) - bisect_left(marks, words[max(0, i - WINDOW)].start() - 1)
        right = bisect_left(marks, words[min(len(words) - 1, i + WINDOW)].end() + 1) - bisect_left(marks, word.end())
        if not (left % 2 and right % 2):
            found.add(word.group())
    return found


def learn_terms(toxic: list[str], clean: list[str], shortest: int = 4, support: float = 0.01) -> list[bytes]:
    """Words and stems that mark toxic texts: outside quotation, they are at least CONTRAST times as common there as in clean ones.

    A stem's support is the number of different words before it, so text that is merely copied
    from document to document gives none; it must reach `support` of the toxic texts, and more
    than chance gives one of so many stems that happens to be as rare in clean texts.  Of
    stems that extend one another, the longest one that keeps nearly all support is taken.
    """
    before: dict[str, set] = defaultdict(set)
    for text in toxic:
        words = re.findall(r"\w+", text.lower())
        for previous, word in zip(["", *words], words):
            for n in range(shortest, min(len(word), 12) + 1):
                before[word[:n]].add(previous)
    least = max(3, support * len(toxic))
    found = {stem: len(seen) for stem, seen in before.items() if len(seen) >= least}

    def texts_with(texts: list[str]) -> Counter:
        return Counter(stem for text in texts for stem in {
            word[:n] for word in unquoted_words(text) for n in range(shortest, min(len(word), 12) + 1) if word[:n] in found
        })

    in_toxic, in_clean = texts_with(toxic), texts_with(clean)
    usual = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)

    def marks_toxic(stem: str) -> bool:
        seen, exceptions = min(found[stem], in_toxic[stem]), in_clean[stem]
        if in_toxic[stem] * (len(clean) + 1) < CONTRAST * exceptions * (len(toxic) + 1):
            return False
        share = seen / (seen + exceptions)
        surprise = seen * np.log(share / usual) + (exceptions * np.log((1 - share) / (1 - usual)) if exceptions else 0)
        return share > usual and surprise >= np.log(len(before) + 1) + 3

    found = {stem: n for stem, n in found.items() if marks_toxic(stem)}
    longer = {stem[:-1] for stem, n in found.items() if n >= 0.8 * found.get(stem[:-1], n + n)}
    ends = [stem for stem in found if stem not in longer]
    return sorted(s.encode() for s in ends if not any(s != t and s.startswith(t) for t in ends))


def distinctive_terms(terms: list[bytes], clean: list[str], shortest: int = 5, most: float = 0.001) -> set[bytes]:
    """The terms long enough and far enough from clean texts' words that a misspelling of them can be trusted."""
    texts = pa.array(clean[:2_000])
    return {
        term for term in terms
        if len(term) >= shortest and (hit_counts(texts, misspelling_automaton([term], {term}))[:, 1] > 0).sum() <= most * len(texts)
    }


def misspelling_automaton(terms: list[bytes], inexact: set[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next states by byte, and per state whether a term has just been read, exactly or with one edit.

    An edit adds, drops or changes a byte or swaps two; only the terms in
    `inexact` are matched with one.  State 0 is dead, state 1 the start.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, bool] = {}
    for term in terms:
        node = 0
        for byte in term:
            node = children[node].setdefault(byte, len(children))
            if node == len(children):
                children.append({})
        ends[node] = term in inexact

    def closed(states: set[tuple[int, int, int]]) -> frozenset:
        """With dropped bytes; a state is a trie node, the edits so far and a swapped byte still to come."""
        more = {(child, 1, -1) for node, edits, due in states if not edits and due < 0 for child in children[node].values()}
        return frozenset(states | more)

    def read(states: frozenset, byte: int) -> frozenset:
        after = set()
        for node, edits, due in states:
            if due >= 0:
                after |= {(node, 1, -1)} if due == byte else set()
                continue
            if byte in children[node]:
                after.add((children[node][byte], edits, -1))
            if not edits:
                after.add((node, 1, -1))
                for first, child in children[node].items():
                    after.add((child, 1, -1))
                    if byte in children[child]:
                        after.add((children[child][byte], 1, first))
        return closed(after)

    letters = sorted({b for term in terms for b in term})
    other = next(b for b in range(256) if b not in letters)
    numbers, queue = {frozenset(): 0, closed({(0, 0, -1)}): 1}, [closed({(0, 0, -1)})]
    rows = {0: np.zeros(256, np.int32)}
    for states in queue:
        row = np.empty(256, np.int32)
        for byte in [other, *letters]:
            after = read(states, byte)
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row[slice(None) if byte == other else byte] = numbers[after]
        rows[numbers[states]] = row
    exact = np.array([any(n in ends and not e for n, e, _ in s) for s in numbers])
    near = np.array([any(ends.get(n, False) and due < 0 for n, _, due in s) for s in numbers])
    return np.stack([rows[i] for i in range(len(rows))]), exact, near


def hit_counts(texts: pa.Array, automaton: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Per text the hits that are exact, misspelled, exact in quotation, and misspelled in quotation."""
    following, exact, near = automaton
    data, starts = text_bytes(texts)
    begin, end, first = word_bounds(_LOWER[data], starts)
    alive, state, is_exact = np.arange(len(begin)), np.ones(len(begin), np.int32), np.zeros(len(begin), bool)
    is_near, step = np.zeros(len(begin), bool), 0
    while len(alive):
        state = following[state, _LOWER[data[begin[alive] + step]]]
        step += 1
        is_exact[alive[exact[state]]] = True
        over = begin[alive] + step == end[alive]
        is_near[alive[over & near[state]]] = True
        going = ~over & (state > 0) & ~is_exact[alive]
        alive, state = alive[going], state[going]
    counts = np.zeros((len(texts), 4))
    hits = np.flatnonzero(is_exact | is_near)
    rows = np.searchsorted(first, hits, side="right") - 1
    for hit, row in zip(hits.tolist(), rows.tolist()):
        left = begin[max(first[row], hit - WINDOW)] - 1
        right = end[min(first[row + 1] - 1, hit + WINDOW)] + 1
        around = data[max(left, starts[row]) : begin[hit]].tobytes(), data[end[hit] : min(right, starts[row + 1])].tobytes()
        quoted = all(len(_QUOTES.findall(side)) % 2 for side in around)
        counts[row, 2 * quoted + (not is_exact[hit])] += 1
    return counts


def features(hits: np.ndarray) -> np.ndarray:
    """A constant, and the logarithms of the hits in abuse and in quotation; misspelled terms count in full."""
    return np.column_stack([np.ones(len(hits)), np.log1p(hits[:, :2].sum(axis=1)), np.log1p(hits[:, 2:].sum(axis=1))])


def fit_weights(hits: np.ndarray, toxic: np.ndarray, passes: int = 50) -> np.ndarray:
    """Logistic regression by Newton's steps; the weights are drawn towards abuse counting and quotation not."""
    x = features(hits)
    usual, pull = np.array([-3.0, 8.0, 0.0]), np.array([0.1, 0.1, 0.5])
    weights = usual.copy()
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - pull * (weights - usual)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        weights += np.clip(step, -2, 2)
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's toxicity from 0 to 1: `doc_id`, `score`, and the four kinds of hits it rests on.

    `labels` (doc_id, toxic) holds the documents to learn from; a sample of at most
    FITTED_TOXIC toxic and FITTED_CLEAN clean ones, chosen by hashed id, is used.  Only words count:
    null and empty texts get the score of a text without hits, as do all texts if no label
    says toxic.
    """
    def sample(toxic: int, rows: int) -> list[str]:
        ids = labels.where((F.col("toxic") == toxic) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
        ids = sent_if_small(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(ids, "doc_id", "left_semi")
        return [text or "" for text in texts.select("text").toArrow()["text"].to_pylist()]

    toxic, clean = sample(1, FITTED_TOXIC), sample(0, FITTED_CLEAN)
    terms = learn_terms(toxic, clean)
    automaton = misspelling_automaton(terms, distinctive_terms(terms, clean))
    hits = np.concatenate([np.zeros((0, 4)), *[hit_counts(pa.array(x[i : i + 500]), automaton) for x in (toxic, clean) for i in range(0, len(x), 500)]])
    weights = fit_weights(hits, np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    shared = docs.sparkSession.sparkContext.broadcast((automaton, weights))
    names = ["exact", "misspelled", "exact_quoted", "misspelled_quoted"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, weights = shared.value
        for batch in in_slices(batches):
            counts = hit_counts(batch.column(1), automaton)
            scores = 1 / (1 + np.exp(-features(counts) @ weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), *map(pa.array, counts.T.astype(np.int32))], ["doc_id", "score", *names])

    columns = ", ".join(f"{name} int" for name in names)
    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(score, f"doc_id long, score double, {columns}")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity_scores(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "exact", "misspelled")
