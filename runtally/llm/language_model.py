"""A text quality filter: word n-gram perplexity against trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs.  Words are runs of characters other than
ASCII white space.  The `WORDS` most frequent ones of trusted text have symbols of their own; any other word counts as
its shape (length, last character).  Either comes in three cases: small, capitalised, all capitals.  So the number of
symbols is bounded, while the pairs counted grow with the text.

A text's log probability is a sum over its pairs: the part that its single symbols decide comes from small arrays, the
part that a counted pair adds from a join.  The `PAIRS` most frequent pairs, which would be hot keys, are sent to all
tasks; all others are joined by a shuffle sharded by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut, free_shuffles, sent_if_small
from runtally.llm.shingles import in_slices, text_bytes, word_bounds, word_hashes

#: How many frequent words have a symbol of their own, and how many frequent pairs are sent to all tasks.
WORDS, PAIRS = 16_384, 1_000_000
#: What a word of ordinary prose costs: the negative logarithm of its probability.
USUAL = 6.2
#: Shapes of other words: eight lengths times six kinds of last character.
SHAPES = 48
SYMBOLS = 3 * (WORDS + SHAPES) + 1
#: The symbol of a word that stands there for at least the third time in a row.
REPEATED = SYMBOLS - 1


def _last_kinds() -> np.ndarray:
    kinds = np.full(256, 5)
    kinds[97:123], kinds[65:91], kinds[128:] = 0, 0, 0
    kinds[48:58] = 1
    kinds[[44, 59, 58]], kinds[[46, 63]] = 2, 3
    kinds[[34, 39, 41]] = 4
    return kinds


_LAST_KINDS = _last_kinds()


def word_symbols(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words end to end, and where each text's words start.  `vocabulary`: ascending word hashes."""
    data, starts = text_bytes(texts)
    begin, end, first = word_bounds(data, starts)
    if not len(begin):
        return np.empty(0, np.int64), first
    hashes, _ = word_hashes(texts)
    size = np.minimum(np.log2(end - begin).astype(np.int64), 7)
    symbol = WORDS + size * 6 + _LAST_KINDS[data[end - 1]]
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        symbol = np.where(vocabulary[at] == hashes, at, symbol)
    capital = (data >= 65) & (data <= 90)
    second = np.minimum(begin + 1, end - 1)
    symbol = symbol * 3 + capital[begin] + (capital[begin] & capital[second] & (second > begin))
    again = np.zeros(len(begin), bool)
    again[2:] = (hashes[2:] == hashes[1:-1]) & (hashes[1:-1] == hashes[:-2])
    for k in (0, 1):
        again[np.minimum(first[:-1] + k, len(begin) - 1)] = False
    return np.where(again, REPEATED, symbol), first


def pairs(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's pair with the word before it as one number, and which words have such a pair.

    The first word of a text has none, nor have repetitions: they are judged by how few words they follow.
    """
    keys = symbols.copy()
    keys[1:] += symbols[:-1] * SYMBOLS
    paired = symbols != REPEATED
    paired[first[:-1][first[:-1] < len(symbols)]] = False
    return keys, paired


class Model(NamedTuple):
    """What scoring needs: bounded arrays, and the table `rest` (pair, gain) of all less frequent pairs."""

    vocabulary: np.ndarray  # hashes of the words with a symbol of their own
    single: np.ndarray  # log probability of each symbol without its context
    left_over: np.ndarray  # log of the share that each context leaves to pairs that were not counted
    frequent: np.ndarray  # the most frequent pairs, ascending
    gains: np.ndarray  # what each of them adds to the log probability
    rest: DataFrame


def discounts(of: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    y = of[0] / max(1, of[0] + 2 * of[1])
    found = [min(max(k - (k + 1) * y * of[k] / of[k - 1], 0.1), k) if of[k - 1] else 0.5 for k in (1, 2, 3)]
    return np.array([0.0, *found])


def _by_symbol(rows: pa.Table, column: str) -> np.ndarray:
    values = np.zeros(SYMBOLS)
    values[np.asarray(rows["symbol"])] = np.asarray(rows[column])
    return values


def train(trusted: DataFrame, text_col: str = "text") -> Model:
    """The model of all texts of `trusted`.  Null and empty texts add nothing."""
    texts = trusted.select(text_col)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0):
            words, n = np.unique(word_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    words = texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = words.where("n > 1").orderBy(F.desc("n"), "word").limit(WORDS).select("word").toArrow()
    vocabulary = np.sort(np.asarray(frequent["word"]).astype(np.int64).view(np.uint64))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 0):
            keys, paired = pairs(*word_symbols(batch.column(0), vocabulary))
            found, n = np.unique(keys[paired], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    counted = cut(texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    taken = discounts([counted.where(F.col("n") == k).count() for k in (1, 2, 3, 4)])
    off = F.when(F.col("n") == 1, taken[1]).when(F.col("n") == 2, taken[2]).otherwise(taken[3])
    contexts = counted.groupBy(F.expr(f"pair div {SYMBOLS}").alias("symbol")).agg(F.sum("n").alias("n"), F.sum(off).alias("off")).toArrow()
    follows = _by_symbol(counted.groupBy((F.col("pair") % SYMBOLS).alias("symbol")).agg(F.count("*").alias("n")).toArrow(), "n")
    seen, given = _by_symbol(contexts, "n"), _by_symbol(contexts, "off")

    # Symbols by themselves: how many different words each follows, not how often it occurs.
    less = discounts([int((follows == k).sum()) for k in (1, 2, 3, 4)])[np.minimum(follows, 3).astype(int)]
    total = max(1.0, follows.sum())
    single = (follows - less) / total + (less.sum() / total if follows.any() else 1.0) / SYMBOLS
    left_over = np.where(seen > 0, given / np.maximum(seen, 1), 1.0)

    def gain(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        before, word = keys // SYMBOLS, keys % SYMBOLS
        apart = left_over[before] * single[word]
        return np.log1p((n - taken[np.minimum(n, 3)]) / seen[before] / apart).astype(np.float32)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = gain(np.asarray(batch.column(0)), np.asarray(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["pair", "gain"])

    top = counted.orderBy(F.desc("n"), "pair").limit(PAIRS).toArrow()
    keys, n = np.asarray(top["pair"]).astype(np.int64), np.asarray(top["n"]).astype(np.int64)
    below = F.lit(False)
    if len(n):
        below = (F.col("n") < int(n[-1])) | ((F.col("n") == int(n[-1])) & (F.col("pair") > int(keys[-1])))
    order = np.argsort(keys)
    rest = counted.where(below).mapInArrow(gains, "pair long, gain float")
    return Model(vocabulary, np.log(single), np.log(left_over), keys[order], gain(keys, n)[order], rest)


def perplexity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", prior: int = 60) -> DataFrame:
    """Every text's perplexity per word: `id`, `lang`, `perplexity`; null for texts without words.

    `prior` words of average fluency are added to each text, since short ones vary by chance.  Rows that repeat
    id and text come out once.
    """
    rest = model.rest
    shared = docs.sparkSession.sparkContext.broadcast(model[:-1])
    usual = USUAL * prior

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, single, left_over, frequent, gains = shared.value
        for batch in in_slices(batches, 4):
            symbols, first = word_symbols(batch.column(4), vocabulary)
            keys, paired = pairs(symbols, first)
            logs = single[symbols]
            at = np.flatnonzero(paired)
            logs[at] += left_over[symbols[at - 1]]
            if len(frequent):
                place = np.minimum(np.searchsorted(frequent, keys[at]), len(frequent) - 1)
                known = frequent[place] == keys[at]
                logs[at[known]] += gains[place[known]]
                at = at[~known & (left_over[symbols[at - 1]] < 0)]
            sums = np.concatenate([[0], np.cumsum(logs)])
            n = np.diff(first)
            rows = np.arange(batch.num_rows)
            # One row for each text, whose pair matches nothing, and one for each pair to look up.
            owner = np.concatenate([rows, np.repeat(rows, n)[at]])
            lookups = len(owner) - len(rows)
            none = pa.nulls(lookups, pa.float64())
            yield pa.RecordBatch.from_arrays(
                [
                    *[pa.concat_arrays([batch.column(k), pa.nulls(lookups, batch.column(k).type)]) for k in (0, 1)],
                    *[batch.column(k).take(pa.array(owner)) for k in (2, 3)],
                    pa.array(np.concatenate([-1 - np.asarray(batch.column(3)).astype(np.int64) % (1 << 32), keys[at]])),
                    pa.concat_arrays([pa.array(sums[first[1:]] - sums[first[:-1]]), none]),
                    pa.concat_arrays([pa.array(n.astype(np.float64)), none]),
                ],
                ["id", "lang", "row", "tag", "pair", "log", "n"],
            )

    # A row is known by its id and 32 bits of its text's hash, or without an id by 64 bits: these travel with every pair.
    number, digest = F.col(id_col).cast("long"), F.xxhash64(text_col)
    tag = F.shiftright(digest, 32).cast("int")
    columns = [number.alias("id"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce(number, digest).alias("row"), tag.alias("tag"), F.col(text_col)]
    parts = docs.select(*columns).mapInArrow(score, "id long, lang string, row long, tag int, pair long, log double, n double")
    found = parts.join(rest, "pair", "left").where("n is not null or gain is not null")
    total = F.sum(F.coalesce("log", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0)))
    sums = found.groupBy("row", "tag").agg(F.max("id").alias("id"), F.max("lang").alias("lang"), total.alias("log"), F.sum("n").alias("n"))
    return sums.select("id", "lang", F.when(F.col("n") > 0, F.exp((usual - F.col("log")) / (F.col("n") + prior))).alias("perplexity"))


def judge_quality(docs: DataFrame, labels: DataFrame, high: float = 0.995, enough: int = 50) -> DataFrame:
    """Whether each document reads like trusted text: `doc_id`, `lang`, `perplexity`, `threshold` and `kept`.

    Trusted are the documents that `labels` (doc_id, quality) gives quality 1.  The model learns from four fifths of
    them.  A language's threshold is the `high` quantile of the perplexities of the others, with a margin that shrinks
    as their number grows.  A language with fewer than `enough` of them takes the threshold of all languages together.
    Documents without a perplexity or threshold (null or empty texts, no trusted text at all) are kept.  A null language
    counts as one of its own.  Rows that repeat id and text come out once; an empty table gives no rows.
    """
    trusted = cut(labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct())
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.join(sent_if_small(trusted.where(~held_out)), "doc_id", "left_semi"))
    free_shuffles(docs.sparkSession)
    scored = cut(perplexity(docs, model))
    sample = scored.join(sent_if_small(trusted.where(held_out).withColumnRenamed("doc_id", "id")), "id", "left_semi")
    spread = F.percentile_approx("perplexity", [0.5, high], 10_000)
    margin = F.pow(spread[1] / spread[0], 2 / F.sqrt(F.count("perplexity")))
    limits = cut(
        sample.rollup("lang").agg((spread[1] * margin).alias("threshold"), F.count("perplexity").alias("texts"), F.grouping("lang").alias("all"))
    )
    everywhere = limits.where("all = 1").agg(F.max("threshold").alias("usual"))
    own = sent_if_small(limits.where(f"all = 0 and texts >= {enough}").select("lang", "threshold"))
    judged = scored.join(own, "lang", "left").join(F.broadcast(everywhere))
    threshold = F.coalesce("threshold", "usual")
    return judged.select(
        F.col("id").alias("doc_id"), "lang", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"),
    )


def fluent_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its perplexity and whether the quality filter keeps it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
