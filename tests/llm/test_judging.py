"""Quality, toxicity and licence operators, by held-out accuracy and by cases made up for the tests."""

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from runtally.llm.language_model import SYMBOLS, discounts, judge_quality, pairs, perplexity, train, word_symbols
from runtally.llm.toxicity import hit_counts, learn_terms, misspelling_automaton, toxicity_scores


def tables(spark, *names):
    return [spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.1/{name}.parquet") for name in names]


def test_quality_on_labels_held_out(spark):
    docs, labels = tables(spark, "documents", "labels")
    judged = judge_quality(docs, labels.where("doc_id % 3 <> 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    kept = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_texts_with_shuffled_words_are_dropped(spark):
    docs, labels = tables(spark, "documents", "labels")
    other = labels.where("doc_id % 3 = 0 and quality = 1")
    mixed = docs.join(other, "doc_id", "left_semi").withColumn("text", F.array_join(F.shuffle(F.split("text", " "), F.lit(5)), " "))
    docs = docs.unionByName(mixed.withColumn("doc_id", -1 - F.col("doc_id")))
    judged = judge_quality(docs, labels.where("doc_id % 3 <> 0")).where("doc_id < 0")
    assert judged.select(F.avg(F.col("kept").cast("int"))).first()[0] < 0.4


def test_perplexity_equals_a_plain_kneser_ney_model(spark, monkeypatch):
    monkeypatch.setattr("runtally.llm.language_model.PAIRS", 5)  # so that most pairs go through the join
    trusted = ["the cat sat on the mat and the cat ran", "The dog sat on a mat", "a dog and a cat ran on and on", None, ""]
    judged = ["the dog ran on the cat", "on on on on on mat", "ZZZ sat, the", "cat", "", None]
    frame = spark.createDataFrame([(i, text, "en") for i, text in enumerate(judged)], "doc_id long, text string, lang string")
    model = train(spark.createDataFrame([(text,) for text in trusted], "text string"))
    found = {r.id: r.perplexity for r in perplexity(frame, model, prior=1).collect()}

    def steps(text):
        symbols, first = word_symbols(pa.array([text]), model.vocabulary)
        return [(int(key // SYMBOLS) if paired else None, int(s)) for s, key, paired in zip(symbols, *pairs(symbols, first))]

    counts = Counter(step for text in trusted for step in steps(text) if step[0] is not None)
    follows = Counter(word for _, word in counts)
    of = Counter(counts.values())
    taken = discounts([of[k] for k in (1, 2, 3, 4)])
    of = Counter(follows.values())
    less = discounts([of[k] for k in (1, 2, 3, 4)])

    def probability(before, word):
        alone = (follows[word] - less[min(follows[word], 3)] + sum(less[min(n, 3)] for n in follows.values()) / SYMBOLS) / len(counts)
        own = {w: n for (v, w), n in counts.items() if v == before}
        if not own:
            return alone
        rest = sum(taken[min(n, 3)] for n in own.values()) * alone
        return (own.get(word, 0) - taken[min(own.get(word, 0), 3)] + rest) / sum(own.values())

    for i, text in enumerate(judged):
        costs = [-math.log(probability(*step)) for step in steps(text)]
        assert found[i] is None if not costs else np.isclose(found[i], math.exp((sum(costs) + 6.2) / (len(costs) + 1)), rtol=1e-5)


def test_quality_without_labels_or_texts_keeps_all(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "abc abc", "en")], "doc_id long, text string, lang string")
    judged = judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert sorted((r.doc_id, r.kept) for r in judged.collect()) == [(1, True), (2, True), (3, True)]


def test_toxicity_on_labels_held_out(spark):
    docs, labels = tables(spark, "documents", "labels")
    scored = toxicity_scores(docs, labels.where("doc_id % 3 <> 0")).join(labels.where("doc_id % 3 = 0"), "doc_id")
    right = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.97


def test_misspellings_and_quotations_are_told_apart():
    automaton = misspelling_automaton([b"idiot", b"scum"], {b"idiot"})
    # Insults made up for this test.
    texts = ["idiot, Idoit idot id1ot!", "scum scm", 'they wrote "you idiot" there', None, ""]
    assert hit_counts(pa.array(texts), automaton).tolist() == [[1, 3, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0], [0, 0, 0, 0], [0, 0, 0, 0]]


def test_clean_quotations_and_a_wrong_label_leave_a_term_in_the_lexicon(spark):
    # Texts and insults made up for this test.
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(0, 9000, 30)]
    toxic = [f"{word} idiot went home" for word in words[:100]]
    clean = [f"{word} friend went home" for word in words[100:]] + ['he wrote "you idiot" there'] * 9 + ["that idiot again"]
    assert learn_terms(toxic, clean) == [b"idiot"]
    rows = [(i, text, int(i < 100)) for i, text in enumerate([*toxic, *clean])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity_scores(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic")).collect()
    assert all((r.score >= 0.5) == (r.doc_id < 100 or r.doc_id == len(rows) - 1) for r in scored)
