"""Search results against a plain scorer, and the shared sums against plain sums."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from runtally.llm import lexical_search
from runtally.llm.lexical_search import search, shared_sums, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def plain_search(docs, queries, k):
    bags = [(doc, Counter(plain_terms(text))) for doc, text in docs if doc is not None]
    n, length = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    having = Counter(term for _, bag in bags for term in bag)
    rows = set()
    for item, text in queries:
        scores = []
        for doc, bag in bags:
            m = 50 + (50 * bag.total() * n) // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m))
                for t in set(plain_terms(text)) if bag[t]
            )
            scores += [(-score, doc)] if score > 0 else []
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


def test_terms():
    text = "Don't STOP_me 3.5x Über-ÉTÉ\n\x85a\xa0b 你好,世界!"
    assert [t.decode() for t in terms(text) if t] == plain_terms(text)
    assert terms(None) == []


@pytest.mark.parametrize("group", [3, 5_000])
def test_equals_a_plain_scorer(spark, monkeypatch, group):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", group)
    rng = random.Random(5)
    words = ["the", "The", "of"] * 6 + [f"w{i}" for i in range(40)] + ["é", "你好"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for i in range(700)]
    docs += [(700, None), (701, ""), (702, " .,- "), (None, "w1 w2"), (3, docs[3][1]), (-5, docs[3][1]), (703, "w1 " * 50_000)]
    queries = [(i, " ".join(rng.choices(words, k=12))) for i in range(10)] + [(10, None), (11, "absent"), (12, "...")]
    df = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, rank int").repartition(5)
    got = [tuple(r) for r in search(df, queries, 9).collect()]
    # Both rows with id 3 are documents, so compare as a set and by number.
    assert set(got) == plain_search(docs, queries, 9) and len(got) == 11 * 9 - 9
    assert search(df.limit(0), queries).count() == 0 and search(df, []).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_shared_sums_add_up(seed):
    rng = random.Random(seed)
    common = [set(rng.sample(range(60), 8)) for _ in range(4)]
    queries = [rng.choice(common) | rng.choice(common) | set(rng.sample(range(60), 3)) for _ in range(30)] + [set()]
    plan = shared_sums(queries, 60)
    values = np.array([rng.randint(0, 99) for _ in range(60)])
    sums = np.zeros(max(plan.first) + 1 + len(plan.joined), int)
    for term in set().union(*queries):
        sums[plan.first[term]] += values[term]
    for at, (a, b) in enumerate(plan.joined, max(plan.first) + 1):
        sums[at] = sums[a] + sums[b]
    assert [sum(sums[columns]) for columns in plan.queries] == [sum(values[list(q)]) for q in queries]
    assert len(plan.joined) + sum(map(len, plan.queries)) < sum(map(len, queries)) / 2
