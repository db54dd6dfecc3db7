"""Token, search and mixing operators against the library they must equal or a plain version."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runtally.llm import bpe, wordpiece
from runtally.llm.mixing import mix_sources, poisson_steps, repetition_rates
from runtally.llm.vector_search import top_k

TEXTS = [
    None, "", " ", "\n", "  a  b \n\n c", "a<|endoftext|> <|endoftext|>  x", "é à  b\xa0 c\x1c!\x1d d", "don't 's  't\t\tx \r\n y  ",
    "🙂🙂 日本語 ١٢٣ x" * 20, "aaaa" * 3000, "\x85 a\x85\x85 b ​ c",
]


def test_bpe_equals_the_tokenizers_library(spark):
    spec = bpe.read_tokenizer()
    tokenizer = Tokenizer.from_str(spec)
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in bpe.decode(bpe.encode(df, spec), spec).collect():
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.token_ids, row.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_texts_without_spaces_are_cut_where_no_token_joins_two_bytes(spark):
    spec = bpe.read_tokenizer()
    tokenizer, tokens = Tokenizer.from_str(spec), bpe.vocabulary_bytes(spec)
    joined = bpe.joined_pairs(tokens)
    assert set(zip(*map(list, np.nonzero(joined)))) == {pair for t in tokens for pair in zip(t, t[1:])}
    letters = "中文字符日本語のテキスト한국어ไทยภาษาéßжю١٢٣🙂«»\u3000\xa0\u180e\u0301 .'sa1"
    rng = random.Random(5)
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000)]
    pieces = bpe.forced_pieces("中文字符日本語のテキスト한국어" * 20, joined)
    assert len(pieces) > 20 and "".join(pieces) == "中文字符日本語のテキスト한국어" * 20
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode(df, spec).collect():
        assert row.token_ids == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids


def test_long_runs_without_spaces_are_encoded_like_whole_texts(spark):
    spec, rng = bpe.read_tokenizer(), random.Random(7)
    tokenizer = Tokenizer.from_str(spec)
    texts = ["".join(rng.choices("中文字符日本語のテキスト한국어ไทยภาษาéßжю١٢٣🙂«».'sa1", k=rng.randint(bpe.SHORT - 1, 200))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(f"{t} à {t}  " for t in texts)), "doc_id long, text string")
    for row in bpe.encode(df, spec).collect():
        assert row.token_ids == tokenizer.encode(f"{texts[row.doc_id]} à {texts[row.doc_id]}  ", add_special_tokens=False).ids


def test_new_words_of_a_text_are_encoded_in_one_call():
    spec = bpe.read_tokenizer()
    tokenizer, tokens = Tokenizer.from_str(spec), bpe.vocabulary_bytes(spec)
    n_bytes, calls = np.array([*map(len, tokens)]), []

    class Counting:
        def encode(self, *args, **options):
            calls.append("encode")
            return tokenizer.encode(*args, **options)

        def encode_batch(self, *args, **options):
            calls.append("encode_batch")
            return tokenizer.encode_batch(*args, **options)

    fragments = list(dict.fromkeys(bpe.cutting_pattern(tokens).findall("Über  été ñandú,\n\nдом 日本 'tis don't <|endoftext|> x1\t☃ ")))
    expected = [np.array(tokenizer.encode(f, add_special_tokens=False).ids, np.int32).tobytes() for f in fragments]
    assert bpe.encode_fragments(Counting(), fragments, n_bytes) == expected and calls == ["encode"]
    # Where the lengths do not come out even, each word is encoded on its own.
    assert bpe.encode_fragments(Counting(), fragments, n_bytes * 2 + 1) == expected and calls[1:] == ["encode", "encode_batch"]


def test_unknown_ids_decode_to_nothing_and_broken_characters_to_marks(spark):
    spec = bpe.read_tokenizer()
    half = bpe.vocabulary_bytes(spec).index("é".encode()[:1])
    df = spark.createDataFrame([(1, [10**6, -1, half]), (2, None)], "doc_id long, token_ids array<int>")
    assert {r.doc_id: r.decoded for r in bpe.decode(df, spec).collect()} == {1: "�", 2: ""}


def greedy(word, first, inner):
    count = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in (inner if at else first)), None)
        if end is None:
            return None
        count, at = count + 1, end
    return count


def test_piece_counts_equal_greedy_splitting(spark):
    rng = random.Random(3)

    def word(most):
        return "".join(rng.choices("abc", k=rng.randint(1, most)))

    first, inner = ([word(4).encode() for _ in range(7)] for _ in range(2))
    texts = [None, "", "  "] + [" ".join(word(9) for _ in range(6)) for _ in range(80)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in wordpiece.count_tokens(df, first, inner).collect():
        counts = [greedy(w.encode(), first, inner) for w in (texts[row.doc_id] or "").split()]
        assert (row.n_tokens, row.n_words, row.n_unknown) == (sum(c or 1 for c in counts), len(counts), counts.count(None))


def test_words_that_no_piece_opens_follow_a_piece_for_the_blank(spark):
    rng = random.Random(4)
    pieces = [["".join(rng.choices("abc", k=rng.randint(1, 4))).encode() for _ in range(7)] for _ in range(2)]
    short = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(300)]
    long = ["你好世界" * 50, "ภาษาไทย", "한국어", "hello"]
    for words, (first, inner) in ((short, pieces), (long, wordpiece.byte_level_pieces(bpe.read_tokenizer()))):
        opening, following = set(first) - {b""}, set(inner)
        df = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
        for row in wordpiece.count_tokens(df, [*first, b""], inner).collect():
            word = words[row.doc_id].encode()
            opened = any(word.startswith(piece) for piece in opening)
            count = greedy(word, opening, following) if opened else greedy(word, following, following)
            assert (row.n_tokens, row.n_unknown) == ((1, 1) if count is None else (count + (not opened), 0))


def test_top_k_equals_a_full_scan(spark):
    rng = random.Random(6)
    rows = [(i, [float(rng.randint(-9, 9)) for _ in range(5)]) for i in range(200)] + [(200, None), (220, [float("inf")] * 5), (None, [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = {i: v for i, v in rows[:200]}
    expected = set()
    for q in range(0, 200, 20):
        scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in top_k(df, F.col("vec_id") % 20 == 0, 7).collect()} == expected


def test_mixture_reaches_its_target_weights_and_repeats_itself(spark):
    rows = [(i, "word " * 10, "big" if i % 10 else "small", 1) for i in range(20_000)] + [(-1, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    df = df.selectExpr("*", "copies steps", "copies uniform", "copies row", "copies place", "copies key", "copies source_key")  # the operator's own names
    mixed = mix_sources(df, {"big": 1.0, "small": 1.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(10_000, rel=0.05) and counts["small"] == pytest.approx(10_000, rel=0.05)
    assert mixed.columns == df.columns and sorted(mixed.collect(), key=str) == sorted(mix_sources(df, {"big": 1.0, "small": 1.0}).collect(), key=str)
    assert repetition_rates(df, {"big": 1.0}).where("rate > 0").count() == 1


@pytest.mark.parametrize("rate", [0.3, 5.0, 900.0])
def test_poisson_steps_have_the_right_mean(spark, rate):
    steps = spark.range(1).select(poisson_steps(F.lit(rate)).alias("s")).first().s
    assert sum(1 - s for s in steps) == pytest.approx(rate, rel=1e-6)
