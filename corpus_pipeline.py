"""The corpus pipeline: from raw documents to a filtered, deduplicated, mixed and tokenized corpus.

Every stage takes (spark, docs, sf_dir), works on all documents that the one before kept, and
returns them with the columns of `documents`; the last returns token ids.  `run` writes each
stage's result as Parquet into the session's shared checkpoint folder and reads it again.

Rows with a null id pass the two filters and keep their text.  Null and empty texts are kept
as they are and have no tokens.  Extra columns are carried along, whatever their names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.fs import remove_own
from runtally.llm import bpe
from runtally.llm.checkpoints import cut, sent_if_small, shared_folder
from runtally.llm.language_model import judge_quality
from runtally.llm.mixing import mix_sources
from runtally.llm.ngram_join import similarity_classes
from runtally.llm.passages import remove_passages


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` but for the rows whose id is in `dropped`."""
    ids = sent_if_small(cut(dropped.select(F.col("doc_id").alias("__dropped"))))
    return docs.join(ids, docs["doc_id"] == ids["__dropped"], "left_anti")


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that do not read like the trusted ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, judge_quality(docs, labels).where("not kept"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every class of near-duplicates."""
    return _without(docs, similarity_classes(docs).where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes or more that an earlier document, or place, already holds."""
    cleaned = cut(remove_passages(docs, whole_characters=True).where("n_removed > 0").select("id", F.col("kept").cast("string").alias("kept")))
    ids = sent_if_small(cleaned.select(F.col("id").alias("touched")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # so that no name clashes with those used here
    touched = docs.join(ids, docs["doc_id"] == ids["touched"], "left_semi").select(F.col("doc_id").alias("id"), row).join(cleaned, "id")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    touched = touched.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
    return docs.join(ids, docs["doc_id"] == ids["touched"], "left_anti").union(touched)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins documents until small sources weigh more and large ones less."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, their number, and the text that they decode to."""
    tokenizer = bpe.read_tokenizer()
    coded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return coded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_fluent),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("mixture", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; the result is read from the last stage's table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4()}"
    done = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if done:
            remove_own(spark, f"{folder}/{done}")
        done = name
    return docs
