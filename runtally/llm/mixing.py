"""Mixing sources to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.checkpoints import cut

#: Steps of all sources' distribution functions up to which they are sent to every executor (8 bytes each).
SENT_STEPS = 1_000_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each source's mean number of repetitions: columns `source_key` and `rate`, a row per source.

    A source's present share is its part of all characters.  Its target share is its weight
    over the sum of all weights present; without `weights`, the weight is the present share
    to the given power, which lifts small sources and lowers large ones.  The rate is target
    over present share, so that the mixture is as large as the input on average.  Sources
    missing from `weights`, and sources without any characters, have the rate 0.  A null
    source is a source of its own, which `weights` names by ''.
    """
    sizes = docs.groupBy(F.coalesce(source_col, F.lit("")).alias("source_key")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0)).cast("double")).alias("size")
    )
    if weights is None:
        weight = F.pow("size", F.lit(power))
    else:
        table = F.create_map(*[F.lit(x) for pair in sorted(weights.items()) for x in pair] or [F.lit(""), F.lit(0.0)])
        weight = F.coalesce(F.try_element_at(table, F.col("source_key")).cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    totals = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") / (F.col("size") / F.col("all_size"))
    return sizes.join(F.broadcast(totals)).select(  # totals is one row
        "source_key",
        F.when((F.col("weight") > 0) & (F.col("size") > 0), rate).otherwise(0.0).alias("rate"),
    )


def poisson_steps(rate: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... up to where double precision reaches 1.

    Summed in logarithms, so large rates neither overflow nor vanish.
    """
    last = (rate + 10 * F.sqrt(rate) + 20).cast("int")
    none = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))
    walked = F.aggregate(
        F.sequence(F.lit(1), last),
        none,
        lambda state, k: F.struct(
            (state["log_p"] + F.ln(rate) - F.ln(k.cast("double"))).alias("log_p"),
            F.concat(
                state["steps"],
                F.array(F.element_at(state["steps"], -1) + F.exp(state["log_p"] + F.ln(rate) - F.ln(k.cast("double")))),
            ).alias("steps"),
        ),
    )
    return F.when(rate > 0, walked["steps"]).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, seed: int = 7,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """`docs` with every row repeated as its source's target weight asks, in a random global order.

    A row's number of copies is its source's Poisson distribution inverted at a uniform
    number hashed from the seed and the row's id, so that a rerun repeats the same rows.
    All columns of `docs` are kept, whatever their names, and nothing is added.  Rows that
    share an id share their number of copies; rows with a null id count as one id.
    """
    rates = repetition_rates(docs, weights, power, source_col, text_col).select("source_key", poisson_steps(F.col("rate")).alias("steps"))
    rates = cut(rates)
    if (rates.agg(F.sum(F.size("steps"))).first()[0] or 0) <= SENT_STEPS:
        rates = F.broadcast(rates)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")  # so that no name clashes with those used here
    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    repeated = (
        docs.select(row, F.coalesce(source_col, F.lit("")).alias("source_key"), key.alias("key"))
        .join(rates, "source_key")
        .withColumn("uniform", uniform)
        .withColumn("copies", F.size(F.filter("steps", lambda step: step <= F.col("uniform"))))
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    # The random place deals the rows evenly over all partitions and orders them within each.
    placed = repeated.select("row", "copy", F.xxhash64(F.lit(seed + 1), "key", "copy").alias("place"))
    shuffled = placed.repartition("place").sortWithinPartitions("place", "copy")
    return shuffled.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])


def mixed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The documents, with large sources thinned and small ones repeated, shuffled."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
