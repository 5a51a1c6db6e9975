"""Mixing sources to target weights by Poisson replication.

Every document is repeated a random number of times whose mean is its
source's target share over its present share. The number is read off the
source's Poisson distribution at a point given by a hash of the document, so
it needs no counting or coordination between tasks, and a repeated task or a
second run gives the same corpus. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.rows import unit_interval
from tickwatch.session import stage
from tickwatch.sources.tables import read_table

SEED = 20260
# Shares grow with the square root of a source's size, which lifts small sources over the largest ones.
SIZE_POWER = 0.5


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     size_power: float = SIZE_POWER) -> DataFrame:
    """(source, rate): mean copies of a document that bring each source to its target share.

    Target shares are proportional to ``weights`` (a source that is not named
    gets none), or without weights to the source's size to the power
    ``size_power``. The expected number of copies is the number of documents.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("docs"))
    if weights is None:
        weight = F.pow("docs", F.lit(size_power))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.get(F.array(named), F.lit(0))[F.col("source")], F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("docs").alias("all_docs"), F.sum("weight").alias("all_weight"))
    return (weighed.join(total).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("all_docs") / F.col("docs")).alias("rate")))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """(source, rate, steps): the cumulative Poisson probabilities of 0, 1, 2, ... copies."""
    most = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 20).cast("int")
    by_count = Window.partitionBy("source").orderBy("n")
    # ln P(n) = n ln(rate) - rate - ln(n!), summed up from the logarithms so that large rates do not underflow.
    chance = F.exp(F.col("n") * F.ln("rate") - F.col("rate") - F.sum(F.ln(F.greatest("n", F.lit(1)))).over(by_count))
    return (rates.filter("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("n"))
            .withColumn("chance", chance).withColumn("step", F.sum("chance").over(by_count))
            .groupBy("source", "rate").agg(F.sort_array(F.collect_list("step")).alias("steps")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, seed: int = SEED,
                size_power: float = SIZE_POWER) -> DataFrame:
    """``docs`` with every row repeated to reach the target shares, in random order.

    ``docs`` has doc_id, text and source; all its columns are kept, and a row
    is left out when its number of copies is 0. A null source is a source of
    its own. Equal rows (doc_id and text) get the same number of copies. An
    empty table stays empty.
    """
    # Written first: the size of this table of sources is then known, and Spark broadcasts it only if it is small.
    steps = stage(poisson_steps(repetition_rates(docs, weights, size_power)), "mixing-rates")
    steps = steps.select(F.col("source").alias("mixed_source"), "steps")
    rows = docs.select("source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("hash"), F.struct("*").alias("row"))
    point = unit_interval(F.col("hash"), F.lit(seed))
    copies = F.size(F.filter("steps", lambda s: s <= point))
    return (rows.join(steps, F.col("source").eqNullSafe(F.col("mixed_source")))
            .withColumn("copies", copies).filter("copies > 0")
            .select("row", F.explode(F.expr("sequence(1, copies)")).alias("copy"), "hash")
            .select("row", F.xxhash64("hash", "copy").alias("place"))
            .repartition("place").sortWithinPartitions("place").select("row.*"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed so that large sources no longer dominate, ready to train on."""
    return mix_sources(read_table(spark, folder, "documents"))
