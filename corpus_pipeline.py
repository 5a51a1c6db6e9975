"""The training-data pipeline: from a table of documents to packed sequences.

Toxic documents go, one document of each group of near copies stays, passages
that documents share are cut out, sources are mixed to their target shares,
and the result is packed into sequences. Each stage is written as Parquet
before the next one reads it, so a lost executor never costs more than the
stage at work. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import mixing, packing, phrases, simhash, toxicity
from tickwatch.session import stage
from tickwatch.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents predicted toxic by a model learned from the folder's ``labels``."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several places out of the texts; other texts stay as they are."""
    cut = phrases.remove_repeated_passages(docs)
    new = {"text": F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))
    return cut.select(*[new[c].cast(t).alias(c) if c in new else F.col("row")[c].alias(c) for c, t in docs.dtypes])


def mix_to_target_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that large sources do not dominate, in random order."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("shared_passages", cut_shared_passages),
    ("mixing", mix_to_target_shares),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus-{name}")
    return docs
