"""Token counts of whole texts under a byte-level BPE vocabulary.

Pre-tokens are merged together as ragged arrays (:mod:`tickwatch.llm.bpe`),
so a count needs no tokenizer library in the tasks and no shuffle: every
document is counted where it is read.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts
from tickwatch.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that the
    executors can read. The counts are those of that library without added
    begin and end tokens; a special token's string inside a text is one token.
    A null text counts as empty: no bytes, no tokens. Null ids, repeated rows
    and repeated ids give one row per input row. Other columns are ignored.
    """

    def count(batches):
        from tickwatch.llm import bpe
        from tickwatch.llm.rows import slices

        encoder = bpe.load(vocabulary)
        for rows, texts in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([len(ids) // 4 for ids in encoder.encode(texts)], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = map_texts(docs.select("doc_id", "text"), count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of the ``documents`` table, to find texts over a model's context length.

    ``tokenizers`` is the folder of vocabulary files, by default the
    environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(read_table(spark, folder, "documents"), path)
