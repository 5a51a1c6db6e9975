"""Removing long byte strings that occur more than once, by sorted suffixes.

A string of 400 bytes that starts anywhere else is removed wherever it stands.
:mod:`tickwatch.llm.repeats` settles equal and unique stretches of text by
their hashes and sends the others to shards; in a shard, all suffixes are
sorted by induction (:mod:`tickwatch.llm.induced`), after which equal strings
are neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.induced import repeated_windows
from tickwatch.llm.repeats import merged, mixed, repeated_spans
from tickwatch.llm.rows import map_texts
from tickwatch.sources.tables import read_table

WINDOW_BYTES = 400
GRAM_BYTES = 24


def byte_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts end to end as hashes, and where each text's bytes begin and end."""
    raw = [t.encode() for t in texts]
    table = mixed(np.arange(1, 257, dtype=np.uint64))
    return table[np.frombuffer(b"".join(raw), np.uint8)], np.cumsum([0, *map(len, raw)])


def cut_bytes(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    """The bytes of each span."""
    data = text.encode()
    return [data[a:b] for a, b in spans]


def find_repeated(parts: list[bytes], window: int = WINDOW_BYTES) -> list[list[tuple[int, int]]]:
    """Spans of each part that windows occurring twice or more among the parts cover."""
    out = []
    for starts in repeated_windows(parts, window):
        breaks = np.flatnonzero(np.diff(starts) != 1) + 1
        out.append(merged([(int(run[0]), int(run[-1]) + window) for run in np.split(starts, breaks) if len(run)]))
    return out


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """What is left of every row's text: (row, kept, n_bytes, n_removed, n_spans).

    ``docs`` has doc_id and text; ``row`` is the given row with all its
    columns. A byte goes if a string of ``window`` bytes around it also starts
    anywhere else, in the same text or another; no copy is spared. Strings are
    judged on the UTF-8 texts as given and may begin inside a character, so
    ``kept`` is binary. ``n_spans`` counts the removed runs. A null text is
    empty; texts shorter than ``window`` stay whole.
    """
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("row"))
    spans = repeated_spans(keyed, byte_hashes, cut_bytes,
                           lambda parts: find_repeated(parts, window), window, min(GRAM_BYTES, window))

    def remove(batches):
        from tickwatch.llm.repeats import merged

        for batch in batches:
            out = []
            for text, spans in zip(pc.struct_field(batch.column(0), "text"), batch.column(1)):
                data = (text.as_py() or "").encode()
                gone = merged([(s["start"], s["stop"]) for s in spans.as_py() or ()])
                ends = [0, *(x for span in gone for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
                out.append((kept, len(data), len(data) - len(kept), len(gone)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([o[i] for o in out], kind) for i, kind in
                                    enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    joined = keyed.join(spans.withColumnRenamed("text_key", "key"), F.col("text_key") == F.col("key"), "left")
    row = keyed.schema["row"].dataType.simpleString()
    return map_texts(joined.select("row", "spans"), remove,
                     f"row {row}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as counts and a checksum of the kept bytes."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
