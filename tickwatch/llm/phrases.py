"""Removing passages that documents share, located with Aho-Corasick automata.

Windows of 35 words that occur twice or more are removed wherever they stand.
:mod:`tickwatch.llm.repeats` confirms passages that recur as they are and
brings together the stretches of documents that may share one in part, in
shards. Each shard compiles the recurring windows into automata with
``pyahocorasick`` and streams its stretches through them to locate every
occurrence.
"""

from __future__ import annotations

from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.repeats import RunHashes, merged, mixed, repeated_spans
from tickwatch.llm.rows import map_texts
from tickwatch.sources.tables import read_table

WINDOW_WORDS = 35
GRAM_WORDS = 4
# Windows in one automaton, about 50 MB.
AUTOMATON_WINDOWS = 20_000
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of texts end to end as hashes, and where each text's words begin and end.

    Words are runs of anything but ASCII white space.
    """
    raw = [t.encode() + b"\n" for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    inside = ~WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(np.r_[False, inside].view(np.int8)))
    start, stop = edges[::2], edges[1::2]
    hashes = RunHashes(mixed(data.astype(np.uint64) + np.uint64(1)))
    ends = np.cumsum([len(r) for r in raw])
    bounds = np.r_[0, np.searchsorted(start, ends)].astype(np.int64)
    return mixed(hashes(start, stop) + (stop - start).astype(np.uint64)), bounds


def cut_words(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    """The words of each span, joined by one space."""
    words = text.encode().split()
    return [b" ".join(words[a:b]) for a, b in spans]


def locate_recurring(parts: list[bytes], window: int = WINDOW_WORDS) -> list[list[tuple[int, int]]]:
    """Spans of each part that windows occurring twice or more among the parts cover."""
    split = [p.split() for p in parts]
    numbers: dict[bytes, int] = {}
    for words in split:
        for word in words:
            numbers.setdefault(word, len(numbers))
    coded = [tuple(map(numbers.__getitem__, words)) for words in split]
    hashes = RunHashes(mixed(np.fromiter(chain.from_iterable(coded), np.uint64)))
    bounds = np.cumsum([0, *map(len, coded)])
    starts = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(bounds, bounds[1:])])
    _, first, count = np.unique(hashes(starts, starts + window), return_index=True, return_counts=True)
    recurring = np.sort(starts[first[count > 1]])
    found: list[list[tuple[int, int]]] = [[] for _ in parts]
    owner = np.searchsorted(bounds, recurring, side="right") - 1
    for at in range(0, len(recurring), AUTOMATON_WINDOWS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
        for part, start in zip(owner[at:at + AUTOMATON_WINDOWS].tolist(), recurring[at:at + AUTOMATON_WINDOWS].tolist()):
            start -= int(bounds[part])
            automaton.add_word(coded[part][start:start + window])
        automaton.make_automaton()
        for spans, words in zip(found, coded):
            spans.extend((end - window + 1, end + 1) for end, _ in automaton.iter(words))
    return [merged(spans) for spans in found]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with its text cut: adds ``kept``, ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` consecutive words around it also
    starts anywhere else, in the same document or another; no copy is spared.
    Windows are judged on the texts as given. ``kept`` has the remaining words
    joined by one space. A null text has no words, texts shorter than a window
    stay whole, and equal texts of at least a window lose all their words.
    The result has the columns row (the given row), kept, n_words, n_removed.
    """
    keyed = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.struct("*").alias("row"))
    spans = repeated_spans(keyed, word_hashes, cut_words,
                           lambda parts: locate_recurring(parts, window), window, GRAM_WORDS)

    def remove(batches):
        for batch in batches:
            out = []
            for text, spans in zip(pc.struct_field(batch.column(0), "text"), batch.column(1)):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in spans.as_py() or ():
                    keep[span["start"]:span["stop"]] = False
                kept = words if keep.all() else list(compress(words, keep))
                out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([o[i] for o in out], kind) for i, kind in
                                    enumerate((pa.string(), pa.int64(), pa.int64()))]],
                ["row", "kept", "n_words", "n_removed"])

    joined = keyed.join(spans.withColumnRenamed("text_key", "key"), F.col("text_key") == F.col("key"), "left")
    row = keyed.schema["row"].dataType.simpleString()
    return map_texts(joined.select("row", "spans"), remove,
                     f"row {row}, kept string, n_words bigint, n_removed bigint")


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as counts and a checksum of the kept words."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256)
                       .alias("kept_sha256"))
