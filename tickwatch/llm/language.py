"""Language identification by rank-order profiles of character n-grams.

A language is described by its most frequent runs of one to three letters,
most frequent first. A document gets the same kind of list, and its distance
to a language adds up, over its n-grams, how many places each is from its
place in the language's list. The nearest language wins. Profiles are small
and learned from a bounded sample; every document is then read once, whole,
where it lies.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts, unit_interval
from tickwatch.sources.tables import read_table

PROFILE_GRAMS = 400
# Different labelled texts of one language that its profile is learned from, about.
FIT_ROWS = 3_000
UNKNOWN = "und"
# How sharply a lead in mean distance per n-gram becomes a high score.
SHARPNESS = 30.0
CHARACTER_BITS = 21


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words, as packed code points, and how often each occurs.

    Words are runs of letters in lower case with a space on either side, so
    that beginnings and endings of words count as such.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 32).astype(np.int64)
    points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
    pairs = points[:-1] << CHARACTER_BITS | points[1:]
    triples = (pairs[:-1] << CHARACTER_BITS | points[2:])[points[1:-1] != 32]
    return np.unique(np.concatenate([points[points != 32], pairs, triples]), return_counts=True)


def ranked_grams(text: str, size: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first and equally frequent ones by code point."""
    grams, counts = gram_counts(text)
    if not (grams < 1 << CHARACTER_BITS).any():
        return grams[:0]
    return grams[np.argsort(-counts, kind="stable")[:size]]


def fit_profiles(labelled: DataFrame, size: int = PROFILE_GRAMS, fit_rows: int = FIT_ROWS) -> dict[str, list[int]]:
    """Each language's ranked n-grams from ``labelled`` (text, lang).

    About ``fit_rows`` different texts of a language are used, picked by their
    hash; copies count once. Only the finished profiles reach the driver.
    """
    known = labelled.filter("lang is not null and text is not null").select("text", "lang")
    different = known.select("lang", F.xxhash64("text").alias("text_key")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, fit_rows / n))])
    sample = (known.filter(unit_interval(F.col("text")) < F.element_at(share, F.col("lang")))
              .dropDuplicates(["lang", "text"]).select("text", "lang"))

    def count(batches):
        from tickwatch.llm.language import gram_counts
        from tickwatch.llm.rows import slices

        for rows, texts in slices(batches):
            by_lang: dict[str, list[str]] = {}
            for text, lang in zip(texts, rows.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, own in by_lang.items():
                grams, n = gram_counts("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)],
                                                 ["lang", "gram", "n"])

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = (map_texts(sample, count, "lang string, gram bigint, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect())
    profiles: dict[str, list[int]] = {}
    for row in best:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class RankOrder:
    """Out-of-place distances of documents to a set of profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()]))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), size, np.int32)
        for i, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), i] = np.arange(len(profiles[name]))

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language, and its share when distances are turned into probabilities."""
        own = ranked_grams(text, self.size)
        if not len(own):
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        theirs = self.ranks[np.where(self.grams[at] == own, at, len(self.grams))]
        away = np.abs(theirs - np.arange(len(own))[:, None])
        away[theirs == self.size] = self.size
        mean = away.mean(axis=0) / self.size
        odds = np.exp(SHARPNESS * (mean.min() - mean))
        return self.names[int(mean.argmin())], float(1 / odds.sum())


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_GRAMS) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there are no profiles. Null ids and repeated rows give one row
    per input row. Columns other than doc_id and text are ignored.
    """

    def predict(batches):
        from tickwatch.llm.language import UNKNOWN, RankOrder

        order = RankOrder(profiles, size) if profiles else None
        for batch in batches:
            found = [order.predict(t.as_py() or "") if order else (UNKNOWN, 0.0) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select("doc_id", "text"), predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of its labelled rows.

    ``held_out`` marks the quarter, by a checksum of doc_id, that the profiles
    never saw; accuracy is measured there. A row without an id is in neither.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = fit_profiles(docs.filter(~held_out))
    return identify(docs, profiles).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
