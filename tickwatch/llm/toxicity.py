"""Toxicity scores from a learned lexicon, misspellings included, and the words around each hit.

The lexicon holds words far more common in documents labelled toxic than in
others. Every word of a document is run through a Levenshtein automaton over
the lexicon's trie (:mod:`tickwatch.llm.fuzzy`), which also finds misspelled
terms. How much a hit counts depends on how often that spelling was found in
toxic documents, and on the window of words around it: quotation marks and
words that go with quoting or reporting lower it.
"""

from __future__ import annotations

import functools
import json
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.fuzzy import FuzzyLexicon
from tickwatch.llm.rows import map_texts, unit_interval
from tickwatch.session import stage
from tickwatch.sources.tables import read_table

# Labelled documents that the model is learned from, about. Their words are all that its tables can hold.
FIT_ROWS = 20_000

# A term is in this many toxic documents at least, and this much more common there than elsewhere.
LEAST_TOXIC_DOCS = 4
LEAST_TOXIC_SHARE = 0.005
LEAST_ODDS = 30.0
WINDOW = 6
THRESHOLD = 0.7

QUOTES = "\"“”„«»"
TOKEN = re.compile(rf"[^\W_]+|[{QUOTES}]")
# The score without a hit, and the documents that counts are smoothed with.
PRIOR = 0.02
PRIOR_DOCS = 0.5
# A misspelling nobody has seen is abuse with this chance, until clean documents show other words as close to its term.
MISSPELT = 0.8


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


class ToxicityModel:
    """Scores texts with tables learned by :func:`fit`: terms, spellings and context words."""

    def __init__(self, terms: list[str], spellings: dict[str, float], unseen: dict[str, float], context: dict[str, float]):
        self.lexicon, self.spellings = FuzzyLexicon(terms), spellings
        self.unseen, self.context = unseen, context

    def evidence(self, text: str):
        """(spelling, term, window) of each hit."""
        words = TOKEN.findall(text.lower())
        for i, term, _ in self.lexicon.hits(words):
            yield words[i], term, words[max(0, i - WINDOW):i] + words[i + 1:i + 1 + WINDOW]

    def score(self, text: str) -> float:
        """The chance that at least one hit is abuse; a small constant without hits.

        Hits that are more likely harmless than not never make a text toxic
        together, however many a long text has.
        """
        clean, doubtful, seen = 1.0, 1 - PRIOR, set()
        for spelling, term, window in self.evidence(text):
            weight = self.spellings.get(spelling) or self.unseen.get(term, MISSPELT)
            near = sum(self.context.get(w, 0.0) for w in window)
            # Quotation marks on either side make a quotation unless the data say otherwise.
            if sum(w in QUOTES for w in window) >= 2:
                near -= 2.0
            chance = 1 / (1 + math.exp(-_logit(weight) - max(-4.0, near)))
            if (spelling, round(chance, 3)) not in seen:
                seen.add((spelling, round(chance, 3)))
                if chance > 0.5:
                    clean *= 1 - chance
                else:
                    doubtful *= 1 - chance
        return max(1 - clean, (1 - doubtful) / 2)


@functools.lru_cache(maxsize=2)
def load(tables: str) -> ToxicityModel:
    """A model from its JSON tables, built once per Python process."""
    return ToxicityModel(*json.loads(tables))


def _odds(toxic: str, clean: str) -> str:
    return f"(({toxic} + 0.5) / (all_toxic + 1)) / (({clean} + 0.5) / (all_clean + 1))"


def _in_many_places(toxic: DataFrame, words: list[str], least: float) -> list[str]:
    """The words that follow at least ``least`` different words.

    Copies of one toxic document repeat all its harmless words too, but
    always in the same place.
    """
    wanted = frozenset(words)

    def places(batches):
        for batch in batches:
            pairs = set()
            for text in batch.column(0):
                found = TOKEN.findall(text.as_py().lower())
                pairs.update((w, before) for w, before in zip(found, ["", *found]) if w in wanted)
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.string()) for i in (0, 1)],
                                             ["word", "before"])

    counted = (map_texts(toxic.select("text"), places, "word string, before string")
               .distinct().groupBy("word").count().filter(F.col("count") >= least))
    return sorted(r["word"] for r in counted.select("word").collect())


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> str:
    """Learn a model from ``labelled`` (text, toxic) and return its tables as JSON.

    Counting runs in Spark over the given rows, which are read several times.
    What reaches the driver is every term and the words seen next to one often
    enough to count.
    """
    rows = labelled.filter("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    n = rows.agg(F.count("*").alias("docs"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not n["toxic"]:
        return json.dumps([[], {}, {}, {}])
    totals = {"all_toxic": F.lit(n["toxic"]), "all_clean": F.lit(n["docs"] - n["toxic"])}
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,})"))))
    counted = (rows.select("toxic", words.alias("word")).groupBy("word")
               .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).withColumns(totals))
    least = max(LEAST_TOXIC_DOCS, LEAST_TOXIC_SHARE * n["toxic"])
    often = [r["word"] for r in counted.filter(f"t >= {least} and {_odds('t', 'c')} >= {LEAST_ODDS}")
             .select("word").collect()]
    terms = _in_many_places(rows.filter("toxic = 1"), often, least)
    if not terms:
        return json.dumps([[], {}, {}, {}])
    plain = json.dumps([terms, {}, {}, {}])

    def find(batches):
        from tickwatch.llm import toxicity

        model = toxicity.load(plain)
        for batch in batches:
            out = []
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                hits = list(model.evidence(text.as_py()))
                out += {("spelling", s, term, toxic) for s, term, _ in hits}
                out += {("context", w, "", toxic) for s, term, near in hits if s == term for w in {*near}}
                out += {("hit", "", "", toxic) for s, term, _ in hits if s == term}
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.string()] * 3 + [pa.int32()])],
                ["kind", "word", "term", "toxic"])

    found = (map_texts(rows, find, "kind string, word string, term string, toxic int")
             .groupBy("kind", "word", "term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    # Spellings seen once tell how those that were never seen divide.
    once = (found.filter("kind = 'spelling' and word <> term and t + c = 1").groupBy("term")
            .agg(F.sum("t").alias("t"), F.sum("c").alias("c")).collect())
    unseen = {r["term"]: (r["t"] + MISSPELT) / (r["t"] + r["c"] + 1) for r in once}
    kept = found.filter("kind = 'hit' or kind = 'spelling' and t + c > 1 or kind = 'context' and c >= 5").collect()
    spellings = {r["word"]: (r["t"] + PRIOR * PRIOR_DOCS) / (r["t"] + r["c"] + PRIOR_DOCS)
                 for r in kept if r["kind"] == "spelling"}
    hits = next((r for r in kept if r["kind"] == "hit"), None)
    # Only words that go with harmless use count: they tell a quotation from abuse.
    context = {r["word"]: away for r in kept if r["kind"] == "context" and (
        away := math.log((r["t"] + 1) / (hits["t"] + 2)) - math.log((r["c"] + 1) / (hits["c"] + 2))) < -1}
    return json.dumps([terms, spellings, unseen, context])


def score_texts(docs: DataFrame, tables: str, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs`` (doc_id, text).

    ``predicted`` is 1 from ``threshold`` on. A null or empty text has the
    score of a text without hits. Null ids and repeated rows give one row per
    input row. Columns other than doc_id and text are ignored.
    """

    def score(batches):
        from tickwatch.llm import toxicity

        model = toxicity.load(tables)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t.as_py() or "") for t in batch.column(1)], pa.float64())],
                ["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), score, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from learning: a third of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_labels(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> str:
    """:func:`fit` on about ``fit_rows`` documents of ``docs`` that ``labels`` (doc_id, toxic) covers.

    The labels are sampled first, by the hash of their id. What is broadcast
    to find their texts is then at most that many rows.
    """
    known = labels.filter("toxic is not null and doc_id is not null").filter(~held_out())
    share = min(1.0, fit_rows / max(1, known.count()))
    sample = (known.filter(unit_interval(F.col("doc_id")) < share)
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic")))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    return fit(stage(texts.select("text", "toxic"), "labelled-texts"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from two thirds of its ``labels``.

    ``held_out`` marks the other third, where the scores can be judged; a row
    without an id is in neither.
    """
    docs = read_table(spark, folder, "documents")
    tables = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score_texts(docs, tables).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are predicted toxic; all columns are kept.

    The model is learned from ``labels`` as in :func:`document_toxicity`.
    Each row is judged by its own text.
    """
    tables = fit_on_labels(docs, labels)

    def keep(batches):
        from tickwatch.llm import toxicity

        model = toxicity.load(tables)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([model.score(t.as_py() or "") < THRESHOLD for t in texts], pa.bool_()))

    return map_texts(docs, keep, docs.schema)
