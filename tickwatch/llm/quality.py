"""Quality rules over whole texts, kept as a ledger of failure bits.

Every rule is evaluated once. The ledger stores what was measured and one bit
for each failed rule; a policy is a named set of rules. Applying another
policy, or asking what a rule alone rejects, is bit arithmetic on the ledger
and reads no text again. Everything is built-in column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.rows import let
from tickwatch.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
PHRASE_WORDS = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


@dataclass(frozen=True)
class Rule:
    """A document fails when ``fails``, an SQL condition on the measures, is true."""

    name: str
    fails: str


# A rule's place is its bit, so new rules are added at the end and none is taken out.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    Rule("short_words", "word_chars < 2.5 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
)

BASE = ("few_words", "repeated_phrases")
POLICIES = {
    "base": BASE,
    "2026-01": (*BASE, "symbols", "repeated_lines", "short_words", "long_words"),
}
CURRENT_POLICY = "2026-01"


def mask(names: tuple[str, ...], rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << i for i, rule in enumerate(rules) if rule.name in names)


def _repeated_words(words: Column) -> Column:
    """Words covered by a phrase of three words that is in the text twice or more."""
    phrases = F.when(F.size(words) >= PHRASE_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(PHRASE_WORDS)]))).otherwise(F.array())

    def covered(hashes: Column) -> Column:
        # Sorted by hash, equal phrases are neighbours.
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ranked, lambda r: F.sort_array(F.array_compact(F.transform(r, lambda x, n: F.when(
            (x["h"] == F.get(r, n + 1)["h"]) | (x["h"] == F.get(r, n - 1)["h"]), x["i"])))))
        # Each phrase adds its three words, or those up to the next one's start.
        added = let(starts, lambda s: F.transform(s, lambda x, n: F.least(
            F.lit(PHRASE_WORDS), F.coalesce(F.get(s, n + 1) - x, F.lit(PHRASE_WORDS)))))
        return F.aggregate(added, F.lit(0), lambda a, b: a + b)

    return let(phrases, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, the measures) for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, WHITE_SPACE, "")) > 0)
    by_word = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    # A generated row keeps the optimiser from copying the structs into each column.
    one = F.array(F.struct(by_word.alias("w"), by_line.alias("l"), F.regexp_count(text, F.lit(SYMBOLS)).alias("s")))
    found = {"n_words": "m.w.n_words", "word_chars": "m.w.word_chars", "n_symbols": "m.s",
             "n_dup_lines": "m.l.n_dup_lines", "n_repeat_words": "m.w.n_repeat_words", "n_lines": "m.l.n_lines"}
    return (docs.select("doc_id", F.explode(one).alias("m"))
            .select("doc_id", *[F.col(found[c]).cast("long").alias(c) for c in MEASURES]))


def rule_ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, the measures, failed): bit i of ``failed`` is set if rule i fails.

    A null text has no words and no lines. Null ids and repeated rows give
    one row per input row; columns other than doc_id and text are ignored.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects."""
    names = POLICIES[policy]
    seen = (ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(names))).alias("failed"))
            .agg(F.count("*").alias("docs")))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(mask((n,))).alias("bit")) for n in names]))
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (seen.select("failed", "docs", rules.alias("r")).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("docs"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("docs"))), F.lit(0))
                 .alias("n_only_this")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger of the ``documents`` table with the verdicts of the base rules and the current policy."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("*", (~passes("base")).alias("base_failed"), passes(CURRENT_POLICY).alias("kept"))
