"""Document fingerprints from closed syncmers, with built-in column functions only.

A phrase of five words is an anchor when the smallest of its words' hashes is
that of its first or last word. Whether a phrase is one depends on the phrase
alone, so an edit elsewhere in the text changes no anchor, unlike choices
that compare a phrase with its neighbours. A fingerprint lists all anchors of
a text and where each first stands. Two fingerprints are compared by the
anchors they share at positions that agree, each of which is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.rows import let
from tickwatch.session import stage
from tickwatch.sources.tables import read_table

PHRASE_WORDS = 5
# Anchors that a shortened fingerprint keeps at least.
ANCHORS = 64
# How many words shared anchors may be off their usual distance.
SLACK = 50
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def smallest(hashes: Column, bits: int, share: int) -> Column:
    """Of sorted ``hashes``, uniform numbers of ``bits`` bits, the first ``ANCHORS`` and all in the lowest ``share``th."""
    if share == 1:
        return hashes
    return F.filter(hashes, lambda h, i: (i < ANCHORS) | (h < F.lit((1 << bits) // share)))


def anchors(text: Column, share: int = 1) -> Column:
    """The text's fingerprint as an array of numbers: an anchor's 32-bit hash, then its 31-bit position.

    It has every anchor. Callers that store very many fingerprints can shorten them: with a ``share`` above 1, one in
    so many of the anchors beyond ``ANCHORS`` is kept, and likeness becomes an estimate.

    Words are runs of anything but ASCII white space. Marks before the first
    word make phrases of texts with fewer than five words.
    """
    words = F.concat(F.array_repeat(F.lit(""), PHRASE_WORDS - 1), F.array_remove(F.split(text, WHITE_SPACE), ""))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def phrase(h: Column, i: Column) -> Column:
        own = [F.get(h, i + n) for n in range(PHRASE_WORDS)]
        least = F.least(*own)
        return F.when((least == own[0]) | (least == own[-1]), F.shiftrightunsigned(F.xxhash64(*own), 32))

    phrases = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - PHRASE_WORDS, F.lit(0))), lambda i: phrase(h, i)))
    placed = F.sort_array(F.array_compact(F.transform(phrases, lambda a, i: F.shiftleft(a, 31).bitwiseOR(i + 1))))
    # Of equal phrases the first one counts.
    return let(placed, lambda p: smallest(F.filter(
        p, lambda v, i: (i == 0) | (F.shiftright(v, 31) != F.shiftright(F.get(p, i - 1), 31))), 63, share))


def as_text(found: Column) -> Column:
    """A fingerprint as one string of hexadecimal digits, 16 for each anchor."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def likeness(a: Column, b: Column, share: int = 1) -> Column:
    """Share of anchors that two texts have in common at agreeing positions, from 0 to 1.

    Of the anchors of both texts together, those count that both have, at a
    distance close to the median distance of all shared ones. Both
    fingerprints are sorted into one list, where shared anchors are neighbours,
    so the work grows with their length and no faster.
    """
    # A last bit tells the texts apart; the flipped first bit lets signed numbers sort as unsigned ones.
    mark = lambda x, bit: F.transform(x, lambda v: F.shiftleft(v, 1).bitwiseOR(F.lit(bit)).bitwiseXOR(F.lit(-(1 << 63))))
    hash_of = lambda v: F.shiftrightunsigned(v.bitwiseXOR(F.lit(-(1 << 63))), 32)
    place = lambda v: F.shiftright(v, 1).bitwiseAND(F.lit((1 << 31) - 1))

    def compared(both: Column) -> Column:
        again = lambda v, i: (i > 0) & (hash_of(v) == hash_of(F.get(both, i - 1)))
        hashes = smallest(F.transform(F.filter(both, lambda v, i: ~again(v, i)), hash_of), 32, share)
        return let(hashes, lambda h: agreeing(both, again, F.element_at(h, -1)) / F.size(h))

    def agreeing(both: Column, again, last: Column) -> Column:
        def shift(v: Column, i: Column) -> Column:
            off = place(F.get(both, i - 1)) - place(v)
            return F.when(again(v, i) & (hash_of(v) <= last), F.when(v.bitwiseAND(F.lit(1)) == 1, off).otherwise(-off))

        return let(F.sort_array(F.array_compact(F.transform(both, shift))), lambda s: let(
            F.get(s, (F.size(s) / 2).cast("int")), lambda middle: F.size(F.filter(s, lambda d: F.abs(d - middle) <= SLACK))))

    return F.when(a == b, 1.0).otherwise(let(F.sort_array(F.concat(mark(a, 0), mark(b, 1))), compared))


def following(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): each distinct id with the next larger one, the last with the first.

    Ids are sorted in ranges and written, so that only one row per range is
    compared with the other ranges.
    """
    ids = docs.filter("doc_id is not null").select("doc_id").distinct()
    ids = stage(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "document-order")
    firsts = ids.groupBy("part").agg(F.min("doc_id").alias("first_id"))
    by_part = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(
        F.lead("first_id").over(by_part),
        F.min("first_id").over(by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .alias("next_first"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ids.withColumn("inside", inside).join(firsts, "part")
            .select("doc_id", F.coalesce("inside", "next_first").alias("next_id")))


def compare_with_edits(docs: DataFrame, share: int = 1) -> DataFrame:
    """Fingerprints of texts and of edited texts, and how alike they are.

    The edited text has its last half replaced by as much of the start of the
    next document, by ascending doc_id; the last document is followed by the
    first. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.

    A null text is empty. Of repeated ids each row is kept, and the id's
    smallest text by hash is the next document of the id before. A row with a
    null id has no next document: nothing replaces its last half, and
    near_next is 0. Columns other than doc_id and text are ignored. An empty
    table gives none. ``share`` is that of :func:`anchors`.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Spark shuffles the texts once for both joins below, as long as these use the same columns and neither filters the
    # key: it is never null. Fingerprints can be as long as their texts, so they are made where they are compared.
    keyed = own.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"), "text").repartition("key")
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("text"), "doc_id"))
    order = following(own).select(F.col("doc_id").alias("before_id"), "next_id")
    after = (keyed.withColumn("place", first).filter("place = 1")
             .join(order, F.col("key") == F.col("next_id")).select("before_id", F.col("text").alias("next_text")))
    half = "cast(floor(length(text) / 2) as int)"
    edited = F.expr(f"concat(left(text, length(text) - {half}), left(coalesce(next_text, ''), {half}))")
    # Exploding one struct keeps Spark from computing its fields again for each use.
    once = lambda **fields: F.explode(F.array(F.struct(*[c.alias(name) for name, c in fields.items()])))
    marks = lambda name: anchors(F.col(name), share)
    both = (keyed.join(after, F.col("key") == F.col("before_id"), "left")
            .select("doc_id", "text", "next_text", once(text=edited).alias("edited"))
            .select("doc_id", "text", "next_text", F.col("edited.text").alias("edited"))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), F.col("next_text").isNull().alias("alone"),
                    once(own=marks("text"), edited=marks("edited"), next=marks("next_text")).alias("marks")))
    return both.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("marks.own")).alias("fingerprint"), as_text(F.col("marks.edited")).alias("edited_fingerprint"),
        likeness(F.col("marks.own"), F.col("marks.edited"), share).alias("near_edited"),
        F.when(F.col("alone"), 0.0).otherwise(likeness(F.col("marks.own"), F.col("marks.next"), share)).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the ``documents`` table, each held against a half-edited text and an unrelated one."""
    return compare_with_edits(read_table(spark, folder, "documents"))
