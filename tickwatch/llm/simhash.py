"""Near-duplicate documents by SimHash fingerprints at most two bits apart.

A fingerprint's 64 bits are cut into segments of two, and each segment is
replaced by its number of set bits. These counts are a point on a grid with 32
axes, and two fingerprints cannot differ in fewer bits than the Manhattan
distance of their points. So a range join on the grid finds every possible
partner: each point is listed in its own cell and in all cells one step away,
and two points at most two steps apart meet in one of them.

Fingerprints that meet nobody are done. For the others the bits themselves
are compared in the same way: two fingerprints share one of their one-bit
variants exactly if they differ in at most two bits. In every cell rows are
linked to the cell's first fingerprint, never to each other in pairs, so a
large group of near copies costs as much as its number of rows. Copies with
equal fingerprints are put together before all this.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwatch.llm.components import component_roots
from tickwatch.llm.rows import map_texts
from tickwatch.session import stage
from tickwatch.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
EVEN_BITS = 0x5555555555555555
# Shingles whose bits are summed at once in a long text.
BLOCK = 20_000


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    digest = xxhash.xxh64_digest
    votes, total = np.zeros(BITS, np.int64), max(len(words) - width + 1, 1 if words else 0)
    for at in range(0, total, BLOCK):
        part = words[at:at + BLOCK + width - 1] if total > BLOCK else words
        shingles = zip(*(part[i:] for i in range(width))) if len(words) >= width else [words]
        hashes = b"".join([digest(b" ".join(s), SEED) for s in shingles])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the fingerprint of every row of ``docs`` (doc_id, text); a null text has no words.

    ``doc_id`` may have any type.
    """

    def scan(batches):
        from tickwatch.llm.simhash import fingerprint

        for batch in batches:
            bits = [fingerprint(t.as_py() or "", width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), scan, f"doc_id {kind}, bits bigint")


def _segment_counts(bits: str) -> str:
    """Set bits of each two-bit segment (0, 1 or 2), packed in one number like the bits themselves."""
    odd, both = f"({bits} ^ shiftrightunsigned({bits}, 1))", f"({bits} & shiftrightunsigned({bits}, 1))"
    return f"(({odd} & {EVEN_BITS}L) | shiftleft({both} & {EVEN_BITS}L, 1))"


def _possible_partners(distinct: DataFrame) -> DataFrame:
    """Fingerprints with another one within Manhattan distance two on the grid of segment counts."""
    point = distinct.select("bits", F.expr(_segment_counts("bits")).alias("point"))
    # In two bits, 0 and 1 differ by the mask 1, and 1 and 2 by the mask 3.
    steps = F.expr(f"""concat(array(point),
        transform(filter(sequence(0, {BITS - 2}, 2), s -> (shiftrightunsigned(point, s) & 3) < 2),
                  s -> point ^ shiftleft(1L, s)),
        transform(filter(sequence(0, {BITS - 2}, 2), s -> (shiftrightunsigned(point, s) & 3) > 0),
                  s -> point ^ shiftleft(3L, s)))""")
    cell = Window.partitionBy("cell").orderBy("bits")
    return (point.select("bits", F.explode(steps).alias("cell"))
            .select("bits", (F.lag("bits").over(cell).isNotNull() | F.lead("bits").over(cell).isNotNull()).alias("met"))
            .filter("met").select("bits").distinct())


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``bits`` at most two bits apart."""
    variants = F.expr(f"concat(array(bits), transform(sequence(0, {BITS - 1}), i -> bits ^ shiftleft(1L, i)))")
    cell = Window.partitionBy("cell").orderBy("bits").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (_possible_partners(distinct).select("bits", F.explode(variants).alias("cell"))
            .select(F.col("bits").alias("a"), F.first("bits").over(cell).alias("b")).filter("a <> b").distinct())


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links
    between fingerprints at most two bits apart. A text that is null, empty or
    only white space has fingerprint zero and is linked like any other.
    Repeated rows each keep their row. Rows with a null id take part in the
    links but are never the smallest; a group of such rows alone has a null
    component_id. Columns other than doc_id and text are ignored.
    """
    marked = stage(fingerprints(docs, width), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(distinct.select("bits")))
    rooted = (distinct.join(roots, distinct["bits"] == roots["node"], "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return (marked.join(named.select("bits", "component_id"), "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the ``documents`` table, by three-word shingles and two bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    All columns are kept. Rows are told apart by their content, not by their
    id: different texts may share an id, and a row without an id stays only if
    no near copy has one. Of rows equal in all columns one stays.
    """
    packed = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("id"), "key")
    groups = near_duplicate_groups(packed.select(place.alias("doc_id"), "row.text"), width)
    first = groups.filter("doc_id = component_id").select("doc_id.key").distinct()
    return packed.dropDuplicates(["key"]).join(first, "key", "left_semi").select("row.*")
