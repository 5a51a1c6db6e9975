"""Finding every long run of words or bytes that occurs more than once in a corpus.

The question is which windows of a fixed length have an equal window anywhere
else. Sending all windows over the network would cost many times the corpus,
so texts are first cut into stretches:

1. The *anchor* of a window is the smallest hashed gram in it. Equal windows
   have equal anchors, and neighbouring windows mostly share theirs. The
   windows that share one form a stretch. Only two hashes and a position are
   shuffled for each stretch (:func:`stretches`).
2. Equal stretches are repeated as a whole, and a stretch whose anchor is
   nowhere else holds no repeated window. Both are settled without their text.
3. What is left are stretches that share an anchor but differ somewhere, as
   at the ends of a copied passage or around an edit. One of each kind is sent
   to its anchor's shard, where the caller's method finds the equal windows.
4. A passage that is everywhere has so many different surroundings that the
   stretches at its ends would fill a shard. Their windows are dealt one by
   one, by their own hashes, so that no shard gets more than its part.

Texts are known by a 64-bit hash of their content. Exact copies are then one
text everywhere, and each task reports a text at most twice.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts
from tickwatch.session import stage

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Units that one shard call holds; whole anchors are added until it is reached. Sorting or hashing takes about a
# hundred bytes of memory for each.
SHARD_UNITS = 1_000_000
# Bytes of a shard's row without its text.
ROW_BYTES = 28
# Different stretches of one anchor from which on their windows are dealt one by one, about, and the share of
# stretches (one in so many) that tells which anchors have as many. Both ways find the same windows.
COMMON_STRETCHES = 2_000
COMMON_SAMPLE = 16

STRETCH = "anchor bigint, body bigint, text_key bigint, start int, stop int, known boolean"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes, so that every bit depends on all of the input."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2^64."""
    out = []
    for base in (BASE, INVERSE):
        power = np.full(size, base, np.uint64)
        power[0] = 1
        out.append(np.multiply.accumulate(power))
    return out[0], out[1]


class RunHashes:
    """Hashes of any run of units in constant time, from running sums of a polynomial."""

    def __init__(self, units: np.ndarray):
        power, self.inverse = _powers(1 << max(10, int(len(units) + 1).bit_length()))
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * power[:len(units)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima in both directions of blocks."""
    rows = -(-len(x) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(x) - width + 1
    return np.minimum(back[:last], ahead[width - 1:width - 1 + last])


def stretches(units: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text number, start, stop, anchor, body) of the stretches of several texts laid end to end.

    Text i has the units from ``bounds[i]`` to ``bounds[i + 1]``, and starts
    and stops count from its first unit. Texts shorter than a window have none.
    """
    sizes = np.diff(bounds)
    at = np.arange(len(units))
    fits = at[np.repeat(bounds[1:], sizes) - at >= window]
    if not len(fits):
        return (np.empty(0, np.int64),) * 5
    hashes = RunHashes(units)
    grams = mixed(hashes(at[:len(units) - gram + 1], at[:len(units) - gram + 1] + gram))
    # The low bits hold the place, so that the first of equal grams wins in every copy of a window.
    low = np.uint64((1 << int(len(units)).bit_length()) - 1)
    places = np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_minimum((grams & ~low) | places, window - gram + 1)[fits] & low).astype(np.int64)
    new = np.r_[True, (np.diff(fits) != 1) | (np.diff(place) != 0)]
    start, place = fits[new], place[new]
    stop = fits[np.r_[new[1:], True]] + window
    body = hashes(start, stop) + mixed(((place - start) << 32 | (stop - start)).astype(np.uint64))
    text = np.searchsorted(bounds, start, side="right") - 1
    return text, start - bounds[text], stop - bounds[text], grams[place].view(np.int64), mixed(body).view(np.int64)


def beyond_second(values: np.ndarray) -> np.ndarray:
    """Whether each value has been there twice before."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    out = np.zeros(len(values), bool)
    out[order[2:]] = ranked[2:] == ranked[:-2]
    return out


def _list_stretches(docs: DataFrame, to_units: Callable, window: int, gram: int) -> DataFrame:
    """The stretches of all texts; ``known`` ones are repeated for certain and need no comparison.

    Of equal stretches in one slice of a task only two have to be compared
    with the rest of the corpus. This keeps a line or passage that is
    everywhere from sending all its occurrences to one place.
    """

    def scan(batches):
        from tickwatch.llm.repeats import beyond_second, stretches
        from tickwatch.llm.rows import slices

        seen: dict[int, int] = {}
        for rows, texts in slices(batches):
            keys, fresh = [], []
            for key, text in zip(rows.column(0).to_pylist(), texts):
                # Twice is enough to show that a text is repeated.
                if seen.setdefault(key, 0) < 2:
                    seen[key] += 1
                    keys.append(key)
                    fresh.append(text)
            text, start, stop, anchor, body = stretches(*to_units(fresh), window, gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(body), pa.array(np.array(keys, np.int64)[text]),
                 pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                 pa.array(beyond_second(anchor ^ (body << 1)))],
                ["anchor", "body", "text_key", "start", "stop", "known"])

    return map_texts(docs.select("text_key", F.coalesce("row.text", F.lit("")).alias("text")), scan, STRETCH)


def _mark_shared(stretches: DataFrame) -> DataFrame:
    """Stretches that need a decision: ``whole`` ones have an equal one, and ``send`` ones are to be compared.

    Of equal stretches one is sent. ``common`` tells those whose anchor has too
    many different stretches for one shard.
    """
    counted = (stretches.filter(f"pmod(body, {COMMON_SAMPLE}) = 0").select("anchor", "body").distinct()
               .groupBy("anchor").count().filter(F.col("count") >= COMMON_STRETCHES / COMMON_SAMPLE))
    # Written first: Spark then knows the table's size and broadcasts it only if it is small.
    common = stage(counted.select("anchor"), "common-anchors")
    anchor = Window.partitionBy("anchor")
    near = anchor.orderBy("body")
    before, after = F.lag("body").over(near), F.lead("body").over(near)
    rare = (stretches.join(common, "anchor", "left_anti")
            .withColumn("whole", F.coalesce(before == F.col("body"), F.lit(False))
                        | F.coalesce(after == F.col("body"), F.lit(False)))
            .withColumn("first", F.coalesce(before != F.col("body"), F.lit(True)))
            .withColumn("differ", F.min("body").over(anchor) != F.max("body").over(anchor))
            .filter("whole or differ").withColumn("send", F.expr("first and differ")))
    equal = Window.partitionBy("anchor", "body").orderBy("text_key", "start")
    often = (stretches.join(common, "anchor", "left_semi")
             .withColumn("send", F.lag("start").over(equal).isNull())
             .withColumn("whole", ~F.col("send") | F.lead("start").over(equal).isNotNull()))
    columns = ["anchor", "text_key", "start", "stop", "whole", "send"]
    return rare.selectExpr(*columns, "false as common").union(often.selectExpr(*columns, "true"))


def window_rows(texts: list[tuple[int, str, list[tuple[int, int]]]], to_units: Callable, window: int) -> pa.RecordBatch:
    """The windows in the spans of (text_key, text, spans), as rows to be dealt by the windows' own hashes.

    A window that is alone here gets a row with a null ``part``. Windows that
    are equal here are repeated for certain: each run of them is one row with
    an empty ``part``, and one row without a ``stop`` stands for all equal ones
    where they may meet a window from elsewhere.
    """
    keys, starts, hashes = [], [], []
    for key, text, spans in texts:
        at = np.concatenate([np.arange(a, b - window + 1) for a, b in sorted(spans)])
        keys.append(np.full(len(at), key, np.int64))
        starts.append(at)
        hashes.append(mixed(RunHashes(to_units([text])[0])(at, at + window)))
    key, start, own = np.concatenate(keys), np.concatenate(starts), np.concatenate(hashes)
    _, first, kind, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    alone, known = np.flatnonzero(count[kind] == 1), np.flatnonzero(count[kind] > 1)
    new = np.flatnonzero(np.r_[True, (np.diff(key[known]) != 0) | (np.diff(start[known]) != 1)][:len(known)])
    begin, end = known[new], known[np.r_[new[1:], len(known)][:len(new)] - 1]
    witness = first[count > 1]
    rows = np.concatenate([alone, witness, begin])
    anchor = np.concatenate([own[alone], own[witness], mixed(key[begin].view(np.uint64) + start[begin].astype(np.uint64))])
    stop = np.concatenate([start[alone], start[witness], start[end]]) + window
    place = np.arange(len(rows))
    stands = (place >= len(alone)) & (place < len(alone) + len(witness))
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(key[rows]), pa.array(start[rows].astype(np.int32)),
         pa.array(stop.astype(np.int32), mask=stands),
         pc.if_else(pa.array(place >= len(alone) + len(witness)), pa.scalar(b""), pa.scalar(None, pa.binary()))],
        ["anchor", "text_key", "start", "stop", "part"])


def equal_windows(rows: pa.Table) -> pa.Table:
    """What is repeated among rows of :func:`window_rows` that are sorted by anchor: (text_key, start, stop)."""
    anchors = rows["anchor"].to_numpy()
    same = anchors[1:] == anchors[:-1]
    met = (np.r_[False, same] | np.r_[same, False]) & rows["stop"].is_valid().to_numpy()
    return rows.filter(pa.array(met | rows["part"].is_valid().to_numpy())).select(["text_key", "start", "stop"])


def whole_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in tables of about ``SHARD_UNITS`` that never divide an anchor.

    A table is over that size by its last anchor at most, however large the batches are.
    """
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        texts = pc.fill_null(pc.binary_length(batch.column("part")), 0).to_numpy()
        before = np.r_[0, np.cumsum(texts.astype(np.int64) + ROW_BYTES)]
        first = np.flatnonzero(np.r_[last is not None and anchors[0] != last, anchors[1:] != anchors[:-1]])
        done = 0
        while len(full := first[np.searchsorted(before[first], before[done] + SHARD_UNITS - size):]):
            yield pa.Table.from_batches([*held, batch.slice(done, full[0] - done)])
            held, size, done = [], 0, int(full[0])
        held.append(batch.slice(done))
        size += int(before[-1] - before[done])
        last = anchors[-1]
    if held:
        yield pa.Table.from_batches(held)


def repeated_spans(docs: DataFrame, to_units: Callable, cut: Callable, find_repeats: Callable,
                   window: int, gram: int) -> DataFrame:
    """(text_key, spans): what repeated windows cover in each text that has any.

    ``docs`` has (text_key, row), the row with a column ``text``. ``to_units(texts)`` gives the unit hashes
    of texts end to end and their bounds. ``cut(text, spans)`` gives the text of
    stretches, and ``find_repeats(stretches)`` a list of (start, stop) for each
    of a shard's stretches, counted from its first unit.
    """
    listed = stage(_list_stretches(docs, to_units, window, gram), "stretches")
    columns = ["anchor", "text_key", "start", "stop", "whole", "send", "common"]
    marked = stage(_mark_shared(listed.filter("not known")).select(*columns)
                   .union(listed.filter("known").selectExpr(*columns[:4], "true", "false", "false")), "shared-stretches")
    wanted = (marked.filter("send").groupBy(F.col("text_key").alias("key"))
              .agg(F.collect_set(F.struct("anchor", "start", "stop", "common")).alias("wanted")))

    def send(batches):
        from tickwatch.llm.repeats import SHARD_UNITS, window_rows

        # Copies of a text are repeated for certain; one of them in each task stands for all.
        sent = set()
        for batch in batches:
            common, size = [], 0
            for i in range(batch.num_rows):
                wanted, key = batch.column(2)[i].as_py(), batch.column(0)[i].as_py()
                if key in sent:
                    continue
                sent.add(key)
                text = batch.column(1)[i]["text"].as_py()
                rare = [w for w in wanted if not w["common"]]
                if rare:
                    parts = cut(text, [(w["start"], w["stop"]) for w in rare])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([w["anchor"] for w in rare], pa.int64()),
                         pa.array([key] * len(parts), pa.int64()),
                         pa.array([w["start"] for w in rare], pa.int32()),
                         pa.array([w["stop"] for w in rare], pa.int32()), pa.array(parts, pa.binary())],
                        ["anchor", "text_key", "start", "stop", "part"])
                if len(rare) < len(wanted):
                    common.append((key, text, [(w["start"], w["stop"]) for w in wanted if w["common"]]))
                    size += len(text)
                    if size > SHARD_UNITS:
                        yield window_rows(common, to_units, window)
                        common, size = [], 0
            if common:
                yield window_rows(common, to_units, window)

    # The whole row is joined here as it is by the caller later, so that Spark shuffles the texts once for both.
    sent = map_texts(docs.join(wanted, F.col("text_key") == F.col("key")).select("text_key", "row", "wanted"), send,
                     "anchor bigint, text_key bigint, start int, stop int, part binary")

    def compare(batches):
        from tickwatch.llm.repeats import equal_windows, whole_anchors

        for shard in whole_anchors(batches):
            has_text = pc.fill_null(pc.greater(pc.binary_length(shard["part"]), 0), False)
            windows, shard = shard.filter(pc.invert(has_text)), shard.filter(has_text)
            if windows.num_rows:
                yield from equal_windows(windows).to_batches()
            if shard.num_rows:
                found = find_repeats(shard["part"].to_pylist())
                rows = [(key, start + a, start + b) for key, start, spans in
                        zip(shard["text_key"].to_pylist(), shard["start"].to_pylist(), found) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                    ["text_key", "start", "stop"])

    partly = map_texts(sent.repartition("anchor").sortWithinPartitions("anchor"), compare,
                       "text_key bigint, start int, stop int")
    return (marked.filter("whole").select("text_key", "start", "stop").union(partly)
            .groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans")))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch put together."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out
