"""Passages that repeat the same words over and over, and texts without the repeats.

A run is a stretch of consecutive words that repeats with a period: words one
period apart are equal. The finder looks at a text's prefixes in order. In the
tree of suffix links of the text's suffix automaton, the path from a prefix to
the root holds all its suffixes, and the nodes on it remember where they last
ended. Giving the path a new last end is the access of a link-cut tree: it
meets every older last end once, with the longest suffix that ended there. If
the suffix is at least as long as the distance between the two ends, the words
repeat with that distance as their period.

Only a share of the words can be in a run. Each window inside one recurs a
period away, so the automaton is built over stretches of such windows alone,
found for many documents at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.rows import map_texts, slices

MIN_WORDS = 24
MIN_PERIODS = 3

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
SCHEMA = f"doc_id bigint, runs {RUNS}, collapsed string"


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and length of each automaton state from 1 on, and the state of each prefix.

    States whose link is the empty string have link 0.
    """
    follow, link, length, ends, last = [{}, {}], [0, 0], [0, 0], [], 1
    for word in words:
        new = len(link)
        follow.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at:
            to = follow[at][word]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(link)
                follow.append(follow[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = copy
                while at and follow[at].get(word) == to:
                    follow[at][word] = copy
                    at = link[at]
        last = new
        ends.append(new)
    return [0 if x == 1 else x for x in link], length, ends


class LastEnds:
    """A link-cut tree whose paths each carry the position where their strings last ended.

    Every path is a splay tree ordered by depth; its root holds the path's position.
    """

    def __init__(self, link: list[int]):
        self.up = link
        self.shallow, self.deep, self.end = [0] * len(link), [0] * len(link), [0] * len(link)

    def _rotate(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        p = up[x]
        g = up[p]
        if shallow[p] == x:
            child = shallow[p] = deep[x]
            deep[x] = p
        else:
            child = deep[p] = shallow[x]
            shallow[x] = p
        if child:
            up[child] = p
        if g:
            if shallow[g] == p:
                shallow[g] = x
            elif deep[g] == p:
                deep[g] = x
        up[p], up[x] = x, g

    def _splay(self, x: int) -> None:
        up, shallow, deep = self.up, self.shallow, self.deep
        while (p := up[x]) and (shallow[p] == x or deep[p] == x):
            g = up[p]
            if g and (shallow[g] == p or deep[g] == p):
                self.end[x] = self.end[g]
                self._rotate(p if (shallow[g] == p) == (shallow[p] == x) else x)
            else:
                self.end[x] = self.end[p]
            self._rotate(x)

    def access(self, node: int, end: int) -> list[tuple[int, int]]:
        """Let the path from the root to ``node`` end at ``end``.

        Returns each earlier end on it with the deepest node that ended there.
        """
        up, deep, ends, met, below, x = self.up, self.deep, self.end, [], 0, node
        while x:
            self._splay(x)
            if ends[x]:
                met.append((ends[x], x))
            if deep[x]:
                ends[deep[x]] = ends[x]
            deep[x] = below
            below, x = x, up[x]
        self._splay(node)
        ends[node] = end
        return met


def find_runs(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and then period.

    A run has at least ``min_words`` words and ``min_periods`` periods, reaches
    as far as its smallest period holds, and counts from word 0.
    """
    link, length, ends = suffix_tree(words)
    tree, found = LastEnds(link), {}
    for end, node in enumerate(ends, 1):
        for before, common in tree.access(node, end):
            period = end - before
            size = length[common] + period
            if size >= min_words and size >= min_periods * period:
                # The run grows with each word; its last size stays.
                found[end - size, period] = size
    return sorted((start, size, period) for (start, period), size in found.items())


def recurring_stretches(texts: list[list[bytes]], window: int, least: int) -> dict[int, list[tuple[int, int]]]:
    """Stretches of at least ``least`` words made of windows that their text holds twice or more, by text number."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    total = int(sizes.sum())
    if total < window:
        return {}
    text = np.repeat(np.arange(len(texts)), sizes)
    marks = np.fromiter((hash(w) for words in texts for w in words), np.int64, total).view(np.uint64)
    # Marks of windows of doubling width; the last two may overlap.
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < window:
        step = min(width, window - width)
        marks = (marks[:-step] ^ marks[:-step] >> np.uint64(31)) * np.uint64(factor) + marks[step:]
        width, factor = width + step, factor * 0xD1342543DE82EF95 % 2**64 | 1
    inside = np.flatnonzero(text[:total - window + 1] == text[window - 1:])
    keys = marks[inside] ^ text[inside].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    twice = inside[order[np.r_[False, same] | np.r_[same, False]]] if len(keys) else inside
    depth = np.bincount(twice, minlength=total + 1) - np.bincount(twice + window, minlength=total + 1)
    covered = np.r_[False, np.cumsum(depth[:-1]) > 0, False]
    edges = np.flatnonzero(covered[1:] != covered[:-1])
    first = np.cumsum(sizes) - sizes
    out: dict[int, list[tuple[int, int]]] = {}
    # Stretches of neighbouring texts may touch and are cut where a text ends.
    for a, b in edges.reshape(-1, 2).tolist():
        while a < b:
            t = int(text[a])
            stop = min(b, int(first[t] + sizes[t]))
            if stop - a >= least:
                out.setdefault(t, []).append((a - int(first[t]), stop - int(first[t])))
            a = stop
    return out


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that any run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists start, length and period, in words, of each stretch of at
    least ``min_words`` words that repeats ``min_periods`` times or more;
    ``collapsed`` is the text with one period of each, words joined by a
    space. Words are runs of anything but ASCII white space. A text that is
    null or has no words has no runs and an empty ``collapsed``. Null ids and
    repeated rows give one row per input row, an empty table gives none, and
    other columns are ignored. A task needs about 1 KB of memory for each word
    of the longest stretch with recurring passages.
    """
    # A run of length n and period q holds n - q words that recur; this is the least there can be.
    window = max(1, min_words - min_words // min_periods)

    def scan(batches):
        for rows, texts in slices(batches):
            split = [t.encode().split() for t in texts]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            for i, stretches in recurring_stretches(split, window, min_words).items():
                for a, b in stretches:
                    runs[i] += [(a + s, n, q) for s, n, q in find_runs(split[i][a:b], min_words, min_periods)]
            kept = [b" ".join(collapse(w, r) if r else w).decode() for w, r in zip(split, runs)]
            named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(named, kind), pa.array(kept, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return map_texts(docs.select("doc_id", "text"), scan, SCHEMA)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with the most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the first and then the one with the
    smaller period counts. A document without runs has nulls there.
    """
    most = F.expr("""aggregate(runs, runs[0],
        (best, r) -> if(r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return (periodic_runs(docs).withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    *[F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")],
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
