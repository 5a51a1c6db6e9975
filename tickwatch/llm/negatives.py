"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Anchors and rows meet in blocks of bounded size. For each pair of blocks the
rows get an inverted index, dimension by dimension in order of their weight. A
score cannot exceed the product of two norms, so a row's last dimensions are
left out of the index as soon as their norm is too small to reach the current
threshold on its own. Partial scores add up over the indexed dimensions; pairs
that cannot reach the threshold with what remains are dropped, and the others
are completed. Anchors whose windows are not yet full go on with a lower
threshold, down to the end of their windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.session import ship_library, stage

# Rows and anchors in a block, about. A task holds one block of each and their scores, some 80 MB.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 1024
# Dimensions whose partial scores are added at once.
STRIDE = 8
# Thresholds of the first searches, as shares of the upper end of an anchor's windows.
FIRST_THRESHOLDS = (0.7, 0.4)

PICK_FIELDS = ["anchor_id", "positive_id", "positive_score", "id", "score"]


class WindowSearch:
    """The best rows of a block within windows of scores, by an index that grows as thresholds fall."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        # Heavy dimensions first, so that little is left for the ones that the index omits.
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.vectors, self.ids, self.labels = vectors[:, self.order], ids, labels
        self.rest = self._rest(self.vectors)

    @staticmethod
    def _rest(vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from each multiple of ``STRIDE`` on; the last column is 0."""
        squares = np.add.reduceat(np.square(vectors), np.arange(0, vectors.shape[1], STRIDE), axis=1)
        sums = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.c_[np.sqrt(sums), np.zeros(len(vectors))]

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, row, score) of all pairs that score at least the anchor's ``least``."""
        anchors = anchors[:, self.order]
        remains = self._rest(anchors)
        norms = remains[:, 0]
        # A score is at most the product of the norms. Rows enter the index while that can reach any threshold.
        reach = np.where(norms > 0, least / np.maximum(norms, 1e-300), np.where(least > 0, np.inf, -np.inf)).min()
        parts = (self.rest >= max(reach, 0)).sum(axis=1) if reach > 0 else np.full(len(self.ids), self.rest.shape[1])
        by_parts = np.argsort(-parts, kind="stable")
        parts = parts[by_parts]
        indexed = int((parts > 0).sum())
        scores = np.zeros((len(anchors), indexed))
        rows = self.vectors[by_parts[:indexed]]
        for part in range(self.rest.shape[1] - 1):
            n, at = int((parts > part).sum()), slice(part * STRIDE, (part + 1) * STRIDE)
            scores[:, :n] += anchors[:, at] @ rows[:n, at].T
        done = np.minimum(parts[:indexed], self.rest.shape[1] - 1)
        own = self.rest[by_parts[:indexed], done]
        # Rounding must not drop a pair that just reaches its threshold.
        possible = scores + remains[:, done] * own * (1 + 1e-9) + 1e-6 >= least[:, None]
        anchor, row = np.nonzero(possible)
        score = scores[anchor, row]
        for part in np.unique(done):
            left = np.flatnonzero(done[row] == part)
            at = slice(part * STRIDE, None)
            for some in np.array_split(left, len(left) // 100_000 + 1):
                score[some] += np.einsum("ij,ij->i", anchors[anchor[some], at], rows[row[some], at])
        enough = score >= least[anchor]
        return anchor[enough], by_parts[row[enough]], score[enough]

    def fill(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, windows: np.ndarray, size: int,
             same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, window, id, score) of the best ``size`` rows in each window (low, high) of each anchor.

        Only rows of the anchor's label count if ``same`` is true, otherwise only those of other labels.
        """
        top = np.linalg.norm(anchors, axis=1) * self.rest[:, 0].max()
        low = np.maximum(windows[:, :, 0].min(axis=1), -top - 1)
        high = np.minimum(windows[:, :, 1].max(axis=1), top + 1)
        left, found = np.flatnonzero(low <= high), []
        for share in (*FIRST_THRESHOLDS, None):
            if not len(left):
                break
            end = low[left]
            least = end if share is None else np.where(high[left] > 0, np.maximum(end, share * high[left]), end)
            anchor, row, score = self.above(anchors[left], least)
            wanted = (self.labels[row] == labels[left[anchor]]) == same
            wanted &= self.ids[row] != ids[left[anchor]]
            anchor, row, score = anchor[wanted], row[wanted], score[wanted]
            order = np.lexsort((self.ids[row], -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            full, picks = np.ones(len(left), bool), []
            for w in range(windows.shape[1]):
                lows, highs = windows[left, w].T
                inside = np.flatnonzero((score >= lows[anchor]) & (score <= highs[anchor]))
                counts = np.bincount(anchor[inside], minlength=len(left))
                place = np.arange(len(inside)) - np.repeat(np.cumsum(counts) - counts, counts)
                full &= (counts >= size) | (least <= np.maximum(lows, end)) | (lows > highs)
                best = inside[place < size]
                picks.append((anchor[best], np.full(len(best), w), row[best], score[best]))
            anchor, window, row, score = map(np.concatenate, zip(*picks))
            sure = full[anchor]
            found.append((left[anchor[sure]], window[sure], self.ids[row[sure]], score[sure]))
            left = left[~full]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors of ``rows`` one below the other; shorter ones end in zeros."""
    vectors = rows.column("vector").combine_chunks()
    widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < widths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _search(rows: DataFrame, anchors: DataFrame, size: int, same: bool, blocks: tuple[int, int]) -> DataFrame:
    """The best ``size`` rows of each block for each window of each anchor.

    ``anchors`` are rows with ``windows``: an array of (low, high, positive_id,
    positive_score). ``blocks`` says into how many blocks rows and anchors are dealt.
    """

    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        from tickwatch.llm.negatives import PICK_FIELDS, WindowSearch, _matrix

        if not rows.num_rows or not anchors.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in PICK_FIELDS})
        width = max(1, *(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (rows, anchors)))
        ids = anchors.column("vec_id").to_numpy()
        lists = anchors.column("windows").to_pylist()
        # An anchor with few positives is filled up with windows that hold nothing.
        windows = np.full((len(ids), max(map(len, lists)), 2), [np.inf, -np.inf])
        for i, own in enumerate(lists):
            windows[i, :len(own)] = [(w["low"], w["high"]) for w in own]
        found = WindowSearch(_matrix(rows, width), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy())
        anchor, window, row, score = found.fill(_matrix(anchors, width), ids, anchors.column("label").to_numpy(),
                                                windows, size, same)
        of = [lists[i][w] for i, w in zip(anchor.tolist(), window.tolist())]
        return pa.table({"anchor_id": ids[anchor], "positive_id": pa.array([w["positive_id"] for w in of], pa.int64()),
                         "positive_score": pa.array([w["positive_score"] for w in of], pa.int64()),
                         "id": row, "score": score.astype(np.int64)})

    ship_library(rows.sparkSession)
    n_rows, n_anchors = blocks
    place = F.xxhash64("vec_id")
    every_anchor = F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1))).alias("b")
    every_row = F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("a")
    left = rows.select("*", F.pmod(place, F.lit(n_rows)).cast("int").alias("a"), every_anchor)
    # New names for the columns, because both sides come from one table.
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], F.pmod(place, F.lit(n_anchors)).cast("int").alias("b"), every_row)
    return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, ", ".join(f"{name} bigint" for name in PICK_FIELDS))


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100, scale: float = 256.0,
                        block_rows: int = BLOCK_ROWS, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``vectors`` has vec_id, embedding and label, and ``anchors`` is an SQL
    condition on vec_id and label. Components are multiplied by ``scale`` and
    rounded down; a score is the inner product of two such vectors, exact up
    to 2^53. An anchor's positives are its ``positives`` best other rows of the
    same label. Each brings the best ``negatives`` rows of other labels that
    score ``low`` to ``high`` percent of the positive's score, so a positive with a
    score below zero brings none. Equal scores are ordered by vec_id.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part. Rows that share an id count as one, the least by
    label and vector. Shorter vectors are filled up with zeros. Other columns
    are ignored, and an empty table or one without anchors gives no rows.
    """
    usable = """vec_id is not null and label is not null and embedding is not null
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"""
    rows = stage(vectors.select("vec_id", "label", "embedding").filter(usable)
                 .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r"))
                 .select("vec_id", F.col("r.label").cast("long").alias("label"),
                         F.transform("r.embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
                         .alias("vector")), "vectors")
    chosen = rows.filter(anchors)
    blocks = -(-rows.count() // block_rows) or 1, -(-chosen.count() // block_anchors) or 1
    anything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
                                F.lit(0).cast("long").alias("positive_id"),
                                F.lit(0).cast("long").alias("positive_score")))
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    best = (_search(rows, chosen.withColumn("windows", anything), positives, True, blocks)
            .withColumn("place", place).filter(F.col("place") <= positives))
    window = F.struct(F.ceil(F.col("score") * low / 100).cast("double").alias("low"),
                      F.floor(F.col("score") * high / 100).cast("double").alias("high"),
                      F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    asked = stage(chosen.join(windows, "vec_id"), "anchor-windows")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return (_search(rows, asked, negatives, False, blocks).withColumn("rank", rank).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
