"""Mine hard negatives: vectors of another label that are nearly as close as a positive.

Vectors are dealt to shards. A shard keeps a sorted list of its rows per dimension. An anchor reads
each list from the end that the sign of its component favours, scores the rows it meets, and stops
once no unread row can reach the places it looks for (Fagin's threshold algorithm). Shards return
their best rows only, which are then merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize

#: A component x becomes floor(UNITS * x), so that scores are whole numbers.
UNITS = 256
SHARD_ROWS = 16_384
#: Anchors that one task searches for in its shard, and those that read the lists together.
BLOCK_ANCHORS = 16_384
TOGETHER = 64
#: Scores of all vectors lie between these.
ANY_SCORE = (-(1 << 62), 1 << 62)

_FOUND = "anchor_id bigint, place bigint, id bigint, score bigint"
_KEY = ["shard", "block", "dims"]


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """id, label and vector (in units) of the rows that can take part: those with a label and a
    vector of finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform(vector, lambda x: F.floor(UNITS * x.cast("double")).cast("bigint"))
    return rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        units.alias("vector"),
    )


def _columns(table: pa.Table, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors.reshape(len(table), dims)


class Shard:
    """Vectors with a sorted list per dimension."""

    def __init__(self, table: pa.Table, dims: int):
        ids, labels, vectors = _columns(table, dims)
        # Of rows with one id, the least by label and vector counts.
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.lists, axis=0)

    def scores(self, anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        vectors = self.vectors[rows]
        largest = int(np.abs(anchors).max(initial=0)) * int(np.abs(vectors).max(initial=0))
        if largest * anchors.shape[1] < 1 << 53:  # floating-point sums are exact up to there
            return (anchors.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        return anchors @ vectors.T

    def search(
        self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, windows: list[list[dict]],
        same_label: bool, k: int,
    ) -> tuple[list[tuple[int, int, int, int]], int]:
        """The first k rows in each score window of each anchor, as (anchor id, place, row id,
        score), and the number of rows that were scored for all of them."""
        n = len(self.ids)
        seen = np.zeros(n, bool)
        scores = np.full((len(ids), n), ANY_SCORE[0] - 1)
        found: dict[int, list] = {}
        depth = max(n >> 8, 16)
        active = np.arange(len(ids))
        while len(active):
            depth = min(depth, n)
            rising, falling = np.maximum(anchors[active], 0), np.minimum(anchors[active], 0)
            met = np.zeros(n, bool)
            met[self.lists[n - depth :, rising.any(axis=0)]] = True
            met[self.lists[:depth, falling.any(axis=0)]] = True
            if depth == n:
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores[np.ix_(active, new)] = self.scores(anchors[active], new)
            # No unread row can score more than the last values read add up to.
            limits = rising @ self.sorted[n - depth] + falling @ self.sorted[depth - 1]
            going = []
            for i, limit in zip(active.tolist(), limits.tolist()):
                rest = limit if depth < n else ANY_SCORE[0] - 1
                if rest >= scores[i].max() and rest >= min(w["low"] for w in windows[i]):
                    going.append(i)
                    continue
                fits = ((self.labels == labels[i]) == same_label) & (self.ids != ids[i])
                found[i] = []
                for window in windows[i]:
                    rows = np.flatnonzero(
                        fits & (scores[i] >= window["low"]) & (scores[i] <= window["high"])
                    )
                    if len(rows) > k:
                        kth = np.partition(scores[i, rows], len(rows) - k)[len(rows) - k]
                        rows = rows[scores[i, rows] >= kth]
                    rows = rows[np.lexsort((self.ids[rows], -scores[i, rows]))[:k]]
                    worst = scores[i, rows[-1]] if len(rows) == k else ANY_SCORE[0]
                    if rest >= max(worst, window["low"]):
                        going.append(i)
                        break
                    found[i] += [
                        (int(ids[i]), window["place"], int(self.ids[row]), int(scores[i, row]))
                        for row in rows
                    ]
            active = np.array(going, np.int64)
            depth *= 4
        return [row for rows in found.values() for row in rows], int(seen.sum())


def _searcher(same_label: bool, k: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(anchors):
            dims = key[2].as_py()
            shard = Shard(rows, dims)
            ids, labels, vectors = _columns(anchors, dims)
            windows = anchors["windows"].to_pylist()
            for at in range(0, len(ids), TOGETHER):
                part = slice(at, at + TOGETHER)
                found += shard.search(
                    ids[part], labels[part], vectors[part], windows[part], same_label, k
                )[0]
        columns = zip(*found) if found else [[]] * 4
        names = ["anchor_id", "place", "id", "score"]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names, columns)})

    return run


def best_in_windows(
    rows: DataFrame, anchors: DataFrame, same_label: bool, k: int, n_rows: int, n_anchors: int
) -> DataFrame:
    """The first k of `rows` in each score window of each anchor: anchor_id, place, id, score, rank.

    Both have id, label and vector; anchors also have `windows`, an array of (place, low, high).
    Higher scores come first, and smaller ids of equal ones. Every shard of rows meets every block
    of anchors; rows of other dimensions never meet."""
    shards, blocks = -(-n_rows // SHARD_ROWS), -(-n_anchors // BLOCK_ANCHORS)
    spread = lambda name, parts: F.explode(F.sequence(F.lit(0), F.lit(max(parts, 1) - 1))).alias(name)
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))).cast("int")
    dims = F.size("vector").alias("dims")
    rows = rows.select("*", dims, part(shards).alias("shard"), spread("block", blocks))
    anchors = anchors.select("*", dims, part(blocks).alias("block"), spread("shard", shards))
    tasks = max(shards * blocks, 1)
    found = (
        rows.repartition(tasks, *_KEY).groupBy(*_KEY)
        .cogroup(anchors.repartition(tasks, *_KEY).groupBy(*_KEY))
        .applyInArrow(_searcher(same_label, k), _FOUND)
    )
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """Hard negatives of each anchor and each of its best `positives`.

    A row's score is its inner product with the anchor, both in whole units. An anchor's positives
    are the highest-scoring other rows of its label. A positive's hard negatives are the
    highest-scoring rows of other labels that reach `least_percent` of its score and do not exceed
    it; a positive with a score below zero has none. Ties go to the smaller id.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Rows
    without an id, a label or a finite vector take no part. Of several rows with one id, the least
    by label and vector counts. Other columns are not read.
    """
    vectors = whole_vectors(rows, vec_id, vector, label)
    chosen = whole_vectors(rows.filter(is_anchor), vec_id, vector, label)
    chosen = chosen.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    vectors = materialize(vectors, "negatives_vectors")
    anchors = materialize(chosen.select("id", "row.label", "row.vector"), "negatives_anchors")
    counts = vectors.count(), anchors.count()
    low, high = ANY_SCORE
    everything = F.expr(f"array(named_struct('place', 0L, 'low', {low}L, 'high', {high}L))")
    close = best_in_windows(anchors=anchors.withColumn("windows", everything), rows=vectors,
                            same_label=True, k=positives, n_rows=counts[0], n_anchors=counts[1])
    close = materialize(close, "negatives_positives")
    least = F.expr(f"({least_percent} * score + 99) div 100").alias("low")
    window = F.struct(F.col("id").alias("place"), least, F.col("score").alias("high"))
    windows = close.filter("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(window).alias("windows")
    )
    found = best_in_windows(vectors, anchors.join(windows, "id"), False, negatives, *counts)
    found = found.withColumnsRenamed(
        {"place": "positive_id", "id": "negative_id", "score": "negative_score"}
    )
    scores = close.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
