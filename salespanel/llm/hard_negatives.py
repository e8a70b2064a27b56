"""Hard negatives: vectors of another label that score almost as high as a positive.

Candidates are found by the threshold algorithm. Every component of the
vectors is a sorted list. For an anchor each list is read from the end that
raises its score, as the sign of the anchor's component tells. A candidate met
for the first time has its whole score computed at once. What stands at the
reading positions bounds the score of everything unread, and reading stops
once that threshold is strictly below the last score each window still needs.

Vectors and anchors are dealt into blocks, so every task holds a bounded part
of both; the best of all blocks are ranked together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salespanel.llm.saved import saved

BLOCK_VECTORS = 8192
BLOCK_ANCHORS = 1024
#: entries read of every list before the first look at the threshold; doubled each time
FIRST_READ = 32


class SortedLists:
    """Vectors of whole numbers with a sorted list for each component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.labels, self.values = ids[by_id], labels[by_id], values[by_id]
        self.order = np.argsort(self.values, axis=0).T.copy()
        self.sorted = np.sort(self.values, axis=0).T.copy()

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], k: int) -> tuple[list[np.ndarray], int]:
        """For each window ``(low, high)`` the places of the ``k`` best allowed vectors that score within it.

        Ties go to the smaller id. Also returns how many entries of each list were read.
        """
        n = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores = np.full(n, -np.inf)
        met = np.zeros(n, bool)
        read, depth = 0, min(FIRST_READ, n) if len(up) + len(down) else n
        while True:
            new = np.zeros(n, bool)
            new[self.order[up, n - depth : n - read]] = True
            new[self.order[down, read:depth]] = True
            if depth == n:
                new[:] = True
            new = np.flatnonzero(new & ~met & allowed)
            met[new] = True
            scores[new] = self.values[new] @ anchor
            threshold = anchor[up] @ self.sorted[up, n - depth] + anchor[down] @ self.sorted[down, depth - 1]
            found, needed = [], []
            for low, high in windows:
                within = np.flatnonzero((scores >= low) & (scores <= high) & met)
                if len(within) > k:
                    least = np.partition(scores[within], len(within) - k)[len(within) - k]
                    within = within[scores[within] >= least]
                within = within[np.lexsort((within, -scores[within]))][:k]  # places are in the order of ids
                found.append(within)
                needed.append(scores[within[-1]] if len(within) == k else low)
            if depth == n or threshold < min(needed):
                return found, depth
            read, depth = depth, min(2 * depth, n)


def _search(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors of the same or of other labels in every window of every anchor.

    ``anchors`` are vectors with ``windows``, an array of (low, high, of).
    Returns ``anchor_id``, ``of``, ``vec_id``, ``score`` and ``rank``.
    """
    blocks, anchor_blocks = vectors.count() // BLOCK_VECTORS + 1, anchors.count() // BLOCK_ANCHORS + 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)), other: every})

    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    stored = dealt(vectors.withColumn("windows", none), "block", blocks, "anchor_block", anchor_blocks)
    asked = dealt(anchors, "anchor_block", anchor_blocks, "block", blocks)

    def search(table: pa.Table) -> pa.Table:
        ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        is_anchor = table["windows"].is_valid().to_numpy()
        lists = SortedLists(ids[~is_anchor], labels[~is_anchor], values[~is_anchor])
        rows: list[tuple[int, int, int, int]] = []
        asking = np.flatnonzero(is_anchor) if len(lists.ids) else []
        for at, windows in zip(asking, table["windows"].filter(pa.array(is_anchor)).to_pylist()):
            allowed = ((lists.labels == labels[at]) == same_label) & (lists.ids != ids[at])
            found, _ = lists.best(values[at], allowed, [(w["low"], w["high"]) for w in windows], k)
            for window, places in zip(windows, found):
                scores = (lists.values[places] @ values[at]).astype(np.int64).tolist()
                rows += [(int(ids[at]), window["of"], i, s) for i, s in zip(lists.ids[places].tolist(), scores)]
        columns = [*zip(*rows)] or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "of", "vec_id", "score"])

    best = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "vec_id")
    return (
        stored.unionByName(asked)
        .groupBy("block", "anchor_block", F.size("values"))
        .applyInArrow(search, "anchor_id long, of long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
    )


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the best vectors of other labels just below it.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition that picks the anchors among them. Components are scaled and
    rounded down to whole numbers, so inner products are exact up to 2**53. A
    positive is one of the ``positives`` best other vectors of the anchor's
    label. Its negatives are the best ``negatives`` of other labels that score
    at most as high and at least ``least_percent`` percent of it. Higher scores
    come first, ties by ``vec_id``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    Vectors without a label, or null, or with a null or non-finite component
    take no part. Of rows that repeat a ``vec_id`` the smallest by label and
    components counts. Vectors of different lengths are not compared.
    """
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    chosen = F.coalesce(F.expr(is_anchor), F.lit(False))
    usable = (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), chosen.alias("asks"),
                       F.col("embedding").cast("array<double>").alias("values"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "values", "asks")).alias("row"))
        .select("vec_id", "row.label", F.transform("row.values", lambda x: F.floor(x * scale).cast("double")).alias("values"), "row.asks")
    )
    usable = saved(usable)
    stored, anchors = usable.drop("asks"), usable.where("asks").drop("asks")

    def window(low, high, of):
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"), of.cast("long").alias("of"))

    anything = F.array(window(F.lit(float("-inf")), F.lit(float("inf")), F.lit(0)))
    best = saved(_search(stored, anchors.withColumn("windows", anything), True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    least = F.ceil(F.col("positive_score") * least_percent / 100)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(window(least, F.col("positive_score"), F.col("positive_id"))).alias("windows"))
    found = _search(stored, anchors.join(windows, "vec_id"), False, negatives)
    return found.withColumnRenamed("of", "positive_id").join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
