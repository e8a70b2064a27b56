"""Exact nearest vectors by inner product, aggregated from sorted lists.

Each component of the vectors is a sorted list. A query reads its lists from
the end that raises its score and never looks a vector up out of turn. After
each stretch of reading, what has been seen of a vector bounds its score from
below, and the last value read from every unfinished list bounds it from
above. Vectors whose upper bound is under the k-th best lower bound are out.
Once few are left, the lists are read on for these alone, which completes their
scores.

Queries that are handled together share each reading of the lists: it is laid
out once, and one product gives the bounds of them all.

Vectors and queries are dealt into blocks, so each task holds a bounded part of
both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
TOGETHER = 32  # queries that share each reading of the lists
FEW = 16  # vectors left for each wanted one at which the bounds need no further look
FIRST_READ = 64  # entries of every list in the first stretch; each stretch takes four times what was read


class SortedLists:
    """One list of (vector, value) for each component, in ascending order of values."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.sort(vectors, axis=0).T.copy()

    def read(self, depth: int, top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
        """Values by list and vector after ``depth`` entries of every list, read from its top, then from its bottom.

        ``top`` and ``bottom`` hold for each list what stands for the values not read yet.
        """
        n_lists, n = self.order.shape
        known = np.repeat(np.concatenate([top, bottom])[:, None], n, axis=1)
        np.put_along_axis(known[:n_lists], self.order[:, n - depth :], self.values[:, n - depth :], axis=1)
        np.put_along_axis(known[n_lists:], self.order[:, :depth], self.values[:, :depth], axis=1)
        return known

    def best_of_each(self, queries: np.ndarray, k: int, depth: int = FIRST_READ) -> list[tuple[np.ndarray, np.ndarray, int]]:
        """As :meth:`best` for several queries, which share each reading of the lists; the first goes to ``depth``."""
        n = self.order.shape[1]
        lowest, highest = self.values[:, 0], self.values[:, -1]
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])  # for lists read from the top, from the bottom
        left, waiting = {}, np.arange(len(queries))
        while depth < n and len(waiting):
            low = weights[waiting] @ self.read(depth, lowest, highest)
            low.partition(max(0, n - k), axis=1)
            enough = low[:, max(0, n - k), None].copy()
            del low
            possible = weights[waiting] @ self.read(depth, self.values[:, n - depth], self.values[:, depth - 1]) >= enough
            few = possible.sum(axis=1) <= FEW * k
            left |= {q: (np.flatnonzero(row), depth) for q, row in zip(waiting[few], possible[few])}
            waiting, depth = waiting[~few], 4 * depth
        # read on to the end, which completes the scores of the vectors that are left
        whole = self.read(n, lowest, highest)[: len(self.order)]
        found = {q: (places, queries[q] @ whole[:, places], read) for q, (places, read) in left.items()}
        for q, scores in zip(waiting, queries[waiting] @ whole):
            places = np.flatnonzero(scores >= np.partition(scores, max(0, n - k))[max(0, n - k)])
            found[q] = places, scores[places], n
        return [found[q] for q in range(len(queries))]

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Vectors that hold the ``k`` best of a query, ties included, with their scores.

        Also returns how many entries of each list were read before the bounds settled it.
        """
        return self.best_of_each(query[None], k)[0]


def top_matches(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    that picks the queries among them. Components are scaled and rounded down
    to whole numbers first, so scores are exact up to 2**53. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank
    by ``vec_id``, and a query never matches its own id. Vectors that are null
    or hold a null or non-finite component take no part, and vectors of
    different lengths are not compared. Of rows that repeat a ``vec_id`` the
    one with the smallest components counts.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("values"),
        F.coalesce(F.expr(is_query), F.lit(False)).alias("asks"),
    ).where(F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = usable.groupBy("vec_id").agg(F.min("values").alias("values"), F.max("asks").alias("asks"))
    size = usable.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = size["all"] // BLOCK_VECTORS + 1, size["asking"] // BLOCK_QUERIES + 1
    own = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    stored = usable.withColumns({"asks": F.lit(False), "block": F.pmod(own, F.lit(blocks)), "query_block": every(query_blocks)})
    asked = usable.where("asks").withColumns({"block": every(blocks), "query_block": F.pmod(own, F.lit(query_blocks))})

    def match(table: pa.Table) -> pa.Table:
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy()
        values = np.floor(scale * table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1))
        found = []
        queries, query_ids, kept, kept_ids = values[asks], ids[asks], values[~asks], ids[~asks]
        lists = SortedLists(kept)
        depth = FIRST_READ
        for start in range(0, len(queries) if len(kept) else 0, TOGETHER):
            # one more than wanted, as the query may be among them
            matches = lists.best_of_each(queries[start : start + TOGETHER], k + 1, depth)
            # the next queries begin shortly before the depth that these needed
            depth = max(FIRST_READ, min(read for *_, read in matches) // 4)
            for query_id, (places, scores, _) in zip(query_ids[start:], matches):
                pairs = np.stack([np.full(len(places), query_id), kept_ids[places], scores.astype(np.int64)])
                pairs = pairs[:, pairs[1] != query_id]
                found.append(pairs[:, np.lexsort((pairs[1], -pairs[2]))[:k]])
        columns = np.concatenate([np.empty((3, 0), np.int64), *found], axis=1)
        return pa.table([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        stored.unionByName(asked)
        .groupBy("block", "query_block", F.size("values"))
        .applyInArrow(match, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
