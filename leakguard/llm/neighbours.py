"""Approximate nearest neighbours by collision counting over sorted projections.

Every vector is projected on a few dozen random lines, each line kept as one
sorted array. For a query, a window around its own projection is opened on each
line and widened step by step, which is what rehashing with larger buckets
would do. A vector that falls into enough windows is verified with its true
distance. The search ends when enough neighbours lie within the radius that the
windows stand for.

The table is cut into blocks, each with its own index, and the queries meet
every block; a block's best are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
#: Half width of a window, in radii, and the chance that a vector at that radius falls into it.
HALF_WIDTH = 1.5
HIT = 0.8664
WIDEN = 1.25
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def usable(vector: Column) -> Column:
    """Vectors with finite numbers only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class ProjectionIndex:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 17):
        self.vectors = vectors
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], LINES))
        places = (vectors @ self.lines).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        spread = HIT * LINES - 2 * np.sqrt(LINES * HIT * (1 - HIT))
        self.threshold = int(np.floor(spread))
        self.start = float(np.median(self.places[:, -1] - self.places[:, 0])) / 16 or 1.0

    def search(self, queries: np.ndarray, skip: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and distances of the nearest found for each query, ``k`` or more, without place ``skip`` (-1: none)."""
        n, asked = len(self.vectors), len(queries)
        own = queries @ self.lines
        low = np.stack([np.searchsorted(p, x) for p, x in zip(self.places, own.T)], 1)
        high = low.copy()
        hits, known = np.zeros((asked, n), np.uint8), np.zeros((asked, n), bool)
        known[np.flatnonzero(skip >= 0), skip[skip >= 0]] = True
        found = [(np.zeros(0, np.int64), np.zeros(0))] * asked
        wanted, radius = np.minimum(k, n - (skip >= 0)), self.start
        active = np.flatnonzero(wanted > 0)
        while len(active):
            reach = HALF_WIDTH * radius
            wider = [(np.searchsorted(p, x - reach), np.searchsorted(p, x + reach, "right")) for p, x in zip(self.places, own[active].T)]
            left, right = (np.stack(x, 1) for x in zip(*wider))
            still = []
            for q, a, b in zip(active, left, right):
                own_hits = hits[q]
                for order, a0, a1, b0, b1 in zip(self.order, a.tolist(), low[q].tolist(), high[q].tolist(), b.tolist()):
                    own_hits[order[a0:a1]] += 1
                    own_hits[order[b0:b1]] += 1
                low[q], high[q] = a, b
                new = np.flatnonzero((own_hits >= self.threshold) & ~known[q])
                known[q, new] = True
                places = np.r_[found[q][0], new]
                distances = np.r_[found[q][1], np.sqrt(((self.vectors[new] - queries[q]) ** 2).sum(1))]
                found[q] = places, distances
                enough = np.count_nonzero(distances <= radius) >= wanted[q]
                if not enough and not known[q].all():
                    still.append(q)
            active, radius = np.array(still, np.int64), radius * WIDEN
        return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` that the search finds for each row of ``queries``, without its own id.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``, the exact
    Euclidean distance in double precision; equal distances go to the smaller
    id. Both tables need a non-null integer ``key``. Vectors that are null,
    empty, all zero or hold null or non-finite numbers take no part, and
    vectors meet only those of their own length. Rows repeated under one id
    count once. With fewer than ``k`` candidates, all are returned.
    """

    def ready(table: DataFrame) -> DataFrame:
        own = table.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return own.filter(usable(F.col("v"))).withColumn("length", F.size("v"))

    base, asked = ready(vectors), ready(queries)
    blocks, groups = max(1, -(-base.count() // BLOCK_VECTORS)), max(1, -(-asked.count() // BLOCK_QUERIES))

    def spread(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    base = base.withColumn("block", F.pmod(F.hash("id"), F.lit(blocks))).withColumn("asked", spread(groups))
    asked = asked.withColumn("asked", F.pmod(F.hash("id"), F.lit(groups))).withColumn("block", spread(blocks))

    def search(table: pa.Table, queries: pa.Table) -> pa.Table:
        def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids, first = np.unique(rows["id"].to_numpy(), return_index=True)
            flat = rows["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return ids, flat.reshape(len(rows), -1)[first]

        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
        if table.num_rows and queries.num_rows:
            ids, own = matrix(table)
            index = ProjectionIndex(own)
            names, values = matrix(queries)
            at = np.minimum(np.searchsorted(ids, names), len(ids) - 1)
            for query, (found, distance) in zip(names, index.search(values, np.where(ids[at] == names, at, -1), k)):
                best = np.lexsort((ids[found], distance))[:k]
                for column, part in zip(out, (np.full(len(best), query), ids[found[best]], distance[best])):
                    column.append(part)
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["query_id", "id", "score"])

    keys = ["length", "block", "asked"]
    found = asked.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(
        lambda queries, table: search(table, queries), "query_id long, id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
