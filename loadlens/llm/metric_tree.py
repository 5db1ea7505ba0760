"""Exact search for the largest inner products with M-trees.

Vectors are dealt into shards of bounded size and every query visits every shard, in batches. A shard
builds an M-tree: pages of entries around a pivot, each page with a covering radius and each entry
with its distance to the pivot. Since ``2 q.p = |q|^2 + |p|^2 - d(q, p)^2``, a lower bound on the
distance and the largest norm in a page bound its inner products from above. Pages are visited best
bound first, and the triangle inequality on stored distances spares most computations in a page
that cannot matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from loadlens.session import ship_package

NEIGHBOURS = 5
PAGE = 128
_SHARD_VECTORS = 1 << 14


@dataclass
class Page:
    """An M-tree node. ``pages`` is empty for a leaf, whose entries are vectors."""

    rows: np.ndarray  # entry's vector: the member itself, or the pivot of a child page
    to_pivot: np.ndarray  # entry's distance to this page's pivot
    radius: np.ndarray  # entry's covering radius, 0 for vectors
    norm: np.ndarray  # largest squared norm below the entry
    pages: list["Page"]


class MTree:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.norms = (vectors * vectors).sum(axis=1)
        self.top = self._page(np.arange(len(vectors)), 0) if len(vectors) else None

    def _distances(self, rows: np.ndarray, pivot: int) -> np.ndarray:
        return np.sqrt(((self.vectors[rows] - self.vectors[pivot]) ** 2).sum(axis=1))

    def _page(self, rows: np.ndarray, pivot: int) -> Page:
        if len(rows) <= PAGE:
            return Page(rows, self._distances(rows, pivot), np.zeros(len(rows)), self.norms[rows], [])
        pivots = rows[np.linspace(0, len(rows) - 1, min(PAGE, -(-len(rows) // PAGE) + 1)).astype(int)]
        square = self.norms[rows][:, None] + self.norms[pivots] - 2 * self.vectors[rows] @ self.vectors[pivots].T
        nearest = square.argmin(axis=1)
        if np.bincount(nearest).max() == len(rows):  # equal vectors: any cut is as good
            nearest = np.arange(len(rows)) * len(pivots) // len(rows)
        used = np.unique(nearest)
        members = [rows[nearest == k] for k in used]
        pivots = pivots[used]
        return Page(pivots, self._distances(pivots, pivot),
                    np.array([self._distances(part, at).max() for part, at in zip(members, pivots)]),
                    np.array([self.norms[part].max() for part in members]),
                    [self._page(part, at) for part, at in zip(members, pivots)])

    def search(self, query: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[float, int]]:
        """The k best (inner product, id), best first, ties to the smaller id, without id ``own``."""
        if self.top is None:
            return []
        norm = float(query @ query)
        best: list[tuple[float, int]] = []  # heap of (product, -id): the worst on top
        queue = [(-np.inf, 0, self.top, float(np.sqrt(((query - self.vectors[0]) ** 2).sum())))]
        count = 1
        while queue:
            bound, _, page, to_pivot = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else -np.inf
            if -bound < least:
                break
            gap = np.maximum(np.abs(to_pivot - page.to_pivot) - page.radius, 0)
            hope = (norm + page.norm - gap * gap) / 2
            entries = np.flatnonzero(hope + 1e-6 * (1 + np.abs(hope)) >= least)
            products = self.vectors[page.rows[entries]] @ query
            if not page.pages:
                rows = page.rows[entries]
                near = np.flatnonzero((products >= least) & (ids[rows] != own))
                for at in near[np.lexsort((ids[rows[near]], -products[near]))[:k]]:
                    item = float(products[at]), -int(ids[rows[at]])
                    if len(best) < k:
                        heapq.heappush(best, item)
                    elif item > best[0]:
                        heapq.heapreplace(best, item)
                continue
            distance = np.sqrt(np.maximum(norm + self.norms[page.rows[entries]] - 2 * products, 0))
            gap = np.maximum(distance - page.radius[entries] - 1e-6 * (1 + distance), 0)
            hope = (norm + page.norm[entries] - gap * gap) / 2
            hope += 1e-6 * (1 + np.abs(hope))
            for at in np.flatnonzero(hope >= least):
                heapq.heappush(queue, (-float(hope[at]), count, page.pages[entries[at]], float(distance[at])))
                count += 1
        return [(product, -number) for product, number in sorted(best, reverse=True)]


def whole_steps(vector: str, steps: int = 256) -> Column:
    """Components as whole numbers, floor(steps * x); null if any is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector[:width]
    return out


def search_shards(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The k best vectors of its shard for each query, batch by batch: query_id, vec_id and score.

    Rows have shard, asks (whether it is a query), vec_id and vector, and come by shard, queries last. Only
    one shard's vectors and one batch of queries are held at a time.
    """
    shard, members, tree = None, [], None
    for batch in batches:
        rows = []
        for number, part in batch.groupby("shard"):
            if number != shard:
                shard, members, tree = number, [], None
            asks = part["asks"].to_numpy(dtype=bool)
            if not asks.all():
                members.append(part.loc[~asks, ["vec_id", "vector"]])
            if not (asks.any() and members):
                continue
            if tree is None:
                held = pd.concat(members)
                width, ids = max(map(len, held["vector"])), held["vec_id"].to_numpy()
                tree = MTree(_matrix(held["vector"], width))
            # What a query has beyond the longest vector meets only zeros.
            for query_id, query in zip(part.loc[asks, "vec_id"], _matrix(part.loc[asks, "vector"], width)):
                rows += [(query_id, vec_id, int(score)) for score, vec_id in tree.search(query, ids, query_id, k)]
        yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k vectors with the largest inner product for each query, its own id left out.

    Both tables have ``vec_id`` (BIGINT, unique) and ``vector`` (whole numbers as array<double>); rows
    with a null id or vector take no part. Returns query_id, rank (from 1), vec_id and score; ties go to the
    smaller id. A shorter vector counts as filled up with zeros. Products are exact below 2^53.
    """
    ship_package(vectors.sparkSession)
    vectors, queries = (table.dropna(subset=["vec_id", "vector"]) for table in (vectors, queries))
    shards = vectors.count() // _SHARD_VECTORS + 1
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"),
                           "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")).alias("shard"),
                           F.lit(True).alias("asks"), "vec_id", "vector")

    found = (dealt.unionByName(asked).repartition("shard").sortWithinPartitions("shard", "asks")
             .mapInPandas(lambda batches: search_shards(batches, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar vectors for every fiftieth one."""
    vectors = (spark.read.parquet(f"{tables_dir}/embeddings.parquet")
               .select("vec_id", whole_steps("embedding").alias("vector")))
    return largest_products(vectors, vectors.filter("vec_id % 50 = 0"))
