"""Approximate nearest neighbours by Euclidean distance, with an adaptive dimension scan.

Vectors are dealt into lists around centroids, and a query looks into the lists nearest to
it. All vectors are turned by one random rotation, after which any few coordinates are a
fair sample of a distance. A list is scanned in blocks of columns: after each block a
hypothesis test compares the distance so far, scaled up to all dimensions, with the
query's bound, and drops candidates that are significantly too far. The few survivors get
their exact distance from the original vectors. The bound is the distance to the query's
k-th nearest vector in a fixed sample, so it is known before the scan begins. Those k
vectors are candidates themselves: they may lie in lists the query never looks into, and
without them it could end with fewer than k neighbours.

Centroids are fitted to that sample, of at most ``SAMPLE`` vectors; every vector is
indexed. Where vectors hardly cluster, neighbours are spread over many lists, so a query
looks into a fixed share of them rather than a fixed number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmetrics.llm.common import saved

SAMPLE = 20_000
LIST_SIZE, MOST_LISTS = 1000, 1024
PROBED_SHARE, LEAST_PROBES = 0.7, 10
#: About so many vectors of a list, and so many queries, meet in one task at most.
SCAN_ROWS = 20_000
COLUMNS = 16
#: Strictness of the test: larger keeps more candidates. 2.1 errs once in a thousand.
EPSILON = 2.1


@dataclass
class VectorIndex:
    """What every task needs: the sample, the centroids and the rotation."""

    ids: np.ndarray
    sample: np.ndarray
    centroids: np.ndarray
    rotation: np.ndarray
    k: int

    def lists_by_distance(self, x: np.ndarray) -> np.ndarray:
        return _squared_distances(x, self.centroids)

    def in_sample(self, ids: np.ndarray, x: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
        """For each query the squared distance to its k-th nearest vector in the sample, with
        room for rounding, and the ids and distances of these k vectors."""
        far = _squared_distances(x, self.sample)
        far[ids[:, None] == self.ids[None, :]] = np.inf
        bounds = np.full(len(x), np.inf)
        if far.shape[1] >= self.k:
            bounds = np.partition(far, self.k - 1, axis=1)[:, self.k - 1] * (1 + 1e-6) + 1e-9
        near = far <= bounds[:, None]
        return [(bounds[i], *closest(self.ids[near[i]], self.sample[near[i]], ids[i], x[i], self.k)) for i in range(len(x))]


def closest(ids: np.ndarray, x: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` vectors nearest to a query, itself left out."""
    x, ids = x[ids != query_id], ids[ids != query_id]
    score = np.sqrt(((x - query) ** 2).sum(axis=1))
    best = np.lexsort((ids, score))[:k]
    return ids[best], score[best]


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ y.T + (y * y).sum(axis=1), 0)


def build_index(vectors: DataFrame, k: int) -> VectorIndex | None:
    """Fit centroids to a sample that a hash of the ids picks; None without vectors."""
    n = vectors.count()
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not rows:
        return None
    ids, sample = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float)
    rng = np.random.default_rng(0)
    lists = min(max(n // LIST_SIZE, 1), MOST_LISTS, len(sample))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        own = _squared_distances(sample, centroids).argmin(axis=1)
        size = np.bincount(own, minlength=lists)
        sums = np.stack([np.bincount(own, column, lists) for column in sample.T], axis=1)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    return VectorIndex(ids, sample, centroids, rotation, k)


def scan_list(x: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Positions of the rotated vectors ``x`` that the test never finds too far."""
    near, partial, dims = np.arange(len(x)), np.zeros(len(x)), x.shape[1]
    for at in range(0, dims, COLUMNS):
        block = x[near, at : at + COLUMNS] - query[at : at + COLUMNS]
        partial = partial[:] + (block * block).sum(axis=1)
        seen = min(at + COLUMNS, dims)
        slack = (1 + EPSILON / np.sqrt(seen)) ** 2 if seen < dims else 1.0 + 1e-6
        keep = partial * dims / seen <= bound * slack
        near, partial = near[keep], partial[keep]
    return near


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def deal(placed: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The vectors (``vec_id, embedding, list``) and the queries (``query_id, asked, bound,
    lists``) in groups by ``list, part, block``. Each vector meets every query that looks into
    its list once: vectors are dealt into parts, queries into blocks."""
    blocks = max(int(np.ceil(asked.count() / SCAN_ROWS)), 1)
    parts = saved(placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / SCAN_ROWS).cast("int").alias("parts")), "vector-parts")
    part, block = F.pmod(F.xxhash64("vec_id"), "parts").cast("int"), F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    items = placed.join(parts, "list").select("list", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding")
    queries = (
        asked.select("query_id", "asked", "bound", F.explode("lists").alias("list"))
        .join(parts, "list")
        .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), block.alias("block"), "query_id", "asked", "bound")
    )
    return items, queries


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each row of
    ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` marks, itself left out.

    ``score`` is the exact Euclidean distance in double precision; ties go to the smaller
    vec_id. Null, zero and non-finite vectors, null ids and vectors of another than the
    most frequent length take no part. An empty table gives an empty result."""
    spark = vectors.sparkSession
    good = vectors.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usual = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").head()
    good = good.where(F.size("embedding") == (usual["length"] if usual else 0))
    index = build_index(good, k)
    out = "query_id long, vec_id long, score double"
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = spark.sparkContext.broadcast(index)
    probes = max(LEAST_PROBES, int(np.ceil(PROBED_SHARE * len(index.centroids))))

    @F.pandas_udf("int")
    def own_list(x: pd.Series) -> pd.Series:
        return pd.Series(shared.value.lists_by_distance(np.stack(x)).argmin(axis=1) if len(x) else [], dtype="int32")

    @F.pandas_udf("struct<lists: array<int>, bound: double, ids: array<long>, scores: array<double>>")
    def probed(ids: pd.Series, x: pd.Series) -> pd.DataFrame:
        lists, known = [], []
        for at in range(0, len(x), 500):
            part = np.stack(x.iloc[at : at + 500])
            lists += list(np.argsort(shared.value.lists_by_distance(part), axis=1)[:, :probes].astype(np.int32))
            known += shared.value.in_sample(ids.iloc[at : at + 500].to_numpy(), part)
        return pd.DataFrame({"lists": lists, "bound": [b for b, _, _ in known], "ids": [i for _, i, _ in known], "scores": [s for _, _, s in known]})

    placed = saved(good.withColumn("list", own_list("embedding")), "vector-lists")
    asked = placed.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"), probed("vec_id", "embedding").alias("to"))
    asked = saved(asked.select("query_id", "asked", "to.*"), "vector-queries")
    items, queries = deal(placed, asked)

    def search(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], float)})]
        if len(items) and len(queries):
            x, ids, asked = np.stack(items["embedding"]), items["vec_id"].to_numpy(), np.stack(queries["asked"])
            turned, turned_queries = x @ shared.value.rotation, asked @ shared.value.rotation
            for i, (query_id, bound) in enumerate(zip(queries["query_id"], queries["bound"], strict=True)):
                near = scan_list(turned, turned_queries[i], bound)
                near_ids, score = closest(ids[near], x[near], query_id, asked[i], k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near_ids, "score": score}))
        return pd.concat(found, ignore_index=True)

    hits = items.groupBy("list", "part", "block").cogroup(queries.groupBy("list", "part", "block")).applyInPandas(search, out)
    known = asked.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit")).select("query_id", F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score"))
    hits = hits.unionByName(known).groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
