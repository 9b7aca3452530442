"""The site's navigation graph as internal referrers reveal it, with PageRank and
connected components computed by iterating DataFrame joins.

Nodes are paths; an edge u -> v with weight w counts the kept requests for v whose
referrer is the site's origin followed by u. Each PageRank iteration joins the edge
table (cached, hash-partitioned by source and part) with the current node values; values and
component edge lists are checkpointed to the session's checkpoint folder every round,
so the lineage stays one step long and a lost executor costs one step, not the whole
computation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import cleaning

ORIGIN = L.SITE_ORIGIN
#: How many out-edges of one page stand together in a task's partition.
EDGES_AT_ONCE = 100_000


def referrer_edges(lines: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Weighted edges ``src, dst, weight`` between paths, from kept lines whose
    referrer is ``origin`` followed by '/'."""
    kept = cleaning.kept_lines(lines).where(F.col("referrer").startswith(origin + "/"))
    edges = kept.select(
        F.expr(f"substring(referrer, {len(origin) + 1})").alias("src"),
        L.request_path(F.col("request")).alias("dst"),
    )
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every edge end, once: column ``node``."""
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 5000
) -> DataFrame:
    """PageRank of every node (``path, rank``): the fixed point of
    r(v) = (1 - a)/N + a * (sum_u r(u) w(u,v)/W(u) + sum_{u without out-edges} r(u)/N),
    by power iteration until the L1 change is below ``tol``. Ranks that have not settled
    after ``max_iter`` rounds raise an error.

    The edges of a page with more than ``EDGES_AT_ONCE`` of them are dealt into parts, and
    its rank is sent to each part. ``parts`` is null for pages without out-edges."""
    spark = edges.sparkSession
    parts = F.ceil(F.count(F.lit(1)) / EDGES_AT_ONCE).cast("int").alias("parts")
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"), parts).checkpoint()
    trans = (
        edges.join(out, "src")
        .select("src", F.pmod(F.xxhash64("dst"), "parts").cast("int").alias("part"), "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
        .repartition("src", "part")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    nodes = graph_nodes(edges).join(out.select(F.col("src").alias("node"), "parts"), "node", "left").checkpoint()
    n = nodes.count()
    if n == 0:
        trans.unpersist()
        return spark.createDataFrame([], "path STRING, rank DOUBLE")
    a = float(damping)
    ranks = nodes.withColumn("r", F.lit(1.0 / n)).checkpoint()
    dangling_mass = ranks.where("parts is null").agg(F.sum("r")).collect()[0][0] or 0.0
    for _ in range(max_iter):
        sent = ranks.select(F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "r")
        contrib = (
            trans.join(sent, ["src", "part"])
            .groupBy("dst")
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        base = (1.0 - a) / n + a * dangling_mass / n
        new = F.lit(base) + F.lit(a) * F.coalesce("c", F.lit(0.0))
        ranks = (
            ranks.join(contrib, ranks.node == contrib.dst, "left")
            .select("node", "parts", new.alias("r"), F.abs(new - F.col("r")).alias("change"))
            .checkpoint()
        )
        stats = ranks.agg(F.sum("change").alias("delta"), F.sum(F.when(F.col("parts").isNull(), F.col("r"))).alias("dm")).collect()[0]
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        trans.unpersist()
        raise RuntimeError(f"ranks still change by {stats['delta']:.3g} after {max_iter} rounds")
    trans.unpersist()
    return ranks.select(F.col("node").alias("path"), F.col("r").alias("rank"))


def _undirected(pairs: DataFrame) -> DataFrame:
    """Distinct undirected edges ``a < b`` (self-loops dropped)."""
    return (
        pairs.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    d = _both_ways(edges)
    smallest = d.groupBy("u").agg(F.least(F.min("v"), F.min("u")).alias("m")).checkpoint()
    return _undirected(d.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them. An edge ``a < b``
    makes a the smaller neighbour of b."""
    smallest = edges.groupBy("b").agg(F.min("a").alias("m")).checkpoint()
    spokes = edges.join(smallest, "b").select("a", F.col("m").alias("b"))
    return _undirected(spokes.union(smallest.select(F.col("b").alias("a"), F.col("m").alias("b"))))


def _signature(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes: equal for equal edge sets."""
    h = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).collect()[0])


def connected_components(edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Connected components of the undirected graph (``path, component, size``); a
    component is named by its smallest node (strings in code-point order).

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every
    component into a star around its smallest node in O(log^2 n) rounds, however long
    its paths; each round is a few aggregations and joins over the edge list. The
    centre of a large component is a join key of nearly all its edges. The smallest
    neighbours are therefore checkpointed before each join, so both sides reach it by
    a plain shuffle and adaptive execution can split the centre's edges over tasks.
    ``max_iter`` guards against a runaway loop: reaching it raises rather than
    returning an unsettled labelling.
    """
    current = _undirected(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    before = _signature(current)
    for _ in range(max_iter):
        if not before[0]:
            break
        current = _small_star(_large_star(current)).checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"component stars still changing after {max_iter} rounds")
    nodes = graph_nodes(edges)
    labels = nodes.join(current, nodes.node == current.b, "left").select(
        "node", F.coalesce("a", "node").alias("label")
    ).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "label").select(
        F.col("node").alias("path"), F.col("label").alias("component"), F.col("size").cast("long").alias("size")
    )
