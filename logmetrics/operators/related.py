"""Pages that the same clients view, as a shop shows them beside a product.

Most clients view a few pages, and their pairs are counted directly. The pairs of a crawler
that views nearly every page would be nearly all pairs there are. Such wide clients are kept
as a set for each page instead, and two pages share as many of them as their sets do. Pages
with equal sets, like all those that one crawler alone has viewed, are compared only once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sets of clients on each side of a comparison, and clients compared at a time.
BLOCK, SLICE = 2048, 4096


def _closest_sets(sets: DataFrame, most: int) -> DataFrame:
    """``clients, pages, shared``: for each set the ``most`` sets, itself included, that share
    most clients with it. Sets are compared block by block, and only the closest leave a task."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"clients": [], "pages": [], "shared": []})
        members = [*left["clients"], *right["clients"]]
        codes = pd.factorize(np.concatenate(members))[0]
        owner = np.repeat(np.arange(len(members)), [len(m) for m in members])
        shared = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, codes.max() + 1, SLICE):
            at = (codes >= start) & (codes < start + SLICE)
            held = np.zeros((len(members), SLICE), np.float32)
            held[owner[at], codes[at] - start] = 1
            shared += (held[: len(left)] @ held[len(left) :].T).astype(np.int64)
        best = np.argsort(-shared, axis=1, kind="stable")[:, :most]
        row = np.repeat(np.arange(len(left)), best.shape[1])
        found = pd.DataFrame({
            "clients": left["clients"].to_numpy()[row],
            "pages": right["pages"].to_numpy()[best.ravel()],
            "shared": shared[row, best.ravel()],
        })
        return found[found["shared"] > 0]

    blocks = -(-sets.count() // BLOCK) or 1
    own, every = F.pmod(F.xxhash64("clients"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = sets.select("clients", own.cast("int").alias("i"), every.alias("j")).groupBy("i", "j")
    right = sets.select("clients", "pages", every.alias("i"), own.cast("int").alias("j")).groupBy("i", "j")
    return left.cogroup(right).applyInPandas(compare, "clients array<string>, pages array<string>, shared long")


def _closest_by_wide_clients(crowds: DataFrame, most: int) -> DataFrame:
    """``page, related_page, shared_clients`` with the ``most`` best of each page, or a few
    more, by the wide clients alone. One page more is kept for each set, as a page isn't
    related to itself."""
    nth = F.row_number().over(Window.partitionBy("clients").orderBy("page"))
    sets = crowds.withColumn("nth", nth).where(F.col("nth") <= most + 1).groupBy("clients").agg(F.collect_list("page").alias("pages")).checkpoint()
    closest = _closest_sets(sets, most + 1).select("clients", F.explode("pages").alias("related_page"), "shared")
    nth = F.row_number().over(Window.partitionBy("clients").orderBy(F.desc("shared"), "related_page"))
    closest = closest.withColumn("nth", nth).where(F.col("nth") <= most + 1)
    found = crowds.join(closest, "clients").where(F.col("page") != F.col("related_page"))
    return found.select("page", "related_page", F.col("shared").alias("shared_clients"))


def related_pages(logs: DataFrame, prefix: str = "/p/", most: int = 5, wide: int = 500) -> DataFrame:
    """``page, related_page, shared_clients, rank``: for each page the ``most`` other pages
    that share most clients with it.

    A page is a path before its first ``?`` that starts with ``prefix``. A client counts once
    for a page, however often it came, and rows without a client are left out. Equal counts
    rank by name. A client with more than ``wide`` pages is counted through sets, with the
    same result; a page's set is held in one row, so ``wide`` should leave only crawlers."""
    pages = logs.select(F.substring_index("path", "?", 1).alias("page"), F.col("ip_address").alias("client"))
    views = pages.where(F.startswith("page", F.lit(prefix)) & F.col("client").isNotNull()).distinct()
    width = F.count(F.lit(1)).over(Window.partitionBy("client"))
    views = views.withColumn("width", width).where(F.col("width") > 1).checkpoint()

    seen = views.where(F.col("width") <= wide).groupBy("client").agg(F.sort_array(F.collect_list("page")).alias("seen"))
    first = seen.select("seen", F.posexplode("seen").alias("at", "page"))
    pairs = first.select("page", F.explode(F.slice("seen", F.col("at") + 2, F.size("seen"))).alias("related_page"))
    pairs = pairs.groupBy("page", "related_page").agg(F.count(F.lit(1)).alias("n"))

    crowds = views.where(F.col("width") > wide).groupBy("page").agg(F.sort_array(F.collect_list("client")).alias("clients")).checkpoint()
    pairs = pairs.join(crowds, "page", "left")
    pairs = pairs.join(crowds.select(F.col("page").alias("related_page"), F.col("clients").alias("others")), "related_page", "left")
    shared = F.col("n") + F.coalesce(F.array_size(F.array_intersect("clients", "others")), F.lit(0))
    pairs = pairs.select("page", "related_page", shared.alias("shared_clients"))
    turned = pairs.select(F.col("related_page").alias("page"), F.col("page").alias("related_page"), "shared_clients")

    # A pair found both ways has its whole count in the first and only wide clients in the last.
    found = pairs.union(turned).union(_closest_by_wide_clients(crowds, most))
    found = found.groupBy("page", "related_page").agg(F.max("shared_clients").alias("shared_clients"))
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("shared_clients"), "related_page"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)
