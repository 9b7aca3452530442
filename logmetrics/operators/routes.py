"""The site's routes, such as ``/p/*`` for all product pages, found from the requested paths.

A part of a path that takes many values names a thing, not a kind of page. The paths are read
from left to right, one part at a time, and a part with too many values becomes ``*``. Paths
that differ only there are one from then on, so what follows is judged for all of them
together, and the table shrinks at every step.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_traffic(logs: DataFrame, limit: int = 100) -> DataFrame:
    """``route, requests, paths``: each route with its requests and distinct paths, which end
    before their first ``?``. A part between slashes becomes ``*`` where more than ``limit``
    values follow the same beginning. A null path counts as empty.

    Requests are counted per path first. A beginning that ``limit`` paths or fewer share
    cannot branch further and is finished at once, so there is one step for each part of the
    longest beginning that more paths share. Steps are checkpointed."""
    cut = F.substring_index(F.coalesce("path", F.lit("")), "?", 1)
    paths = logs.groupBy(cut.alias("path")).agg(F.count(F.lit(1)).alias("requests"))
    left = paths.select(F.lit("").alias("route"), F.split("path", "/").alias("rest"), "requests", F.lit(1).cast("long").alias("paths"))
    finished = []
    while not finished or not left.isEmpty():
        shared = left.groupBy("route").agg(F.count_distinct(F.get("rest", F.lit(0))).alias("values"), F.count(F.lit(1)).alias("n"))
        at = left.join(shared.where(F.col("n") > limit).drop("n"), "route", "left")
        ends = F.col("values").isNull()
        part = F.when(ends, F.array_join("rest", "/")).when(F.col("values") > limit, "*").otherwise(F.get("rest", F.lit(0)))
        rest = F.when(~ends & (F.size("rest") > 1), F.slice("rest", F.lit(2), F.size("rest")))
        step = at.select(F.concat("route", F.lit("/"), part).alias("route"), rest.alias("rest"), "requests", "paths")
        step = step.groupBy("route", "rest").agg(F.sum("requests").alias("requests"), F.sum("paths").alias("paths")).checkpoint()
        finished.append(step.where(F.col("rest").isNull()).drop("rest"))
        left = step.where(F.col("rest").isNotNull())
    return functools.reduce(DataFrame.union, finished).withColumn("route", F.expr("substring(route, 2)"))
