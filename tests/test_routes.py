"""Routes against a plain-Python walk over the paths."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

import conftest
from logmetrics.operators import routes
from logmetrics.plans import catalog


def plain(paths, limit):
    requests = Counter((p or "").split("?")[0] for p in paths)
    route = {p: [] for p in requests}
    for i in range(max((p.count("/") + 1 for p in requests), default=0)):
        groups = defaultdict(list)
        for p in requests:
            if p.count("/") >= i:
                groups[tuple(route[p])].append(p)
        for group in groups.values():
            wide = len({p.split("/")[i] for p in group}) > limit
            for p in group:
                route[p].append("*" if wide else p.split("/")[i])
    total = defaultdict(lambda: [0, 0])
    for p, n in requests.items():
        total["/".join(route[p])][0] += n
        total["/".join(route[p])][1] += 1
    return {(r, n, m) for r, (n, m) in total.items()}


@pytest.mark.parametrize("data, limit", [("sf0.01", 100), ("sf0.01", 7), ("odd", 100)])
def test_routes_of_the_archive(spark, data, limit):
    data_dir = f"{conftest.data_root()}/{data}"
    paths = pd.read_parquet(f"{data_dir}/user_logs_archive.parquet")["path"]
    got = catalog.route_traffic(spark, data_dir, limit).collect()
    assert {tuple(r) for r in got} == plain(paths, limit) and len(got) == len({r.route for r in got})


def test_made_up_paths(spark):
    """Made-up paths with empty parts, real stars, question marks, one deep folder and a null."""
    rng = random.Random(5)
    parts = ["", "*", "a", "A", "é", *(str(i) for i in range(8))]
    paths = ["/".join(rng.choice(parts[: rng.choice([3, 13])]) for _ in range(rng.randrange(1, 7))) + rng.choice(["", "?x/y?z"]) for _ in range(3000)]
    paths += [None, "", "?", "/", "*"] + ["/deep" * 12 + f"/{i}/end" for i in range(9)]
    logs = spark.createDataFrame([(p, "x") for p in paths], "path STRING, route STRING")
    for limit in (0, 4, 9):
        got = routes.route_traffic(logs, limit).collect()
        assert {tuple(r) for r in got} == plain(paths, limit) and len(got) == len({r.route for r in got})
    assert routes.route_traffic(logs.limit(0)).count() == 0
