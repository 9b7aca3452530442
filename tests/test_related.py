"""Related pages against plain sets of clients."""

import random
from collections import defaultdict

import pandas as pd
import pytest

import conftest
from logmetrics.operators import related
from logmetrics.plans import catalog


def check(rows, views, most=5):
    """Counts are true, and no page left out shares more clients than those listed."""
    clients = defaultdict(set)
    for ip, path in views:
        page = (path or "").split("?")[0]
        if page.startswith("/p/") and ip is not None:
            clients[page].add(ip)
    got = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["rank"]):
        assert r["shared_clients"] == len(clients[r["page"]] & clients[r["related_page"]])
        got[r["page"]].append(r)
    for page, own in clients.items():
        best = sorted((len(own & other) for p, other in clients.items() if p != page), reverse=True)[:most]
        assert [r["shared_clients"] for r in got[page]] == [n for n in best if n]
        assert [r["rank"] for r in got[page]] == list(range(1, len(got[page]) + 1))
        assert len({r["related_page"] for r in got[page]} - {page}) == len(got[page])
    assert set(got) <= set(clients)


@pytest.mark.parametrize("data, wide", [("sf0.01", 500), ("sf0.01", 12), ("odd", 40)])
def test_related_products_of_the_archive(spark, data, wide):
    data_dir = f"{conftest.data_root()}/{data}"
    logs = pd.read_parquet(f"{data_dir}/user_logs_archive.parquet")
    check(catalog.related_products(spark, data_dir, wide=wide).collect(), zip(logs["ip_address"], logs["path"], strict=True))


@pytest.mark.parametrize("wide", [0, 8, 100])
def test_crawlers_and_shoppers(spark, monkeypatch, wide):
    """Made-up views: crawlers of all or half the pages, shoppers, nulls, and small blocks."""
    monkeypatch.setattr(related, "BLOCK", 16)
    rng = random.Random(3)
    pages = [f"/p/{i}" for i in range(60)]
    views = [("everything", p) for p in pages] + [(f"half{i}", p) for i in range(6) for p in rng.sample(pages, 30)]
    views += [(f"shopper{rng.randrange(40)}", rng.choice(pages[:20]) + rng.choice(["", "?a=/p/1?b"])) for _ in range(150)]
    views += [(None, "/p/1"), (None, "/p/lonely"), ("x", None), ("x", "/p/alone"), ("x", "/q/1"), ("x", "/P/1"), ("y", "/p/"), ("y", "/p/é")] * 2
    logs = spark.createDataFrame(views, "ip_address STRING, path STRING").withColumn("page", related.F.lit("clash"))
    check(related.related_pages(logs, wide=wide).collect(), views)
    assert related.related_pages(logs.limit(0), wide=wide).count() == 0
