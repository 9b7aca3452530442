"""Reports on clients and pages of the raw lines against plain-Python computations."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
import conftest
from logmetrics.operators import bots, sketches
from logmetrics.plans import catalog

UTC = dt.timezone.utc


def kept_lines(rows):
    for file, value in rows:
        p = brute.parse(value)
        if p is not None and brute.log_date(p["timestamp"]) != "other":
            local, offset = brute.written(p["timestamp"])
            request = p["request"].split()
            path = request[1] if len(request) > 1 else "other"
            yield dict(p, file=file, value=value, at=int(local.replace(tzinfo=UTC).timestamp()) - int(offset), path=path, page=path.split("?")[0])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = f"{conftest.data_root()}/{request.param}"
    table = pd.read_parquet(f"{data_dir}/access_lines.parquet")
    return data_dir, list(kept_lines(zip(table["file"], table["value"], strict=True)))


def test_slow_pages(spark, case):
    data_dir, kept = case
    times = defaultdict(list)
    for k in kept:
        fields = [k["client"], k["identity"], k["user"], f"[{k['timestamp']}]", f'"{k["request"]}"', k["status"], k["size"], f'"{k["referrer"]}"', f'"{k["user_agent"]}"']
        rest = k["value"][re.match(r"\s+".join(map(re.escape, fields)), k["value"]).end() :].strip()
        if re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,9})?", rest):
            times[k["page"]].append(float(rest))
    got = {r.page: r for r in catalog.slow_pages(spark, data_dir).collect()}
    assert set(got) == set(times)
    for page, all_ in times.items():
        row, n = got[page], len(all_)
        assert row.requests == n and row.total_seconds == pytest.approx(sum(all_))
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            first, last = sum(t < value for t in all_) + 1, sum(t <= value for t in all_)
            assert value in all_ and first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1


def test_request_rates(spark, case):
    data_dir, kept = case
    minutes = defaultdict(Counter)
    for k in kept:
        minutes[k["client"]][k["at"] // 60] += 1
    rate = lambda counts, share: sorted(counts)[math.ceil(share * len(counts) / 100) - 1]
    expected = {(c, len(m), rate(m.values(), 50), rate(m.values(), 99)) for c, m in minutes.items()}
    assert {tuple(r) for r in catalog.client_request_rate_percentiles(spark, data_dir).collect()} == expected


def test_probing_clients(spark, case):
    data_dir, kept = case
    probes, span = defaultdict(list), 30 * 3600
    for k in kept:
        if k["status"] == "404":
            probes[k["client"]].append((k["at"], k["page"]))
    expected = set()
    for client, seen in probes.items():
        sizes = {t: len({p for u, p in seen if t - span < u <= t}) for t, _ in seen}
        reached = [t for t, n in sizes.items() if n >= 3]
        if reached:
            expected.add((client, dt.datetime.fromtimestamp(min(reached), UTC).replace(tzinfo=None), max(sizes.values()), len(seen)))
    got = catalog.probing_clients(spark, data_dir, 3, dt.timedelta(seconds=span))
    assert {tuple(r) for r in got.select("ip_address", F.col("first_reached").cast("timestamp_ntz"), "most_pages", "probes").collect()} == expected


def test_product_view_sources(spark, case):
    data_dir, kept = case
    came, expected = defaultdict(list), Counter()
    for k in kept:
        site = "/".join(k["referrer"].split("/")[:3])
        site = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in site)
        if "://" in site and site != "https://www.shop.example.com":
            came[k["client"]].append((-k["at"], site))
    for k in kept:
        if k["path"].startswith("/p/"):
            before = [(t, s) for t, s in came[k["client"]] if k["at"] - 7 * 86400 <= -t <= k["at"]]
            expected[k["page"], min(before)[1] if before else None] += 1
    assert {(r.page, r.source): r.views for r in catalog.product_view_sources(spark, data_dir).collect()} == expected


def test_retention(spark, case):
    archive = pd.read_parquet(f"{case[0]}/user_logs_archive.parquet")
    weeks = defaultdict(set)
    for ip, day in zip(archive["ip_address"], archive["date"], strict=True):
        day = dt.date.fromisoformat(day)
        weeks[ip].add(day - dt.timedelta(days=day.weekday()))
    active = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    expected = {(w, n, active[w, 0], a, a / active[w, 0]) for (w, n), a in active.items()}
    assert {tuple(r) for r in catalog.client_retention_weekly(spark, case[0]).collect()} == expected


def test_bot_quality_counts_ties_half(spark):
    """Made-up scores."""
    rng = random.Random(1)
    rows = [(rng.random() < 0.4, rng.choice([0.0, 0.3, 0.3001, 0.5, 0.9, 1.0, rng.random()])) for _ in range(400)]
    scored = spark.createDataFrame([(b, p, p >= 0.5) for b, p in rows], "is_bot BOOLEAN, bot_probability DOUBLE, predicted_bot BOOLEAN")
    pairs = [(p > q) + (p == q) / 2 for b, p in rows for h, q in rows if b and not h]
    got = bots.ranking_quality(scored).head()
    assert got.auc == pytest.approx(sum(pairs) / len(pairs)) and got.accuracy == pytest.approx(sum(b == (p >= 0.5) for b, p in rows) / 400)
    assert bots.ranking_quality(scored.where("is_bot")).head().auc is None


def test_late_labels_never_reach_training(spark, sf001):
    from logmetrics.sources import tables

    profiles = catalog._stored_profiles(spark, sf001)
    labels, cutoff = tables.load(spark, sf001, "client_labels"), dt.datetime(2024, 4, 15, tzinfo=UTC)
    rows = {r.ip_address: r for r in bots.holdout_by_time(profiles, labels, cutoff).collect()}
    late = F.col("labeled_at") >= F.lit(cutoff)
    turned = bots.holdout_by_time(profiles, labels.withColumn("is_bot", F.when(late, ~F.col("is_bot")).otherwise(F.col("is_bot"))), cutoff).collect()
    assert rows and {r.ip_address: r.bot_probability for r in turned} == {k: r.bot_probability for k, r in rows.items()}
    assert all(r.is_bot != rows[r.ip_address].is_bot for r in turned)
    one_class = bots.holdout_by_time(profiles, labels.where(late | F.col("is_bot")), cutoff)
    assert one_class.count() == len(rows)


def test_heavy_clients_are_found_on_busy_and_flat_days(spark):
    """Made-up requests: a day with heavy clients, a flat one with many, one with three."""
    rng = random.Random(2)
    rows = [("2024-01-01", f"h{min(int(rng.expovariate(0.5)), 9)}" if rng.random() < 0.5 else f"c{rng.randrange(20_000)}") for _ in range(40_000)]
    rows += [("2024-01-02", f"c{i % 15_000}") for i in range(30_000)] + [("2024-01-03", f"c{i % 3}") for i in range(50)]
    got = sketches.approx_top_daily(spark.createDataFrame(rows, "date STRING, ip_address STRING"), "ip_address").collect()
    for day, n in (("2024-01-01", 5), ("2024-01-02", 5), ("2024-01-03", 3)):
        counts = Counter(ip for d, ip in rows if d == day)
        total, listed = sum(counts.values()), sorted((r.rank, r.estimate, r.ip_address) for r in got if r.date == day)
        assert [r[0] for r in listed] == list(range(1, n + 1)) and len({r[2] for r in listed}) == n
        assert [r[1] for r in listed] == sorted((r[1] for r in listed), reverse=True)
        assert all(abs(e - counts[ip]) <= 0.01 * total for _, e, ip in listed)
        fifth = sorted(counts.values(), reverse=True)[n - 1]
        assert {ip for ip, c in counts.items() if c > fifth + 0.02 * total} <= {r[2] for r in listed}
