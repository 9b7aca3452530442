"""Raw-line reports, input checks and approximate answers against plain-Python
computations over the same table."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
import conftest
from logmetrics.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    data_dir = f"{conftest.data_root()}/{request.param}"
    lines = pd.read_parquet(f"{data_dir}/access_lines.parquet")
    kept = []
    for f, n, v in zip(lines["file"], lines["line_no"], lines["value"]):
        p = brute.parse(v)
        if p is None or brute.log_date(p["timestamp"]) == "other":
            continue
        kept.append(dict(p, file=f, line_no=n, date=brute.log_date(p["timestamp"])))
    return data_dir, lines, kept


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_bytes_and_hours(spark, case):
    data_dir, _, kept = case
    req, byt, hours = Counter(), Counter(), Counter()
    for k in kept:
        req[k["date"]] += 1
        if re.fullmatch(r"[0-9]{1,18}", k["size"]):
            byt[k["date"]] += int(k["size"])
        hours[(k["date"], brute.parsed_time(k["timestamp"]).hour)] += 1
    assert _rows(catalog.bytes_served_daily(spark, data_dir)) == Counter((d, req[d], byt[d]) for d in req)
    assert _rows(catalog.hourly_request_counts(spark, data_dir)) == Counter((d, h, v) for (d, h), v in hours.items())


def _top(counts_by_period, n=5):
    out = set()
    for period, counts in counts_by_period.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for i, (k, v) in enumerate(ranked, 1):
            out.add((period, k, v, i))
    return out


def test_referrers_and_agents(spark, case):
    data_dir, _, kept = case
    refs, agents = defaultdict(Counter), defaultdict(Counter)
    for k in kept:
        if k["referrer"] not in ("-", ""):
            refs[k["date"]][k["referrer"]] += 1
        agents[k["date"]][k["user_agent"]] += 1
    got = {tuple(r) for r in catalog.top_referrers_daily(spark, data_dir).collect()}
    assert got == _top(refs)
    got = {(r.date, r.user_agent, r.value, r.rank) for r in catalog.top_user_agents_daily(spark, data_dir).collect()}
    assert got == _top(agents)


def test_sessions(spark, case):
    data_dir, _, kept = case
    by_client = defaultdict(list)
    for k in kept:
        by_client[k["client"]].append((brute.instant(k["timestamp"]), brute.request_parts(k["request"])[1]))
    expected = Counter()
    for client, reqs in by_client.items():
        reqs.sort()
        cur = None
        for t, p in reqs:
            if cur is None or (t - cur["end"]).total_seconds() > 1800:
                if cur:
                    expected[(client, cur["start"], cur["end"], cur["n"], len(cur["paths"]))] += 1
                cur = {"start": t, "end": t, "n": 0, "paths": set()}
            cur["end"] = t
            cur["n"] += 1
            cur["paths"].add(p)
        expected[(client, cur["start"], cur["end"], cur["n"], len(cur["paths"]))] += 1
    got = Counter(
        (r.ip_address, r.session_start.replace(tzinfo=None), r.session_end.replace(tzinfo=None), r.requests, r.distinct_paths)
        for r in catalog.client_sessions(spark, data_dir).collect()
    )
    assert got == expected


def test_duplicates_quality_and_lateness(spark, case):
    data_dir, lines, kept = case
    occ, objs = Counter(), defaultdict(set)
    for f, v in zip(lines["file"], lines["value"]):
        if v is not None:
            occ[v] += 1
            objs[v].add(f)
    expected = {(v, n, len(objs[v])) for v, n in occ.items() if n >= 2}
    assert {tuple(r) for r in catalog.duplicate_lines(spark, data_dir).collect()} == expected

    q = defaultdict(Counter)
    for f, v in zip(lines["file"], lines["value"]):
        q[f]["lines"] += 1
        q[f][brute.reason(v) or "kept"] += 1
    expected = {
        (f, c["lines"], c["kept"], c["null_line"], c["no_match"], c["bad_timestamp"]) for f, c in q.items()
    }
    assert {tuple(r) for r in catalog.parse_quality_by_object(spark, data_dir).collect()} == expected

    import datetime as dt

    late = defaultdict(lambda: [0, 0, None])
    for k in kept:
        m = re.search(r"([0-9]{8})T([0-9]{2})", k["file"].rsplit("/", 1)[-1])
        if not m:
            continue
        try:
            hour = dt.datetime.strptime(m.group(1) + m.group(2), "%Y%m%d%H")
        except ValueError:
            continue
        lag = int((hour - brute.instant(k["timestamp"])).total_seconds())
        e = late[k["file"]]
        e[0] += 1
        if lag > 0:
            e[1] += 1
            e[2] = lag if e[2] is None else max(e[2], lag)
    got = {tuple(r) for r in catalog.late_lines_by_object(spark, data_dir).collect()}
    assert got == {(f, a, b, c) for f, (a, b, c) in late.items()}


def test_server_volume_and_unique_objects(spark, case):
    data_dir, lines, kept = case
    objects = pd.read_parquet(f"{data_dir}/log_objects.parquet")
    server = dict(zip(objects["object_key"], objects["server"]))
    vol = Counter((server.get(k["file"]), k["date"]) for k in kept)
    assert _rows(catalog.server_daily_volume(spark, data_dir)) == Counter((s, d, v) for (s, d), v in vol.items())

    first = objects.groupby("etag")["object_key"].transform("min")
    copies = set(objects.loc[objects["object_key"] != first, "object_key"])
    expected = Counter(
        brute.clean(v) for f, v in zip(lines["file"], lines["value"]) if f not in copies and brute.clean(v)
    )
    assert _rows(catalog.clean_unique_objects(spark, data_dir)) == expected


def test_approximations_within_their_bounds(spark, case):
    data_dir, _, kept = case
    archive = pd.read_parquet(f"{data_dir}/user_logs_archive.parquet")
    exact = archive.groupby("date")["ip_address"].nunique()
    for r in catalog.approx_distinct_clients_daily(spark, data_dir).collect():
        assert abs(r.clients_estimate - exact[r.date]) <= 0.1 * exact[r.date]
    paths = archive.groupby("date")["path"].nunique()
    for r in catalog.approx_distinct_paths_daily(spark, data_dir).collect():
        assert abs(r.paths_estimate - paths[r.date]) <= 0.1 * paths[r.date]
    weekly = {r.timestamp: r.clients for r in catalog.distinct_clients_weekly(spark, data_dir).collect()}
    approx = {r.timestamp: r.clients_estimate for r in catalog.approx_distinct_clients_weekly(spark, data_dir).collect()}
    assert set(weekly) == set(approx)
    for t, v in weekly.items():
        assert abs(approx[t] - v) <= 0.1 * v

    sizes = defaultdict(list)
    for k in kept:
        if re.fullmatch(r"[0-9]{1,18}", k["size"]):
            sizes[k["date"]].append(int(k["size"]))
    got = {r.date: r for r in catalog.approx_size_quantiles_daily(spark, data_dir).collect()}
    assert set(got) == set(sizes)
    for d, vals in sizes.items():
        vals.sort()
        n = len(vals)
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n + 1 or lo <= q * n <= hi

    n_clean = sum(1 for _ in kept)
    f = 0.01
    got_n = catalog.sample_cleaned_requests(spark, data_dir).count()
    assert abs(got_n - n_clean * f) <= 5 * math.sqrt(n_clean * f * (1 - f)) + 1
