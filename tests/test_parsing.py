from collections import Counter

import pandas as pd
import pytest

import brute
from pyspark.sql import functions as F

from logmetrics.functions import logline as L
from logmetrics.operators import cleaning

# Log lines made up for this test, many of them deliberately malformed.
FIXTURE_LINES = [
    # (case, line, expected user_logs record before the invalid-row filter, or None)
    ("basic", '1.2.3.4 - bob [10/Oct/2023:13:55:36 +0000] "GET /a?x=1 HTTP/1.1" 200 512 "-" "AppleWebKit/537"',
     ["1.2.3.4", "GET", "/a?x=1", "2023-10-10", "desktop", "200"]),
    ("local date, UTC is next day", 'h - - [10/Oct/2023:23:30:00 -0800] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("local date, UTC is previous day", 'h - - [10/Oct/2023:00:10:00 +0530] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("mobile beats web", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "AppleWebKit Mobile/15E"',
     ["h", "GET", "/", "2023-10-10", "mobile", "200"]),
    ("mobile beats tablet", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "TABLET MOBILE"',
     ["h", "GET", "/", "2023-10-10", "mobile", "200"]),
    ("tablet beats web", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "WebKit Tablet"',
     ["h", "GET", "/", "2023-10-10", "tablet", "200"]),
    ("desktop Firefox is other", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "http://web/mobile" "X11 Gecko Firefox/120"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("empty request and agent", 'h - - [10/Oct/2023:13:55:36 +0000] "" 400 0 "" ""',
     ["h", "other", "other", "2023-10-10", "other", "400"]),
    ("one-token request", 'h - - [10/Oct/2023:13:55:36 +0000] "-" 408 - "-" "-"',
     ["h", "-", "other", "2023-10-10", "other", "408"]),
    ("padded request, case kept", 'h - - [10/Oct/2023:13:55:36 +0000] "  get   /A%20b  " 200 1 "-" "x"',
     ["h", "get", "/A%20b", "2023-10-10", "other", "200"]),
    ("Unicode whitespace", 'h\t- - [10/Oct/2023:13:55:36 +0000] "GET\u001f/a H" 200 1 "-" "x"',
     ["h", "GET", "/a", "2023-10-10", "other", "200"]),
    ("trailing fields ignored", '::1 - - [10/Oct/2023:13:55:36 +0000] "GET / H" 007 abc "-" "x" "mobile" 0.3',
     ["::1", "GET", "/", "2023-10-10", "other", "007"]),
    ("quote truncates agent", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x \\"Mobile\\" web"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("lenient timestamp", 'h - - [1/oct/2023:1:2:3  Z] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-01", "other", "200"]),
    ("space-padded day, colon offset", 'h - - [ 1/OCT/2023:13:55:36 +05:30] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-01", "other", "200"]),
    ("leap day, offset over 18h", 'h - - [29/Feb/2024:13:55:36 +2000] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2024-02-29", "other", "200"]),
    ("impossible day", 'h - - [29/Feb/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "other", "other", "200"]),
    ("hour 24", 'h - - [10/Oct/2023:24:00:00 +0000] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("leap second", 'h - - [31/Dec/2016:23:59:60 +0000] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("offset of 24h", 'h - - [10/Oct/2023:13:55:36 +2400] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("no offset", 'h - - [10/Oct/2023:13:55:36] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("year zero", 'h - - [10/Oct/0000:13:55:36 +0000] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("colon used once", 'h - - [10/Oct/2023:13:55:36 +05:3015] "GET / H" 200 1 "-" "x"', ["h", "GET", "/", "other", "other", "200"]),
    ("offset seconds and fraction", 'h - - [10/Oct/2023:13:55:36 -05:30:15.25] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("Arabic-Indic digits where strptime takes any digit", 'h - - [1٠/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "2023-10-10", "other", "200"]),
    ("Arabic-Indic digit where strptime wants ASCII", 'h - - [٣/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "other", "other", "200"]),
    ("long s in the month is not an English month", 'h - - [10/\u017fep/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"',
     ["h", "GET", "/", "other", "other", "200"]),
    ("Unicode spaces between fields", 'h\u3000-\u2003- [10/Oct/2023:13:55:36\u00a0+0000]\u205f"GET\u2028/b H" 200 1 "-" "x"',
     ["h", "GET", "/b", "2023-10-10", "other", "200"]),
    ("NUL inside the agent", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "a\u0000Mobile"',
     ["h", "GET", "/", "2023-10-10", "mobile", "200"]),
    ("leading space", ' h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"', None),
    ("extra leading field", 'a, b - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1 "-" "x"', None),
    ("no referrer or agent", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 200 1', None),
    ("two-digit status", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 20 1 "-" "x"', None),
    ("four-digit status", 'h - - [10/Oct/2023:13:55:36 +0000] "GET / H" 2000 1 "-" "x"', None),
    ("quote inside request", 'h - - [10/Oct/2023:13:55:36 +0000] "GET /a\\"b H" 200 1 "-" "x"', None),
    ("empty line", "", None),
    ("NULL line", None, None),
]


def _records(spark, lines):
    rows = [(str(i), i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    p = cleaning.with_log_date(cleaning.parse_lines(df))
    out = p.select("line_no", "matched", *cleaning.user_log_columns(p)).orderBy("line_no").collect()
    return [None if not r.matched else [r.ip_address, r.http_verb, r.path, r.date, r.device, r.status] for r in out]


def test_fixture_lines(spark):
    got = _records(spark, [c[1] for c in FIXTURE_LINES])
    for (case, _, expected), g in zip(FIXTURE_LINES, got):
        assert g == expected, case


def test_fixture_lines_agree_with_python_rules(spark):
    got = _records(spark, [c[1] for c in FIXTURE_LINES])
    for (case, line, _), g in zip(FIXTURE_LINES, got):
        f = brute.parse(line)
        if f is None:
            assert g is None, case
        else:
            verb, path = brute.request_parts(f["request"])
            exp = [f["client"], verb, path, brute.log_date(f["timestamp"]), brute.device(f["user_agent"]), f["status"]]
            assert g == exp, case


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_whole_table_matches_python_rules(spark, which):
    import conftest

    path = f"{conftest.data_root()}/{which}/access_lines.parquet"
    pdf = pd.read_parquet(path)
    expected_parse = []
    for v in pdf["value"]:
        f = brute.parse(v)
        expected_parse.append(None if f is None else tuple(f[k] for k in brute.FIELDS))
    from logmetrics.sources import tables

    lines = tables.load(spark, f"{conftest.data_root()}/{which}", "access_lines")
    parsed = cleaning.parse_lines(lines).select("file", "line_no", "value", "matched", *L.LINE_FIELDS).toPandas()
    got = Counter(
        (r.file, r.line_no, None if not r.matched else tuple(getattr(r, k) for k in L.LINE_FIELDS))
        for r in parsed.itertuples()
    )
    exp = Counter(zip(pdf["file"], pdf["line_no"], expected_parse))
    assert got == exp

    cleaned = Counter(map(tuple, cleaning.clean_lines(lines).toPandas().itertuples(index=False)))
    exp_clean = Counter(c for c in map(brute.clean, pdf["value"]) if c is not None)
    assert cleaned == exp_clean

    q = cleaning.quarantine_lines(lines).select("file", "line_no", "reason").toPandas()
    got_q = Counter(zip(q["file"], q["line_no"], q["reason"]))
    exp_q = Counter(
        (f, n, r) for f, n, r in zip(pdf["file"], pdf["line_no"], map(brute.reason, pdf["value"])) if r is not None
    )
    assert got_q == exp_q
    assert sum(got_q.values()) + sum(cleaned.values()) == len(pdf)


def test_instant_matches_python_rules(spark, sf001):
    from logmetrics.sources import tables

    kept = cleaning.kept_lines(tables.load(spark, sf001, "access_lines"), hour=True, instant=True)
    rows = kept.select("timestamp", "instant", "hour").toPandas()
    for ts, inst, hour in rows.itertuples(index=False):
        assert inst.to_pydatetime().replace(tzinfo=None) == brute.instant(ts), ts
        assert hour == brute.parsed_time(ts).hour


def test_single_pass_parse_in_plan(spark, sf001):
    from logmetrics.sources import tables

    plan = cleaning.clean_lines(tables.load(spark, sf001, "access_lines"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("regexp_replace") >= 1


def test_timestamps_holding_nul_characters_are_invalid(spark):
    """Made-up timestamps with as many separators as a split timestamp has."""
    stamps = ["\0".join(["1", "Oct", "2024", "1", "1", "1", "Z", "", "", "", "", ""]), "\0".join(["x"] * 12), "\0"]
    rows = spark.createDataFrame([(t,) for t in stamps], "ts string")
    assert {r[0] for r in rows.select(L.log_date(F.col("ts"))).collect()} == {"other"}
