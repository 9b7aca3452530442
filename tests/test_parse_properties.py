"""Randomly built lines: the Spark parser and the plain-Python rules agree on every
field, date and class."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from logmetrics.operators import cleaning

# Characters chosen to stress the rules (all made up for the test): ASCII and Unicode
# whitespace, the separators U+001C-U+001F, quotes, brackets, backslashes, digits from
# other scripts, a long s and letters of the words the device rule looks for.
SPACES = [" ", "\t", " ", " ", "　", "\u001f", "\u0085", " "]
TOKEN_CHARS = list("abcXYZ/-.:?=%&019_") + ["٣", "ſ", "é", '"', "\\", "]", "["]
token = st.text(alphabet=st.sampled_from(TOKEN_CHARS), min_size=0, max_size=8)
space = st.text(alphabet=st.sampled_from(SPACES), min_size=1, max_size=2)
day = st.sampled_from(["1", "01", " 1", "10", "29", "30", "31", "00", "١٠", "1٠", "32"])
month = st.sampled_from(["Jan", "feb", "MAR", "Sep", "ſep", "Foo", "Oct"])
year = st.sampled_from(["2023", "2024", "0000", "0001", "٢٠٢٤", "999"])
hms = st.sampled_from(["13:55:36", "1:2:3", "24:00:00", "23:59:60", "00:00:00", "12:5:07"])
offset = st.sampled_from(["+0000", "-0800", "+05:30", "Z", "z", "+2400", "+2359", "-05:30:15.5", "+0530:15", ""])
status = st.sampled_from(["200", "404", "007", "20", "2000", "٢٠٠"])
agent = st.sampled_from(["x", "AppleWebKit", "iPhone Mobile", "TABLET", "Firefox", "", "a\\\"Mobile"])


@st.composite
def lines(draw):
    ts = f"{draw(day)}/{draw(month)}/{draw(year)}:{draw(hms)}{draw(space)}{draw(offset)}"
    request = draw(st.sampled_from(["", "-", "GET / H", "  get   /A%20b  "])) + draw(token)
    parts = [
        draw(st.sampled_from(["", " "])) + draw(token) or "h",
        draw(space), "-", draw(space), "-", draw(space),
        f"[{ts}]", draw(space), f'"{request}"', draw(space), draw(status), draw(space),
        draw(token) or "1", draw(space), f'"{draw(token)}"', draw(space), f'"{draw(agent)}"',
        draw(st.sampled_from(["", " 0.3", ' "tail"'])),
    ]
    return "".join(parts)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines(), min_size=100, max_size=200))
def test_random_lines_match_python_rules(spark, batch):
    rows = [(str(i), i, v) for i, v in enumerate(batch)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    parsed = cleaning.with_log_date(cleaning.parse_lines(df))
    out = parsed.select("line_no", "matched", *cleaning.user_log_columns(parsed)).collect()
    for r in out:
        value = batch[r.line_no]
        f = brute.parse(value)
        if f is None:
            assert not r.matched, value
            continue
        verb, path = brute.request_parts(f["request"])
        expected = (f["client"], verb, path, brute.log_date(f["timestamp"]), brute.device(f["user_agent"]), f["status"])
        assert (r.ip_address, r.http_verb, r.path, r.date, r.device, r.status) == expected, value
