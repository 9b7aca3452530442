"""Column expressions for one line of a combined-format access log.

Everything here is a built-in Spark expression, so parsing stays inside the JVM and
whole-stage code generation. The expressions follow the rules of the cleaning job:

* whitespace is Unicode whitespace plus the separators U+001C to U+001F;
* a line is ``client identity user [timestamp] "request" status size "referrer" "agent"``
  read from its first character, with anything after the agent ignored;
* the date is the day as written in the timestamp, never converted to UTC;
* the device class is a substring rule on the lower-cased user agent.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: the 29 characters that Python's str.isspace() accepts. Under the (?U)
# flag (Unicode character classes), Java's \s is the Unicode White_Space set, and the
# separators U+001C-U+001F complete it. The line and request patterns use (?U); testing
# the class by property is about ten times faster than listing its ranges.
UNICODE = "(?U)"
WHITESPACE = "[\\s\\x1C-\\x1F]"
NON_WHITESPACE = "[^\\s\\x1C-\\x1F]"
# The same 29 characters listed, for the timestamp pattern: it must not use (?U),
# whose Unicode case folding would let a month such as 'ſep' pass as 'sep'.
WHITESPACE_LISTED = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
DIGIT = "\\p{Nd}"

W = WHITESPACE + "++"
T = NON_WHITESPACE + "++"

# The shop's own origin: referrers under it are internal navigation.
SITE_ORIGIN = "https://www.shop.example.com"

# The nine fields of the combined log layout, in line order.
LINE_FIELDS = (
    "client",
    "identity",
    "user",
    "timestamp",
    "request",
    "status",
    "size",
    "referrer",
    "user_agent",
)

LINE_PATTERN = (
    f"{UNICODE}^({T}){W}({T}){W}({T}){W}"
    f"\\[([^\\]]++)\\]{W}"
    f'"([^"]*+)"{W}'
    f"({DIGIT}{{3}}){W}"
    f"({T}){W}"
    f'"([^"]*+)"{W}'
    f'"([^"]*+)"'
)

# Field separator for the single-pass split. A line holding it takes the slower
# one-group-at-a-time path instead, so the result never depends on the line's text.
_SEP = "\u0000"


def _joined_groups(n: int) -> str:
    return _SEP.join(f"${i}" for i in range(1, n + 1))


def line_parts(value: Column) -> Column:
    """The nine captured fields of a line as an array, or an array of another size
    (or NULL) when the line does not have the combined layout.

    One regex pass rewrites the line into its groups joined by a separator, which is
    then split; this costs one match per line instead of one per field.
    """
    fast = F.split(
        F.regexp_replace(value, F.lit(LINE_PATTERN + "(?s:.*)"), F.lit(_joined_groups(9))),
        _SEP,
        -1,
    )
    slow = F.when(
        value.rlike(LINE_PATTERN),
        F.array(*[F.regexp_extract(value, LINE_PATTERN, i) for i in range(1, 10)]),
    )
    return F.when(value.contains(_SEP), slow).otherwise(fast)


def parts_matched(parts: Column) -> Column:
    """True when ``line_parts`` found the layout; never NULL."""
    return F.coalesce(F.size(parts) == F.lit(9), F.lit(False))


# Timestamp ``day/Mon/year:hour:minute:second offset``, validated the way Python's
# strptime with ``%d/%b/%Y:%H:%M:%S %z`` does: a digit is any Unicode decimal digit
# where strptime's pattern says \d and ASCII where it spells a digit range out.
D = DIGIT
MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"  # English month abbreviations
TIMESTAMP_PATTERN = (
    f"^(3[01]|[12]{D}|0[1-9]|[1-9]| [1-9])/((?i:{MONTHS}))/({D}{{4}})"
    f":(2[0-3]|[01]{D}|{D}):([0-5]{D}|{D}):([0-5]{D}|{D})"
    f"{WHITESPACE_LISTED}+"
    f"(Z|([+-])({D}{D})(:?)([0-5]{D})(?:\\10([0-5]{D})(?:\\.{D}{{1,6}})?)?)\\z"
)
# Positions in the array that timestamp_parts returns.
TS_DAY, TS_MONTH, TS_YEAR, TS_HOUR, TS_MINUTE, TS_SECOND = range(6)
TS_OFFSET, TS_SIGN, TS_OFF_HOURS, TS_OFF_COLON, TS_OFF_MINUTES, TS_OFF_SECONDS = range(6, 12)


def _unicode_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII equivalent, derived from the
    Unicode database so the table follows the running Python's Unicode version."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES = _unicode_digits()


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(col, NON_ASCII_DIGITS, NON_ASCII_DIGIT_VALUES)


def timestamp_parts(ts: Column) -> Column:
    """The twelve groups of a valid-looking timestamp, else an array of another size.
    A separator in the timestamp itself, which no valid one holds, is replaced first."""
    return F.split(
        F.regexp_replace(F.replace(ts, F.lit(_SEP), F.lit("?")), F.lit(TIMESTAMP_PATTERN), F.lit(_joined_groups(12))),
        _SEP,
        -1,
    )


def _int(col: Column) -> Column:
    return ascii_digits(col).cast("int")


def date_from_parts(tparts: Column) -> Column:
    """DATE of a timestamp split by ``timestamp_parts``, NULL when it is invalid: an
    impossible day, year 0000 or an offset of 24 hours or more."""
    ok = (
        (F.size(tparts) == 12)
        & (ascii_digits(F.get(tparts, TS_YEAR)) != F.lit("0000"))
        & (
            (F.get(tparts, TS_OFFSET) == F.lit("Z"))
            | (_int(F.get(tparts, TS_OFF_HOURS)) < F.lit(24))
        )
    )
    text = F.concat_ws(
        "/",
        F.trim(ascii_digits(F.get(tparts, TS_DAY))),
        F.get(tparts, TS_MONTH),
        ascii_digits(F.get(tparts, TS_YEAR)),
    )
    return F.when(ok, F.try_to_date(text, "d/MMM/yyyy"))


def date_text(date: Column) -> Column:
    """A DATE as 'yyyy-MM-dd', or 'other' when it is NULL."""
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("other"))


def log_date(ts: Column) -> Column:
    """'yyyy-MM-dd' of the day as written in a timestamp field, or 'other'."""
    return date_text(date_from_parts(timestamp_parts(ts)))


def hour_from_parts(tparts: Column) -> Column:
    """The written hour of day (0-23) of a split timestamp."""
    return _int(F.get(tparts, TS_HOUR))


def instant_from_parts(tparts: Column, date: Column) -> Column:
    """UTC instant of a valid timestamp: the written local time minus the written
    offset, to the second. ``date`` is ``date_from_parts`` of the same parts."""
    local = (
        F.unix_date(date).cast("long") * F.lit(86400)
        + _int(F.get(tparts, TS_HOUR)) * F.lit(3600)
        + _int(F.get(tparts, TS_MINUTE)) * F.lit(60)
        + _int(F.get(tparts, TS_SECOND))
    )
    offset = F.when(F.get(tparts, TS_OFFSET) == F.lit("Z"), F.lit(0)).otherwise(
        (
            _int(F.get(tparts, TS_OFF_HOURS)) * F.lit(3600)
            + _int(F.get(tparts, TS_OFF_MINUTES)) * F.lit(60)
            + F.coalesce(_int(F.nullif(F.get(tparts, TS_OFF_SECONDS), F.lit(""))), F.lit(0))
        )
        * F.when(F.get(tparts, TS_SIGN) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    )
    return F.when(date.isNotNull(), F.timestamp_seconds(local - offset))


_VERB = f"{UNICODE}^{WHITESPACE}*+({T})"
_PATH = f"{UNICODE}^{WHITESPACE}*+{T}{W}({T})"


def request_verb(request: Column) -> Column:
    """First whitespace-separated token of a request, or 'other'."""
    return F.coalesce(F.nullif(F.regexp_extract(request, _VERB, 1), F.lit("")), F.lit("other"))


def request_path(request: Column) -> Column:
    """Second whitespace-separated token of a request, or 'other'."""
    return F.coalesce(F.nullif(F.regexp_extract(request, _PATH, 1), F.lit("")), F.lit("other"))


def device_type(user_agent: Column) -> Column:
    """'mobile', 'tablet', 'desktop' or 'other': the first of the words mobile, tablet
    and web found in the lower-cased agent decides. 'web' matches AppleWebKit, so a
    desktop Firefox agent is 'other'; the rule is kept as the reports define it."""
    agent = F.lower(user_agent)
    return (
        F.when(agent.contains("mobile"), F.lit("mobile"))
        .when(agent.contains("tablet"), F.lit("tablet"))
        .when(agent.contains("web"), F.lit("desktop"))
        .otherwise(F.lit("other"))
    )


def numeric_size(size: Column) -> Column:
    """The size field as BIGINT when it is one to eighteen ASCII digits, else NULL."""
    return F.when(size.rlike("^[0-9]{1,18}$"), size.cast("long"))


_SECONDS = f"{UNICODE}^{WHITESPACE}*+([0-9]{{1,9}}(?:\\.[0-9]{{1,9}})?){WHITESPACE}*+\\z"


def request_seconds(value: Column) -> Column:
    """The request time that some servers write behind the user agent, as DECIMAL(18,9);
    NULL when a line of the combined layout ends otherwise."""
    rest = F.regexp_replace(value, F.lit(LINE_PATTERN), F.lit(""))
    return F.nullif(F.regexp_extract(rest, _SECONDS, 1), F.lit("")).cast("decimal(18,9)")


def page(path: Column) -> Column:
    """A path without its query string."""
    return F.substring_index(path, "?", 1)


def final_name(key: Column) -> Column:
    """Text after the last '/' of an object key."""
    return F.regexp_extract(key, "[^/]*$", 0)


def is_gzip_object(key: Column) -> Column:
    """True for keys whose final name ends in '.gz' (case-sensitive) and is not hidden
    (starting with '_' or '.'), the objects the log readers take."""
    name = final_name(key)
    return name.endswith(".gz") & ~name.startswith("_") & ~name.startswith(".")


def object_hour(key: Column) -> Column:
    """UTC hour an object covers: the first 'yyyymmddTHH' in its final name, as a
    TIMESTAMP; NULL when the name holds no valid hour."""
    stamp = F.regexp_extract(final_name(key), "([0-9]{8})T([0-9]{2})", 0)
    day = F.try_to_date(F.substring(stamp, 1, 8), "yyyyMMdd")
    hour = F.substring(stamp, 10, 2).cast("int")
    return F.when(
        (stamp != F.lit("")) & (hour < F.lit(24)),
        F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400) + hour * F.lit(3600)),
    )
