"""The line rules, stated by walking each line character by character: slow, and written
independently of the Spark expressions that are checked against it."""

from datetime import datetime, timedelta

FIELDS = ("client", "identity", "user", "timestamp", "request", "status", "size", "referrer", "user_agent")
#: How each field is written: a bare word, or text between two marks.
LAYOUT = (None, None, None, "[]", '""', None, None, '""', '""')
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
DEVICES = (("mobile", "mobile"), ("tablet", "tablet"), ("web", "desktop"))


def skip(text, at, wanted):
    """The first position from ``at`` on whose character is not ``wanted``."""
    while at < len(text) and wanted(text[at]):
        at += 1
    return at


def parse(value):
    value, fields, at = value or "", [], 0
    for marks in LAYOUT:
        start = at
        if fields:
            at = start = skip(value, at, str.isspace)
            if not value[at - 1].isspace():
                return None
        if marks is None:
            at = skip(value, at, lambda c: not c.isspace())
            fields.append(value[start:at])
            if at == start:
                return None
        else:
            end = value.find(marks[1], start + 1)
            if value[start : start + 1] != marks[0] or end < 0:
                return None
            fields.append(value[start + 1 : end])
            at = end + 1
    found = dict(zip(FIELDS, fields, strict=True))
    status = found["status"]
    return found if found["timestamp"] and len(status) == 3 and status.isdecimal() else None


def number(text, tens, last=None):
    """A number of one or two digits. ``tens`` are the first digits two may start with;
    ``last`` limits the second digit after some of them."""
    if len(text) == 1 and text.isdecimal():
        return int(text)
    if len(text) == 2 and text[0] in tens and text[1].isdecimal() and text[1] in (last or {}).get(text[0], text[1]):
        return int(text)
    return None


def written(ts):
    """Local time and UTC offset of a timestamp field, or None when it is invalid."""
    date, _, rest = ts.partition(":")
    split = skip(rest, 0, lambda c: not c.isspace())
    zone = rest[skip(rest, split, str.isspace) :]
    dmy, hms = date.split("/"), rest[:split].split(":")
    if len(dmy) != 3 or len(hms) != 3 or split == len(rest):
        return None
    day = number(dmy[0].replace(" ", "0", 1) if len(dmy[0]) == 2 else dmy[0], "0123", {"0": "123456789", "3": "01"})
    clock = [number(hms[0], "012", {"2": "0123"}), number(hms[1], "012345"), number(hms[2], "012345")]
    one_digit_day_is_plain = len(dmy[0]) != 1 or dmy[0] in "123456789"
    year = dmy[2]
    offset = utc_offset(zone)
    if None in (day, offset, *clock) or not one_digit_day_is_plain or dmy[1].lower() not in MONTHS or len(year) != 4 or not year.isdecimal():
        return None
    try:
        return datetime(int(year), MONTHS.index(dmy[1].lower()) + 1, day, *clock), offset
    except ValueError:
        return None


def utc_offset(zone):
    """Seconds of 'Z' or of a sign, hours, minutes and perhaps seconds, with colons between
    all of them or none; a fraction of a second is dropped."""
    if zone == "Z":
        return 0
    digits, dot, fraction = zone[1:].partition(".")
    parts = digits.split(":") if ":" in digits else [digits[i : i + 2] for i in range(0, len(digits), 2)]
    good = zone[:1] in ("+", "-") and len(parts) in (2, 3) and all(len(p) == 2 and p.isdecimal() for p in parts)
    if not good or any(p[0] not in "012345" for p in parts[1:]) or int(parts[0]) > 23:
        return None
    if dot and not (len(parts) == 3 and fraction.isdecimal() and len(fraction) <= 6):
        return None
    seconds = sum(int(p) * unit for p, unit in zip(parts, (3600, 60, 1), strict=False))
    return -seconds if zone[0] == "-" else seconds


def parsed_time(ts):
    found = written(ts)
    return found and found[0]


def log_date(ts):
    found = written(ts)
    return found[0].date().isoformat() if found else "other"


def instant(ts):
    """UTC instant of a valid timestamp, without a time zone."""
    local, offset = written(ts)
    return local - timedelta(seconds=offset)


def request_parts(request):
    return tuple([*request.split(), "other", "other"][:2])


def device(agent):
    return next((name for word, name in DEVICES if word in agent.lower()), "other")


def reason(value):
    """Why the cleaning drops a line, or None when it keeps it."""
    if value is None:
        return "null_line"
    fields = parse(value)
    if fields is None:
        return "no_match"
    return None if written(fields["timestamp"]) else "bad_timestamp"


def clean(value):
    """The user_logs row of a line, or None when the line is dropped."""
    if reason(value):
        return None
    f = parse(value)
    return (f["client"], *request_parts(f["request"]), log_date(f["timestamp"]), device(f["user_agent"]), f["status"])
