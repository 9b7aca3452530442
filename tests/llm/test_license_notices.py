"""License notices against a plain search through the words of each text."""

import random
import re

from logmetrics.llm import license_notices


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def texts(rng):
    parts = ["GNU General", "Public", "License", "the", "Apache", "apache-license", "cc", "CC-BY", "by", "MIT", "license,", "é", "𝒳 MIT\nLicense", "\x00", "gnu general publik licence", "Mit"]
    return [rng.choice([" ", "\n", " - "]).join(rng.choices(parts, k=rng.randrange(25))) for _ in range(600)]


def test_names_without_errors_agree_with_a_word_by_word_search(spark):
    rng = random.Random(8)
    said = [*texts(rng), None, "", "cc by " * 30_000, "x" * 300_000]
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(said)], "doc_id long, text string, notices string")
    got = license_notices.license_summary(rows).collect()
    assert len(got) == len(said)
    for g in got:
        words, starts, names = plain_words(said[g.doc_id]), [], set()
        for name, notice in license_notices.NAMES:
            wanted = notice.split()
            here = [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]
            starts += here
            names |= {name} if here else set()
        assert (g.n_words, g.n_base, g.base_labels) == (len(words), len(starts), ",".join(sorted(names)))
        assert (g.first_word, g.last_word) == (min(starts, default=None), max(starts, default=None))
        assert names <= set(g.labels.split(",")) and 0 <= g.score <= 1 and (not names or g.score == 1)


def test_misspelt_notices_are_found_where_they_stand():
    rng, finder = random.Random(9), license_notices.NoticeFinder(license_notices.NOTICES)
    for _ in range(1500):
        name, notice = rng.choice(license_notices.NOTICES)
        letters, allowed = list(notice), len(notice) // license_notices.CHARS_PER_ERROR
        for _ in range(rng.randrange(allowed + 1)):
            at = rng.randrange(1, len(letters) - 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "x", "q"])
        made = re.sub(" +", " ", "".join(letters))
        text = f"Élan vital, {made.upper()}; and so on"
        spans = [s for s in finder.scan(text)[1] if s["notice"] == notice]
        assert len(spans) == 1, (notice, made)
        s = spans[0]
        assert s["license"] == name and s["errors"] <= allowed
        assert distance(text[s["start"] : s["end"]].lower(), notice) <= s["errors"]
        assert s["word"] == len(plain_words(text[: s["start"]]))
    assert finder.scan("We accept no licence of any kind by post; general public welcome.")[1] == []


def test_empty_table_and_ids_of_any_type(spark):
    rows = spark.createDataFrame([("a", "MIT License"), (None, None)], "doc_id string, text string")
    assert {(r.doc_id, r.labels) for r in license_notices.license_summary(rows).collect()} == {("a", "mit"), (None, "")}
    assert license_notices.find_notices(rows.limit(0)).count() == 0
