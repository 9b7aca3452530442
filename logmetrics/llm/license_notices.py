"""Find short license notices in texts, misspelt ones included.

A notice with up to k errors still holds one of k + 1 parts unchanged, so the parts of all
notices are looked up first, in one pass over each text. Only where one stands is the text
compared with the notice, by the ``regex`` library's matching with bounded errors: places
without an error first, then what lies between them.

Texts are compared by their words alone: runs of letters, digits and characters outside
ASCII, in lower case (A-Z only), whatever stands between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: License and notice, in words as they are compared. The first four name a license outright.
NAMES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
NOTICES = [
    *NAMES,
    ("agpl", "gnu affero general public license"),
    ("all-rights-reserved", "all rights reserved"),
    ("bsd", "bsd license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("cc-by", "creative commons attribution"),
    ("cc-by-nc", "cc by nc"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("gpl", "gnu public license"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "released under the mit license"),
    ("mpl", "mozilla public license"),
    ("public-domain", "released into the public domain"),
]
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12

SPANS = "array<struct<license: string, notice: string, errors: int, word: long, start: long, end: long>>"
_ARROW_SPANS = pa.list_(pa.struct([("license", pa.string()), ("notice", pa.string()), ("errors", pa.int32()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = regex.compile(r"[0-9A-Za-z\u0080-\U0010FFFF]+")


class NoticeFinder:
    """Looks for all notices of a list at once."""

    def __init__(self, notices: Sequence[tuple[str, str]]) -> None:
        self.notices = [(name, notice, len(notice) // CHARS_PER_ERROR) for name, notice in notices]
        self.exact = [regex.compile(f"(?<= ){regex.escape(n, literal_spaces=True)}(?= )") for _, n, _ in self.notices]
        self.fuzzy = [regex.compile(f"(?e)(?<= )(?:{regex.escape(n, literal_spaces=True)}){{e<={k}}}(?= )") for _, n, k in self.notices]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for i, (_, notice, errors) in enumerate(self.notices):
            whole = f" {notice} "
            cuts = [len(whole) * part // (errors + 1) for part in range(errors + 2)]
            for a, b in pairwise(cuts):
                seeds.setdefault(whole[a:b], []).append((i, b))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, uses)
        self.seeds.make_automaton()

    def _windows(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Notice, start and end of each stretch that may hold the notice."""
        near: dict[int, list[tuple[int, int]]] = {}
        for last, uses in self.seeds.iter(text):
            for i, seed_end in uses:
                start, (_, notice, errors) = last + 1 - seed_end, self.notices[i]
                near.setdefault(i, []).append((max(start - errors, 0), start + len(notice) + 2 + errors))
        for i, windows in near.items():
            windows.sort()
            start, end = windows[0]
            for a, b in windows[1:]:
                if a > end:
                    yield i, start, end
                    start = a
                end = max(end, b)
            yield i, start, end

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Start, end, notice and errors of each notice in a text of words with one space
        before, between and after them."""
        found = []
        for i, start, end in self._windows(text):
            exact = [m.span() for m in self.exact[i].finditer(text, start, end)]
            found += [(a, b, i, 0) for a, b in exact]
            if self.notices[i][2]:
                for (_, a), (b, _) in pairwise([(start, start), *exact, (end, end)]):
                    found += [(*m.span(), i, sum(m.fuzzy_counts)) for m in self.fuzzy[i].finditer(text, a, b)]
        return sorted(found)

    def scan(self, text: str) -> tuple[int, list[dict]]:
        """The number of words of a text, and its notices with their places in it."""
        words = text.encode().translate(_BYTES).split()
        plain = f" {b' '.join(words).decode()} "
        found = self.find(plain)
        if not found:
            return len(words), []
        spans, word, at, places, place = [], 0, 0, enumerate(_WORD.finditer(text)), (-1, None)
        starts, ends = [], {}
        for a, b, i, errors in found:
            word += plain.count(" ", at, a)
            at = a
            last = word - 1 + plain.count(" ", a, b)
            starts.append((word - 1, last, i, errors))
            ends[last] = ends[word - 1] = None
        wanted = sorted(ends)
        for w in wanted:
            while place[0] < w:
                place = next(places)
            ends[w] = place[1].span()
        for first, last, i, errors in starts:
            name, notice, _ = self.notices[i]
            spans.append({"license": name, "notice": notice, "errors": errors, "word": first, "start": ends[first][0], "end": ends[last][1]})
        return len(words), spans


def find_notices(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words`` and ``notices``, in order of
    place: ``license``, ``notice`` as listed, its ``errors`` (characters inserted, left out
    or replaced), the number of its first ``word``, and ``start, end`` in characters of the
    text, end exclusive.

    Null and empty texts have no words and no notices. Repeated rows and null ids give a row
    each, other columns are ignored, and an empty table gives an empty result."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            results = [finder.scan(t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array([n for n, _ in results], pa.int64()),
                "notices": pa.array([s for _, s in results], _ARROW_SPANS),
            })

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(f"n_words long, notices {SPANS}")])
    return texts.mapInArrow(scan, schema)


def license_summary(docs: DataFrame) -> DataFrame:
    """Which licenses each document names: ``n_words``; ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` of the names in ``NAMES`` that stand there without an
    error; ``labels`` of all notices; and ``score``, how exactly the best one is met."""
    exact = [n for _, n in NAMES]
    base = F.filter("notices", lambda s: (s["errors"] == 0) & s["notice"].isin(exact))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(spans["license"])), ",")
    likeness = F.transform("notices", lambda s: 1 - s["errors"] / F.length(s["notice"]))
    found = find_notices(docs).withColumn("base", base)
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base.word")).alias("first_word"), F.array_max(F.col("base.word")).alias("last_word"),
        names(F.col("base")).alias("base_labels"), names(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
    )
