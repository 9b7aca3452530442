"""Phrases against plain counts of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logmetrics.llm import phrases

DOCS = "doc_id long, text string, lang string, n string"


def plain(docs, least, longest, top, covered):
    seen, total = Counter(), Counter()
    for text, lang in docs:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                seen.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    often = {p: n for p, n in seen.items() if n >= least and len(p) > 2}
    hidden = set()
    for p, n in often.items():
        for size in range(2, len(p) - 1):
            for i in range(1, len(p) - size + 1):
                inner = (p[0], *p[i : i + size])
                if 100 * n >= covered * seen[inner]:
                    hidden.add(inner)
    rows = {}
    for p, a in often.items():
        if p not in hidden:
            lang, n = p[0], total[p[0]]
            cuts = [(1000 * a * n // (seen[p[: k + 1]] * seen[(lang, *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            row = (-score, -a, " ".join(p[1:]).encode(), seen[p[: k + 1]], seen[(lang, *p[k + 1 :])], n)
            rows.setdefault(lang, []).append(row)
    return {(lang, i, r[2].decode(), -r[1], r[3], r[4], r[5], -r[0]) for lang, rs in rows.items() for i, r in enumerate(sorted(rs)[:top], 1)}


@pytest.fixture(scope="module")
def docs():
    """Made-up texts of few words with set phrases, odd white space and repeated rows."""
    rng = random.Random(3)
    words = [*"abcdefghij", "É", "é", "\x1c", "𝒳", "new york", "to be or not to be", "in spite of the", "x x x x x x"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "A "]) for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "en", "fr", None, "und"])) for _ in range(700)]
    return rows + rows[:3] * 20 + [(None, "en"), ("", None), ("one two three " * 20_000, "de")]


@pytest.mark.parametrize("least, longest, covered, block", [(100, 5, 100, 2_000_000), (20, 4, 90, 3000), (20, 2, 100, 3000), (30, 5, 100, 500)])
def test_phrases_agree_with_plain_counts(spark, monkeypatch, docs, least, longest, covered, block):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 100)
    rows = spark.createDataFrame([(i, t, lang, "n") for i, (t, lang) in enumerate(docs)], DOCS).repartition(3)
    got = phrases.collocations(rows, least, longest, 50, covered)
    assert {tuple(r) for r in got.collect()} == plain(docs, least, longest, 50, covered)


def test_a_task_reports_each_phrase_once(monkeypatch):
    """Made-up texts in many blocks, and a task that may hold few phrases."""
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 50)
    texts = pa.record_batch({"lang": ["en", "fr"] * 60, "text": ["a b c. b c d e"] * 120})
    every = [np.full(phrases.FILTER_BITS // 8, 255, np.uint8)] * 2
    rows = [r for batch in phrases.task_phrases(iter([texts]), 2, every) for r in batch.to_pylist()]
    counts = {(r["lang"], r["phrase"]): r["n"] for r in rows}
    assert len(rows) == len(counts) == 2 * (1 + 5 + 4)
    assert (counts["en", ""], counts["fr", "b c"], counts["en", "e"]) == (420, 120, 60)
    monkeypatch.setattr(phrases, "PHRASES_HELD", 5)
    sent = Counter()
    for batch in phrases.task_phrases(iter([texts]), 2, every):
        for r in batch.to_pylist():
            sent[r["lang"], r["phrase"]] += r["n"]
    assert sent == counts


def test_a_task_adds_up_several_partitions(spark):
    """A made-up text that stands in each of many small partitions."""
    docs = spark.range(0, 320, 1, 160).select(F.lit("en").alias("lang"), F.lit("a b").alias("text"))
    every = [np.full(phrases.FILTER_BITS // 8, 255, np.uint8)] * 2
    rows = phrases.phrase_parts(docs, 2, every).collect()
    assert len(rows) == 4 * max(spark.sparkContext.defaultParallelism, 160 // phrases.PARTITIONS_JOINED)
    assert sum(r.n for r in rows if r.phrase == "a b") == 320


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(1)
    a, b = ((rng.pareto(0.7, 400_000) * 20).astype(np.int64) % 6000 for _ in range(2))
    first, second, counts, pair_at = phrases.count_pairs(a, b)
    assert len(counts) == len(set(zip(first.tolist(), second.tolist(), strict=True)))
    assert (first[pair_at] == a).all() and (second[pair_at] == b).all()
    assert (np.bincount(pair_at) == counts).all()


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    counts = {"": 9 * 10**17 + 7, "a": 3 * 10**15 + 1, "b": 7 * 10**15 + 3, "a b": 10**15 + 9}
    known = spark.createDataFrame([("en", p, n) for p, n in counts.items()], "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "count_phrases", lambda *args: known)
    docs = known.select("lang", F.lit("a b").alias("text"))
    row = phrases.collocations(docs, longest=2).collect()[0]
    assert row.score == 1000 * counts["a b"] * counts[""] // (counts["a"] * counts["b"])


def test_tables_without_words(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([(1, " ", "en", None), (2, None, None, None)], DOCS)).count() == 0
