"""The filtering stages on odd rows: exactly one row of each group stays, as it was."""

import random
import time
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from logmetrics.llm import exact_dedup, mixing, personal_data, sentencepiece, simhash, toxicity

#: Columns named as the stages might name their own.
DOCS = "doc_id long, text string, source string, score double, stays string, _sha string, rows string"


def fingerprint(text):
    """Majority of the bits of all hashes of three-word shingles."""
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, null ids, and two texts under one id."""
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    texts = [text(400) for _ in range(30)]
    near = [" ".join([*t.split()[:-1], "end"]) for t in texts[:10]]
    rows = [(i, t) for i, t in enumerate([*texts, *near, *texts[:5], texts[6].upper(), "", None])]
    rows += [(None, text(300))] * 3 + [(None, texts[2]), (None, near[3]), (7, text(200)), (7, texts[20]), (7, texts[20])]
    return spark.createDataFrame([(i, t, f"s{n % 3}", 0.5, "x", "y", str(n)) for n, (i, t) in enumerate(rows)], DOCS).repartition(4)


def test_exactly_one_row_of_each_exact_group_stays(docs):
    rows, kept = docs.collect(), exact_dedup.keep_one(docs).collect()
    assert not Counter(map(repr, kept)) - Counter(map(repr, rows))
    best = {}
    for r in rows:
        key = (r.text or "").lower()
        best[key] = max(best.get(key, -1), -1 if r.doc_id is None else r.doc_id)
    assert sorted(((r.text or "").lower(), -1 if r.doc_id is None else r.doc_id) for r in kept) == sorted(best.items())


def test_exactly_one_row_of_each_near_group_stays(docs):
    rows, kept = docs.collect(), simhash.keep_one(docs).collect()
    assert not Counter(map(repr, kept)) - Counter(map(repr, rows))
    prints = {r.text: fingerprint(r.text) for r in rows}
    assert {(r.fp & (2**64 - 1)) for r in simhash.near_duplicates(docs).collect()} == set(prints.values())
    groups = [{f} for f in set(prints.values())]
    for a in prints.values():
        joined = [g for g in groups if any((a ^ b).bit_count() <= 3 for b in g)]
        groups = [g for g in groups if g not in joined] + [set().union(*joined)]
    smallest = lambda rs: min((r.doc_id for r in rs if r.doc_id is not None), default=None)
    for g in groups:
        stays = [r for r in kept if prints[r.text] in g]
        assert len(stays) == 1 and stays[0].doc_id == smallest([r for r in rows if prints[r.text] in g])


def test_mixed_documents_follow_the_mix(docs):
    shares, words = {}, lambda t: len((t or "").split())
    taken = Counter((r.source, r.doc_id, r.size) for r in mixing.mix(docs).collect() for _ in range(r.size and round(r.taken / r.size)))
    for r in mixing.mix(docs).collect():
        shares[r.source] = r.target
    mixed = mixing.mixed_documents(docs)
    got = Counter((r.source, r.doc_id, words(r.text)) for r in mixed.collect())
    assert mixed.columns == docs.columns and sum(abs(got[k] - taken[k]) for k in got | taken) <= len(shares)
    for source, target in shares.items():
        assert abs(sum(k[2] * n for k, n in got.items() if k[0] == source) - target) <= 400


def test_columns_named_like_results(spark, docs):
    """Made-up labels; the stages leave or replace columns that bear their results' names."""
    import os

    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    kept = toxicity.keep_clean(docs, labels)
    assert kept.columns == docs.columns and kept.where("score != 0.5").count() == 0
    assert toxicity.keep_clean(docs.limit(0), labels).count() == 0
    older = docs.select("doc_id", "text", F.lit("old").alias("token_ids"))
    coded = sentencepiece.encode_documents(older, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert coded.columns == ["doc_id", "token_ids"] and coded.where("doc_id = 0").head().token_ids
    assert sentencepiece.encode_documents(older.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0


def test_a_text_with_many_addresses_takes_seconds(spark):
    """A made-up server log in one text."""
    text = "".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255} a\n" for i in range(100_000))
    rows = spark.createDataFrame([(1, text), (2, "1.2.3.4")], "doc_id long, text string")
    began = time.time()
    found = personal_data.personal_data(rows).select("doc_id", "text", F.filter("spans", lambda s: s["kind"] == "ip").alias("spans")).collect()
    assert time.time() - began < 120
    spans = {r.doc_id: r.spans for r in found}
    assert len(spans[1]) == 100_000 and all(text[s.start : s.end] == s.found for s in spans[1])
