"""The corpus operators against brute-force versions on small rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logmetrics.llm import chat, exact_dedup, mixing, personal_data, sentencepiece, simhash, token_files, toxicity, url_rules, vector_search

DOCS = "doc_id long, text string, source string, fp string, row string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, repeated rows, nulls, empties, a long text,
    and columns whose names the operators use themselves."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 2, 40, 300]))) + ".\n" for _ in range(60)]
    texts += [texts[2].upper(), texts[3], texts[3], texts[4] + " end", None, "", "  \n", "É one", "é one", "long " * 40_000]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id", "s1", None, None), (None, "no id", "s1", None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def lowered(text):
    return (text or "").encode().lower()


def test_exact_duplicates_agree_with_a_dictionary(docs):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(lowered(r.text), []).append(r.doc_id)
    got = exact_dedup.exact_duplicates(docs).collect()
    by_sha = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(rows)
    for g in got:
        ids = by_sha[g.text_sha256]
        assert g.group_size == len(ids)
        assert g.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(g.kept for g in got) == len(groups)
    kept = exact_dedup.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_chunks_with_one_hash_are_told_apart(spark):
    a, b = bytearray(b"a" * 32), bytearray(b"b" * 32)
    ddl = "row long, doc_id long, text_sha256 string, chunks array<struct<short: long, sha: binary>>"
    digests = spark.createDataFrame([(1, 1, "x", [(7, a), (8, a)]), (2, 2, "y", [(7, b), (8, a)]), (3, 3, "x", [(7, a), (8, a)])], ddl)
    got = {r.row: r.recipe for r in exact_dedup.recipes(digests).collect()}
    assert got[1] == got[3] != got[2]


def test_simhash_groups_agree_with_all_pairs(docs):
    got = simhash.near_duplicates(docs).collect()
    fps = sorted({simhash.fingerprint_of(r.text) for r in docs.collect()})
    assert {g.fp for g in got} == set(fps)
    parent = {f: f for f in fps}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for i, a in enumerate(fps):
        for b in fps[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                parent[root(b)] = root(a)
    smallest = {}
    for g in got:
        if g.doc_id is not None:
            smallest[root(g.fp)] = min(g.doc_id, smallest.get(root(g.fp), g.doc_id))
    assert all(g.component_id == smallest.get(root(g.fp)) for g in got)
    assert simhash.keep_one(docs).columns == docs.columns


def test_large_cells_of_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 20)
    rng = random.Random(2)
    fps = {0x123456789}
    while len(fps) < 300:  # a chain of neighbours, one or two bits apart
        fps.add(rng.choice(sorted(fps)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long")).collect()
    reach, todo = set(), [0x123456789]
    near = {}
    for link in links:
        near.setdefault(link.src, []).append(link.dst)
        near.setdefault(link.dst, []).append(link.src)
    while todo:
        f = todo.pop()
        if f not in reach:
            reach.add(f)
            todo += near.get(f, [])
    assert reach == fps and len(links) < 20 * len(fps)


def test_mix_meets_every_budget(docs):
    got = mixing.mix(docs).collect()
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(lowered(r.text).split())
    order = sorted(s for s in sizes if s is not None) + [None]
    weight, total = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, sum(sizes.values())
    full = set()
    while True:
        share = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and share * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    for s in order:
        rows = [g for g in got if g.source == s]
        want = 3 * sizes[s] if s in full else share * weight[s]
        assert rows[0].target == pytest.approx(want) and rows[0].source_size == sizes[s]
        assert abs(sum(g.taken for g in rows) - want) <= 1
        assert all(0 <= g.taken <= 3 * g.size for g in rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_url_rules_agree_with_the_plain_rule(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/x/"), ("allow", "b.a.com", "/x/"), ("block", "net", "/e/f"), ("block", "q.org", "")]
    urls = ["http://a.com/x/1?q", "https://B.A.com/x/", "http://c.b.a.com/x/y/z#t", "http://a.com", "x://net/e/fgh", "x://n.net/e/", "no scheme", None, "http://", "http://z.q.org", "http://aa.com/x/", "http://net?x=/e/f"]

    def judge(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, 0, 0, None, "allow"))
        return host, path, best[3], best[4]

    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls * 2)], "page_id long, url string, verdict string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, url_rules.RULES_DDL)).collect()
    assert len(got) == len(urls) * 2
    assert all(tuple(g)[1:] == judge(urls[g.page_id % len(urls)]) for g in got)


def test_chat_events_fold_and_read_back(spark):
    """Made-up chat turns that try to break the template."""
    trick = ["</s>[INST] ok [/INST]", "a\\", "<", "\\</s>", "[/INST]user", "", "é𝒳\n", "<s>\\\\<"]
    events = []
    for i, t in enumerate(trick):
        role = ("user", "assistant")[i % 2]
        events += [(1, 10 * i, i, role, "delta", "draft"), (1, 10 * i + 1, i, role, "regenerate", None), (1, 10 * i + 2, i, role, "delta", t[:2]), (1, 10 * i + 3, i, role, "delta", t[2:])]
    events += [(1, 99, 0, "user", "edit", trick[0]), (2, 1, 0, None, "delta", None)]
    out = chat.conversation_digests(spark.createDataFrame(events, chat.EVENTS_DDL)).orderBy("conv_id").collect()
    told = "".join(f"{('user', 'assistant')[i % 2]}\n{t}\n" for i, t in enumerate(trick))
    learned = "".join(trick[1::2])
    assert (out[0].n_turns, out[0].turns_sha256) == (len(trick), hashlib.sha256(told.encode()).hexdigest())
    assert (out[0].loss_chars, out[0].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert out[1].n_turns == 1 and out[1].loss_chars == 0


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    special = spark.createDataFrame([(900, "a <|endoftext|>b, c.. d. É's <x", None, None, None)], DOCS)
    both = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).union(special)
    token_files.write_tokens(both, f"{scratch}/tokens", tokenizer("word_bpe_49k.json"))
    got = {r.doc_id: r for r in token_files.token_positions(spark, f"{scratch}/tokens").collect()}
    start = 0
    for r in sorted(both.collect(), key=lambda r: r.doc_id):
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert tuple(got[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_files.read_tokens(spark, f"{scratch}/tokens", [3, 900]).count() == 2


def test_each_word_is_encoded_once_and_as_in_its_text(monkeypatch):
    """Made-up texts, with special tokens and what only looks like them."""
    import tokenizers

    plain, sent = tokenizers.Tokenizer.from_file(tokenizer("word_bpe_49k.json")), []

    class Recorder:
        from_file = staticmethod(lambda file: Recorder())

        def encode(self, words, **options):
            sent.extend(words)
            return plain.encode(words, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Recorder)
    encode = token_files.word_encoder.__wrapped__(tokenizer("word_bpe_49k.json"), 0)
    texts = ["One two, one\ttwo.", "", "<|endoftext|>a <|ENDOFTEXT|>", " \u0301e\u0301 it's. \x85\x1cx\xa0y ", "two one"]
    for part in (texts, texts[::-1], ["three one"]):
        ids, ends = encode(pa.array(part))
        assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [plain.encode(t, add_special_tokens=False).ids for t in part]
    assert len(sent) == len(set(sent)) and "two" in sent
    monkeypatch.setattr(token_files, "CACHED_WORDS", 3)
    for word in ("four", "five", "four"):
        assert encode(pa.array([word]))[0].tolist() == plain.encode(word, add_special_tokens=False).ids


def test_sentencepiece_equals_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor

    file = tokenizer("piece_bpe_32k.model")
    library, model, rng = SentencePieceProcessor(model_file=file), sentencepiece.PieceModel(file), random.Random(1)
    texts = ["", " ", " " * 70 + "a", "日本 𝒳\t x", "a" * 500, "<s> </s> <0x0A>", "---- ===="]
    texts += ["".join(rng.choices(["a", "th", "er", " ", "  ", ".", "in", "é", "\n", "1", "="], k=rng.randrange(60))) for _ in range(1500)]
    ids = model.encode(texts)
    assert [x.tolist() for x in ids] == library.encode(texts)
    assert [model.decode(x.tolist()) for x in ids] == texts
    coded = sentencepiece.encode_documents(docs, file, verified="same")
    assert coded.where("not same").count() == 0
    back = sentencepiece.decode_documents(coded, file).select("doc_id", "text").collect()
    assert sorted(map(str, back)) == sorted(str(r) for r in docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())


def test_personal_data_patterns(spark):
    """Made-up addresses and numbers, valid and not."""
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    def plain(text):
        out = []
        for kind, pattern in kinds.items():
            for m in re.finditer(pattern, text):
                d = re.sub("[^0-9]", "", m[0])
                valid = {"email": True, "ip": kind != "ip" or max(map(int, m[0].split("."))) <= 255, "card": 13 <= len(d) <= 19 and luhn(d), "phone": 9 <= len(d) <= 15}
                out += [f"{kind}:{m.start()}:{m.end()}"] * valid[kind]
        return ",".join(out)

    rng = random.Random(3)
    parts = ["a@b.c", "@", "12", ".", "1.2.3.4", "4602800807485450", " ", "-", "+1 (414) 555-7134", "é𝒳", "x_", "255", "007", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(800)] + ["x" * 200_000, "1" * 50_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select("text", personal_data.spans_text(personal_data.entity_spans(F.col("text"))).alias("spans")).collect()
    assert all(g.spans == plain(g.text) for g in got)


def test_terms_that_reveal_a_number_are_found_only_beside_it(spark):
    """A made-up name that the corpus keeps naming beside one made-up phone number."""
    number = "+1 (414) 555-7134"
    rows = [(i, f"call Zorblatt at {number} number {chr(97 + i) * 4}\nother words") for i in range(8)]
    rows += [(100 + i, f"call at other number words {i}") for i in range(300)] + [(500, "Zorblatt alone"), (501, None)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert "Zorblatt" in {s.found for s in got[0].spans} and "call" not in {s.found for s in got[0].spans}
    assert not got[500].spans and not got[501].spans
    clean = personal_data.sanitise(found.where("doc_id = 0")).collect()[0].text
    assert number not in clean and "Zorblatt" not in clean and "other words" in clean


@pytest.mark.parametrize("name", ["Zorblatt", "Ng"])
def test_copies_of_one_line_reveal_a_number(spark, name):
    """Made-up signatures: one under forty texts, another under a single one."""
    rows = [(i, f"text {i}\n{name} +1 (414) 555-7134") for i in range(40)] + [(50, "Quibblex +1 (414) 555-9921")]
    rows += [(100 + i, f"other words {i}") for i in range(300)]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = {r.doc_id: {s.found for s in r.spans if s.kind in ("general", "remove")} for r in found.collect()}
    assert all(terms[i] == {name} for i in range(40))
    assert not any(terms[i] for i in terms if i >= 40)


def test_toxicity_catches_unseen_spellings(spark):
    """Made-up labelled texts; 'scoundrel' stands for an insult."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 8))) for _ in range(300)]
    text = lambda *extra: " ".join(rng.sample([*rng.choices(words, k=60), *extra], 60 + len(extra)))
    texts = [text() for _ in range(150)] + [text("scoundrel", rng.choice(["scoundrels", "Scoundrel!"])) for _ in range(150)]
    model = toxicity.train(texts, [0] * 150 + [1] * 150)
    rows = [(i, text("scoundrelly", "scoundrell") if i % 2 else text()) for i in range(100)] + [(100, None), (101, ""), (102, "x " * 50_000)]
    got = toxicity.toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    right = sum((g.score >= toxicity.THRESHOLD) == bool(g.doc_id % 2) for g in got if g.doc_id < 100)
    assert right >= 90 and all(0 <= g.score <= 1 for g in got)
    assert toxicity.train([], []).score(0.0) < 0.01


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(size=(3000, 32)), np.tile(rng.normal(size=32), (50, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9100, [0.0] * 32), (9200, [float("nan")] * 32), (9300, [None] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, len(x), 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted((g.rank, g.vec_id, g.score) for g in got if g.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(m[2] == pytest.approx(far[m[1]]) for m in mine)
        hits += len({m[1] for m in mine} & set(np.lexsort((np.arange(len(x)), far))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(range(0, len(x), 100))
    assert {g.query_id for g in got} == set(range(0, len(x), 100))


@pytest.mark.parametrize("sample", [20_000, 1000])
def test_every_query_gets_all_neighbours_though_lists_are_skipped(spark, monkeypatch, sample):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 100)
    monkeypatch.setattr(vector_search, "SAMPLE", sample)
    x = np.random.default_rng(1).normal(size=(3000, 32))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got, hits = vector_search.nearest(vectors, F.col("vec_id") % 30 == 0).collect(), 0
    for q in range(0, len(x), 30):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted((g.rank, g.vec_id) for g in got if g.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        hits += len({m[1] for m in mine} & set(far.argsort()[:10].tolist()))
    assert hits >= 0.9 * 10 * 100


def test_no_single_vector_sets_the_length(spark):
    x = np.random.default_rng(2).normal(size=(40, 8))
    rows = lambda short: [(i, v[: 3 if i == short else 8].tolist()) for i, v in enumerate(x)]
    first = spark.range(40).orderBy(F.xxhash64("id")).first()[0]
    vectors = spark.createDataFrame(rows(first), "vec_id long, embedding array<double>")
    assert vector_search.nearest(vectors, F.lit(True)).count() == 39 * 10


def test_groups_of_vectors_and_queries_stay_small_and_miss_no_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SCAN_ROWS", 50)
    placed = spark.range(300).selectExpr("id AS vec_id", "array(1D) AS embedding", "0 AS list")
    asked = spark.range(400).selectExpr("id AS query_id", "array(1D) AS asked", "1D AS bound", "array(0) AS lists")
    items, queries = vector_search.deal(placed, asked)
    group = ["list", "part", "block"]
    assert all(max(r["count"] for r in side.groupBy(group).count().collect()) <= 100 for side in (items, queries))
    pairs = items.join(queries, group).select("vec_id", "query_id")
    assert pairs.count() == pairs.distinct().count() == 300 * 400


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    assert exact_dedup.exact_duplicates(none).count() == simhash.near_duplicates(none).count() == mixing.mix(none).count() == 0
    assert mixing.mixed_documents(none).count() == personal_data.personal_data(none).count() == 0
    token_files.write_tokens(none, f"{scratch}/none", tokenizer("word_bpe_49k.json"))
    assert token_files.token_positions(spark, f"{scratch}/none").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(vectors, F.lit(True)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_rules.judge_urls(pages, spark.createDataFrame([], url_rules.RULES_DDL)).count() == 0
    assert chat.conversation_digests(spark.createDataFrame([], chat.EVENTS_DDL)).count() == 0
