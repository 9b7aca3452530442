"""The whole pipeline on small tables, against plain versions of its filters."""

import random

import corpus_pipeline


def test_the_pipeline_keeps_what_plain_filters_keep(spark, scratch):
    """Made-up documents; 'scoundrel' stands for an insult."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulmnrst", k=6)) for _ in range(500)]
    plain = [" ".join(rng.choices(words, k=120)) for _ in range(160)]
    toxic = [f"{t} scoundrel scoundrels you scoundrel" for t in (" ".join(rng.choices(words, k=100)) for _ in range(120))]
    near = [f"{t} end" for t in plain[:20]]
    texts = [*plain, *toxic, *near, *(t.upper() for t in plain[20:40])]
    docs = [(i, t, "en", f"s{i % 2}", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(160 <= i < 280)) for i in range(0, 280, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    out = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in out}
    assert not kept & set(range(160, 280))
    copies = {i: j for i, j in zip(range(20, 40), range(300, 320), strict=True)}  # of equal texts the larger id stays
    assert not kept & set(copies) and kept <= set(range(160)) | set(range(280, 320))
    groups = [{i, 280 + i} for i in range(20)]
    assert sum(len(g & kept) > 1 for g in groups) <= 5  # a short text's fingerprint may differ in more bits
    taken = {s: sum(120 for r in out if r.source == s) for s in ("s0", "s1")}
    assert abs(taken["s0"] / taken["s1"] - 5 / 2) < 0.3 and all(len(r.token_ids) > 0 for r in out)
