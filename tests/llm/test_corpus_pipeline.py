"""The corpus pipeline: what each stage removes is gone, and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline
from tripscope.sources.tables import read_table


def test_stages_on_made_up_documents(spark, tmp_path):
    rnd = random.Random(12)
    words = ["".join(rnd.choices("aeioustrnl", k=rnd.randint(2, 9))) for _ in range(900)]
    texts = {i: " ".join(rnd.choices(words, k=90)) for i in range(30)}
    item = " ".join(rnd.choices(words, k=30))
    notice = "This notice stands under every one of these texts."
    texts |= {30: texts[3] + " more", 31: f"{texts[4]} {item}", 32: "12 34 !!", 33: None}
    texts |= {i: f"{texts[i]}\n{notice}" for i in (10, 11, 12)}
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(out) == set(range(30))
    assert out[10].text == texts[10].removesuffix(f"\n{notice}") and out[12].text == texts[12]
    assert all(r.n_tokens == len(r.ids) > 90 for r in out.values())


def test_stored_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert [(f.name, f.dataType) for f in kept.schema] == [(f.name, f.dataType) for f in docs.schema]
    assert 0 < corpus_pipeline.run(spark, small_dir).count() <= docs.count()
