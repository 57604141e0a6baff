"""The whole way from documents to packed sequences, on rows made up for the test."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.packing import VOCABULARY

WORDS = [f"w{i}x" for i in range(400)]


def test_every_stage_takes_effect(spark, scratch, monkeypatch):
    draw = np.random.default_rng(3)
    good = {i: " ".join(draw.choice(WORDS, 60)) for i in range(200)}
    junk = {i: " $$$ ".join(draw.choice(WORDS, 40)).upper() for i in range(200, 300)}
    copies = {i: good[7] for i in range(300, 310)}
    private = {310: f"{good[8][::-1]} write to someone@example.org today"}
    texts = {**good, **junk, **copies, **private, 311: None, 312: ""}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    results = {}

    def watched(name, stage):
        def run(*args):
            results[name] = stage(*args).cache()
            return results[name]

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, scratch).collect()
    classified, distinct, clean, mixed, _ = [df.collect() for df in results.values()]

    kept = {r.doc_id for r in classified}
    assert len(kept & set(junk)) <= 2 and len(set(good) - kept) <= 4
    copied = {7, *copies} & kept
    assert {r.doc_id for r in distinct} & {7, *copies} == {min(copied)}
    assert all("@" not in (r.text or "") for r in clean) and len(clean) == len(distinct)
    assert {r.doc_id: r.text for r in clean if r.doc_id in good} == {r.doc_id: r.text for r in distinct if r.doc_id in good}
    assert all(df.columns == documents.columns for df in list(results.values())[:4])
    assert {r.doc_id for r in mixed} <= {r.doc_id for r in clean} and len(mixed) > len(clean)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    ids = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in mixed)
    assert sum(r.length for r in packed) == ids
