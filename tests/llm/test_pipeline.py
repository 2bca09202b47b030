"""The corpus pipeline from end to end, on made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = ("the of and to a in that it was he for on are with as his they at be this from have or by one had not but what all were when "
         "river stone walks under bright old trees sings nobody while rain falls quiet roofs garden window letter morning").split()


def prose(seed, n=150):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + f" ending number {seed}"


def test_each_decision_takes_effect(spark, scratch):
    item = prose(999, 40)
    texts = {i: prose(i) for i in range(60)}
    texts |= {100: texts[5], 101: "too short", 102: "### | ### | " * 80, 103: f"{prose(103)} {item} {prose(104)}", 104: None}
    rows = [(i, t, "en", "book", len(t or "")) for i, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
     .write.parquet(f"{scratch}/documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept[0] == {*range(60), 100, 103}
    assert len(kept[1]) == 61 and len(kept[1] & {5, 100}) == 1
    assert kept[2] == kept[1] - {103} and kept[3] == kept[2]  # one source keeps its size
    index = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in index} == kept[3]
    assert [r.start for r in sorted(index, key=lambda r: r.doc_id)] == [sum(x.n_tokens for x in index if x.doc_id < r.doc_id)
                                                                        for r in sorted(index, key=lambda r: r.doc_id)]
