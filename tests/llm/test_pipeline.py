"""The corpus pipeline on odd documents. All texts are made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def test_clean_documents_reach_the_sequences(spark, scratch):
    draw = random.Random(3)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))

    clean = [prose(200) for _ in range(6)]
    texts = [*clean, clean[0].upper(), clean[1] + " more", None, "", "too short", "again and again " * 50]
    rows = [(i, t, None, [None, "a", "b"][i % 3], None, "clash", 5, "clash") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, _kept_id string, _used long, _USES string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    # Of equal texts the largest id stays, of near copies the smallest.
    assert {r.doc_id for r in pieces} <= {6, 1, 2, 3, 4, 5}
    assert len({r.doc_id for r in pieces}) >= 4
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)
    assert all(len(r.ids) == r.length for r in pieces)


def test_each_stage_takes_an_empty_table(spark, scratch):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, nothing, scratch)
        assert found.collect() == []
        assert stage is corpus_pipeline.packed or found.columns == nothing.columns


def test_repeated_rows_are_used_as_one(spark, scratch):
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(100)) for _ in range(8)]
    # Two texts share an id, and two have none.
    rows = [(i, t, "en", "a", len(t)) for i, t in zip([0, 1, 2, 3, 6, 6, None, None], texts, strict=True)]
    once = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    united = once.unionAll(once)
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies):
        assert sorted(r.text for r in stage(spark, united, scratch).collect()) == sorted(texts)
    used = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, once, scratch).collect())
    assert sum(used.values()) == 12 and max(used.values()) <= 2
    twice = Counter(r.text for r in corpus_pipeline.mixed_sources(spark, united, scratch).collect())
    assert sum(twice.values()) == 24 and max(twice.values()) <= 4
    united.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert len(pieces) == 12 and len({(r.sequence_id, r.offset) for r in pieces}) == 12
