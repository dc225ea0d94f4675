"""The corpus pipeline and its filtering stages on documents made up for the tests."""

import os

import pytest

import corpus_pipeline
from fieldcast.llm.decontamination import without_benchmark
from fieldcast.llm.near_duplicates import without_near_duplicates
from tests.llm.test_corpus_operators import made_up

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def rows_of(texts):
    return [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]


def test_filters_keep_all_columns_and_clean_documents(spark):
    passage = made_up(14, 99)
    copy = made_up(80, 1)
    texts = {1: copy, 2: copy + " more", 3: copy, 4: None, 5: "", 6: made_up(50, 2), 7: made_up(50, 3) + " " + passage, 8: made_up(50, 4)}
    docs = spark.createDataFrame(rows_of(texts), COLUMNS)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 4, 5, 6, 7, 8}
    items = spark.createDataFrame([(1, passage), (2, None), (3, made_up(20, 98))], "item_id bigint, text string")
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 5, 6, 8}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_drops_junk_and_leaks_and_packs_the_rest(spark, tmp_path):
    passage = made_up(14, 99)
    texts = {i: made_up(60, i) for i in range(60)}
    texts |= {i: "!! ".join(made_up(60, i).upper().split()) for i in range(60, 90)}
    texts |= {i: made_up(30, i) + " idiot moron " + made_up(30, -i) for i in range(90, 120)}
    texts[201] = made_up(60, 201) + " " + passage
    spark.createDataFrame(rows_of(texts), COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(not 60 <= i < 90), int(i >= 90)) for i in range(0, 120, 2)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} == set(range(60))
    room = {}
    for r in pieces:
        room[r["sequence_id"]] = room.get(r["sequence_id"], 0) + r["length"]
    assert max(room.values()) <= 4096 and len(room) == -(-sum(room.values()) // 4096)
