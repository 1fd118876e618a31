"""The pipeline drops what each stage should drop and keeps clean documents."""

from __future__ import annotations

import corpus_pipeline

from .samples import DOCUMENTS, documents, prose


def test_pipeline(spark, tmp_path):
    clean = [prose(80 + i, 1000 + i) for i in range(40)]
    item = prose(30, 5)
    junk = ["too short", None, "loop " * 200]
    leak = prose(100, 6) + item
    texts = [*clean, clean[3], clean[4] + "end", leak, *junk]
    docs = documents(spark, texts, "a").union(documents(spark, [prose(100, 7)], "b", first=900)).union(documents(spark, [prose(100, 8)], None, first=901))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "shard", "shard_bytes", "shard_docs"]
    ids = [r.doc_id for r in out.collect()]
    assert set(ids) <= {*range(40), 900, 901} and {900, 901} <= set(ids)
    assert ids.count(900) == 3 and ids.count(901) == 3


def test_stages_keep_the_columns(spark, tmp_path):
    docs = spark.createDataFrame([(1, prose(90, 1), None, None, None), (None, None, None, None, None)], DOCUMENTS)
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert [r.doc_id for r in out.collect() if r.text] == [1] * out.where("text is not null").count()
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
