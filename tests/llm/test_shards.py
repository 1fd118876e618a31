"""Every document has one shard, and shards fit the limit unless one text exceeds it."""

from __future__ import annotations

from collections import defaultdict

from tablesmith.llm.shards import assign_shards, write_shards

from .samples import DOCUMENTS, documents, prose


def test_shards_fit_and_split_only_where_needed(spark):
    texts = [prose(5 + i % 90, i) for i in range(1500)] + [None, "", "x" * 9000, "é" * 3000]
    rows = assign_shards(documents(spark, texts), shard_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(len((r.text or "").encode()))
    assert {r.shard: (r.shard_bytes, r.shard_docs) for r in rows} == {s: (sum(x), len(x)) for s, x in shards.items()}
    assert all(sum(x) <= 4000 or len(x) == 1 for x in shards.values())
    names = set(shards)
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    for name in names:  # what was split did not fit before
        assert sum(sum(x) for s, x in shards.items() if s.startswith(name[:-1])) > 4000 or name == ""


def test_one_shard_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "abc", None, None, None), (1, "abc", None, None, None)], DOCUMENTS).selectExpr("*", "'old' as shard")
    assert [(r.shard, r.shard_bytes, r.shard_docs) for r in assign_shards(docs).collect()] == [("", 6, 3)] * 3
    assert assign_shards(docs.limit(0)).count() == 0
    repeated = assign_shards(docs, shard_bytes=3).collect()
    assert len(repeated) == 3 and len({r.shard for r in repeated if r.doc_id}) == 1


def test_written_shards_read_back(spark, tmp_path):
    docs = documents(spark, [prose(50, i) for i in range(60)])
    write_shards(docs, str(tmp_path / "out"), shard_bytes=3000)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(back.select(docs.columns).collect()) == sorted(docs.collect())


def test_columns_named_like_inner_ones_stay(spark):
    docs = documents(spark, [prose(50, i) for i in range(20)]).selectExpr("*", "1 as _low", "2 as _high", "3 as _hash", "4 as _cell", "5 as _shard", "6 as _document")
    out = assign_shards(docs, 1000)
    assert out.columns == [*docs.columns, "shard", "shard_bytes", "shard_docs"]
    assert {tuple(r)[5:11] for r in out.collect()} == {(1, 2, 3, 4, 5, 6)} and out.count() == 20
