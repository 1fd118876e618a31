"""Source targets equal a step-by-step sharing, and the words taken come near them."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tablesmith.llm.mixing import mix_sources, mixing_plan

from .samples import DOCUMENTS, documents, prose


def _docs(spark, counts, seed=1):
    draw = random.Random(seed)
    rows = []
    for source, n in counts.items():
        rows += [(len(rows) + i, None if draw.random() < 0.05 else "w " * draw.randrange(1, 60), "en", source, 0) for i in range(n)]
    rows.append((len(rows), " \n", "en", "empty", 0))
    return spark.createDataFrame(rows, DOCUMENTS)


def _shared(sizes):
    """Share by weight, stop each source at three times its size, and share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=str) + ([None] if None in sizes else [])
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 3 * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= 3 * sizes[s]}
        target.update({s: 3.0 * sizes[s] for s in full})
        open_ -= full
    return target


@pytest.mark.parametrize("counts", [{"a": 900, "b": 300, "é": 20, "z": 400, None: 50}, {"only": 40}, {"a": 1, "b": 2000, "c": 3, "d": 4}])
def test_plan(spark, counts):
    rows = mixing_plan(_docs(spark, counts)).collect()
    source = {r.doc_id: r.source for r in _docs(spark, counts).collect()}
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, 0
    for r in rows:
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        longest = max(longest, r["size"])
        assert r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
    assert target == pytest.approx(_shared(sizes))
    assert all(abs(taken[s] - target[s]) <= longest / 2 for s in sizes)
    assert {source[r.doc_id]: r.source_size for r in rows} == sizes


def test_reruns_agree_and_the_mix_follows_the_plan(spark):
    docs = _docs(spark, {"a": 300, "b": 100, None: 30})
    plan = {r.doc_id: r.taken // r["size"] for r in mixing_plan(docs).collect() if r.taken}
    assert plan == {r.doc_id: r.taken // r["size"] for r in mixing_plan(docs.repartition(5)).collect() if r.taken}
    mixed = mix_sources(docs.selectExpr("*", "1 as target", "2 as full"))
    assert mixed.columns == [*docs.columns, "target", "full"]
    copies = {r.doc_id: r["count"] for r in mixed.where("text is not null and text != ' \n'").groupBy("doc_id").count().collect()}
    assert copies == plan


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b", None, None, None), (1, "a b c", None, "x", None), (1, "a b c", None, "x", None), (2, None, None, "y", None)], DOCUMENTS)
    assert mixing_plan(docs).count() == 4 and mixing_plan(docs.limit(0)).count() == 0
    assert [r.taken for r in mixing_plan(docs.where("doc_id = 2")).collect()] == [0]
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_named_like_inner_ones_stay(spark):
    docs = documents(spark, [prose(50, i) for i in range(20)]).selectExpr("*", "5 as _size", "6 as _hash", "'s' as _source", "7 as _no_source", "8 as _copy", "9 as _document")
    out = mix_sources(docs)
    assert out.columns == docs.columns and {tuple(r)[5:] for r in out.collect()} == {(5, 6, "s", 7, 8, 9)}
