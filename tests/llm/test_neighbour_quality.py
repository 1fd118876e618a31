"""The neighbour vote is exact, and it separates held-out documents."""

from __future__ import annotations

import zlib

import numpy as np

from tablesmith.llm.jobs import neighbour_quality
from tablesmith.llm.neighbour_quality import NEIGHBOURS, NeighbourModel, fit_quality, score_quality

from ..conftest import tables
from .samples import DOCUMENTS, documents, prose


def test_held_out_accuracy(spark):
    root = tables("sf0.1")
    rows = {r.doc_id: r for r in neighbour_quality(spark, root).collect()}
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in rows.items())
    right = [rows[r.doc_id].predicted == r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect() if rows[r.doc_id].held_out]
    assert len(right) > 500 and np.mean(right) > 0.97


def test_votes_equal_a_plain_search():
    draw = np.random.default_rng(1)
    shares, labels = draw.random((200, 2056), dtype=np.float32) ** 8, draw.integers(0, 2, 200)
    model = NeighbourModel.fit(shares, labels)
    for row, score in zip(shares[:20], model.scores(shares[:20])):
        vector = np.sqrt(row) * model.weights @ model.projection
        similar = np.maximum(model.vectors @ vector / np.linalg.norm(vector), 0)
        near = np.argsort(-similar)[:NEIGHBOURS]
        votes = similar[near].astype(float) ** 8
        assert abs(score - (votes * labels[near]).sum() / votes.sum()) < 1e-3


def test_odd_tables(spark):
    good, bad = [prose(60, i) for i in range(30)], [f"x{i} ### " * 40 for i in range(30)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)] + [(1, 1, 0), (None, 1, 0), (2, None, 0)], "doc_id bigint, quality int, toxic int")
    model = fit_quality(docs.selectExpr("*", "1 as label", "0 as quality"), labels)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, None), (2, good[0], None, None, None), (2, good[0], None, None, None), (3, bad[0] * 2000, None, None, None)], DOCUMENTS)
    got = [(r.doc_id, r.held_out, r.predicted) for r in score_quality(odd.selectExpr("*", "1 as score"), model).orderBy("doc_id").collect()]
    held = {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in (1, 2, 3)}
    assert got == [(None, False, 0), (1, held[1], 0), (2, held[2], 1), (2, held[2], 1), (3, held[3], 0)]
    untaught = fit_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, untaught).collect()} == {0.0}
    assert score_quality(docs.limit(0), model).count() == 0
