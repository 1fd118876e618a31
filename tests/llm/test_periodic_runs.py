"""Runs equal those found by trying every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.llm.periodic_runs import find_runs, periodic_runs

from .samples import DOCUMENTS, documents, prose


def _plain(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start >= q and i + q - start >= least:
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9), st.integers(0, 40), st.sampled_from([2, 12]))
def test_runs_equal_trying_every_period(start, period, more, least):
    symbols = start + [start[i % min(period, len(start))] for i in range(more)] if start else []
    got = [x.tolist() for x in find_runs(np.array(symbols, np.uint64), least)]
    assert list(zip(*got)) == _plain(symbols, least)


def test_long_loops_take_little_time():
    for period in (1, 700):
        assert [x.tolist() for x in find_runs(np.arange(200_000, dtype=np.uint64) % period)] == [[0], [200_000], [period]]


def test_texts(spark):
    draw = random.Random(2)
    loops = [" ".join(["round and round it goes"] * 4), "a b\n" * 9, "no " * 11, "no " * 12]
    texts = [None, "", " \t\n", "one", *loops, "\t é𝒳 ß " * 30]
    texts += [prose(draw.randrange(90), i) + draw.choice(loops) + " " + prose(draw.randrange(90), i + 1) for i in range(150)]
    texts += [texts[20], texts[20], prose(3000, 7) * 2]
    got = {r.doc_id: r for r in periodic_runs(documents(spark, texts).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = _plain(words, 12)
        gone = {w for s, n, q in want for w in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x " * 20, None, None, None), (1, None, None, None, None), (1, None, None, None, None)], DOCUMENTS)
    docs = docs.selectExpr("*", "1 as runs", "2 as collapsed")
    assert sorted((len(r.runs), r.collapsed) for r in periodic_runs(docs).collect()) == [(0, ""), (0, ""), (1, "x")]
    assert periodic_runs(docs.limit(0)).count() == 0
