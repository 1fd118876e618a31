"""Removed bytes equal those of looking up every 100-byte string among the earlier ones."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tablesmith.llm import repeated_text
from tablesmith.llm.repeated_text import ENTRY, SuffixLevels, _split_copies, remove_repeated_text, repeated_text_report, suffix_entries
from tablesmith.llm.text import window_hashes

from .samples import DOCUMENTS, prose


def _plain(rows):
    seen, out = set(), {}
    for doc, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            else:
                seen.add(data[i : i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
        out[doc] = (doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()), kept
    return out


def _rows():
    draw = random.Random(4)
    passages = [prose(n, n) for n in (12, 18, 25, 60, 200)]
    rows = []
    for i in range(400):
        text = prose(draw.randrange(0, 120), 500 + i)
        for p in draw.sample(passages, draw.randrange(3)):
            cut = draw.randrange(len(text) + 1)
            text = text[:cut] + p[draw.randrange(40) :] + text[cut:]
        rows.append((i, text))
    odd = [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "ab" * 400, "é𝒳" * 90, "é𝒳" * 90 + "é", "loop of words " * 300, rows[7][1], rows[7][1]]
    rows += [(1000 - i, t) for i, t in enumerate(odd)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("common", [0.005, 0.0])
def test_report_equals_a_lookup_of_every_string(spark, monkeypatch, common):
    """With no lower share, suffixes in 50 documents count as common and are compared window by window."""
    monkeypatch.setattr(repeated_text, "_COMMON", common)
    rows = _rows()
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], DOCUMENTS).repartition(7)
    want = _plain(rows)
    assert {r.doc_id: tuple(r) for r in repeated_text_report(docs).collect()} == {i: w for i, (w, _) in want.items()}


def test_texts_without_repeats(spark):
    rows = _rows()[:80]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], DOCUMENTS)
    got = {r.doc_id: r.text for r in remove_repeated_text(docs).collect()}
    assert got == {i: kept.decode(errors="ignore") for i, (_, kept) in _plain(rows).items()}


def test_different_texts_around_one_suffix_stay_apart():
    draw, n = np.random.default_rng(5), 30_000
    pool = draw.integers(97, 123, 2_000_000).astype(np.uint8)
    least = int(np.argmin(window_hashes(pool, 32)))
    texts = draw.integers(97, 123, (n, 168)).astype(np.uint8)
    texts[:, 68:100] = pool[least : least + 32]
    entries = suffix_entries(texts.ravel(), np.arange(n + 1) * 168, np.arange(n), np.zeros(0, np.uint64))
    assert (entries["size"] == 69).mean() > 0.99
    assert not len(_split_copies(entries)[1])


def test_levels_grow_geometrically():
    draw, levels, seen, later = np.random.default_rng(3), SuffixLevels(), [], 0
    for turn in range(200):
        batch = np.zeros(30, ENTRY)
        batch["key"] = np.sort(draw.choice(4000, 30, replace=False))
        batch["doc"], batch["at"] = draw.integers(0, 1000, 30), turn
        seen += batch["key"].tolist()
        later += len(levels.add(batch))
        sizes = [len(x) for x in levels.levels]
        assert all(a >= 2 * b for a, b in zip(sizes, sizes[1:]))
    assert later == len(seen) - len(set(seen)) and levels.entries()["key"].tolist() == sorted(set(seen))


def test_odd_tables(spark):
    text = prose(60, 1)
    docs = spark.createDataFrame([(None, text, None, None, None), (5, text, None, None, None), (5, text, None, None, None), (6, text, None, None, None), (None, None, None, None, None)], DOCUMENTS).selectExpr("*", "1 as at", "2 as key")
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed) for r in repeated_text_report(docs).collect()), key=str)
    size = len(text)
    assert got == sorted([(None, size, 0), (None, 0, 0), (5, size, 0), (5, size, 0), (6, size, size)], key=str)
    assert repeated_text_report(docs.limit(0)).count() == 0
