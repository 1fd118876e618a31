"""Benchmark search equals a plain search for every word window."""

from __future__ import annotations

import hashlib
import random
import re

from tablesmith.llm.contamination import contamination_report, drop_contaminated, find_contamination

from .samples import DOCUMENTS, documents, prose

ITEMS = [("7", prose(40, 1)), ("10", prose(10, 2)), ("2", "Short ITEM here"), ("3", "solo"), ("4", "+++"), ("5", None), (None, prose(12, 3)), ("7", prose(15, 4)), ("8", "aa " * 14), ("9", prose(25, 1))]


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(doc_id, text):
    words, hit, items = _words(text), set(), set()
    for name, item in ITEMS:
        parts = _words(item) if name else []
        size = min(10, len(parts))
        windows = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                items.add(name)
                hit.update(range(i, i + size))
    return doc_id, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def _texts():
    draw = random.Random(5)
    texts = [None, "", "++ --", "a short item, here!", "SOLO", "éa solo", "aa " * 9, "aa " * 30, prose(10, 2).upper()]
    for i in range(120):
        words = prose(draw.randrange(0, 700), 100 + i).split()
        for _, item in draw.sample(ITEMS[:3] + ITEMS[7:], draw.randrange(3)):
            parts = item.split()
            start = draw.randrange(len(parts))
            at = draw.randrange(len(words) + 1)
            words[at:at] = parts[start : start + draw.randrange(3, 30)]
        texts.append(" ".join(words))
    return [*texts, (prose(3000, 9) + ITEMS[0][1]) * 20]


def test_report_equals_plain_search(spark):
    texts = _texts()
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    got = contamination_report(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [_plain(i, t) for i, t in enumerate(texts)]


def test_a_benchmark_searched_in_parts_gives_the_same(spark):
    docs, benchmark = documents(spark, _texts()), spark.createDataFrame(ITEMS, "item_id string, text string")
    whole = {r.doc_id: (sorted(r.hit_words), sorted(r["items"]), r.n_words) for r in find_contamination(docs, benchmark).collect()}
    parts = {r.doc_id: (sorted(r.hit_words), sorted(r["items"]), r.n_words) for r in find_contamination(docs, benchmark, pass_bytes=150).collect()}
    assert whole == parts
    clean = {i for i, (hits, _, _) in whole.items() if not hits}
    for size in (1 << 20, 150):
        assert {r.doc_id for r in drop_contaminated(docs, benchmark, pass_bytes=size).collect()} == clean


def test_odd_tables(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string").selectExpr("*", "1 as doc_id")
    docs = spark.createDataFrame([(None, "solo", None, None, None), (1, "solo", None, None, None), (1, "solo", None, None, None)], DOCUMENTS).selectExpr("*", "5 as items", "6 as n_words")
    assert [r.n_hit for r in contamination_report(docs, benchmark).collect()] == [1, 1, 1]
    assert contamination_report(docs.limit(0), benchmark).count() == 0
    assert [r.contaminated for r in contamination_report(docs, benchmark.limit(0)).collect()] == [False] * 3
    assert drop_contaminated(docs, benchmark.limit(0)).columns == docs.columns
