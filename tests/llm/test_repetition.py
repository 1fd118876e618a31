"""Quality rules equal a plain recount, and their verdicts follow planted faults."""

from __future__ import annotations

import re
from collections import Counter

from tablesmith.llm.repetition import keep_quality, repetition_coverage

from .samples import DOCUMENTS, documents, prose

GOOD = prose(300, 1)
TEXTS = [
    GOOD,
    None,
    "",
    " \n\t ",
    "one two three",
    "a b\n\na b\n \n a b\nx",
    "é# ñ ßx y $%",
    prose(60, 2) + " again and again" * 40,
    "\n".join([prose(30, 3).replace("\n", " ")] * 5 + [prose(200, 4)]),
    " ".join(w + " ###" for w in prose(100, 5).split()),
    "long " * 300_000,
    "\n".join([prose(40, 6).replace("\n", " ")] * 3 + [prose(60, 7)]),
]


def _recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
        len(words) < 50 or 100 * len(inside) > 50 * len(words),
    )


def test_counts_equal_a_recount(spark):
    got = repetition_coverage(documents(spark, TEXTS)).orderBy("doc_id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [tuple(r[n] for n in names) for r in got] == [_recount(t) for t in TEXTS]


def test_verdicts(spark):
    kept = {r.doc_id for r in repetition_coverage(documents(spark, TEXTS)).collect() if r.kept}
    assert kept == {0}


def test_filter_keeps_all_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, GOOD, None, None, None), (1, GOOD, "en", "web", 5), (1, GOOD, "en", "web", 5), (2, None, None, None, None)], DOCUMENTS)
    docs = docs.selectExpr("*", "true as kept", "array(1, 2) as n_words")
    out = keep_quality(docs)
    assert out.schema == docs.schema and out.count() == 3
    assert repetition_coverage(docs).count() == 4
    assert repetition_coverage(docs.limit(0)).count() == 0 and keep_quality(docs.limit(0)).count() == 0
