"""Strict spans equal Python's regular expressions, and the trees add credentials.

All addresses, numbers and credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from tablesmith.llm.personal_data import find_personal_data, fit_spans, personal_data_report

from .samples import DOCUMENTS, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _digits(text):
    return re.sub("[^0-9]", "", text)


def _luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _valid(kind, text):
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        return 16 <= len(_digits(text)) <= 19 and _luhn(_digits(text))
    return kind == "email" or 8 <= len(_digits(text)) <= 15


def _plain(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _valid(k, m[0])]


ODD = [
    None, "", "@", "a@b", "a@b.c", "a@b.c._d@e.f", "a@b.c@d.e", ".a@-.-", "x..y@z.w. q@r", "é𝒳 a@b.c 𝒳 +1 (555) 010-9999",
    "1.2.3.4.5.6.7.8", "256.1.1.1 007.1.1.255 1.2.3.4", "0001.0002.0003.0004", "99999999999999999999.1.1.1",
    "4111 1111 1111 1111", "4111-1111-1111-1111-", "4111  1111", "4111111111111112", "+1", "+12", "+1 2 3 4 5 6 7 8", "++1(2)3.4-5678 .", "+123456789 +123456789",
    "7" * 30_000, "a" * 100_000, "1-" * 20_000, "a." * 20_000 + "@", "1." * 20_000, "+1 " + "(" * 20_000,
]


def test_strict_spans_equal_python(spark):
    draw = random.Random(1)
    noise = ["".join(draw.choice("a1.@+- ()25é") for _ in range(draw.randrange(60))) for _ in range(1500)]
    texts = ODD + noise
    rows = personal_data_report(documents(spark, texts), None).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        want = _plain(text)
        assert row.spans == ",".join(want), text
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(w.startswith(k) for w in want) for k in PATTERNS]


def test_trees_add_credentials_and_leave_other_numbers(spark):
    draw = random.Random(2)
    texts = []
    for i in range(800):
        secret = "".join(draw.choice("0123456789abcdef") for _ in range(32))
        extra = [f'token = "{secret}"', f"part {secret} of it", "+1 (555) 010-%04d" % i, "%016d" % draw.randrange(10**16), "user%d@mail.example" % i, "a@b", "order 2024-%07d" % i][i % 7]
        texts.append(prose(20, i) + extra + " " + prose(20, -i))
    docs = documents(spark, texts).selectExpr("*", "1 as spans", "2 as base", "3 as start")
    model = fit_spans(docs)
    added = {r.doc_id: [(s.name, texts[r.doc_id][s.start : s.end]) for s in r.added] for r in find_personal_data(docs, model).collect()}
    assert sum(any(n == "secret" for n, _ in added[i]) for i in range(0, 800, 7)) > 0.95 * len(range(0, 800, 7))
    wrong = [a for k in (1, 5, 6) for i in range(k, 800, 7) for a in added[i]]
    assert len(wrong) <= 3, wrong
    for r in personal_data_report(docs, model).collect():
        assert r.spans.startswith(",".join(_plain(texts[r.doc_id])))


def test_trees_learn_from_every_document(spark):
    """Credentials count even if only a few of thousands of documents name one."""
    ids = [r.id for r in spark.range(4400).selectExpr("id", "xxhash64(id) as h").orderBy("h", "id").collect()]
    texts = ["part 0123456789abcdef0123456789abcdef"] * 4400
    for i in ids[4100:]:
        texts[i] = 'token = "0123456789abcdef0123456789abcdef"'
    assert fit_spans(documents(spark, texts)).needed.keys() == {"secret"}


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a@b.c", None, None, None), (1, None, None, None, None), (1, "a@b.c", None, None, None), (1, "a@b.c", None, None, None)], DOCUMENTS)
    model = fit_spans(docs)
    assert model is None and fit_spans(docs.limit(0)) is None
    assert sorted(r.n_email for r in personal_data_report(docs, model).collect()) == [0, 1, 1, 1]
    assert personal_data_report(docs.limit(0), model).count() == 0


def test_a_long_table_of_numbers(spark):
    """Positions stay right over thousands of matches, and 30,000 of them take seconds."""
    draw = random.Random(8)
    text = "\n".join(f"{draw.randrange(10**6, 10**7)} é +49 {draw.randrange(10**8, 10**9)}" for _ in range(15_000))
    (row,) = find_personal_data(documents(spark, [text]), None).collect()
    assert [(s.start, s.end) for s in row.base.phone] == [m.span() for m in re.finditer(PATTERNS["phone"], text)]
