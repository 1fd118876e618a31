"""Find personal data and credentials in texts with patterns and boosted trees.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone numbers.
Looser ones propose further spans, which may overlap. Boosted trees score these by their
format and by the characters around them; they learn from spans that a strict pattern or
a name such as ``token =`` confirms. The score needed for a redaction is set on spans the
trees have not seen. Everything runs as SQL expressions over one pass of the texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strict patterns by kind. Possessive repeats and fixed starts keep long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
KINDS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Loose patterns that propose spans: addresses, groups of digits, and long tokens with a digit.
PROPOSALS = {
    "address": r"(?<![^\s@])[^\s@]++@[^\s@]++",
    "number": r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+",
}
_CREDENTIAL = r"(?i)(token|secret|key|password|passwd)\W{0,5}$"
#: The precision that a redaction needs.
PRECISION = 0.95

#: Matches whose positions are summed up at once.
_BLOCK = 256
_SPAN = "struct<start:int,end:int,text:string,before:string,after:string>"


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(sizes: Column) -> Column:
    """The sum of all sizes before each one. A list that grows is copied at each step, so it only grows within a block."""

    def sums(values: Column, first: Column) -> Column:
        step = lambda done, x: F.struct((done.at + x).alias("at"), F.concat(done.list, F.array(done.at)).alias("list"))
        return F.aggregate(values, F.struct(first.alias("at"), F.array().cast("array<int>").alias("list")), step, lambda done: done.list)

    blocks = F.transform(F.sequence(F.lit(0), F.size(sizes), F.lit(_BLOCK)), lambda i: F.slice(sizes, i + 1, _BLOCK))
    total = lambda block: F.aggregate(block, F.lit(0), lambda s, x: s + x)
    return _given(blocks, lambda bs: _given(sums(F.transform(bs, total), F.lit(0)), lambda starts: F.flatten(F.zip_with(bs, starts, sums))))


def _spans(pattern: str, needs: str) -> Column:
    """All matches with their positions in characters and the characters around them.

    The positions follow from the lengths of the matches and of the pieces between them.
    """
    text = F.when(F.col("text").rlike(needs), F.col("text"))
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(x: Column) -> Column:
        pieces, found = x.pieces, x.matches
        sizes = F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), found, lambda piece, match: F.length(piece) + F.length(match))

        def span(match: Column, i: Column, before: Column) -> Column:
            piece = F.get(pieces, i)
            begin = F.get(before, i) + F.length(piece)
            return F.struct(
                begin.alias("start"), (begin + F.length(match)).alias("end"), match.alias("text"),
                F.right(piece, F.lit(16)).alias("before"), F.left(F.get(pieces, i + 1), F.lit(1)).alias("after"),
            )

        return _given(_running(sizes), lambda before: F.transform(found, lambda match, i: span(match, i, before)))

    spans = _given(F.struct(matches.alias("matches"), F.split(text, pattern, -1).alias("pieces")), located)
    return F.coalesce(spans, F.array()).cast(f"array<{_SPAN}>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, less 9 if over 9."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.try_cast("int") * (i % 2 + 1))
    return F.aggregate(values, F.lit(0), lambda s, v: s + F.coalesce(v, F.lit(0)) - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
        return text.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        digits = _digits(text)
        return F.length(digits).between(16, 19) & _luhn(F.left(digits, F.lit(19)))
    if kind == "phone":
        return F.length(_digits(text)).between(8, 15)
    return F.lit(True)


def _valid_span(kind: str) -> Callable[[Column], Column]:
    return lambda span: _valid(kind, span.text)


def _features(name: str, span: Column) -> dict[str, Column]:
    """Numbers that describe a span's format and its surroundings."""
    text, digits = F.left(span.text, F.lit(200)), F.left(_digits(span.text), F.lit(40))
    count = lambda pattern: F.length(F.regexp_replace(text, f"[^{pattern}]", ""))
    return {
        "address": F.lit(int(name == "address")),
        "number": F.lit(int(name == "number")),
        "length": F.length(text),
        "digits": F.length(digits),
        "letters": count("A-Za-z"),
        "dots": count("."),
        "gaps": count(" ()-"),
        "checked": _luhn(digits).cast("int"),
        "plus": F.right(span.before, F.lit(1)).isin("+").cast("int"),
        "assigned": span.before.rlike("[=:]\\W{0,3}$").cast("int"),
        "quoted": span.after.isin("'", '"').cast("int"),
    }


def _confirmed(name: str, span: Column) -> Column:
    """Whether a strict format, or for a token the name before it, shows that the span is personal."""
    if name == "secret":
        return span.before.rlike(_CREDENTIAL)
    if name == "address":
        return span.text.rlike(rf"^{_LOCAL}+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = F.right(span.before, F.lit(1)).isin("+") & _valid("phone", span.text)
    return phone | _valid("ip", span.text) | _valid("card", span.text)


def _proposed() -> Column:
    """All proposals of a text as one array of (name, start, end, features, confirmed)."""
    def described(name: str) -> Callable[[Column], Column]:
        return lambda s: F.struct(
            F.lit(name).alias("name"),
            s.start.alias("start"),
            s.end.alias("end"),
            F.struct(*[v.cast("double").alias(k) for k, v in _features(name, s).items()]).alias("features"),
            F.coalesce(_confirmed(name, s), F.lit(False)).cast("double").alias("confirmed"),
        )

    parts = [F.transform(_spans(pattern, "@" if name == "address" else "[0-9]"), described(name)) for name, pattern in PROPOSALS.items()]
    return F.concat(*parts)


def _tree_sql(lines: list[str], names: list[str]) -> str:
    """One printed decision tree as a nested SQL condition over the fields of ``f``."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return f"{float(line.split(':')[1])!r}D"
    feature, limit = re.search(r"feature (\d+) <= (\S+?)\)", line).groups()
    low = _tree_sql(lines, names)
    lines.pop(0)
    return f"IF(x.features.{names[int(feature)]} <= {float(limit)!r}D, {low}, {_tree_sql(lines, names)})"


@dataclass
class SpanModel:
    """The boosted trees as one SQL expression, and the score each kind of proposal needs."""

    score: str
    needed: dict[str, float]


def fit_spans(docs: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """Learn from the proposals of all documents; a quarter of the documents sets the needed scores.

    Spans that look alike are counted, so the trees see each look once, with its weight. None if there are
    no confirmed or no unconfirmed spans to learn from; then only strict patterns count.
    """
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4))
    spans = docs.where("doc_id is not null").select((fold > 0).alias("learned"), F.explode_outer(_proposed()).alias("x")).where("x is not null")
    looks = spans.select("learned", "x.name", "x.features", "x.confirmed")
    rows = looks.groupBy("learned", "name", "features", "confirmed").agg(F.count("*").cast("double").alias("spans")).cache()
    try:
        classes = {r.confirmed for r in rows.where("learned").select("confirmed").distinct().collect()}
        if len(classes) < 2:
            return None
        names = rows.schema["features"].dataType.names
        table = VectorAssembler(inputCols=names, outputCol="vector").transform(rows.where("learned").select("confirmed", "spans", "features.*"))
        model = GBTClassifier(labelCol="confirmed", featuresCol="vector", weightCol="spans", maxIter=10, maxDepth=3, maxBins=256, seed=1).fit(table)
        trees = []
        for tree, weight in zip(model.trees, model.treeWeights):
            lines = [x for x in tree.toDebugString.split("\n")[1:] if x.strip()]
            trees.append(f"{float(weight)!r}D * {_tree_sql(lines, names)}")
        score = f"1 / (1 + exp(-2 * ({' + '.join(trees)})))"
        scored = rows.where("not learned").select("name", "confirmed", "spans", F.struct("features").alias("x")).select("name", "confirmed", "spans", F.expr(score).alias("score"))
        counted = scored.groupBy("name", "score").agg(F.sum("spans").alias("spans"), F.sum(F.col("spans") * F.col("confirmed")).alias("confirmed"))
        upto = Window.partitionBy("name").orderBy(F.desc("score"))
        right = F.sum("confirmed").over(upto) / F.sum("spans").over(upto)
        found = counted.withColumn("right", right).where(F.col("right") >= precision).groupBy("name").agg(F.min("score").alias("needed"))
        return SpanModel(score, {r.name: r.needed for r in found.collect()})
    finally:
        rows.unpersist()


def find_personal_data(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """One row per document: doc_id, base (spans of the strict patterns, by kind) and added.

    Spans have start and end in characters. ``added`` holds the proposals whose score is high
    enough, that no strict span overlaps and that lie in no wider such proposal. A null text has no spans. Repeated rows and null
    ids are treated like any other row, and further columns are ignored.
    """
    base = []
    for kind, pattern in KINDS.items():
        valid = F.filter(_spans(pattern, "@" if kind == "email" else "[0-9]"), _valid_span(kind))
        base.append(F.transform(valid, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias(kind))
    none = F.array().cast("array<struct<name:string,start:int,end:int>>")
    if model is None or not model.needed:
        return docs.select(F.col("doc_id").cast("bigint"), F.struct(*base).alias("base"), none.alias("added"))
    needed = " ".join(f"WHEN '{name}' THEN {value!r}D" for name, value in model.needed.items())
    chosen = F.expr(f"transform(filter(proposed, x -> {model.score} >= CASE x.name {needed} ELSE 2 END), x -> struct(x.name, x.start, x.end))")
    found = docs.select(F.col("doc_id").cast("bigint"), F.struct(*base).alias("base"), _proposed().alias("proposed")).select("doc_id", "base", chosen.alias("chosen"))
    free = F.expr("filter(chosen, x -> NOT exists(concat(base.email, base.ip, base.card, base.phone), b -> b.start < x.end AND x.start < b.end))")
    widest = F.expr("filter(free, x -> NOT exists(free, y -> y.start <= x.start AND x.end <= y.end AND (y.end - y.start, y.name) > (x.end - x.start, x.name)))")
    return found.select("doc_id", "base", free.alias("free")).select("doc_id", "base", widest.alias("added"))


def personal_data_report(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """Per document: spans of each strict kind, a digest of them, and all spans as kind:start:end."""
    found = find_personal_data(docs, model)
    listed = F.concat(*[F.expr(f"transform(base.{k}, s -> concat('{k}:', s.start, ':', s.end))") for k in KINDS])
    added = F.expr("transform(array_sort(added), s -> concat(s.name, ':', s.start, ':', s.end))")
    return found.select("doc_id", *[F.size(f"base.{k}").cast("bigint").alias(f"n_{k}") for k in KINDS], listed.alias("listed"), added.alias("more")).select(
        "doc_id", *[f"n_{k}" for k in KINDS],
        F.sha2(F.array_join("listed", ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat("listed", "more"), ",").alias("spans"),
    )
