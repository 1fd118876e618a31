"""Proofs equal those of a tree built row by row, and only unchanged rows lead to the root."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import merkle
from tablesmith.llm.merkle import fold_proof, manifest_nodes, proof_digest, prove_rows, record_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _plain(leaves, fanout):
    """(top, siblings of each leaf from the bottom up) of one tree."""
    place, proofs = list(range(len(leaves))), ["" for _ in leaves]
    while len(leaves) > 1:
        for i, k in enumerate(place):
            run = range(k // fanout * fanout, min(len(leaves), (k // fanout + 1) * fanout))
            proofs[i] += "".join(leaves[j] for j in run if j != k)
        leaves = [_hash(*leaves[i : i + fanout]) for i in range(0, len(leaves), fanout)]
        place = [k // fanout for k in place]
    return leaves[0], proofs


def _rows(spark, sizes):
    rows = [(i * 7 % 1000, group, _hash(f"{group} {i}")) for group, n in sizes.items() for i in range(n)]
    return rows, spark.createDataFrame(rows, "id bigint, part string, leaf string").repartition(5)


@pytest.mark.parametrize("levels, fanout", [(10, 2), (2, 2), (2, 3)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels, fanout):
    """With two levels a block, trees of these sizes need up to four bands."""
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows, df = _rows(spark, {None: 1, "": 2, "a": 5, "b": 70, "é": 16, "z": 17})
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(r for r in rows if r[1] == g) for g in groups}
    tops = {g: _plain([r[2] for r in members], fanout) for g, members in trees.items()}
    root, trunk = _plain([tops[g][0] for g in groups], fanout)
    want = {
        (r[0], g, r[2], tops[g][0], root, _hash(proof + trunk[k]), root)
        for k, g in enumerate(groups)
        for r, proof in zip(trees[g], tops[g][1])
    }
    proved = prove_rows(df, "part", "id", "leaf", fanout)
    got = proved.select("id", "part", "leaf", "tree_root", "root", proof_digest(F.col("proof")), fold_proof(F.col("leaf"), F.col("proof")))
    assert {tuple(r) for r in got.collect()} == want

    nodes = manifest_nodes(df, "part", "id", "leaf", fanout).collect()
    assert {n.digest for n in nodes if n.level == 0} == {r[2] for r in rows}
    for g, name in ((None, ""), ("b", "=b"), ("z", "=z")):
        own = [n for n in nodes if n.tree == name]
        top = max(own, key=lambda n: n.level)
        assert (top.first, top.end, top.digest) == (0, len(trees[g]), tops[g][0])
        assert len(own) == len({(n.level, n.first) for n in own})


def test_changed_rows_miss_the_root(spark):
    docs = spark.createDataFrame([(1, "a", 3), (2, None, None), (3, "12:é", 5), (4, "", 0)], "id bigint, text string, n int")
    digest = record_digest([F.col(c) for c in docs.columns])
    assert [r[0] for r in docs.orderBy("id").select(digest).collect()] == [_hash("1:1", "1:a", "1:3"), _hash("1:2--"), _hash("1:3", "5:12:é", "1:5"), _hash("1:4", "0:", "1:0")]
    rows = docs.select("id", F.lit("x").alias("part"), digest.alias("leaf"), record_digest([F.col("id"), F.lit("b"), F.col("n")]).alias("now"))
    proved = prove_rows(rows, "part", "id", "leaf").select(*(fold_proof(F.col(c), F.col("proof")) == F.col("root") for c in ("leaf", "now")))
    assert [tuple(r) for r in proved.collect()] == [(True, False)] * 4


def test_odd_tables(spark):
    rows = spark.createDataFrame([(None, None, "aa"), (None, None, "aa"), (1, "x", "bb"), (1, "x", "bb"), (1, "x", "cc")], "id bigint, part string, leaf string")
    rows = rows.selectExpr("*", "1 as tree", "2 as first", "3 as proof", "4 as row", "5 as block")
    out = prove_rows(rows, "part", "id", "leaf")
    assert out.columns == ["id", "part", "leaf", "tree", "first", "row", "block", "tree_root", "root", "proof"]
    got = out.select("leaf", "tree", "first", "row", "block", (fold_proof(F.col("leaf"), F.col("proof")) == F.col("root"))).collect()
    assert sorted(map(tuple, got)) == [(x, 1, 2, 4, 5, True) for x in ("aa", "aa", "bb", "bb", "cc")]
    assert prove_rows(rows.limit(0), "part", "id", "leaf").count() == 0
