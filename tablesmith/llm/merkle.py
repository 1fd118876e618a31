"""Fingerprint a table as Merkle trees, and prove that single rows belong to it.

Every row is a leaf. Leaves of one tree are numbered in order, and each node is labelled with
the interval of leaf numbers that it covers: a node lies under another if its interval lies
inside. Ten levels at a time, nodes are brought together with the nodes under the same ancestor,
so a block is small however many rows the tree has, and the next ten levels start from the tops
of the blocks. On the way down each block joins the node that contains it and hands on that
node's path. The siblings of a node are what its parent's interval covers beyond its own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.sources.tables import ensure_checkpoint_dir

#: Levels that are built inside one block of neighbouring nodes.
BLOCK_LEVELS = 10
_PARTITION_BITS = 33


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over the values as text, each after its length in bytes and a colon; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return _sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to when hashed with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda h, step: _sha256(F.concat(step["before"], h, step["after"])))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests, from the leaf up and left to right."""
    return _sha256(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


@dataclass(frozen=True)
class _Band:
    """Blocks (tree, leaves, block, members, levels) whose lowest nodes cover ``width`` leaves, and their tops ``reach``."""

    blocks: DataFrame
    width: int
    reach: int

    def tops(self) -> DataFrame:
        top = F.element_at(F.element_at("levels", -1), 1)
        return self.blocks.select("tree", "leaves", top["first"].alias("first"), top["end"].alias("end"), top["digest"].alias("digest"))


def _parents(nodes: Column, fanout: int) -> Column:
    def parent(i: Column) -> Column:
        run = F.slice(nodes, i + 1, F.lit(fanout))
        digest = _sha256(F.array_join(F.transform(run, lambda x: x["digest"]), ""))
        return F.struct(F.element_at(run, 1)["first"].alias("first"), F.element_at(run, -1)["end"].alias("end"), digest.alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(fanout)), parent)


def _band(nodes: DataFrame, width: int, fanout: int) -> _Band:
    """Group nodes under their common ancestor and build the levels between."""
    powers = [fanout**k for k in range(BLOCK_LEVELS)]
    reach = width * fanout**BLOCK_LEVELS
    rest = [c for c in nodes.columns if c not in ("tree", "leaves", "first", "end", "digest")]
    member = F.struct("first", "end", "digest", *rest)
    blocks = nodes.groupBy("tree", "leaves", F.floor(F.col("first") / reach).alias("block")).agg(F.sort_array(F.collect_list(member)).alias("members"))
    lowest = F.transform("members", lambda m: F.struct(m["first"].alias("first"), m["end"].alias("end"), m["digest"].alias("digest")))
    # A tree that ends in this band stops at one node; the blocks of a larger one all go up ten levels.
    wide = F.when(F.col("leaves") > reach, F.lit(fanout**BLOCK_LEVELS)).otherwise(F.size("members"))
    steps = F.filter(F.array(*map(F.lit, powers)), lambda p: p < wide)
    grow = F.aggregate(steps, F.array(lowest), lambda levels, _: F.concat(levels, F.array(_given(F.element_at(levels, -1), lambda x: _parents(x, fanout)))))
    return _Band(blocks.withColumn("levels", grow), width, reach)


def _own_path(levels: Column, first: Column, block: Column, band: _Band, fanout: int) -> Column:
    """The siblings at each level of a block, from a node up to the top."""
    offset = first - block * band.reach

    def step(nodes: Column, k: Column) -> Column:
        width = F.element_at(F.array(*(F.lit(band.width * fanout**j) for j in range(BLOCK_LEVELS + 1))), k + 1)
        run = F.slice(nodes, (F.floor(offset / (width * fanout)) * fanout + 1).cast("int"), F.lit(fanout))
        own = first - offset % width

        def side(where: Callable[[Column], Column]) -> Column:
            return F.array_join(F.transform(F.filter(run, where), lambda x: x["digest"]), "")

        return F.struct(side(lambda x: x["first"] < own).alias("before"), side(lambda x: x["first"] > own).alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _number_leaves(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``first``, ``end`` and ``leaves``, the size of the tree, to rows with tree, key and digest; also the largest size."""
    ensure_checkpoint_dir(rows.sparkSession)
    order = [F.col("tree"), F.col("key"), F.col("digest")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", _PARTITION_BITS))
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("low"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("count").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("low")).alias("shift"), F.sum("count").over(tree).alias("leaves")).checkpoint()
    first = F.col("place") + F.col("shift")
    numbered = placed.join(parts, ["tree", "part"]).select("tree", "leaves", first.alias("first"), (first + 1).alias("end"), "digest", "row")
    return numbered, parts.agg(F.max("leaves")).first()[0] or 0


def _bands(rows: DataFrame, fanout: int) -> list[_Band]:
    nodes, largest = _number_leaves(rows)
    bands = [_band(nodes, 1, fanout)]
    while largest > bands[-1].reach:
        reach = bands[-1].reach
        bands.append(_band(bands[-1].tops().where(F.col("leaves") > reach), reach, fanout))
    return bands


def _tree_tops(bands: list[_Band]) -> DataFrame:
    tops = [b.tops().where(F.col("leaves") <= b.reach) for b in bands]
    out = tops[0]
    for more in tops[1:]:
        out = out.union(more)
    return out


def _with_paths(band: _Band, fanout: int) -> Callable[[Column], Column]:
    def run(levels: Column) -> Column:
        def member(m: Column) -> Column:
            own = _own_path(levels, m["first"], F.col("block"), band, fanout)
            return F.struct(m.alias("member"), F.concat(own, F.col("proof")).alias("proof"))

        return F.transform("members", member)

    return run


def _paths(bands: list[_Band], above: DataFrame, fanout: int) -> DataFrame:
    """(row, tree_root, root, proof) of all leaves. ``above`` has each tree's (tree, leaves, tree_root, root, proof)."""
    upper = None
    for band in reversed(bands):
        here = above.where((F.col("leaves") <= band.reach) & ((F.col("leaves") > band.width) | F.lit(band.width == 1)))
        here = here.select("tree", F.lit(0).cast("bigint").alias("block"), "tree_root", "root", "proof")
        if upper is not None:
            here = here.union(upper.select("tree", F.floor(F.col("member.first") / band.reach).alias("block"), "tree_root", "root", "proof"))
        joined = band.blocks.join(here, ["tree", "block"])
        upper = joined.select("tree", "tree_root", "root", F.inline(_given(F.col("levels"), _with_paths(band, fanout))))
    return upper


def _leaves(rows: DataFrame, tree: Column, key: Column, digest: Column) -> DataFrame:
    named = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("tree_root", "root", "proof")]
    return rows.select(named.alias("tree"), key.alias("key"), digest.alias("digest"), F.struct(*kept).alias("row"))


def prove_rows(rows: DataFrame, tree: str, key: str, digest: str, fanout: int = 2) -> DataFrame:
    """Add ``tree_root``, ``root`` and ``proof`` to each row.

    Rows with one value of ``tree`` form a tree, a null value included. Its leaves are the
    ``digest`` values, ascending by ``key``; equal keys follow the digest. While several nodes
    remain, every ``fanout`` consecutive ones become the hash of their joined digests. The tops
    of all trees, ordered by the tree's value with null first, form one more tree, whose top is
    ``root``. ``proof`` lists for each level the siblings before and after the row's own node.
    An empty table gives no rows, and earlier columns of the three new names are replaced. Give
    narrow rows: they travel with their digests.
    """
    bands = _bands(_leaves(rows, F.col(tree), F.col(key), F.col(digest)), fanout)
    tops = _tree_tops(bands)
    trunk = _bands(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "leaves", "digest").alias("row")), fanout)
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = _tree_tops(trunk).select("tree", "leaves", "digest", F.col("digest").alias("tree_root"), F.col("digest").alias("root"), none.alias("proof"))
    of_trees = _paths(trunk, root, fanout).select("member.row.*", "root", "proof").withColumnRenamed("digest", "tree_root")
    return _paths(bands, of_trees, fanout).select("member.row.*", "tree_root", "root", "proof")


def manifest_nodes(rows: DataFrame, tree: str, key: str, digest: str, fanout: int = 2) -> DataFrame:
    """(tree, level, first, end, digest) of every node below the common root: which leaves it covers, counted from 0.

    Two manifests of one table show what changed: a node that is equal in both has only equal
    leaves. ``tree`` is empty for a null value and starts with ``=`` otherwise.
    """
    out = None
    for k, band in enumerate(_bands(_leaves(rows, F.col(tree), F.col(key), F.col(digest)).withColumn("row", F.struct(F.lit(0))), fanout)):
        levels = F.col("levels") if k == 0 else F.slice("levels", F.lit(2), F.size("levels"))
        numbered = band.blocks.select("tree", F.posexplode(levels).alias("level", "nodes"))
        nodes = numbered.select("tree", (F.col("level") + (k * BLOCK_LEVELS + (k > 0))).alias("level"), F.inline("nodes"))
        out = nodes if out is None else out.union(nodes)
    return out
