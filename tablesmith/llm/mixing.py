"""Mix sources to target weights, by histograms of hashes instead of sorting.

Each document has a fixed hash. A source that should give part of its words takes the
documents whose hash lies under a threshold. The threshold comes from sums of words by
source and hash range: whole ranges are taken while they fit, and only the range on
the border is divided again, until it holds one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm.lookups import join_parameters
from tablesmith.sources.tables import ensure_checkpoint_dir

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
_BITS, _STEP = 60, 10
_KEYS = ["_no_source", "_source"]


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """The documents, packed into one column, with their source key, size in words and hash."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    return docs.select(
        F.struct("*").alias("_document"),
        F.col("doc_id"),
        F.col("source").isNull().alias("_no_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"),
        words.alias("_size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND((1 << _BITS) - 1).alias("_hash"),
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source should give: its weight's share of all words, up to ``repeats`` times its size.

    Weights go to the sources in code-point order, in turn, a missing source last. What a
    source cannot give is shared among the others by weight. ``sizes`` has one row per source;
    only these rows meet in one task. With sources ordered by how soon they reach their limit,
    the common level is the highest that any suffix of them would need.
    """
    turn = F.row_number().over(Window.orderBy(*_KEYS)) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double")
    table = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), *_KEYS)
    whole = Window.partitionBy()
    before = F.sum("most").over(soonest) - F.col("most")
    left = F.sum("weight").over(whole) - F.sum("weight").over(soonest) + F.col("weight")
    table = table.withColumn("level", (F.sum("source_size").over(whole) - before) / left)
    return table.select(*_KEYS, "source_size", F.least("most", F.max("level").over(whole) * F.col("weight")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: full copies of every document, and the hash under which documents come once more."""
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("bigint")
    state = targets.withColumn("full", full).withColumn("need", F.col("target") - F.col("full") * F.col("source_size"))
    state = state.withColumns({"low": F.lit(0).cast("bigint"), "high": F.lit(1 << _BITS), "border_size": F.col("source_size"), "border_rows": F.lit(2).cast("bigint")}).checkpoint()
    settled = (F.col("border_rows") < 2) | (F.col("need") <= 0)
    for bits in range(_BITS - _STEP, -1, -_STEP):
        going = state.where(~settled)
        if going.isEmpty():
            break
        width = 1 << bits
        inside = join_parameters(sized.select(*_KEYS, "_size", "_hash"), going, _KEYS).where("_hash >= low and _hash < high")
        ranges = inside.groupBy(*_KEYS, F.shiftright("_hash", bits).alias("part")).agg(F.sum("_size").alias("size"), F.count("*").alias("rows"))
        upto = F.sum("size").over(Window.partitionBy(*_KEYS).orderBy("part"))
        border = ranges.withColumn("before", upto - F.col("size")).join(going, _KEYS).where("before <= need and before + size > need")
        refined = border.select(
            *_KEYS, "source_size", "target", "full", (F.col("need") - F.col("before")).alias("need"),
            (F.col("part") * width).alias("low"), ((F.col("part") + 1) * width).alias("high"),
            F.col("size").alias("border_size"), F.col("rows").alias("border_rows"),
        )
        state = state.where(settled).union(refined.select(*state.columns)).checkpoint()
    nearer = (F.col("need") > 0) & (2 * F.col("need") >= F.col("border_size"))
    return state.select(*_KEYS, "source_size", "target", "full", F.when(nearer, F.col("high")).otherwise(F.col("low")).alias("under"))


def _plan(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    ensure_checkpoint_dir(docs.sparkSession)
    sized = _sized(docs, seed).select("doc_id", *_KEYS, "_size", "_hash").checkpoint()
    sizes = sized.groupBy(*_KEYS).agg(F.sum("_size").alias("source_size"))
    return sized, _thresholds(sized, source_targets(sizes).checkpoint())


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, all in words.

    A null text has size 0. Documents without a source form one of their own. The choice
    depends on id, text and seed only, so reruns agree and rows that repeat both are taken
    together. ``taken`` counts repeats and is at most three times the size.
    """
    sized, thresholds = _plan(docs, seed)
    copies = F.col("full") + (F.col("_hash") < F.col("under")).cast("bigint")
    joined = join_parameters(sized, thresholds, _KEYS)
    return joined.select("doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * copies).alias("taken"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: each document as often as the mix takes it."""
    _, thresholds = _plan(docs, seed)
    thresholds = thresholds.select(*_KEYS, F.struct("full", "under").alias("_mix"))
    joined = join_parameters(_sized(docs, seed), thresholds, _KEYS)
    copies = F.col("_mix.full") + (F.col("_hash") < F.col("_mix.under")).cast("bigint")
    repeated = joined.where(copies > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
    return repeated.select("_document.*")
