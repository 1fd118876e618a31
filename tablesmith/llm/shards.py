"""Cut a corpus into shards of bounded size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. It starts from one
shard, and only a shard over the byte limit splits, on one more bit. The sums for many
levels come from one aggregation, so the documents are read a few times, not once per
split, and adding documents later splits only the shards that overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.lookups import join_parameters
from tablesmith.sources.tables import ensure_checkpoint_dir

SHARD_BYTES = 64 << 20
_BITS = 60
#: Levels beyond the average depth that one aggregation looks ahead.
_AHEAD = 5


def _hash():
    return F.xxhash64("doc_id", "text").bitwiseAND((1 << _BITS) - 1)


def shard_directory(hashes: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(level, prefix, shard_bytes, shard_docs) of every shard, from a table of (hash, bytes).

    A shard over the limit remains only where one document, or documents of equal hash, exceed it.
    """
    total = hashes.agg(F.sum("bytes")).first()[0] or 0
    start, stop, found, over = 0, max(0, math.ceil(math.log2(max(1, total / shard_bytes)))) + _AHEAD, None, None
    while True:
        rows = hashes
        if over is not None:
            rows = join_parameters(hashes.withColumn("cell", F.shiftright("hash", _BITS - start)), over, ["cell"], "left_semi")
        cells = rows.groupBy(F.shiftright("hash", _BITS - stop).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")).checkpoint()
        levels = cells.withColumn("level", F.explode(F.sequence(F.lit(start + (start > 0)), F.lit(stop)))).withColumn("prefix", F.expr(f"shiftright(cell, {stop} - level)"))
        fits = (F.col("shard_bytes") <= shard_bytes) | (F.col("shard_docs") == 1) | (F.col("level") == _BITS)
        buckets = levels.groupBy("level", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs")).where(fits)
        first = levels.join(buckets, ["level", "prefix"]).groupBy("cell").agg(F.min(F.struct("level", "prefix", "shard_bytes", "shard_docs")).alias("shard")).checkpoint()
        shards = first.select("shard.*").distinct()
        found = shards if found is None else found.union(shards)
        over = cells.join(first, "cell", "left_anti").select("cell").checkpoint()
        if over.isEmpty():
            return found.checkpoint()
        start, stop = stop, min(_BITS, stop + _AHEAD)


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents with columns shard (the bits that its documents' hashes start with), shard_bytes and shard_docs.

    Sizes are bytes of text; a null text has none. Rows that repeat id and text share a shard.
    A single document over the limit gets a shard of its own. Input columns of these names are
    replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("shard", "shard_bytes", "shard_docs")]
    hashes = docs.select(_hash().alias("hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes")).checkpoint()
    directory = shard_directory(hashes, shard_bytes)
    depth = min(directory.agg(F.max("level")).first()[0] or 0, 24)
    entry = directory.select(
        F.struct(F.when(F.col("level") > 0, F.expr("lpad(bin(prefix), level, '0')")).otherwise("").alias("name"), "shard_bytes", "shard_docs").alias("_shard"),
        F.expr(f"shiftleft(prefix, {_BITS} - level)").alias("_low"),
        F.expr(f"shiftleft(prefix + 1, {_BITS} - level)").alias("_high"),
    ).withColumn("_cell", F.explode(F.sequence(F.shiftright("_low", _BITS - depth), F.shiftright(F.col("_high") - 1, _BITS - depth))))
    hashed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_document"), _hash().alias("_hash")).withColumn("_cell", F.shiftright("_hash", _BITS - depth))
    joined = join_parameters(hashed, entry, ["_cell"]).where("_hash >= _low and _hash < _high")
    return joined.select("_document.*", F.col("_shard.name").alias("shard"), "_shard.shard_bytes", "_shard.shard_docs")


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder and one file per shard; ``path`` must be new."""
    assign_shards(docs, shard_bytes).drop("shard_bytes", "shard_docs").repartition("shard").write.partitionBy("shard").parquet(path)
