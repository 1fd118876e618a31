"""Bring texts and marked places in them together, sorted by document."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A place in a document: where it starts, how far it goes, and a key of the caller's.
MARK = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("size", "<i4")])
#: Text bytes whose rows one hash range holds on average.
_RANGE_BYTES = 16 << 20


def text_ranges(texts: DataFrame) -> int:
    """How many hash ranges to spread work over that grows with the texts."""
    return max(8, (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _RANGE_BYTES)


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as their length and compressed bytes, to halve what moves between machines."""
    for batch in batches:
        texts = [(x or "").encode() for x in batch.column(1).to_pylist()]
        packed = [len(x).to_bytes(8, "little") + (pa.compress(x, "zstd", asbytes=True) if x else b"") for x in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "text"])


def beside_marks(texts: DataFrame, marks: DataFrame) -> DataFrame:
    """Texts (doc_id, text) and marks (doc_id, at, size, key) as rows of one table, spread by document, marks first."""
    last = F.lit((1 << 31) - 1)
    packed = texts.mapInArrow(_compress, "doc_id bigint, text binary").select("doc_id", last.alias("at"), F.lit(0).alias("size"), F.lit(0).cast("bigint").alias("key"), "text")
    return packed.union(marks.select("doc_id", "at", "size", "key", F.lit(None).cast("binary"))).repartition("doc_id").sortWithinPartitions("doc_id", "at")


def with_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]]:
    """(documents, texts, marks, first and last mark of each document) from the rows of ``beside_marks``."""
    held = np.zeros(0, MARK)
    for batch in batches:
        doc, text = batch.column("doc_id").to_numpy(), batch.column("text")
        is_text = text.is_valid().to_numpy(zero_copy_only=False)
        marks = np.empty((~is_text).sum(), MARK)
        marks["doc"] = doc[~is_text]
        for name in ("at", "size"):
            marks[name] = batch.column(name).to_numpy()[~is_text]
        marks["key"] = batch.column("key").to_numpy()[~is_text].view(np.uint64)
        held = np.concatenate([held, marks])
        docs = doc[is_text]
        if len(docs):
            texts = [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) if len(x) > 8 else b"" for x in text.filter(text.is_valid()).to_pylist()]
            yield docs, texts, held, np.stack([np.searchsorted(held["doc"], docs), np.searchsorted(held["doc"], docs, side="right")])
            held = held[held["doc"] >= docs[-1]]
