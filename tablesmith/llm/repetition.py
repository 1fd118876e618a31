"""Quality rules for texts: length, symbols and how much of a text repeats itself.

For several n-gram lengths the share of a text's characters inside n-grams that
occur more than once is measured, and likewise for repeated lines. A text whose
shares exceed the limits is boilerplate, a word list in a loop or a broken page.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.text import covered, find_words, mix, ngrams, repeated, segment_hashes, sums_by_text, text_batches

#: Largest share of word characters inside repeated n-grams, by n.
NGRAM_LIMITS = {5: 0.30, 6: 0.30, 7: 0.30, 8: 0.30, 9: 0.30, 10: 0.30}
#: Largest share of characters in lines that repeat an earlier line, and most symbols per word.
LINE_LIMIT = 0.30
SYMBOL_LIMIT = 0.10
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "dup_line_chars")


def _in_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def measure(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Counts for each text of a batch, and the characters inside its repeated n-grams of each size."""
    n = len(offsets) - 1
    words = find_words(data, offsets)
    first_bytes = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first_bytes[1:])
    chars = first_bytes[words.end] - first_bytes[words.start]
    out = {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": np.bincount(words.text, weights=chars, minlength=n).astype(np.int64),
        "n_symbols": sums_by_text(_SYMBOL[data], offsets),
    }

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    ends = ends - (data[ends - 1] == 0x0A)
    held = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[held], ends[held]
    text = np.searchsorted(offsets, starts, side="right") - 1
    lines = _in_text(segment_hashes(data, starts, ends), text)
    later = np.ones(len(lines), dtype=bool)
    later[np.unique(lines, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(text[later], minlength=n)
    line_chars = first_bytes[ends] - first_bytes[starts]
    out["line_chars"] = np.bincount(text, weights=line_chars, minlength=n).astype(np.int64)
    out["dup_line_chars"] = np.bincount(text[later], weights=line_chars[later], minlength=n).astype(np.int64)

    twice = None
    for size in (3, *sizes):  # a longer n-gram can only repeat where the shorter one before it did
        starts, keys = ngrams(words, size, twice)
        twice = starts[repeated(_in_text(keys, words.text[starts]))]
        inside = np.flatnonzero(covered(len(words), twice, size))
        if size == 3:
            out["n_repeat_words"] = np.bincount(words.text[inside], minlength=n)
        else:
            out[f"chars_in_repeated_{size}grams"] = np.bincount(words.text[inside], weights=chars[inside], minlength=n).astype(np.int64)
    return out


def _verdicts(m: dict[str, np.ndarray], limits: Mapping[int, float]) -> dict[str, np.ndarray]:
    words, chars = m["n_words"], np.maximum(m["word_chars"], 1)
    failed = (words < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
    bad = (m["dup_line_chars"] > LINE_LIMIT * m["line_chars"]) | (m["n_symbols"] > SYMBOL_LIMIT * words)
    for size, limit in limits.items():
        bad |= m[f"chars_in_repeated_{size}grams"] > limit * chars
    return m | {"base_failed": failed, "kept": ~failed & ~bad}


def _judge(column: pa.Array, limits: Mapping[int, float]) -> dict[str, np.ndarray]:
    sizes = tuple(sorted(limits))
    parts = [_verdicts(measure(data, offsets, sizes), limits) for _, data, offsets in text_batches(column)]
    return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}


def repetition_coverage(docs: DataFrame, limits: Mapping[int, float] = NGRAM_LIMITS) -> DataFrame:
    """One row per document: its counts, repeated characters per n-gram size and the verdict.

    Words are runs between white space. ``base_failed`` marks texts of under 50 words, or
    with over half of their words in repeated three-word windows. ``kept`` is false for these
    and for texts over a limit. A null or empty text has no words and is not kept. Repeated
    rows and null ids are judged like any other row; further input columns are ignored.
    """
    grams = [f"chars_in_repeated_{size}grams" for size in sorted(limits)]
    schema = "doc_id bigint, " + ", ".join(f"{c} bigint" for c in (*_COUNTS, *grams)) + ", base_failed boolean, kept boolean"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                m = _judge(batch.column(1), limits)
                names = [*_COUNTS, *grams, "base_failed", "kept"]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(m[k]) for k in names)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, schema)


def keep_quality(docs: DataFrame, limits: Mapping[int, float] = NGRAM_LIMITS) -> DataFrame:
    """The documents that pass every rule, with all their columns, in one pass and without a shuffle."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_judge(batch.column(at), limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)
