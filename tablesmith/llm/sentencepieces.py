"""Encode texts into sentence pieces that know which source bytes they stand for, and decode them.

A text is first normalised as its model prescribes: at every place the longest prefix found in
the model's character map is replaced, and each resulting byte remembers the source bytes it
came from. The normalised text falls into words at which no piece can reach across, so only
the distinct words of a batch are merged into pieces. Piece lengths laid end to end then give
each piece its place in the normalised text and, through the alignment, in the source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.text import segment_hashes, text_batches

#: Kinds of pieces in a stored model.
_UNKNOWN, _CONTROL, _USER_DEFINED, _BYTE = 2, 3, 4, 6
_SPACE, _MARK = 0x20, "▁"
#: Normalizer settings that leave a text as it is: named identity, no map, no prefix, no trimming.
_AS_IS = b"\x0a\x08identity\x12\x00\x18\x00\x20\x00"
#: Distinct words whose pieces a task remembers, and rows decoded at once.
_CACHED_WORDS = 1_500_000
_DECODED_ROWS = 64

ENCODED = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a stored protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, message[at : at + size]
            at += size


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, count numbers each, laid end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class CharacterMap:
    """A compiled map from character sequences to their replacements, stored as a double array."""

    def __init__(self, stored: bytes) -> None:
        size = int.from_bytes(stored[:4], "little")
        self.units = np.frombuffer(stored, "<u4", size // 4, 4)
        self.replacements = np.frombuffer(stored, np.uint8, offset=4 + size)
        self.ends = np.flatnonzero(self.replacements == 0)

    def _next(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(length of the longest entry at each start, 0 if none; where its replacement begins)."""
        length, value = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        alive = np.arange(len(start))
        node = np.full(len(start), self._next(self.units[0]), np.uint32)
        depth = 0
        while len(alive):
            inside = start[alive] + depth < end[alive]
            alive, node = alive[inside], node[inside]
            byte = data[start[alive] + depth].astype(np.uint32)
            node = node ^ byte
            unit = self.units[np.minimum(node, len(self.units) - 1)]
            same = (unit & 0x800000FF) == byte
            alive, node, unit = alive[same], node[same] ^ self._next(unit[same]), unit[same]
            depth += 1
            found = (unit & 0x100) != 0
            length[alive[found]] = depth
            value[alive[found]] = self.units[node[found]] & 0x7FFFFFFF
        return length, value

    def sizes(self, value: np.ndarray) -> np.ndarray:
        return self.ends[np.searchsorted(self.ends, value)] - value


class PieceCodec:
    """One stored model: normalises, encodes and decodes whole batches of texts."""

    def __init__(self, model: bytes) -> None:
        parts = list(_fields(model))
        pieces = [dict(_fields(v)) for k, v in parts if k == 1]
        trainer = dict(chain.from_iterable(_fields(v) for k, v in parts if k == 2))
        rules = dict(chain.from_iterable(_fields(v) for k, v in parts if k == 3))
        kinds = np.array([p.get(3, 1) for p in pieces])
        if trainer.get(24) or (kinds == _USER_DEFINED).any():
            raise ValueError("models with space suffixes or user-defined pieces are not supported")
        self.prefix, self.trim = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        self.map = CharacterMap(rules[2]) if rules.get(2) else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(_AS_IS)]) + _AS_IS)
        self.end = self.library.eos_id()

        names = [p[1].decode().replace(_MARK, " ") for p in pieces]
        self.splits = not any(" " in x.lstrip(" ") for x in names)
        special = {_CONTROL: lambda x: b"", _UNKNOWN: lambda x: trainer.get(44, " ⁇ ".encode()), _BYTE: lambda x: bytes([int(x[1:-1], 16)])}
        surfaces = [special.get(k, str.encode)(x) for k, x in zip(kinds.tolist(), names)]
        self.sizes = np.array([len(x) for x in surfaces])
        self.surface_starts = np.cumsum(self.sizes) - self.sizes
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.has_unknown = not (kinds == _BYTE).any()
        self._forget()

    def normalise(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bytes, offsets of the texts, first source byte, end of the source bytes) with a space for each space mark."""
        begins = (data & 0xC0) != 0x80
        start = np.flatnonzero(begins)
        size = np.diff(start, append=len(data))
        if self.map is None:
            out, unit = data, np.cumsum(begins) - 1
        else:
            end = offsets[np.searchsorted(offsets, start, side="right")]
            length, value = self.map.longest(data, start, end)
            free = np.ones(len(start), bool)
            for i in np.flatnonzero(length > size).tolist():  # an entry of several characters takes those after the first
                if free[i]:
                    free[i + 1 : np.searchsorted(start, start[i] + length[i])] = False
            start, size, length, value = start[free], size[free], length[free], value[free]
            mapped = length > 0
            counts = size.copy()
            counts[mapped] = self.map.sizes(value[mapped])
            size = np.where(mapped, length, size)
            unit = np.repeat(np.arange(len(start)), counts)
            out = np.concatenate([data, self.map.replacements])[ranges(np.where(mapped, len(data) + value, start), counts)]
        first, last = start[unit], (start + size)[unit]
        text = np.searchsorted(offsets, first, side="right") - 1

        keep = np.ones(len(out), bool)
        if self.trim:
            before = np.append(True, (out[:-1] == _SPACE) | (text[1:] != text[:-1]))[: len(out)]
            keep = (out != _SPACE) | ~before
        mark = np.flatnonzero((out[:-2] == 0xE2) & (out[1:-1] == 0x96) & (out[2:] == 0x81))
        if len(mark):
            out = out.copy()
            out[mark] = _SPACE
            keep[mark + 1] = keep[mark + 2] = False
        if self.trim:
            solid = np.flatnonzero(keep & (out != _SPACE))
            after = np.searchsorted(solid, np.arange(len(out)))
            ends = np.append(text[solid], -1)[after] != text
            keep &= ~(ends & (out == _SPACE))
        if not keep.all():
            out, first, last, text = out[keep], first[keep], last[keep], text[keep]
        bounds = np.searchsorted(text, np.arange(len(offsets)))
        if self.prefix:
            held = np.flatnonzero(np.diff(bounds))
            at = bounds[held]
            out, last, first = np.insert(out, at, _SPACE), np.insert(last, at, first[at]), np.insert(first, at, first[at])
            bounds = bounds + np.searchsorted(held, np.arange(len(bounds)))
        return out, bounds, first, last

    def _forget(self) -> None:
        self.known, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.flat_sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _pieces(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(where the pieces of each word begin in ``flat``, how many), merging words not met before. Hashes ascend."""
        if len(self.known) > _CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, 0)[at] != hashes
        if new.any():
            text = data.tobytes()
            words = [text[a:b].decode(errors="replace") for a, b in zip(start[new].tolist(), end[new].tolist())]
            merged = self.merger.encode(words, num_threads=1)
            counts = np.fromiter(map(len, merged), np.int64, len(merged))
            flat = np.fromiter(chain.from_iterable(merged), np.int32, int(counts.sum()))
            sizes = self.sizes[flat]
            if self.has_unknown:
                surfaces = chain.from_iterable(self.merger.encode(words, out_type=str))
                sizes = np.array([len(x.replace(_MARK, " ").encode()) for x in surfaces], np.int64)
            places = len(self.flat) + np.cumsum(counts) - counts
            self.flat, self.flat_sizes = np.append(self.flat, flat), np.append(self.flat_sizes, sizes.astype(np.int32))
            self.known, self.at, self.counts = (np.insert(x, at[new], y) for x, y in ((self.known, hashes[new]), (self.at, places), (self.counts, counts)))
            at = np.searchsorted(self.known, hashes)
        return self.at[at], self.counts[at]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(ids, offsets of the texts, source start and end of each piece); every text closes with the end id."""
        out, bounds, first, last = self.normalise(data, offsets)
        texts = len(offsets) - 1
        opens = np.zeros(len(out), bool)
        opens[bounds[:-1][np.diff(bounds) > 0]] = True
        if self.splits:
            opens[1:] |= (out[1:] == _SPACE) & (out[:-1] != _SPACE)
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(out))[: len(start)]
        hashes, shown, word = np.unique(segment_hashes(out, start, end), return_index=True, return_inverse=True)
        at, counts = self._pieces(hashes, start[shown], end[shown], out)
        token = ranges(at[word], counts[word])
        sizes = self.flat_sizes[token].astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        per_text = np.bincount(np.searchsorted(bounds, start, side="right") - 1, weights=counts[word], minlength=texts).astype(np.int64)
        places = np.cumsum(per_text)
        close = offsets[1:]
        ids = np.insert(self.flat[token], places, self.end)
        starts = np.insert(first[begin], places, close)
        ends = np.insert(last[begin + sizes - 1], places, close)
        base = np.repeat(offsets[:-1], per_text + 1)
        return ids, np.append(0, places + np.arange(1, texts + 1)), starts - base, ends - base

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids."""
        sizes = self.sizes[ids]
        data = self.surfaces[ranges(self.surface_starts[ids], sizes)].tobytes()
        place = np.append(0, np.cumsum(sizes))[offsets].tolist()
        out = []
        for i, (a, b) in enumerate(zip(place, place[1:])):
            text = data[a:b]
            if self.trim or not self.prefix:
                out.append(self.library.decode(ids[offsets[i] : offsets[i + 1]].tolist()))
                continue
            try:
                out.append(text[text[:1] == b" " :].decode())
            except UnicodeDecodeError:  # byte pieces that form no character
                out.append(self.library.decode(ids[offsets[i] : offsets[i + 1]].tolist()))
        return out


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def default_model() -> str:
    """The stored 32k model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shared(df: DataFrame, model_path: str):
    with open(model_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, ids, starts, ends): the pieces of every text and the source bytes each stands for.

    ``ids`` equal those of the sentencepiece library with an end id only. Source places count
    UTF-8 bytes from the start of the text. A piece made of part of a character names the whole
    character; a space that the model adds in front, and the end id, are zero bytes long. A null
    or empty text has the end id alone. Repeated rows and null ids are encoded like any other
    row; further columns are ignored. The model file is read on the driver and sent to the tasks.
    """
    model = _shared(docs, model_path or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for i, data, offsets in text_batches(batch.column(1)):
                ids, bounds, starts, ends = codec.encode(data, offsets)
                bounds = pa.array(bounds, pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(offsets) - 1), *lists], ["doc_id", "ids", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def decode_ids(encoded: DataFrame, model_path: str | None = None, key: str = "doc_id") -> DataFrame:
    """The ``key`` column of each row and the ``text`` of its ``ids``, as the library's decoder gives it.

    Null ids give an empty text. Repeated rows and null keys are decoded like any other row.
    """
    model = _shared(encoded, model_path or default_model())
    source = encoded.select(key, F.col("ids").cast("array<int>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(at, _DECODED_ROWS)
                counts = part.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                texts = codec.decode(part.column(1).flatten().to_numpy().astype(np.int64), np.append(0, np.cumsum(counts)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], [key, "text"])

    return source.mapInArrow(run, source.select(key).schema.add("text", "string"))
