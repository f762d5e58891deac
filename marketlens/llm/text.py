"""Whole texts as byte arrays: words, slices and hashes without a Python object per word.

Spark hands texts to a task as Arrow batches. Their bytes are one array, so
finding words, hashing shingles and counting contexts are array operations.
A batch is cut into pieces of a few megabytes at document borders; a longer
text forms a piece of its own and is still handled whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

PIECE_BYTES = 2 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

U64 = np.uint64
_P1, _P2, _P3, _P4, _P5 = map(U64, (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, offsets)`` of consecutive rows; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased (A-Z) words of each text, cut at ASCII white space.

    Returns the bytes with every run of white space after a word reduced to one
    space, each word's start and end in them, and for each text the index of its
    first word (one entry more than texts).
    """
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    borders = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[borders] = solid[borders]
    ends_at = borders[1:] - 1
    last[ends_at] = solid[ends_at]
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    place = np.cumsum(kept) - 1
    flat = np.where(solid, LOWER[data], np.uint8(32))[kept]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    return flat, place[starts], place[np.flatnonzero(last)] + 1, bounds


def _turn(x: np.ndarray, r: int) -> np.ndarray:
    return (x << U64(r)) | (x >> U64(64 - r))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(acc + lane * _P2, 31) * _P1


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of ``data[start:end]`` for many slices at once, as unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        padded = np.zeros(len(data) + 8, np.uint8)
        padded[:len(data)] = data
        lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
        at, left = starts.astype(np.int64), (ends - starts).astype(np.int64)
        out = np.full(len(at), U64(seed) + _P5, np.uint64)
        wide = np.flatnonzero(left >= 32)
        if len(wide):
            s = U64(seed)
            acc = [np.full(len(wide), x, np.uint64) for x in (s + _P1 + _P2, s + _P2, s, s - _P1)]
            live = np.arange(len(wide))
            while len(live):
                rows = wide[live]
                for k in range(4):
                    acc[k][live] = _round(acc[k][live], lanes[at[rows] + 8 * k])
                at[rows] += 32
                left[rows] -= 32
                live = live[left[rows] >= 32]
            h = _turn(acc[0], 1) + _turn(acc[1], 7) + _turn(acc[2], 12) + _turn(acc[3], 18)
            for a in acc:
                h = (h ^ _round(np.zeros_like(a), a)) * _P1 + _P4
            out[wide] = h
        out += (ends - starts).astype(np.uint64)
        live = np.flatnonzero(left >= 8)
        while len(live):
            out[live] = _turn(out[live] ^ _round(U64(0), lanes[at[live]]), 27) * _P1 + _P4
            at[live] += 8
            left[live] -= 8
            live = live[left[live] >= 8]
        live = np.flatnonzero(left >= 4)
        out[live] = _turn(out[live] ^ ((lanes[at[live]] & U64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        at[live] += 4
        left[live] -= 4
        live = np.flatnonzero(left)
        while len(live):
            out[live] = _turn(out[live] ^ ((lanes[at[live]] & U64(0xFF)) * _P5), 11) * _P1
            at[live] += 1
            left[live] -= 1
            live = live[left[live] > 0]
        out = (out ^ (out >> U64(33))) * _P2
        out = (out ^ (out >> U64(29))) * _P3
        return out ^ (out >> U64(32))


def add_columns(docs: DataFrame, text: str, fields: str, compute: Callable[[np.ndarray, np.ndarray], Sequence],
                keep: Sequence[str] | None = None, limit: int = PIECE_BYTES) -> DataFrame:
    """``docs`` with columns computed from the bytes of its texts, piece by piece.

    ``fields`` is the DDL of the new columns; ``compute(bytes, offsets)`` returns
    one array for each, a value per text. ``keep`` names the columns to carry
    along (default: all). The new names must not be among them.
    """
    keep = docs.columns if keep is None else list(keep)
    new = StructType.fromDDL(fields)
    extra = [] if text in keep else [text]
    source = docs.select(*[F.col(f"`{c}`") for c in keep + extra])
    schema = StructType([source.schema[c] for c in keep] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    at = (keep + extra).index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [compute(data, offsets) for _, _, data, offsets in pieces(batch.column(at), limit)]
            if made:
                added = [pa.concat_arrays([pa.array(m[k], kind) for m in made]) for k, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + added, schema.names)

    return source.mapInArrow(run, schema)
