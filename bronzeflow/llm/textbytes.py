"""Vectorised views of Arrow text columns: raw UTF-8 bytes, words and 64-bit hashes of byte spans."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one vectorised step handles; longer values form a step of their own.
STEP_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all values in a row, and the n + 1 offsets that part them. Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(offsets: np.ndarray, limit: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``limit`` bytes each, or one longer row."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield start, end
        start = end


def release_memory() -> None:
    """Hand freed memory back to the machine, since Python workers live on between tasks and stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        table = np.full(size + 1, factor, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table))
    return tuple(tables)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``, the same wherever the span stands. ``starts`` ascends."""
    if len(data) > STEP_BYTES and len(starts) > 1:
        # Long texts go in windows, so that what is kept beside them does not grow with their length.
        edges = np.searchsorted(starts, np.arange(0, len(data) + STEP_BYTES // 2, STEP_BYTES // 2)).tolist()
        out = np.empty(len(starts), np.uint64)
        for a, b in zip(edges, edges[1:]):
            if a < b:
                base = starts[a]
                out[a:b] = _span_hashes(data[base : ends[a:b].max()], starts[a:b] - base, ends[a:b] - base)
        return out
    return _span_hashes(data, starts, ends)


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = STEP_BYTES
    while size < len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(0x1F3D5B79)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that ``letters`` marks, and the n + 1 word counts that part them by row."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def byte_table(pattern: bytes) -> np.ndarray:
    """A table of 256 flags that marks the bytes of ``pattern``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern, np.uint8)] = True
    return table


#: Lower-cases A to Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def pack_columns(*columns: np.ndarray) -> bytes:
    """Arrays of one length as bytes, with equal bytes of neighbouring numbers side by side, which compresses well."""
    kinds = ",".join(c.dtype.str for c in columns).encode()
    return b"%b\n%d\n" % (kinds, len(columns[0])) + b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)


def unpack_columns(packed: bytes) -> list[np.ndarray]:
    """The arrays that :func:`pack_columns` was given."""
    kinds, size, body = packed.split(b"\n", 2)
    out, at, size = [], 0, int(size)
    for kind in kinds.decode().split(","):
        kind = np.dtype(kind)
        part = np.frombuffer(body, np.uint8, size * kind.itemsize, at).reshape(kind.itemsize, size)
        out.append(np.ascontiguousarray(part.T).view(kind).reshape(size))
        at += size * kind.itemsize
    return out


def deal_out(keys: np.ndarray, parts: int) -> list[tuple[int, np.ndarray]]:
    """Row numbers by the range of ``parts`` equal ranges that their 64-bit key lies in."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    counts = np.bincount(part, minlength=parts)
    ends = np.cumsum(counts)
    return [(p, order[ends[p] - counts[p] : ends[p]]) for p in np.flatnonzero(counts).tolist()]
