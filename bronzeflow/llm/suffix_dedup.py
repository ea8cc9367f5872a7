"""Exact removal of long passages that an earlier document holds.

A passage counts if it has ``LENGTH`` bytes or more. Each stretch of that
length is named by the smallest hash of the shorter pieces in it, its anchor,
so equal stretches meet under one anchor wherever they stand. Anchors that
only one document has are dropped first; they are the most by far. Text around
the others is dealt out by anchor, and each task indexes the suffixes in it:
every batch gets its own sorted array, arrays of equal size merge into the
next level, and all levels are searched for the earliest document that holds a
suffix's first ``LENGTH`` bytes. Suffixes are sorted by a hash of those bytes,
as nothing shorter counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.textbytes import STEP_BYTES, deal_out, mix, pack_columns, span_hashes, steps, text_bytes, unpack_columns
from bronzeflow.session import checkpoint_root

LENGTH = 50
#: Bytes of the pieces that serve as anchors. Longer ones are shared by chance less often, but there are more of them.
PIECE = 24
#: Text in one task.
TASK_BYTES = 8 << 20
#: Text that a task looks through at once.
BATCH_BYTES = 8 << 20
#: Compression of texts on their way between tasks.
LEVEL = 9
_PACKED = "part int, packed binary"


class SuffixLevels:
    """Sorted suffix keys with the smallest document of each, in levels of doubling size."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Index a batch, merging it with levels that are no larger."""
        level = self._sorted(keys, docs)
        while self.levels and len(self.levels[-1][0]) <= len(level[0]):
            older = self.levels.pop()
            level = self._sorted(np.concatenate([older[0], level[0]]), np.concatenate([older[1], level[1]]))
        self.levels.append(level)

    @staticmethod
    def _sorted(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")  # merges runs that are already sorted
        keys, docs = keys[order], docs[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
        return keys[starts], np.minimum.reduceat(docs, starts) if len(starts) else docs

    def earliest(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The smallest document that holds each key, ``docs`` if none is smaller."""
        order = np.argsort(keys)  # neighbouring keys are found in neighbouring memory
        keys, least = keys[order], docs[order]
        for known, owners in self.levels:
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                least = np.where(known[at] == keys, np.minimum(least, owners[at]), least)
        found = np.empty_like(docs)
        found[order] = least
        return found


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring stretches with one anchor: first starts, ends after the last start, anchors. No run leaves its row."""
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(len(data) - PIECE + 1)
    least = _sliding(span_hashes(data, at, at + PIECE), LENGTH - PIECE + 1)
    valid = np.ones(count, bool)
    for edge in offsets[1:-1].tolist():
        valid[max(0, edge - LENGTH + 1) : edge] = False
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    inner = offsets[1:-1]
    new[inner[inner < count]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], count)
    keep = valid[starts]
    return starts[keep], ends[keep], least[starts[keep]]


def _rows(parts: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in parts], pa.int32()), pa.array([b for _, b in parts], pa.binary())], ["part", "packed"])


def _short(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower 48 bits of an anchor in two columns: with the range it is dealt to, enough to tell most apart."""
    return anchors.astype(np.uint32), (anchors >> np.uint64(32)).astype(np.uint16)


def _anchors(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document, packed by range of anchors."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        rows = _row_mark(batch.column(2).to_numpy())
        found = []
        for first, last in steps(offsets):
            edges = offsets[first : last + 1] - offsets[first]
            starts, _, anchors = anchor_runs(data[offsets[first] : offsets[last]], edges)
            owner = np.searchsorted(edges, starts, side="right") - 1 + first
            found.append((anchors, owner))
        anchors, owner = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        if len(anchors):
            yield _rows([(p, pack_columns(*_short(anchors[at]), rows[owner[at]])) for p, at in deal_out(mix(anchors), parts)])


def _shared(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Anchors that two texts or more have, packed by range of rows."""
    packed = [unpack_columns(p) for batch in batches for p in batch.column(1).to_pylist()]
    if not packed:
        return
    low, high, rows = (np.concatenate(c) for c in zip(*packed))
    keys = high.astype(np.uint64) << np.uint64(32) | low
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(rows, starts) != np.maximum.reduceat(rows, starts)
    keep = np.repeat(several, np.diff(np.append(starts, len(keys))))
    keys, rows = keys[keep], rows[keep]
    yield _rows([(p, pack_columns(rows[at], *_short(keys[at]))) for p, at in deal_out(rows.astype(np.uint64) << np.uint64(32), parts)])


def _bundles(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The texts of each range of rows, compressed together."""
    for batch in batches:
        dealt = []
        for part, at in deal_out(batch.column(1).to_numpy().view(np.uint64), parts):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", LEVEL))) as out:
                out.write_batch(batch.take(pa.array(at)))
            dealt.append((part, sink.getvalue().to_pybytes()))
        yield _rows(dealt)


def _texts(batches: Iterator[pa.RecordBatch], held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``doc_id, row, text`` in larger batches, after what was packed for them has gone to ``held``."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for packed, is_text in zip(batch.column(1), batch.column(2).to_pylist()):
            if not is_text:
                held.append(unpack_columns(packed.as_py()))
                continue
            waiting.extend(pa.ipc.open_stream(packed.as_buffer()))
            size += waiting[-1].nbytes
            if size >= BATCH_BYTES:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def _contexts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The text of runs whose anchor other documents have, packed by range of anchors."""
    held: list[list[np.ndarray]] = []
    wanted = None
    for batch in _texts(batches, held):
        if wanted is None:
            columns = [np.concatenate(c) for c in zip(*held)] or [np.empty(0, t) for t in (np.uint32, np.uint32, np.uint16)]
            wanted = np.unique(_pair(columns[0], columns[2].astype(np.uint64) << np.uint64(32) | columns[1]))
        docs, rows = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        data, offsets = text_bytes(batch.column(2))
        found = []
        for first, last in steps(offsets):
            edges = offsets[first : last + 1] - offsets[first]
            starts, ends, anchors = anchor_runs(data[offsets[first] : offsets[last]], edges)
            owner = np.searchsorted(edges, starts, side="right") - 1 + first
            pairs = _pair(_row_mark(rows[owner]), anchors & np.uint64(2**48 - 1))
            at = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
            some = np.flatnonzero(wanted[at] == pairs) if len(wanted) else np.empty(0, np.int64)
            found.append((starts[some] + offsets[first], ends[some] + offsets[first] + LENGTH - 1, anchors[some], owner[some]))
        starts, ends, anchors, owner = (np.concatenate(c) for c in zip(*found))
        raw, out = data.tobytes(), []
        for p, own in deal_out(mix(anchors), parts):
            a, b, of = starts[own], ends[own], owner[own]
            head = pack_columns(docs[of], rows[of], (a - offsets[of]).astype(np.uint32), (b - a).astype(np.uint32))
            whole = b"%d\n" % len(head) + head + b"".join([raw[i:j] for i, j in zip(a.tolist(), b.tolist())])
            out.append((p, b"%d\n" % len(whole) + pa.Codec("zstd", LEVEL).compress(whole, asbytes=True)))
        yield _rows(out)


def _pair(rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(rows.astype(np.uint64)) ^ mix(keys + np.uint64(1))


def _row_mark(rows: np.ndarray) -> np.ndarray:
    """Half of a row's hash. Rows that share it only send each other's text along in vain."""
    return (rows.view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def _runs(packed: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents, rows, starts, lengths and bytes of packed text runs, many at a time."""
    waiting, size = [], 0
    for one in packed:
        length, body = one.split(b"\n", 1)
        head, rest = pa.decompress(body, int(length), "zstd", asbytes=True).split(b"\n", 1)
        waiting.append((*unpack_columns(rest[: int(head)]), np.frombuffer(rest, np.uint8, offset=int(head))))
        size += len(rest)
        if size >= STEP_BYTES:
            yield tuple(np.concatenate(c) for c in zip(*waiting))
            waiting, size = [], 0
    if waiting:
        yield tuple(np.concatenate(c) for c in zip(*waiting))


def _suffixes(packed: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys of all suffixes of packed text that are long enough, with their documents, rows, places and text runs."""
    for docs, rows, starts, lengths, data in _runs(packed):
        offsets = np.concatenate([[0], np.cumsum(lengths.astype(np.int64))])
        for first, last in steps(offsets):
            counts = np.diff(offsets[first : last + 1]) - LENGTH + 1
            run = np.repeat(np.arange(first, last), counts)
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = offsets[run] - offsets[first] + inner
            yield span_hashes(data[offsets[first] : offsets[last]], at, at + LENGTH), docs[run], rows[run], starts[run] + inner, run


def _repeats(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Passages that an earlier document holds, packed by range of rows."""
    packed, levels = [p for batch in batches for p in batch.column(1).to_pylist()], SuffixLevels()
    for keys, docs, *_ in _suffixes(packed):
        levels.add(keys, docs)
    for keys, docs, rows, places, run in _suffixes(packed):
        repeat = np.flatnonzero(levels.earliest(keys, docs) < docs)
        if not len(repeat):
            continue
        new = np.append(True, (np.diff(repeat) > 1) | (run[repeat][1:] != run[repeat][:-1]))
        starts = repeat[new]
        ends = repeat[np.append(new[1:], True)]
        rows, a, size = rows[starts], places[starts].astype(np.uint32), (places[ends] - places[starts] + LENGTH).astype(np.uint32)
        yield _rows([(p, pack_columns(rows[at], a[at], size[at])) for p, at in deal_out(rows.view(np.uint64), parts)])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated passages."""
    held: list[list[np.ndarray]] = []
    rows = None
    for batch in _texts(batches, held):
        if rows is None:
            rows, starts, sizes = [np.concatenate(c) for c in zip(*held)] or [np.empty(0, np.int64)] * 3
            order = np.argsort(rows, kind="stable")
            rows, starts = rows[order], starts[order].astype(np.int64)
            ends = starts + sizes[order]
        data, offsets = text_bytes(batch.column(2))
        own = batch.column(1).to_numpy()
        first, last = np.searchsorted(rows, own), np.searchsorted(rows, own, side="right")
        counts = last - first
        some = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        base = np.repeat(offsets[:-1], counts)
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, base + starts[some], 1)
        np.add.at(depth, base + ends[some], -1)
        gone = np.cumsum(depth[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        opens[edges] = gone[edges]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, opens))
        kept = data[~gone]
        cuts = pa.array(offsets - removed, pa.int64())
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(spans)),
            pa.Array.from_buffers(pa.large_binary(), len(own), [None, cuts.buffers()[1], pa.py_buffer(kept.tobytes())]).cast(pa.binary()),
        ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _beside_texts(packed: DataFrame, docs: DataFrame, parts: int) -> DataFrame:
    """Texts dealt out by row together with what was packed for them, which comes first."""
    texts = docs.select("doc_id", "row", "text").mapInArrow(lambda batches: _bundles(batches, parts), _PACKED)
    both = packed.withColumn("is_text", F.lit(False)).union(texts.withColumn("is_text", F.lit(True)))
    return both.repartition(parts, "part").sortWithinPartitions("is_text")


def remove_repeated_passages(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a string of 50 bytes
    that also starts in a document with a smaller id. Strings are judged on
    the whole input; overlaps count, and none crosses documents. ``kept`` has
    the other bytes, ``n_spans`` counts the gaps. NULL texts are empty. Rows
    that share an id do not repeat each other; rows without an id stay whole
    and are compared with nothing.
    """
    checkpoint_root(docs.sparkSession)
    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // task_bytes) + 1
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = known.mapInArrow(lambda batches: _anchors(batches, parts), _PACKED)
    shared = anchors.repartition(parts, "part").mapInArrow(lambda batches: _shared(batches, parts), _PACKED)
    contexts = _beside_texts(shared, known, parts).mapInArrow(lambda batches: _contexts(batches, parts), _PACKED)
    repeats = contexts.repartition(parts, "part").mapInArrow(lambda batches: _repeats(batches, parts), _PACKED)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return _beside_texts(repeats, docs, parts).mapInArrow(_remove, result)
