"""Packing of tokenised documents into training windows, in document order.

Each task takes a range of documents as one stream of tokens and chooses where
to cut it. Cuts may fall between documents, between sentences or, at a higher
price, within a long sentence. Dynamic programming finds the cuts with the
least padding plus penalties. As padding falls by one with each token, the
best previous cut is the front of a monotone queue over the last window, so
the work is linear in the number of places to cut.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bronzeflow.llm.ordered import in_id_order
from bronzeflow.llm.tokens import TextEncoder, encoder

WINDOW = 2048
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 8, 64
#: Tokens between possible cuts within a long sentence.
INNER_STEP = 64
#: Tokens whose cuts are chosen together.
STREAM_TOKENS = 1 << 20
#: Text in one task. Only a task's last window is filled by chance.
TASK_BYTES = 12 << 20

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The best of ``places`` to cut a stream at, first and last included.

    ``places`` ascends and no step between neighbours is over ``window``.
    Minimises padding, ``window`` less the length of each part, plus the
    penalties of the places that are used.
    """
    spots, fees = places.tolist(), penalties.tolist()
    previous = [0] * len(spots)
    # The queue holds (cost so far + place, index) in ascending order of cost.
    queue = deque([(spots[0], 0)])
    for j in range(1, len(spots)):
        at = spots[j]
        while spots[queue[0][1]] < at - window:
            queue.popleft()
        best, previous[j] = queue[0]
        key = best + window + fees[j]  # its cost is best + window - at + fee; the queue adds the place again
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts = [len(spots) - 1]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return places[cuts[::-1]]


def _possible_cuts(ends: np.ndarray, documents: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut with their penalties: after sentences, between documents, and every few tokens in long gaps."""
    fees = np.full(total + 1, -1, np.int32)
    fees[ends] = SENTENCE_CUT
    fees[documents] = 0
    places = np.flatnonzero(fees >= 0)
    long = np.flatnonzero(np.diff(places) > INNER_STEP)
    for a, b in zip(places[long].tolist(), places[long + 1].tolist()):
        fees[a + INNER_STEP : b : INNER_STEP] = INNER_CUT
    places = np.flatnonzero(fees >= 0)
    return places, fees[places]


@dataclass
class _Document:
    doc_id: int | None
    ids: np.ndarray
    done: int = 0  # tokens that earlier sequences hold


def _pack(batches: Iterator[pa.RecordBatch], encode: TextEncoder, end_id: int, window: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    closes = np.array([name[-1:] in ".!?Ċ" and name != "" for name in encode.names] + [True] * 2)
    sequence = TaskContext.get().partitionId() << 32
    waiting: list[_Document] = []
    held = 0

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal sequence, waiting, held
        ids = np.concatenate([d.ids[d.done :] for d in waiting])
        edges = np.concatenate([[0], np.cumsum([len(d.ids) - d.done for d in waiting])])
        cuts = choose_cuts(*_possible_cuts(np.flatnonzero(closes[np.minimum(ids, len(closes) - 1)]) + 1, edges, len(ids)), window)
        if not last:
            cuts = cuts[:-1]  # the last window goes on with the next documents
        stop = int(cuts[-1])
        starts = np.unique(np.concatenate([edges[edges < stop], cuts[:-1]]))
        sizes = np.diff(np.append(starts, stop))
        owner = np.searchsorted(edges, starts, side="right") - 1
        part = np.searchsorted(cuts, starts, side="right") - 1
        docs = [waiting[i] for i in owner.tolist()]
        out = pa.RecordBatch.from_arrays([
            pa.array([d.doc_id for d in docs], pa.int64()),
            pa.array([d.done + int(a - edges[i]) for d, a, i in zip(docs, starts, owner)], pa.int64()),
            pa.array([ids[a : a + n].tobytes() for a, n in zip(starts.tolist(), sizes.tolist())], pa.binary()),
            pa.array([len(d.ids) for d in docs], pa.int64()),
            pa.array(sequence + part, pa.int64()),
            pa.array(starts - cuts[part], pa.int64()),
        ], ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        sequence += len(cuts) - 1
        for d, a in zip(waiting, edges.tolist()):
            d.done += max(0, min(len(d.ids) - d.done, stop - a))
        waiting = [d for d in waiting if d.done < len(d.ids)]
        held = sum(len(d.ids) - d.done for d in waiting)
        return out

    for batch in batches:
        ids, offsets = encode.encode(batch.column(1))
        for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            waiting.append(_Document(doc_id, np.append(ids[a:b], np.uint32(end_id))))
            held += b - a + 1
            if held >= STREAM_TOKENS + window:
                yield flush(False)
    if waiting:
        yield flush(True)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = WINDOW, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Training windows of at most ``window`` tokens, as one row per piece of a document.

    Each document is encoded with the tokenizer file and closed with
    ``end_id``; a NULL or empty text has that id alone. Rows are packed in the
    order of ``doc_id``, NULL first, and rows that share an id each count as a
    document. Returns ``doc_id``; ``start``, the document's tokens before the
    piece; ``ids``, its tokens as little-endian 32-bit integers; ``doc_tokens``;
    ``sequence_id``; and ``offset``, the piece's place in that sequence. Every
    token lies in exactly one piece. Readers pad a sequence to ``window``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as encode:
            yield from _pack(batches, encode, end_id, window)

    return in_id_order(docs, task_bytes).mapInArrow(pack, PIECES)
