"""Document fingerprints from closed syncmers.

A stretch of ``K`` bytes is a closed syncmer if the smallest of the shorter
stretches within it lies at one of its two edges. Whether it is one depends on
its own bytes alone, so an edit changes only the anchors it touches. A
fingerprint keeps the anchors with the smallest hashes, written in the order
of the text; two fingerprints are alike in so far as they share anchors in the
same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.textbytes import span_hashes, steps, text_bytes

K, INNER = 12, 6
#: Anchors in a fingerprint, each of eight hexadecimal digits.
ANCHORS = 64
#: Text in one task.
TASK_BYTES = 16 << 20


def syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all closed syncmers that lie within one row."""
    if len(data) < K:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(len(data) - INNER + 1)
    inner = span_hashes(data, at, at + INNER)
    width = K - INNER + 1
    least, size = inner, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    chosen = (inner[: len(least)] == least) | (inner[width - 1 :] == least)
    for edge in offsets[1:-1].tolist():
        chosen[max(0, edge - K + 1) : edge] = False
    starts = np.flatnonzero(chosen)
    return starts, span_hashes(data, starts, starts + K)


def fingerprints(texts: Sequence[str]) -> list[str]:
    """The fingerprint of each text. A text without syncmers has its own hash as one anchor."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    out = []
    for first, last in steps(offsets):
        part, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, hashes = syncmers(part, edges)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        whole = (span_hashes(part, edges[:-1], edges[1:]) >> np.uint64(32)).astype(np.uint32)
        cuts = np.searchsorted(starts, edges).tolist()
        for row, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = hashes[a:b] if b > a else whole[row : row + 1]
            if len(own) > ANCHORS:
                distinct, place = np.unique(own, return_index=True)
                own = own[np.sort(place[:ANCHORS])]
            out.append(own.astype(">u4").tobytes().hex())
    return out


def likeness(one: str, other: str) -> float:
    """The share of the smallest anchors of both fingerprints that they have in common, in the same order."""
    if one == other:
        return 1.0
    a = [one[i : i + 8] for i in range(0, len(one), 8)]
    places = {other[i : i + 8]: i for i in range(0, len(other), 8)}
    union = sorted(set(a) | places.keys())[:ANCHORS]
    bound = union[-1]
    ordered: list[int] = []
    for anchor in a:
        if anchor <= bound and (place := places.get(anchor)) is not None:
            at = bisect_left(ordered, place)
            ordered[at : at + 1] = [place]
    return len(ordered) / len(union)


def with_following(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``part, extra, doc_id, text`` so dealt that each document's successor stands in the next row.

    The order is descending by ``doc_id``, NULL last, and the first document
    follows the last. Each part ends with copies of the documents that open the
    next one, marked ``extra``, so no task needs another's rows.
    """
    total, first = docs.agg(F.sum(F.octet_length("text")), F.max("doc_id")).first()
    count = int((total or 0) // task_bytes) + 1
    # One id for each task.
    cuts = docs.agg(F.percentile_approx("doc_id", [i / count for i in range(1, count)], 100 * count)).first()[0] if count > 1 else []
    cuts = np.array(sorted(set(cuts or ()) - {first}), np.int64)
    opening = -1 if first is None else first

    @F.pandas_udf("array<struct<part: int, extra: boolean>>")
    def parts(ids: pd.Series) -> pd.Series:
        known = ids.fillna(np.iinfo(np.int64).min).astype("int64").to_numpy()
        own = len(cuts) - np.searchsorted(cuts, known, side="left")
        opens = np.isin(known, cuts)
        wraps = (known == opening) if first is not None else np.ones(len(known), bool)
        return pd.Series([
            [{"part": int(p), "extra": False}] + [{"part": int(p) - 1, "extra": True}] * bool(o) + [{"part": len(cuts), "extra": True}] * bool(w)
            for p, o, w in zip(own, opens, wraps)
        ])

    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), parts("doc_id").alias("parts"))
    dealt = dealt.select(F.explode("parts").alias("to"), "doc_id", "text").select("to.part", "to.extra", "doc_id", "text")
    return dealt.repartitionByRange(len(cuts) + 1, "part").sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for batch in batches:
        rows = held + list(zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))))
        if len(rows) < 2:
            held = rows
            continue
        held = rows[-1:]
        texts = [r[2] for r in rows]
        edited = []
        for text, following in zip(texts, texts[1:]):
            third = len(text) // 3
            edited.append(text[: len(text) - third] + following[:third])
        own, other = fingerprints(texts), fingerprints(edited)
        keep = [i for i, r in enumerate(rows[:-1]) if not r[0]]
        yield pa.RecordBatch.from_arrays([
            pa.array([rows[i][1] for i in keep], pa.int64()),
            pa.array([len(texts[i]) for i in keep], pa.int64()),
            pa.array([hashlib.sha256(edited[i].encode("utf-8", "surrogatepass")).hexdigest() for i in keep], pa.string()),
            pa.array([own[i] for i in keep], pa.string()),
            pa.array([other[i] for i in keep], pa.string()),
            pa.array([likeness(own[i], other[i]) for i in keep], pa.float64()),
            pa.array([likeness(own[i], own[i + 1]) for i in keep], pa.float64()),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_edits(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to an edit.

    The edit replaces the last third of a text's characters by the first ones
    of the next document in descending order of ``doc_id``. Returns per row of
    ``docs``: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint``, and the likeness of the fingerprint to that of the
    edited text, ``near_edited``, and of the next document, ``near_next``.
    NULL texts are empty, and equal texts have equal fingerprints.
    """
    return with_following(docs, task_bytes).mapInArrow(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
