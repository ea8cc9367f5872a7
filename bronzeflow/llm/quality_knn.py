"""Quality scores by a vote of the most similar labelled documents.

A document is counted as terms: its lower-case words, hashed into a fixed number
of terms, and how it is written, where each three neighbouring kinds of
characters are a term, as is each word that repeats the word before it. Terms
are weighted by rarity, and a singular value decomposition of labelled documents
gives the latent space in which documents are compared. The labelled vectors are few by a documented bound, so
they are broadcast; exact cosines are computed in blocks for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.textbytes import LOWER, byte_table, release_memory, span_hashes, steps, text_bytes, words

#: Labelled documents that the model keeps: those with the smallest hashed ids.
MAX_LABELLED = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
#: Documents with a lower score are rejected.
MIN_SCORE = 0.7

# Kinds of characters: lower case, capital, digit, space, line end, sentence mark, other mark, beyond ASCII.
_KINDS = np.full(256, 6, np.int64)
for _kind, _bytes in enumerate((bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b" \t", b"\r\n", b".,;:'\"()?-")):
    _KINDS[byte_table(_bytes)] = _kind
_KINDS[128:] = 7
# Words are runs of ASCII letters and all characters beyond ASCII.
_LETTERS = byte_table(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))
_REPEAT = 8**3
_FORMS = _REPEAT + 1
#: Terms that words are hashed into.
WORD_TERMS = 1024
TERMS = _FORMS + WORD_TERMS
_BLOCK = 1024


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of each term (column) in each text (row)."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), TERMS), np.float32)
    for first, last in steps(offsets):
        part, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        rows = last - first
        if len(part) >= 3:
            kinds = _KINDS[part]
            owner = np.repeat(np.arange(rows), np.diff(edges))
            same = owner[2:] == owner[:-2]
            codes = (owner[:-2] * _FORMS + kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:])[same]
            out[first:last, :_FORMS] = np.bincount(codes, minlength=rows * _FORMS).reshape(rows, _FORMS)
        starts, ends, cuts = words(part, edges, _LETTERS)
        terms = np.repeat(np.arange(rows), np.diff(cuts)) * WORD_TERMS + (span_hashes(LOWER[part], starts, ends) % np.uint64(WORD_TERMS)).astype(np.int64)
        out[first:last, _FORMS:] = np.bincount(terms, minlength=rows * WORD_TERMS).reshape(rows, WORD_TERMS)
        starts, ends, cuts = words(part, edges, ~byte_table(b" \t\r\n"))
        if len(starts) > 1:
            hashes = span_hashes(part, starts, ends)
            repeat = np.zeros(len(starts) + 1, np.int64)
            repeat[2:] = np.cumsum(hashes[1:] == hashes[:-1])
            # A repeated word counts for all its characters.
            out[first:last, _REPEAT] = 4 * np.maximum(repeat[cuts[1:]] - repeat[np.minimum(cuts[:-1] + 1, len(starts))], 0)
    return out


@dataclass(frozen=True)
class QualityModel:
    """The latent space and the labelled documents in it."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; those of texts without terms are 0."""
        weighted = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.rarity
        latent = weighted @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest labelled documents, weighted by similarity."""
        out = np.full(len(counts), self.prior)
        if not len(self.labels):
            return out
        nearest = min(neighbours, len(self.labels))
        for at in range(0, len(counts), _BLOCK):
            block = counts[at : at + _BLOCK]
            cosines = self.project(block) @ self.vectors.T
            best = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
            weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 0)
            total = weights.sum(axis=1)
            some = total > 0
            out[at : at + _BLOCK][some] = (weights * self.labels[best]).sum(axis=1)[some] / total[some]
        return np.clip(out, 0, 1)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are kept for tests of the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, dimensions: int = DIMENSIONS) -> QualityModel:
    """Fit the latent space to at most ``max_labelled`` labelled documents outside the held-out quarter.

    Only the text of a document is used. Rows of ``labels`` without an id or a
    quality of 0 or 1 are passed over, as are labels of missing documents.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in term_counts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["doc_id", "quality", "counts"])

    # The sample has at most max_labelled rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = sorted(texts.mapInArrow(count, "doc_id long, quality int, counts binary").collect())
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in rows]).reshape(-1, TERMS)
    marks = np.array([r.quality for r in rows], np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    empty = QualityModel(rarity, np.eye(TERMS, dimensions, dtype=np.float32), np.empty((0, dimensions), np.float32), marks, float(marks.mean()) if len(rows) else 0.5)
    if not len(rows):
        return empty
    weighted = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * rarity
    values, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
    space = QualityModel(rarity, np.ascontiguousarray(vectors[:, ::-1][:, :dimensions], np.float32), empty.vectors, marks, empty.prior)
    return QualityModel(rarity, space.axes, space.project(counts).astype(np.float32), marks, empty.prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1. Empty and NULL texts get the share of label 1 among all labels."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(term_counts(texts.slice(at, _BLOCK))) for at in range(0, len(texts), _BLOCK)]
        release_memory()
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return docs.withColumn("score", score("text"))
