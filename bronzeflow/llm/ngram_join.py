"""Exact Jaccard joins of documents on their word n-grams.

Two sets that share three quarters of their n-grams must share one of the
first quarter of either, under any common order. The order is rare-first, so
few documents meet. The counts behind it come from all documents, but fit in a
table of fixed size: n-grams that share a counter are ordered by their hash,
which any order allows. Documents that meet are filtered by length, by the
position of the n-gram and by how the rest is spread, and each pair is
verified once. The spread is a short mark of each set, so the sets themselves
are made and moved only for pairs that are very likely alike.

Documents with equal sets are joined as one. As only components are asked
for, documents that meet are first compared with one of them, and then only
across components: a group of n near copies needs about n comparisons.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow.llm.textbytes import LOWER, byte_table, deal_out, mix, pack_columns, release_memory, span_hashes, steps, text_bytes, unpack_columns, words
from bronzeflow.operators.components import component_labels
from bronzeflow.session import checkpoint_root

NGRAM = 5
#: Counters of n-grams, kept in all tasks.
COUNTERS = 1 << 20
#: Text whose prefixes meet in one task.
TASK_BYTES = 8 << 20
#: Cells of a set's mark, which has one bit for each, or one byte if the set has ``WIDE`` n-grams or more.
CELLS = 1 << 10
WIDE = 1000
#: Tasks that share the rows of one group of exact copies.
SHARES = 16
#: Bits that tell, in all tasks, which documents are to be verified.
FLAGS = 1 << 23
_BLOCK = 1 << 14
_LETTERS = ~byte_table(b" \t\n\x0b\x0c\r")


def ngram_sets(column: pa.Array, size: int = NGRAM) -> Iterator[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct n-grams. A shorter text is one n-gram; one without words has none."""
    data, offsets = text_bytes(column)
    for first, last in steps(offsets):
        part, edges = LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        starts, ends, cuts = words(part, edges, _LETTERS)
        hashes = span_hashes(part, starts, ends)
        grams = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
        for k in range(size):
            grams = mix(grams + np.uint64(k + 1)) ^ hashes[k : k + len(grams)]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if 0 < b - a < size:
                short = np.zeros(1, np.uint64)
                for k in range(a, b):
                    short = mix(short + np.uint64(k - a + 1)) ^ hashes[k : k + 1]
                yield mix(short + np.uint64(b - a))
            else:
                yield np.unique(mix(grams[a : max(a, b - size + 1)]))


def _freed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``rows`` of a task, which then returns its memory, as other workers of the machine need it."""
    yield from rows
    release_memory()


def _mark(own: np.ndarray) -> bytes:
    """How many hashes each cell holds, modulo 256, or whether the number is odd. Two marks differ by no more than their sets."""
    counts = np.bincount((own >> np.uint64(54)).astype(np.int64), minlength=CELLS)
    return counts.astype(np.uint8).tobytes() if len(own) >= WIDE else np.packbits(counts & 1).tobytes()


def _parity(mark: bytes) -> bytes:
    return mark if len(mark) < CELLS else np.packbits(np.frombuffer(mark, np.uint8) & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the n-gram counts of the task in blocks."""
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        rows = []
        for own in ngram_sets(batch.column(1)):
            np.add.at(counts, (own & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
            rows.append((len(own), int(own.sum().view(np.int64)), int(mix(own).sum().view(np.int64)), _mark(own)))
        yield _description(batch.column(0), rows, [None] * len(rows), [None] * len(rows))
    blocks = [zlib.compress(counts[a : a + _BLOCK].tobytes(), 1) for a in range(0, COUNTERS, _BLOCK)] if counts.any() else []
    yield _description(pa.nulls(len(blocks), pa.int64()), [(None,) * 4] * len(blocks), list(range(len(blocks))), blocks)


def _description(ids: pa.Array, rows: list[tuple], block: list, counts: list) -> pa.RecordBatch:
    numbers = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
    columns = [ids, *numbers, pa.array([r[3] for r in rows], pa.binary()), pa.array(block, pa.int32()), pa.array(counts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key1", "key2", "mark", "block", "counts"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[block] = sums.get(block, np.zeros(_BLOCK, np.uint64)) + np.frombuffer(zlib.decompress(packed), np.uint32)
    # Only the order of magnitude matters.
    magnitudes = [np.log2(s + 1.0).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(magnitudes, pa.binary())], ["block", "counts"])


def _prefixes(batches: Iterator[pa.RecordBatch], common: Broadcast, parts: int) -> Iterator[pa.RecordBatch]:
    """The rarest quarter of each set, packed by range of hashes. Equal sets of a task are sent once."""
    seen: set[tuple[int, int]] = set()
    for batch in batches:
        found = []
        for doc_id, own in zip(batch.column(0).to_pylist(), ngram_sets(batch.column(1))):
            key = (int(own.sum()), len(own))
            if len(own) and doc_id is not None and key not in seen:
                seen.add(key)
                rank = common.value[(own & np.uint64(COUNTERS - 1)).astype(np.int64)]
                first = np.lexsort((own, rank))[: len(own) - -(-3 * len(own) // 4) + 1]
                found.append((own[first], doc_id, len(own)))
        if not found:
            continue
        sizes = [len(f[0]) for f in found]
        grams = np.concatenate([f[0] for f in found])
        docs, totals = np.repeat([f[1] for f in found], sizes), np.repeat(np.array([f[2] for f in found], np.uint32), sizes)
        places = np.concatenate([np.arange(n, dtype=np.uint32) for n in sizes])
        dealt = [(p, pack_columns(grams[at], docs[at], totals[at], places[at])) for p, at in deal_out(grams, parts)]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in dealt], pa.int32()), pa.array([b for _, b in dealt], pa.binary())], ["part", "packed"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a prefix n-gram, by ``crowd``: a hash of all that hold it. N-grams of the same documents have the same crowd."""
    packed = [unpack_columns(p) for batch in batches for p in batch.column(1).to_pylist()]
    if packed:
        grams, docs, totals, places = (np.concatenate(c) for c in zip(*packed))
        del packed
        order = np.argsort(grams, kind="stable")
        same = grams[order][1:] == grams[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)]
        heads = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
        sizes = np.diff(np.append(heads, len(order)))
        crowds = np.repeat(mix(np.add.reduceat(mix(docs[order].view(np.uint64)), heads) + sizes.astype(np.uint64)), sizes) if len(order) else grams[order]
        for at in range(0, len(order), 100_000):
            some = order[at : at + 100_000]
            columns = [crowds[at : at + 100_000].view(np.int64), docs[some], totals[some].astype(np.int32), places[some].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["crowd", "doc_id", "n", "place"])


def _needed(n: Column, m: Column) -> Column:
    """How many n-grams sets of these sizes must share."""
    return F.ceil((n + m) * 3 / F.lit(7.0))


def _linked(one: np.ndarray, other: np.ndarray) -> bool:
    shared = np.intersect1d(one, other, assume_unique=True).size
    return 100 * shared >= 75 * (len(one) + len(other) - shared)


def _packed_sets(batches: Iterator[pa.RecordBatch], flags: Broadcast) -> Iterator[pa.RecordBatch]:
    """The sets of documents whose place is flagged: the upper 48 bits of each hash, enough to tell two documents' n-grams apart."""
    for batch in batches:
        at = batch.column(1).to_numpy() - 1
        some = batch.filter(pa.array((flags.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
        sets = [(s >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes() for s in ngram_sets(some.column(2))]
        yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sets, pa.binary())], ["id", "grams"])


def _unpacked_set(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view(np.uint64)[:, 0]


def mark_distance(ones: list[bytes], others: list[bytes]) -> np.ndarray:
    """How far the marks of each pair of sets differ: never more than the sets do."""
    out = np.empty(len(ones), np.int64)
    wide = np.array([len(a) == len(b) == CELLS for a, b in zip(ones, others)], bool)
    for some, kind, reduced in ((wide, np.uint8, bytes), (~wide, np.uint64, _parity)):
        if some.any():
            at = np.flatnonzero(some).tolist()
            a, b = (np.frombuffer(b"".join(reduced(marks[i]) for i in at), kind).reshape(len(at), -1) for marks in (ones, others))
            apart = np.minimum(a - b, b - a) if kind is np.uint8 else np.bitwise_count(a ^ b)
            out[at] = apart.sum(axis=1, dtype=np.int64)
    return out


@F.pandas_udf(T.BooleanType())
def _may_link(one: pd.Series, other: pd.Series, total: pd.Series) -> pd.Series:
    """Suffix filter: linked sets differ in a seventh of their n-grams at most, and so do their marks."""
    return pd.Series(7 * mark_distance(one.tolist(), other.tolist()) <= total.to_numpy())


def _beside(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` with the values of both documents as ``x`` and ``y``."""
    value = F.struct(*[c for c in values.columns if c != "id"])
    return pairs.join(values.select(F.col("id").alias("b"), value.alias("y")), "b").join(values.select(F.col("id").alias("a"), value.alias("x")), "a")


def _place(doc_id: str) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(FLAGS)) + 1


def _sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The n-gram sets of the documents in ``pairs``, and of a few that share a flag with one."""
    places = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_place("id").alias("place"))
    blocks = places.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    flags = np.zeros((FLAGS >> 15, 1 << 12), np.uint8)
    for row in blocks.collect():  # FLAGS bits in all
        flags[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(flags.reshape(-1))

    known = docs.where("doc_id IS NOT NULL").select("doc_id", _place("doc_id"), "text")
    sets = known.mapInArrow(lambda batches: _freed(_packed_sets(batches, shared)), "id long, grams binary")
    return sets.checkpoint()


def _verified(pairs: DataFrame, marks: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose documents are linked."""

    @F.pandas_udf("boolean")
    def linked(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([_linked(_unpacked_set(a), _unpacked_set(b)) for a, b in zip(one, other)], dtype=bool)

    near = _beside(pairs, marks).where(_may_link("x.mark", "y.mark", F.col("x.n") + F.col("y.n"))).select("a", "b").distinct().checkpoint()
    return _beside(near, _sets_of(docs, near)).where(linked("x.grams", "y.grams")).select("a", "b").distinct()


def _candidates(met: DataFrame, labels: DataFrame | None, pick: int | None) -> DataFrame:
    """Pairs of documents that share a prefix n-gram, are in different components and pass the filters.

    With ``pick``, each document is paired only with one of those in a crowd, and if it is 0, only with the smallest of these.
    """
    if labels is None:
        near = met.withColumn("label", F.col("id"))
    else:
        near = met.join(labels.withColumnRenamed("component", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    near = near.select("crowd", F.struct("id", "n", "place", "label").alias("x"))
    spread = near.groupBy("crowd").agg(F.min("x.label").alias("low"), F.max("x.label").alias("high"), F.min_by("x", F.xxhash64("x.id", F.lit(pick)) if pick else F.col("x.id")).alias("y"))
    spread = spread.where("low < high")
    pairs = near.join(spread.select("crowd", "y"), "crowd") if pick is not None else near.join(spread.select("crowd"), "crowd", "left_semi").join(near.withColumnRenamed("x", "y"), "crowd").where("x.id < y.id")
    need = _needed(F.col("x.n"), F.col("y.n"))
    passes = (F.col("x.label") != F.col("y.label")) & (F.least("x.n", "y.n") * 4 >= F.greatest("x.n", "y.n") * 3) & (F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= need)
    pairs = pairs.where(passes).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b") if pick == 0 else pairs.distinct()


def similar_groups(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    A document's set has its distinct runs of five words, with A-Z in lower
    case; fewer words are one run. Documents whose sets have a Jaccard
    similarity of 0.75 or more are linked, and a component is named by the
    smallest id that links reach. Texts without words, NULL too, have no set
    and are linked with nothing. Rows that share an id count as one document
    in links; rows without an id are alone, with a NULL component.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    described = docs.mapInArrow(lambda batches: _freed(_describe(batches)), "doc_id long, n long, key1 long, key2 long, mark binary, block int, counts binary").checkpoint()
    rows = described.where("block IS NULL").select("doc_id", "n", "key1", "key2")
    sums = described.where("block IS NOT NULL").select("block", "counts").repartition("block").mapInArrow(_sum_blocks, "block int, counts binary")
    common = np.zeros(COUNTERS, np.uint8)
    for row in sums.collect():  # one byte for each counter
        common[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.counts, np.uint8)
    shared = spark.sparkContext.broadcast(common)

    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // task_bytes) + 1
    packed = docs.mapInArrow(lambda batches: _freed(_prefixes(batches, shared, parts)), "part int, packed binary")
    met = packed.repartition(parts, "part").mapInArrow(lambda batches: _freed(_meetings(batches)), "crowd long, doc_id long, n int, place int")
    # A pair's first common n-gram has the smallest place among those of its crowd, so that place is enough.
    met = met.groupBy("crowd", "doc_id", "n").agg(F.min("place").alias("place"))
    known = rows.where("n > 0 AND doc_id IS NOT NULL")
    keys = ["key1", "key2", "n"]
    equal = known.groupBy(*keys).agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    equal = equal.select(*keys, "id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))).alias("share"))
    shared_out = known.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    own = shared_out.join(equal, [*keys, "share"], "left").select("doc_id", "n", F.coalesce("id", "doc_id").alias("id")).distinct()
    met = met.join(own, ["doc_id", "n"]).groupBy("crowd", "id", "n").agg(F.min("place").alias("place")).checkpoint()

    marks = described.where("n > 0 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("id"), "n", "mark")
    copies = own.select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    labels = tested = links = None
    for pick in (0, 1, None):
        pairs = _candidates(met, labels, pick)
        pairs = (pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti")).checkpoint()
        found = _verified(pairs, marks, docs).checkpoint()
        links = found if links is None else links.union(found)
        tested = pairs if tested is None else tested.union(pairs)
        if pick is not None:
            labels = component_labels(links)
    labels = component_labels(copies.union(links))
    return rows.join(labels, rows["doc_id"] == labels["id"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their group of near copies, or in none. Rows without an id stay."""
    later = similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
