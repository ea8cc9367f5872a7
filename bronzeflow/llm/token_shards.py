"""Token shards with constant-time access by document key.

A shard is one row of a Parquet table. Its payload is the raw ids of
consecutive documents. A minimal perfect hash maps each document key to its
own slot, which holds the place of the document's ids and a fingerprint of the
key, so that unknown keys are told from known ones. Keys are not searched:
a lookup reads one seed and one slot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bronzeflow.llm.ordered import in_id_order
from bronzeflow.llm.textbytes import mix
from bronzeflow.llm.tokens import TextEncoder, encoder

#: Ids in one shard, unless a single document has more.
SHARD_TOKENS = 2 << 20
#: Text in one writing task.
TASK_BYTES = 24 << 20

SHARDS = (
    "part int, shard int, first_id long, last_id long, n_docs long, n_tokens long, tokens_before long,"
    " width int, payload binary, keys binary, copies binary, seeds binary, slots binary"
)
_SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("size", "<u8")])
_BUCKET_KEYS = 4


def document_keys(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit keys of documents: their ids, and a number for each further row with the same id."""
    return mix(doc_ids.astype(np.int64).view(np.uint64) ^ mix(copies.astype(np.uint64)))


def _slot_of(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """Slots of keys under the seeds of their buckets. A negative seed names the slot itself."""
    spread = (mix(keys + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(size)).astype(np.int64)
    return np.where(seeds < 0, -seeds - 1, spread)


def build_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by bucket, and the slot of each of n distinct keys: a permutation of 0 to n - 1."""
    size = len(keys)
    buckets = (keys % np.uint64(max(1, size // _BUCKET_KEYS))).astype(np.int64)
    order = np.argsort(buckets, kind="stable")
    counts = np.bincount(buckets, minlength=max(1, size // _BUCKET_KEYS))
    starts = np.cumsum(counts) - counts
    seeds, slots, taken = np.zeros(len(counts), np.int64), np.empty(size, np.int64), np.zeros(size, bool)
    largest = np.argsort(-counts, kind="stable")
    for bucket in largest[counts[largest] > 1].tolist():
        own = order[starts[bucket] : starts[bucket] + counts[bucket]]
        seed = 0
        while True:
            tries = np.arange(seed, seed + 32)
            at = _slot_of(keys[own][None, :], tries[:, None], size)
            fits = ~taken[at].any(axis=1)
            ordered = np.sort(at, axis=1)
            fits &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                first = int(fits.argmax())
                seeds[bucket], slots[own] = tries[first], at[first]
                taken[at[first]] = True
                break
            seed += 32
    single = np.flatnonzero(counts == 1)
    free = np.flatnonzero(~taken)[: len(single)]
    seeds[single], slots[order[starts[single]]] = -free - 1, free
    return seeds, slots


def find_documents(keys: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The slot record of each key; one of an unknown key has size 0 and start 0."""
    if not len(slots):
        return np.zeros(len(keys), _SLOT)
    at = _slot_of(keys, seeds[(keys % np.uint64(len(seeds))).astype(np.int64)], len(slots))
    found = slots[at].copy()
    found[found["fingerprint"] != (keys >> np.uint64(32)).astype(np.uint32)] = 0
    return found


def _shard(part: int, number: int, before: int, docs: list[tuple[int | None, int, np.ndarray]], width: int) -> pa.RecordBatch:
    ids = np.array([0 if d[0] is None else d[0] for d in docs], np.int64)
    copies = np.array([d[1] for d in docs], np.int64)
    sizes = np.array([len(d[2]) for d in docs], np.int64)
    keys = document_keys(ids, copies)
    seeds, at = build_hash(keys)
    slots = np.empty(len(docs), _SLOT)
    slots["fingerprint"][at], slots["start"][at], slots["size"][at] = (keys >> np.uint64(32)).astype(np.uint32), np.cumsum(sizes) - sizes, sizes
    known = [d[0] for d in docs if d[0] is not None] or [None]
    payload = np.concatenate([d[2] for d in docs]).astype(f"<u{width}")
    row = {
        "part": part, "shard": number, "first_id": known[0], "last_id": known[-1], "n_docs": len(docs), "n_tokens": len(payload), "tokens_before": before, "width": width,
        "payload": payload.tobytes(), "keys": ids.tobytes(), "copies": copies.tobytes(), "seeds": seeds.tobytes(), "slots": slots.tobytes(),
    }
    kinds = [pa.int32(), pa.int32(), *[pa.int64()] * 5, pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def _write(batches: Iterator[pa.RecordBatch], encode: TextEncoder, end_id: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    width = 2 if max(len(encode.names), end_id + 1) <= 1 << 16 else 4
    part = TaskContext.get().partitionId()
    docs, held, before, number, last, copy = [], 0, 0, 0, None, 0
    for batch in batches:
        ids, offsets = encode.encode(batch.column(1))
        for doc_id, a, b in zip(batch.column(0).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            # Rows without an id stand before all others and are keyed by negative numbers.
            copy = copy + 1 if (doc_id,) == last else -1 << 40 if doc_id is None else 0
            last = (doc_id,)
            docs.append((doc_id, copy, np.append(ids[a:b], np.uint32(end_id))))
            held += b - a + 1
            if held >= shard_tokens:
                yield _shard(part, number, before, docs, width)
                docs, held, before, number = [], 0, before + held, number + 1
    if docs:
        yield _shard(part, number, before, docs, width)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS, task_bytes: int = TASK_BYTES) -> None:
    """Write all documents as token shards, in ascending order of ``doc_id``, to a new folder of Parquet files.

    Each document's ids end with ``end_id``; NULL and empty texts have that id
    alone. Rows that share an id are all kept, in the order of their text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(tokenizer) as encode:
            yield from _write(batches, encode, end_id, shard_tokens)

    in_id_order(docs, task_bytes).mapInArrow(write, SHARDS).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], parts: dict[int, int], wanted: frozenset[int] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, copies = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["copies"], np.int64)
            if wanted is not None:
                ids = np.array(sorted(wanted), np.int64)
                copies = np.zeros(len(ids), np.int64)
            found = find_documents(document_keys(ids, copies), np.frombuffer(row["seeds"], np.int64), np.frombuffer(row["slots"], _SLOT))
            ids, copies, found = ids[found["size"] > 0], copies[found["size"] > 0], found[found["size"] > 0]
            payload, base = np.frombuffer(row["payload"], f"<u{row['width']}"), parts[row["part"]] + row["tokens_before"]
            starts, sizes = found["start"].astype(np.int64), found["size"].astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64(), mask=copies < 0),
                pa.array(starts + base),
                pa.array(sizes),
                pa.array([payload[a : a + n].astype("<u4").tobytes() for a, n in zip(starts.tolist(), sizes.tolist())], pa.binary()),
            ], ["doc_id", "start", "n_tokens", "ids"])


def read_token_shards(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents in a shard folder, or of the first row of each given id.

    ``start`` counts the tokens of all documents before; ``ids`` are
    little-endian 32-bit integers. Given ids reach only the shards whose range
    of ids holds one, and there the hash index.
    """
    shards = spark.read.parquet(path)
    # One number for each writing task.
    sizes = sorted((r.part, r.n) for r in shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    parts, total = {}, 0
    for part, size in sizes:
        parts[part], total = total, total + size
    wanted = None
    if doc_ids is not None:
        wanted = frozenset(doc_ids)
        near = F.lit(False)
        for i in sorted(wanted):
            near = near | F.lit(i).between(F.col("first_id"), F.col("last_id"))
        shards = shards.where(near)
    return shards.select("part", "tokens_before", "width", "payload", "keys", "copies", "seeds", "slots").mapInArrow(
        lambda batches: _documents(batches, parts, wanted), "doc_id long, start long, n_tokens long, ids binary"
    )
