"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned by hash and document, so that a line found
in a third of all documents is spread over many tasks, and sorted by document
and position. Each task then streams its hashes and sees first occurrences
first; all later ones are repeats. What comes back is one compressed bitmap of
kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow.session import checkpoint_root

#: Shorter lines are too common to count as copies.
MIN_CHARS = 10
_BLANK = " \t\n\x0b\x0c\r"


def text_lines(text: Column) -> Column:
    """The lines of a text; NULL and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(line: Column) -> Column:
    """The line without blanks at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(_BLANK)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _repeats(batches: Iterator[pa.RecordBatch], carried: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    """Occurrences of sorted hashes outside the first document that holds them."""
    last, first_doc = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        part, high, low, doc, text_key, line = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(6))
        if last is None:
            last = carried.get(int(part[0]))  # its first document is in an earlier partition
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = (high[0], low[0]) != last
        run = np.maximum.accumulate(np.where(new, np.arange(len(high)), -1))
        owner = doc[np.maximum(run, 0)]
        repeat = doc != owner
        opening = run < 0
        repeat[opening] = True if first_doc is None else doc[opening] != first_doc
        last = (high[-1], low[-1])
        if run[-1] >= 0:
            first_doc = owner[-1]
        yield pa.RecordBatch.from_arrays([pa.array(x[repeat]) for x in (doc, text_key, line)], ["doc_id", "text_key", "line"])


@F.pandas_udf(T.BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    """Bit i is 1 if line i stays. Lines past the end stay too."""

    def pack(dropped: np.ndarray) -> bytes:
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, np.uint8)
        keep[dropped] = 0
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1)

    return lines.map(pack)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document that loses lines: ``doc_id, text_key, keep, n_dropped``.

    Lines are compared without blanks at their ends and without regard to A-Z
    case. A line of at least ``min_chars`` characters is dropped where a
    document with a smaller id holds it; all its copies in the first document
    stay. ``keep`` is a zlib-compressed bitmap of the lines that stay, and
    ``text_key`` tells apart rows that share an id. Rows without an id keep
    all lines and are compared with nothing.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    lines = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(text_lines(F.col("text"))).alias("line", "value"))
        .select("doc_id", "text_key", "line", _keys(F.col("value")).alias("value"))
        .where(F.char_length("value") >= min_chars)
        .select(F.xxhash64("value").alias("high"), F.xxhash64(F.lit(1), "value").alias("low"), "doc_id", "text_key", "line")
    )
    ranged = lines.repartitionByRange("high", "low", "doc_id").sortWithinPartitions("high", "low", "doc_id", "line").checkpoint()
    ranged = ranged.select(F.spark_partition_id().alias("part"), "high", "low", "doc_id", "text_key", "line")
    # Two hashes per partition: those that run on from the one before it.
    edges = ranged.groupBy("part").agg(F.min(F.struct("high", "low")).alias("first"), F.max(F.struct("high", "low")).alias("last")).orderBy("part").collect()
    carried = {b.part: tuple(b.first) for a, b in zip(edges, edges[1:]) if a.last == b.first}
    repeats = ranged.mapInArrow(lambda batches: _repeats(batches, carried), "doc_id long, text_key long, line int")
    grouped = repeats.groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("lines"))
    return grouped.select("doc_id", "text_key", _bitmap("lines").alias("keep"), F.size("lines").cast("long").alias("n_dropped"))


@F.pandas_udf(T.StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(value: str | None, packed: bytes | None) -> str | None:
        if packed is None:
            return value
        lines = value.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), bitorder="little")
        drop = set(np.flatnonzero(bits[: len(lines)] == 0).tolist())
        return "\n".join([x for i, x in enumerate(lines) if i not in drop])

    return pd.Series([cut(t, k) for t, k in zip(text, keep)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, and with ``n_lines`` (before) and ``n_dropped``.

    See :func:`line_keep_bitmaps` for which lines stay. All rows stay, also
    those left without text; columns of these two names are replaced.
    """
    marks = line_keep_bitmaps(docs, min_chars).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("keep").alias("_keep"), F.col("n_dropped").alias("_dropped"))
    joined = docs.join(marks, (docs["doc_id"] == marks["_id"]) & (F.xxhash64(docs["text"]) == marks["_key"]), "left")
    return joined.withColumns({
        "n_lines": F.size(text_lines(F.col("text"))).cast("long"),
        "n_dropped": F.coalesce("_dropped", F.lit(0)).cast("long"),
        "text": _kept("text", "_keep"),
    }).drop("_id", "_key", "_keep", "_dropped")
