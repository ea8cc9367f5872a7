"""The best documents for each item of a query set, ranked by the words they share.

Documents are first reduced to the words that items use. What is left is often
the same for many documents, so each distinct bag of words is scored once: the
score depends on nothing else. Only the bags that reach the top are expanded to
their documents again. Items are searched in blocks of bounded vocabulary, so
that what tasks keep in memory does not grow with the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bronzeflow.llm.textbytes import LOWER, byte_table, span_hashes, steps, text_bytes, words
from bronzeflow.session import scratch_dir

TOP = 10
#: Words of items, repeated ones counted for each item, that one pass over the documents searches.
BLOCK_WORDS = 1 << 19
#: Scores and parts of scores that a task holds at a time.
CELLS = 1 << 21
_LETTERS = byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
_BAG = ["words", "counts", "m"]


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Steps of a text column: the first row, the 64-bit hashes of its words, A-Z in lower case, and the offsets that part them by row."""
    data, offsets = text_bytes(column)
    for first, last in steps(offsets):
        part = LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, cuts = words(part, offsets[first : last + 1] - offsets[first], _LETTERS)
        yield first, span_hashes(part, starts, ends), cuts


def item_words(items: DataFrame) -> DataFrame:
    """``item_id, word`` with each distinct word of an item, as a hash. Rows that share an id are one item."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, found, cuts in _word_hashes(batch.column(1)):
                rows = np.repeat(np.arange(first, first + len(cuts) - 1), np.diff(cuts))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(found.view(np.int64))], ["item_id", "word"])

    return items.select("item_id", "text").mapInArrow(hashes, f"item_id {items.schema['item_id'].dataType.simpleString()}, word long").distinct()


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n`` and the numbers and counts of the vocabulary's words in each document that has words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first, found, cuts in _word_hashes(batch.column(1)):
                rows = len(cuts) - 1
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = known[at] == found
                owner = np.repeat(np.arange(rows), np.diff(cuts))[hit]
                cells, counts = np.unique(owner * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(rows + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.int32))) for c in (cells % len(known), counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(np.diff(cuts)), *lists], ["doc_id", "n", "words", "counts"])

    return docs.select("doc_id", "text").mapInArrow(restrict, "doc_id long, n long, words array<int>, counts array<int>").where("n > 0")


@dataclass(frozen=True)
class _Items:
    """Which items use each word: ``items[ends[word]:ends[word + 1]]``, and what each word weighs."""

    ends: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    count: int

    def scores(self, words: np.ndarray, counts: np.ndarray, m: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of bags (columns) for all items (rows), in blocks that start with the given bag."""
        parts = self.weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(m, sizes)))
        uses = np.diff(self.ends)[words]
        bags = np.concatenate([[0], np.cumsum(sizes)])
        cost = np.concatenate([[0], np.cumsum(uses)])[bags] + np.arange(len(bags)) * self.count
        for first, last in steps(cost, CELLS):
            some = slice(bags[first], bags[last])
            repeats = uses[some]
            places = np.arange(repeats.sum()) + np.repeat(self.ends[words[some]] - np.cumsum(repeats) + repeats, repeats)
            column = np.repeat(np.repeat(np.arange(last - first), sizes[first:last]), repeats)
            out = np.zeros(self.count * (last - first), np.int64)
            np.add.at(out, self.items[places] * (last - first) + column, np.repeat(parts[some], repeats))
            yield first, out.reshape(self.count, -1)


def _best(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    return rows.sort_values(["item", "score", "first"], ascending=[True, False, True]).groupby("item").head(top)


def _top_bags(bags: DataFrame, items: _Items, top: int) -> DataFrame:
    """For each item, the ``top`` bags of each task with the highest scores; of equal ones, those with the smallest document."""
    shared = bags.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kept, waiting = shared.value, [], 0
        least = np.ones(own.count, np.int64)
        for batch in batches:
            key, first_doc, m = (batch.column(i).to_numpy() for i in range(3))
            lists = batch.column(3), batch.column(4)
            numbers, counts = (c.flatten().to_numpy().astype(np.int64) for c in lists)
            sizes = lists[0].value_lengths().to_numpy().astype(np.int64)
            for first, scores in own.scores(numbers, counts, m, sizes):
                item, column = np.nonzero(scores >= least[:, None])
                kept.append(pd.DataFrame({"item": item, "score": scores[item, column], "first": first_doc[first + column], "key": key[first + column]}))
                waiting += len(item)
                if waiting > CELLS // 8 + own.count * top:
                    kept = [_best(pd.concat(kept), top)]
                    waiting = len(kept[0])
                    full = kept[0].groupby("item")["score"].agg(["size", "min"]).query("size == @top")
                    least[full.index] = full["min"]
        if kept:
            yield pa.RecordBatch.from_pandas(_best(pd.concat(kept), top), preserve_index=False)

    return bags.select("key", "first", "m", "words", "counts").mapInArrow(search, "item long, score long, first long, key long")


def _search_block(docs: DataFrame, used: pa.Table, top: int) -> DataFrame:
    spark = docs.sparkSession
    scratch = scratch_dir(spark, "lexical-search")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{scratch}/{name}")

    ids = used["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    number = ids.indices.to_numpy().astype(np.int64)
    vocabulary, word = np.unique(used["word"].to_numpy().view(np.uint64), return_inverse=True)
    bags = written(_bags(docs, vocabulary), "bags")
    documents, length = bags.agg(F.count("n"), F.sum("n")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for row in bags.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # at most BLOCK_WORDS rows
        holders[row["word"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * (documents or 0) + 2) / (2 * holders + 1))).astype(np.int64)
    order = np.argsort(word, kind="stable")
    items = _Items(np.searchsorted(word[order], np.arange(len(vocabulary) + 1)), number[order], weights, len(ids.dictionary))

    named = bags.where("size(words) > 0 AND doc_id IS NOT NULL").select(
        "doc_id", "words", "counts", F.expr(f"10 + (90 * n * {documents}L) div {length or 1}L").alias("m"),
    )
    named = named.withColumn("key", F.xxhash64(*_BAG))
    # Bags of equal hash are told apart by all that they hold.
    distinct = written(named.groupBy("key", *_BAG).agg(F.min("doc_id").alias("first")), "distinct")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), "first", "key")
    best = written(_top_bags(distinct, items, top).withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= top).drop("place"), "best")

    # A bag may stand for a third of all documents; each task passes on only its first few.
    chosen = distinct.join(best.select("key", "first").distinct(), ["key", "first"])
    members = named.join(chosen, ["key", *_BAG]).select("key", "first", "doc_id")
    by_id = Window.partitionBy("key", "first").orderBy("doc_id")
    members = members.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= top).drop("place")
    ranked = best.join(members, ["key", "first"]).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(ids.dictionary))), "item_id": ids.dictionary}))
    return ranked.where(F.col("rank") <= top).join(names, "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of ``docs`` for each item of ``items``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. A shared word adds more the fewer documents
    hold it, the more often the document repeats it and the shorter the
    document is. Only scores above 0 count, so items without words, NULL too,
    have no rows. Equal scores are ranked by ascending ``doc_id``. Rows that
    share an ``item_id`` are one item. Each row of ``docs`` is a document of its
    own; those without an id count in the statistics, but are never returned.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'lexical-search')}/items"
    item_words(items).write.parquet(path)
    used = spark.read.parquet(path)
    blocks = used.count() // block_words + 1
    found = []
    for block in range(blocks):
        rows = used.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if len(rows):
            found.append(_search_block(docs, rows, top))
    nothing = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, nothing)
