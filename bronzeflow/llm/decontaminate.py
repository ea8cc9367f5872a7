"""Search for benchmark passages in a corpus with one Aho-Corasick automaton.

Documents and benchmark items are reduced to lower-case words. Any passage of
``window`` words shared with an item contains one of the item's aligned chunks
of half that length, so the automaton holds only those chunks and stays about
as large as the benchmark. Each text is scanned once; a chunk that is found is
extended word by word to the whole shared passage, and positions are mapped
back to the original text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bronzeflow.llm.textbytes import release_memory
from bronzeflow.session import scratch_dir

#: Consecutive words that make a passage of a benchmark item recognisable.
WINDOW = 10
#: Bytes of benchmark text in one automaton; a larger benchmark is searched in several jobs.
AUTOMATON_BYTES = 4 << 20

# Words are runs of digits, ASCII letters and all characters beyond ASCII.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_SPANS = "array<struct<start: int, end: int>>"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


class PassageFinder:
    """Finds the words of a text that lie in passages of benchmark items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        import ahocorasick

        self.window, self.chunk = window, window // 2
        self.ids = [i for i, _ in items]
        self.items = [_words(t) for _, t in items]
        places: dict[bytes, list[tuple[int, int]]] = {}
        for k, words in enumerate(self.items):
            size = self.chunk if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size or 1):
                if size:
                    places.setdefault(b" ".join(words[at : at + size]), []).append((k, at))
        self.places = list(places.values())
        self.automaton = ahocorasick.Automaton()
        for n, text in enumerate(places):
            self.automaton.add_word(f" {text.decode('latin-1')} ", (n, text.count(b" ") + 1))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the runs of words inside passages, and the ids of the items they are from."""
        words = _words(text)
        if not words or not self.places:
            return len(words), [], set()
        line = f" {b' '.join(words).decode('latin-1')} "
        spaces, done, runs, ids = None, {}, set(), set()
        for end, (n, size) in self.automaton.iter(line):
            if spaces is None:
                spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32).tolist()
            start = bisect_right(spaces, end) - 1 - size
            for k, at in self.places[n]:
                if done.get((k, start - at), -1) >= start + size:
                    continue
                item = self.items[k]
                first, last, i, j = start, start + size, at - 1, at + size
                while first > 0 and i >= 0 and words[first - 1] == item[i]:
                    first, i = first - 1, i - 1
                while last < len(words) and j < len(item) and words[last] == item[j]:
                    last, j = last + 1, j + 1
                done[k, start - at] = last
                if last - first >= min(self.window, len(item)):
                    runs.add((first, last))
                    if self.ids[k] is not None:
                        ids.add(self.ids[k])
        return len(words), sorted(runs), ids


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[str | None, str], ...], window: int) -> PassageFinder:
    return PassageFinder(items, window)


def _original_spans(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word runs as character positions in the text."""
    raw = text.encode("utf-8", "replace")
    folded = raw.translate(_FOLD)
    words = [(m.start(), m.end()) for m in _WORD.finditer(folded)]
    chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    return [{"start": int(chars[words[a][0]]) - 1, "end": int(chars[words[b - 1][1] - 1])} for a, b in runs]


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _search(items: Broadcast, window: int) -> Callable[[str], Column]:
    """A column function that finds passages of the broadcast items in texts."""

    @F.pandas_udf("n_words long, runs array<struct<a: int, b: int>>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        finder = _finder(items.value, window)
        rows = [finder.find(t) for t in texts]
        release_memory()
        return pd.DataFrame({"n_words": [r[0] for r in rows], "runs": [[{"a": a, "b": b} for a, b in r[1]] for r in rows], "items": [sorted(r[2]) for r in rows]})

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    A document word is hit if it lies in ``window`` consecutive words of an
    item, or in a whole item of fewer words. ``items`` has the sorted ids, as
    strings, of the items found; ``spans`` has the hit passages as character
    positions in the text. A NULL text has no words. Items without text match
    nothing; hits of items without an id count, but are not listed. All rows
    and other columns stay; columns of these names are replaced.

    A benchmark of more than ``automaton_bytes`` is searched in several jobs,
    so that a worker holds one automaton at a time.
    """
    known = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("id"), "text")
    passes = int((known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // automaton_bytes) + 1
    if passes == 1:
        return _with_spans(docs.select(F.struct("*").alias("row"), _search(_shared(known), window)("text").alias("found")))
    path = scratch_dir(docs.sparkSession, "benchmark-hits")
    texts = docs.select("text").where("text IS NOT NULL")
    for n in range(passes):
        items = _shared(known.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n))
        hits = texts.withColumn("found", _search(items, window)("text")).where(F.size("found.runs") > 0)
        hits.select(F.sha2("text", 256).alias("key"), "found.runs", "found.items").dropDuplicates(["key"]).write.parquet(f"{path}/pass={n}")
        items.unpersist()
    hits = docs.sparkSession.read.parquet(path).groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    keyed = docs.select(F.struct("*").alias("row"), _count_words("text").alias("n_words"), F.sha2("text", 256).alias("key"))
    runs, items = F.coalesce("runs", F.array().cast("array<struct<a: int, b: int>>")), F.coalesce("items", F.array().cast("array<string>"))
    return _with_spans(keyed.join(hits, "key", "left").select("row", F.struct("n_words", runs.alias("runs"), items.alias("items")).alias("found")))


def _shared(items: DataFrame) -> Broadcast:
    """Benchmark items, about as much text as one automaton takes, for all workers."""
    rows = sorted(((r.id, r.text) for r in items.collect()), key=lambda x: (x[0] or "", x[1]))
    return items.sparkSession.sparkContext.broadcast(tuple(rows))


@F.pandas_udf(T.LongType())
def _count_words(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: len(_words(t))).astype("int64")


def _with_spans(found: DataFrame) -> DataFrame:
    @F.pandas_udf(f"n_hit long, spans {_SPANS}")
    def spans(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        hits, places = [], []
        for text, some in zip(texts, runs):
            merged = _merged([(r["a"], r["b"]) for r in some]) if len(some) else []
            hits.append(sum(b - a for a, b in merged))
            places.append(_original_spans(text, merged) if merged else [])
        release_memory()
        return pd.DataFrame({"n_hit": hits, "spans": places})

    hit = F.when(F.size("found.runs") > 0, F.col("row.text"))
    new = {"n_words": F.col("found.n_words"), "n_hit": F.col("new.n_hit"), "items": F.array_sort("found.items"), "spans": F.col("new.spans")}
    old = [c for c in found.schema["row"].dataType.names if c.lower() not in new]
    return found.select("row", "found", spans(hit, F.col("found.runs")).alias("new")).select(*[F.col("row")[c].alias(c) for c in old], *[c.alias(n) for n, c in new.items()])
