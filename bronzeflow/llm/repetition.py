"""Quality rules that measure how much of a document repeats itself.

All words of a batch are hashed at once. Runs of words are hashed by rolling
from each length to the next longer one, and only the places whose shorter run
stands twice in the document are followed further. A document is judged by the
share of its characters that lie in repeated runs of each length and in
repeated lines. Every document is measured whole, in the task that reads it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bronzeflow.llm.textbytes import byte_table, mix, span_hashes, steps, text_bytes, words

#: Words of a run, and the largest share of characters that such repeated runs may cover.
RUN_LIMITS = ((5, 0.35), (7, 0.30), (10, 0.25))
#: The largest share of characters that may lie in lines equal to an earlier line.
LINE_LIMIT = 0.30
MIN_WORDS = 50
#: The most symbols such as ``#`` or ``|`` for each word.
MAX_SYMBOLS = 0.1
#: The largest share of words that may lie in repeated runs of three.
MAX_REPEATED_WORDS = 0.5
_SHORT_RUN = 3

_LETTERS = ~byte_table(b" \t\n\x0b\x0c\r")
_SYMBOLS = byte_table(b"#*$%&|<>")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", *(f"run{n}_chars" for n, _ in RUN_LIMITS))


def _before(flags: np.ndarray) -> np.ndarray:
    """How many flags are set before each place, and in all."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeated_runs(hashes: np.ndarray, owner: np.ndarray):
    """For each length of run, whether each word lies in a run that stands twice or more in its document."""
    at, runs, known = np.arange(len(hashes)), mix(owner.astype(np.uint64) + np.uint64(1)), 0
    for size in (_SHORT_RUN, *(n for n, _ in RUN_LIMITS)):
        fits = at + size <= len(hashes)
        fits[fits] = owner[at[fits] + size - 1] == owner[at[fits]]
        at, runs = at[fits], runs[fits]
        for k in range(known, size):
            runs = mix(runs + np.uint64(k + 1)) ^ hashes[at + k]
        known = size
        twice = pd.Series(runs).duplicated(keep=False).to_numpy()
        at, runs = at[twice], runs[twice]
        change = np.zeros(len(hashes) + 1, np.int64)
        change[at] += 1
        change[: len(hashes) + 1] -= np.bincount(at + size, minlength=len(hashes) + 1)
        yield np.cumsum(change[:-1]) > 0


def _repeated_lines(data: np.ndarray, edges: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first and last word of each line that has a word and equals an earlier line of its document."""
    breaks = np.flatnonzero(data == 10)
    begins, stops = np.sort(np.concatenate([edges[:-1], breaks + 1])), np.sort(np.concatenate([breaks, edges[1:]]))
    first, last = np.searchsorted(starts, begins), np.searchsorted(starts, stops)
    some = last > first
    begins, stops, first, last = begins[some], stops[some], first[some], last[some]
    owner = np.searchsorted(edges, begins, side="right") - 1
    again = pd.Series(span_hashes(data, begins, stops) ^ mix(owner.astype(np.uint64) + np.uint64(1))).duplicated().to_numpy()
    return owner[again], first[again], last[again]


def _measure(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    rows = len(edges) - 1
    starts, ends, cuts = words(data, edges, _LETTERS)
    owner = np.repeat(np.arange(rows), np.diff(cuts))
    points, symbols = _before((data & 0xC0) != 0x80), _before(_SYMBOLS[data])
    lengths = points[ends] - points[starts]
    chars = np.concatenate([[0], np.cumsum(lengths)])
    in_line, first, last = _repeated_lines(data, edges, starts)
    short, *longer = _repeated_runs(span_hashes(data, starts, ends), owner)
    total = lambda values, of=owner: np.bincount(of, values, rows).astype(np.int64)
    return np.stack([
        np.diff(cuts), total(lengths), symbols[edges[1:]] - symbols[edges[:-1]], np.bincount(in_line, minlength=rows), total(short),
        total(chars[last] - chars[first], in_line), *(total(lengths * run) for run in longer),
    ], axis=1)


def measure_texts(column: pa.Array) -> np.ndarray:
    """The numbers that ``MEASURES`` names (columns) for each text (rows). NULL is measured as an empty text."""
    data, offsets = text_bytes(column)
    parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in steps(offsets)]
    return np.concatenate([np.zeros((0, len(MEASURES)), np.int64), *parts])


def judge_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``repetition``: the measures of each text, ``base_failed`` and ``kept``.

    A document fails the base rules if it has under 50 words or if more than
    half of its words lie in repeated runs of three. It is kept if it passes
    them, holds no more than one symbol to ten words, and no more of its
    characters than the limits allow lie in repeated longer runs or in repeated
    lines. Empty and NULL texts have no words and
    fail. Rows are judged one by one, so repeated rows and ids make no
    difference. An input column named ``repetition`` is replaced.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASURES))
    def measure(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(c) for c in measure_texts(texts).T], MEASURES)

    m = F.col("repetition")
    failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED_WORDS * m["n_words"])
    rules = [m["n_symbols"] <= MAX_SYMBOLS * m["n_words"], m["line_chars"] <= LINE_LIMIT * m["word_chars"], *(m[f"run{n}_chars"] <= limit * m["word_chars"] for n, limit in RUN_LIMITS)]
    passes = ~failed
    for rule in rules:
        passes = passes & rule
    measured = docs.withColumn("repetition", measure("text"))
    return measured.withColumn("repetition", m.withField("base_failed", failed).withField("kept", passes))
