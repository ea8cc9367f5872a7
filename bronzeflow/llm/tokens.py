"""Token ids of whole text columns, encoding each distinct piece once."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from bronzeflow.llm.textbytes import byte_table, release_memory, span_hashes, steps, text_bytes

#: Bytes of text whose pieces are looked up together. A task needs some thirty times as much memory for it.
BATCH_BYTES = 1 << 20
#: Bytes of distinct pieces that a task remembers; beyond them it starts anew.
REMEMBERED_BYTES = 48 << 20
_GROUP = 50
_LETTER = byte_table(bytes(range(65, 91)) + bytes(range(97, 123)))
_VISIBLE = byte_table(bytes(range(33, 127)))
_MARK = _VISIBLE & ~_LETTER & ~byte_table(b"'0123456789")


class TextEncoder:
    """Encodes text with a byte-level BPE tokenizer file.

    Such a tokenizer never merges across two kinds of places: before a single
    space between visible characters, and between a letter and a mark other
    than the apostrophe. Texts are cut there, each distinct piece is encoded
    once, and the ids are put together again. Only ASCII characters count at
    a cut, so that no other white space or letter can change its meaning. Texts
    that spell out a special token go to the tokenizer whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        # In a byte-level vocabulary each character of a token's name stands for one byte.
        self.lengths = np.array([len(x) for x in self.names], np.int64)
        self.forget()

    def forget(self) -> None:
        """Free the memory of all remembered pieces."""
        self.known = np.empty(0, np.uint64)
        self.at = self.size = np.empty(0, np.int64)
        self.pool, self.used = np.empty(1 << 20, np.uint32), 0

    def _keep(self, ids: np.ndarray) -> int:
        """Append ids to the pool; returns where they start."""
        start = self.used
        self.used += len(ids)
        if self.used > len(self.pool):
            self.pool = np.concatenate([self.pool, np.empty(max(len(self.pool), len(ids)), np.uint32)])
        self.pool[start : self.used] = ids
        return start

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def _learn(self, raw: bytes, starts: np.ndarray, ends: np.ndarray, joins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces; returns where their ids are in the pool, and how many they are.

        Pieces that ``joins`` marks open with a space and end visibly, so many
        of them are encoded as one text and told apart by their bytes.
        """
        at, size = np.empty(len(starts), np.int64), np.empty(len(starts), np.int64)
        for some in (np.flatnonzero(joins), np.flatnonzero(~joins)):
            if not len(some):
                continue
            parts = [raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist())]
            group = _GROUP if joins[some[0]] else 1
            ids = self._ids([b"".join(parts[i : i + group]).decode() for i in range(0, len(parts), group)])
            reach = np.cumsum(self.lengths[ids])
            cuts = np.concatenate([[0], np.searchsorted(reach, np.cumsum(ends[some] - starts[some])) + 1])
            at[some], size[some] = self._keep(ids) + cuts[:-1], np.diff(cuts)
        return at, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all values in a row, and the n + 1 offsets that part them. Nulls and empty texts have none."""
        spelled = pc.fill_null(reduce(pc.or_, [pc.match_substring(column, token) for token in self.special], pa.scalar(False)), False)
        if not self.special or not pc.any(spelled).as_py():
            return self._encode_cut(column)
        ids, offsets = self._encode_cut(pc.if_else(spelled, None, column))
        rows = np.flatnonzero(np.array(spelled))
        whole = [self._ids([text]) for text in column.take(pa.array(rows)).to_pylist()]
        sizes = np.zeros(len(offsets), np.int64)
        sizes[rows + 1] = [len(x) for x in whole]
        return np.insert(ids, np.repeat(offsets[rows], sizes[rows + 1]), np.concatenate(whole)), offsets + np.cumsum(sizes)

    def _encode_cut(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        ids, counts = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for first, last in steps(offsets, BATCH_BYTES):
            got, n = self._encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            ids.append(got)
            counts.append(n)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        visible = _VISIBLE[data]
        spaced, marked = np.zeros(len(data), bool), np.zeros(len(data), bool)
        spaced[1:-1] = (data[1:-1] == 32) & visible[:-2] & visible[2:]
        marked[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
        heads = offsets[:-1][np.diff(offsets) > 0]
        spaced[heads] = False
        spaced[heads[1:] - 1] = False
        cut = spaced | marked
        cut[heads] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes = np.empty(len(starts), np.uint64)
        for a, b in steps(np.append(starts, len(data))):
            base = starts[a]
            hashes[a:b] = span_hashes(data[base : ends[b - 1]], starts[a:b] - base, ends[a:b] - base)
        which, distinct = pd.factorize(hashes)
        example = np.empty(len(distinct), np.int64)
        example[which[::-1]] = np.arange(len(which) - 1, -1, -1)
        if 24 * (len(self.known) + len(distinct)) + 4 * self.used > REMEMBERED_BYTES:
            self.forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        at, size = np.empty(len(distinct), np.int64), np.empty(len(distinct), np.int64)
        at[~new], size[~new] = self.at[place[~new]], self.size[place[~new]]
        fresh = example[new]
        at[new], size[new] = self._learn(data.tobytes(), starts[fresh], ends[fresh], spaced[starts[fresh]] & visible[ends[fresh] - 1])
        order = np.argsort(distinct[new])
        where = place[new][order]
        self.known = np.insert(self.known, where, distinct[new][order])
        self.at, self.size = np.insert(self.at, where, at[new][order]), np.insert(self.size, where, size[new][order])
        size = size[which]
        total = np.concatenate([[0], np.cumsum(size)])
        out = self.pool[np.repeat(at[which] - total[:-1], size) + np.arange(total[-1])]
        return out, np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@contextmanager
def encoder(path: str) -> Iterator[TextEncoder]:
    """The encoder of a tokenizer file, loaded once in each Python worker. What it remembers is freed at the end."""
    own = _encoder(path)
    try:
        yield own
    finally:
        own.forget()
        release_memory()
