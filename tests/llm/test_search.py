"""Ranked search against a plain version that scores every document for every item."""

import math
import re
from collections import Counter

import pytest
from bronzeflow.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def plain_search(texts, items, top=10):
    bags = [(doc_id, Counter(plain_words(text))) for doc_id, text in texts]
    bags = [(d, b, sum(b.values())) for d, b in bags if b]
    everything, documents_ = sum(n for _, _, n in bags), len(bags)
    holders = Counter(w for _, b, _ in bags for w in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(plain_words(text))
    found = []
    for item, terms in wanted.items():
        scored = []
        for doc_id, bag, n in bags:
            m = 10 + (90 * n * documents_) // everything
            score = sum(int(1000 * math.log((2 * documents_ + 2) / (2 * holders[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in terms if w in bag)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(map(repr, found))


def test_whole_table(spark, sf001):
    texts, items = ([tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(repr(tuple(r)) for r in queries.documents_for_items(spark, sf001).collect()) == plain_search(texts, items)
