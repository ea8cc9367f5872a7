"""Measures of repetition against a plain count over each text."""

import re
from collections import Counter

import pytest
from bronzeflow.llm import queries, repetition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), text.split("\n")

    def inside(size):
        runs = Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
        places = set()
        for i in range(len(words) - size + 1):
            if runs[tuple(words[i : i + size])] > 1:
                places |= set(range(i, i + size))
        return places

    again = [line for i, line in enumerate(lines) if WORD.search(line) and line in lines[:i]]
    chars = lambda some: sum(map(len, some))
    return [
        len(words), chars(words), sum(c in "#*$%&|<>" for c in text), len(again), len(inside(3)), chars(w for line in again for w in WORD.findall(line)),
        *(chars(words[i] for i in inside(size)) for size, _ in repetition.RUN_LIMITS),
    ]


@pytest.fixture(scope="module")
def sample(spark, sf001):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]


def test_clean_documents_stay(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.repetitive_documents(spark, folder).where("NOT base_failed").join(labels, "doc_id").collect()
    assert len(rows) > 100 and sum(r.kept == (r.quality == 1) for r in rows) > 0.95 * len(rows)
