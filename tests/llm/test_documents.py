"""Each operator against a plain version that reads one document after another."""

import hashlib
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from bronzeflow.llm import  ngram_join, packing, queries, token_shards, tokens, url_rules


def bag(rows):
    return sorted(map(repr, rows))


@pytest.fixture(scope="module")
def sample(spark, sf001):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def test_minimal_perfect_hash():
    for size in (1, 2, 7, 5000):
        keys = token_shards.document_keys(np.arange(size), np.zeros(size))
        seeds, slots = token_shards.build_hash(keys)
        assert sorted(slots) == list(range(size)) and len(seeds) <= max(1, size // 4)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    for _ in range(200):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, rng.integers(1, 12)))]))
        fees = rng.integers(0, 9, len(places))
        best = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            for i in range(j):
                if places[j] - places[i] <= 10:
                    best[j] = min(best[j], best[i] + 10 - int(places[j] - places[i]) + int(fees[j]))
        cuts = packing.choose_cuts(places, fees, 10)
        chosen = np.searchsorted(places, cuts)
        assert cuts[0] == 0 and np.diff(cuts).max(initial=0) <= 10
        assert 10 * (len(cuts) - 1) - places[-1] + fees[chosen[1:]].sum() == best[-1]


URLS = [
    None, "", "no scheme", "http://", "http://example.com", "HTTP://WWW.Example.COM/en/x?y#z", "https://a.example.com/en/", "https://example.com/en",
    "http://x.net/es/1", "http://net/fr/", "http://xnet/fr/", "http://a.org/.example.com/en/", "http://a.org/x.png", "http://spam.org/a", "a://b.com//c://d", "http://é.com/\n/ü#",
    "http://a.org?x=/en/", "http://a.org/x" + "/y" * 5000 + ".zip", "http://com:80/", "http:///en/",
]


def test_urls(spark):
    def expected(key, url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", ""))
        fits = [r for r in url_rules.SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.name), default=None)
        return key, host, path, best and best.name, best and best.verdict

    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(1, "", "y"), (None, "http://a.com/", None)], "page_id long, url string, rule string")
    rows = url_rules.judge_urls(pages).collect()
    wanted = [expected(r.page_id, r.url) for r in pages.collect()]
    assert bag((*r[:4], r.verdict if r.rule else None) for r in rows) == bag(wanted)
    by = {r.page_id: (r.verdict, r.pattern) for r in rows}
    assert by[12] == ("block", "**.png") and by[13] == ("block", "*spam*/**") and by[17] == ("block", "**.zip") and by[11] == ("allow", None)
    assert url_rules.judge_urls(pages.limit(0)).count() == 0


def test_globs():
    as_regex = lambda g: re.compile("(?s)" + "".join({"**": ".*", "*": "[^/]*", "?": "[^/]"}.get(p, re.escape(p)) for p in re.findall(r"(?s)\*\*|.", g)))
    rng = np.random.default_rng(3)
    globs = ["".join(rng.choice(list("ab/*?$"), rng.integers(1, 9))) for _ in range(60)]
    texts = ["".join(rng.choice(list("ab/c$"), rng.integers(0, 9))) for _ in range(400)]
    found = url_rules.GlobAutomaton(globs).matches(texts)
    assert found.tolist() == [[as_regex(g).fullmatch(t) is not None for g in globs] for t in texts]


def test_marks_differ_no_more_than_sets():
    rng = np.random.default_rng(2)
    hashes = rng.integers(0, 2**64, 9000, np.uint64)
    sets = [np.unique(hashes[a : a + n]) for n in (0, 3, 500, 999, 1000, 1300, 5000) for a in (0, n // 10, 3000)]
    pairs = [(a, b) for a in sets for b in sets]
    apart = ngram_join.mark_distance([ngram_join._mark(a) for a, _ in pairs], [ngram_join._mark(b) for _, b in pairs])
    truth = np.array([len(np.setxor1d(a, b)) for a, b in pairs])
    assert (apart <= truth).all() and (apart[truth > 0] > 0).mean() > 0.9


def test_long_texts_are_encoded_in_small_steps():
    text = pa.array([" ".join(str(n * 7919) for n in range(i, i + 20_000)) for i in range(0, 600_000, 20_000)])
    encode = tokens.TextEncoder(queries.tokenizer_path())
    tracemalloc.start()
    try:
        encode.encode(text)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 << 20
