"""URL filtering with one bit-parallel automaton for all glob rules.

Every rule becomes a run of states, one bit each, and the states of all rules
lie side by side in 64-bit words. A step shifts all bits, keeps those whose
state accepts the next character, and keeps loops of wildcards alive: all
rules advance at once, whatever their number. URLs of a batch are stepped
together as columns of a NumPy array.

In a rule ``*`` stands for any characters but ``/``, ``**`` for any characters
at all and ``?`` for one character but ``/``. Rules match the whole canonical
URL: a dot, the host in lower case, and the path.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """Decides all pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


#: Sites whose pages are decided as a whole; the longest fitting rule wins.
SITE_RULES = (
    SiteRule("com", "/", ALLOW),
    SiteRule("example.com", "/en/", BLOCK),
    SiteRule("www.example.com", "/en/", ALLOW),
    SiteRule("net", "/es/", BLOCK),
    SiteRule("net", "/fr/", BLOCK),
)

#: URLs that hold no prose or are known spam, wherever they are. They decide what no site rule fits.
BLOCKED_GLOBS = (
    "*spam*", "*spam*/**", "*cheap-pills*", "*cheap-pills*/**", "*casino*/**",
    "**.jpg", "**.png", "**.gif", "**.zip", "**.exe", "**.css", "**.js",
    "**/login", "**/login/**", "**/cart/**", "**/wp-admin/**",
)

# Character classes: 0 is any character that no rule names, then the start and the end of a URL.
_OTHER, _START, _END, _FIRST = 0, 1, 2, 3


class GlobAutomaton:
    """Multiword Shift-And over a fixed list of globs."""

    def __init__(self, globs: Sequence[str]):
        self.letters = np.array(sorted({ord(c) for g in globs for c in g if c not in "*?"} | {ord("/"), ord("$")}), np.uint32)
        classes = _FIRST + len(self.letters)
        slash = _FIRST + int(np.searchsorted(self.letters, ord("/")))
        text = np.ones(classes, bool)
        text[[_START, _END]] = False
        segment = text.copy()
        segment[slash] = False
        steps: list[np.ndarray] = []
        loops: list[np.ndarray] = []
        first, last = [], []
        for glob in globs:
            first.append(len(steps))
            for part in ["^", *re.findall(r"(?s)\*\*|.", glob), "$"]:
                if len(steps) > first[-1] and part in ("*", "**"):
                    loops[-1] = loops[-1] | (text if part == "**" else segment)
                    continue
                accepts = np.zeros(classes, bool)
                if len(steps) == first[-1]:
                    accepts[_START] = True
                elif part == "?":
                    accepts = segment
                else:
                    accepts[_FIRST + int(np.searchsorted(self.letters, ord(part)))] = True
                steps.append(accepts)
                loops.append(np.zeros(classes, bool))
            steps[-1] = np.arange(classes) == _END
            last.append(len(steps) - 1)
        self.steps, self.loops = self._masks(np.array(steps)), self._masks(np.array(loops))
        opening = np.zeros((len(steps), 1), bool)
        opening[first] = True
        self.opening = self._masks(opening)[0]
        self.last = np.array(last)

    @staticmethod
    def _masks(flags: np.ndarray) -> np.ndarray:
        """Flags by state and class as words by class and word."""
        size = -(-len(flags) // 64) * 64
        padded = np.zeros((flags.shape[1], size), np.uint8)
        padded[:, : len(flags)] = flags.T
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Whether each text (row) matches each glob (column)."""
        lengths = np.array([len(t) for t in texts], np.int64)
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        place = np.searchsorted(self.letters, points)
        place[place == len(self.letters)] = 0
        classes = np.where(self.letters[place] == points, place + _FIRST, _OTHER)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state = np.repeat((self.opening & self.steps[_START])[None, :], len(texts), axis=0)
        for at in range(int(sizes[0]) if len(sizes) else 0):
            live = int(np.searchsorted(-sizes, -at, side="left"))
            self._advance(state[:live], classes[starts[:live] + at])
        self._advance(state, np.full(len(texts), _END))
        out = np.empty((len(texts), len(self.last)), bool)
        out[order] = (state[:, self.last // 64] >> (self.last % 64).astype(np.uint64)) & np.uint64(1) > 0
        return out

    def _advance(self, state: np.ndarray, classes: np.ndarray) -> None:
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
        state &= self.loops[classes]
        state |= moved & self.steps[classes]


@lru_cache(maxsize=4)
def _automaton(globs: tuple[str, ...]) -> GlobAutomaton:
    return GlobAutomaton(globs)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", site_rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_GLOBS) -> DataFrame:
    """One row per page: key, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest site rule that fits decides; ``rule`` names it. Other URLs are
    blocked if a glob of ``blocked`` matches, named in ``pattern``, and allowed
    otherwise. A NULL URL, or one without ``://``, has an empty host and path
    and is allowed. Repeated rows stay; other columns are not read.
    """
    ordered = sorted(site_rules, key=lambda r: -len(r.name))
    globs = tuple([r.glob for r in ordered] + list(blocked))
    names = np.array([r.name for r in ordered] + [None] * len(blocked), object)
    patterns = np.array([None] * len(ordered) + list(blocked), object)
    verdicts = np.array([r.verdict for r in ordered] + [BLOCK] * len(blocked), object)

    @F.pandas_udf("rule string, pattern string, verdict string")
    def decide(urls: pd.Series) -> pd.DataFrame:
        found = _automaton(globs).matches(urls.tolist())
        some, first = found.any(axis=1), found.argmax(axis=1)
        return pd.DataFrame({
            "rule": np.where(some, names[first], None),
            "pattern": np.where(some, patterns[first], None),
            "verdict": np.where(some, verdicts[first], ALLOW),
        })

    split = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = split.withColumn("judged", decide(F.concat(F.lit("."), "host", "path")))
    return judged.select(key, "host", "path", "judged.rule", "judged.verdict", "judged.pattern")
