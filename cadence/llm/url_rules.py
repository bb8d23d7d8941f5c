"""Allow and block rules for URLs, all matched at once with bit operations.

Every rule is a glob over a canonical URL: a dot, the host in lower case, then
the path. ``*`` stands for any run of characters within the host or one path
segment, ``**`` for any run. All globs are packed one after another into the
bits of a few machine words. A bit says that its glob has matched up to that
character. Reading a character shifts the bits, keeps those whose next
character it is, and keeps those that wait at a star. A batch of URLs is read
together, one character of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import ascii_lower

# Hosts that advertise; used where no rule fits.
SPAM_GLOBS = ("*casino**", "*free-bets**", "*cheap-pills**", "*ads-track**", "*porn**", "*replica-watches**")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and for paths that start as given, such as ``org/``."""

    verdict: str
    text: str

    @property
    def glob(self) -> str:
        host, slash, path = self.text.partition("/")
        return f"*.{host}{slash}{path}**"


def canonical(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty when it is NULL or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


class GlobMatcher:
    """Shift-And over several words: bit i of the state is the place before the i-th symbol of the packed globs."""

    def __init__(self, globs: list[str]):
        symbols: list[tuple[int, int | None, set[int]]] = []  # (place, byte that leads there, bytes that keep it)
        self.starts, self.ends, place = [], [], 0
        every, segment = set(range(256)), set(range(256)) - {ord("/")}
        for glob in globs:
            self.starts.append(place)
            symbols.append((place, None, set()))
            text = glob.encode()
            i = 0
            while i < len(text):
                if text[i:i + 1] == b"*":
                    double = text[i:i + 2] == b"**"
                    symbols[-1][2].update(every if double else segment)
                    i += 1 + double
                else:
                    place += 1
                    symbols.append((place, text[i], set()))
                    i += 1
            self.ends.append(place)
            place += 1
        self.words = -(-place // 64)
        self.step, self.stay = (np.zeros((256, self.words), np.uint64) for _ in range(2))
        for place, byte, kept in symbols:
            bit = np.uint64(1 << place % 64)
            if byte is not None:
                self.step[byte, place // 64] |= bit
            self.stay[list(kept), place // 64] |= bit
        self.start = np.zeros(self.words, np.uint64)
        for place in self.starts:
            self.start[place // 64] |= np.uint64(1 << place % 64)

    def match(self, texts: list[bytes]) -> np.ndarray:
        """For each text and glob, whether the glob matches the whole text."""
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        first = (np.cumsum(length) - length)[order]
        active = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")  # texts longer than each place
        state = np.tile(self.start, (len(texts), 1))
        for at, n in enumerate(active):
            byte = data[first[:n] + at]
            now = state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(texts), len(self.ends)), bool)
        for glob, place in enumerate(self.ends):
            found[order, glob] = state[:, place // 64] >> np.uint64(place % 64) & np.uint64(1) == 1
        return found


def judged(pages: DataFrame, url_column: str, rules: list[Rule], spam: tuple[str, ...] = SPAM_GLOBS) -> DataFrame:
    """Add ``host, path, rule, pattern, verdict`` to every row.

    Of the rules that fit, the longest decides and ``rule`` holds its text.
    Where none fits, a URL that matches a spam glob is blocked and ``pattern``
    names it; all others are allowed, NULL, empty and malformed ones too.
    Repeated rows are each judged.
    """
    ranked = sorted(rules, key=lambda r: len(r.text))
    matcher = GlobMatcher([*spam, *(r.glob for r in ranked)])

    @F.pandas_udf("int")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for urls in batches:
            found = matcher.match([u.encode() for u in urls])
            # The last glob that matches, or -1.
            last = found.shape[1] - 1 - found[:, ::-1].argmax(axis=1)
            yield pd.Series(np.where(found.any(axis=1), last, -1), dtype="int32")

    host, path = canonical(F.col(url_column).cast("string"))
    names = F.array(*(F.lit(x) for x in (*spam, *(r.text for r in ranked))))
    verdicts = F.array(*(F.lit(x) for x in (*("block" for _ in spam), *(r.verdict for r in ranked))))
    own = ["host", "path", "rule", "pattern", "verdict"]
    given = [F.col(c) for c in pages.columns if c not in own]
    parted = pages.select(*given, host.alias("host"), path.alias("path"))
    hit = parted.withColumn("hit", best(F.concat(F.lit("."), "host", "path")))
    name = F.when(F.col("hit") >= 0, F.get(names, F.col("hit")))
    return hit.select(*(c for c in pages.columns if c not in own), "host", "path",
                      F.when(F.col("hit") >= len(spam), name).alias("rule"), F.when(F.col("hit") < len(spam), name).alias("pattern"),
                      F.when(F.col("hit") >= 0, F.get(verdicts, F.col("hit"))).otherwise("allow").alias("verdict"))
