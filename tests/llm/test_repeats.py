"""Repeated runs against a search that tries every period. All texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np

from cadence.llm import jobs, repeats


def every_run(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` by comparing all words a period apart, for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts():
    rng = np.random.default_rng(1)
    for _ in range(400):
        texts = []
        for _ in range(rng.integers(1, 6)):
            n = int(rng.integers(0, 70))
            words = rng.integers(0, rng.integers(1, 5), n)
            if n and rng.random() < 0.7:
                begin, period = rng.integers(0, n), rng.integers(1, 14)
                words = words[[i if i < begin else min(n - 1, begin + (i - begin) % period) for i in range(n)]]
            texts.append(words.astype(np.int64))
        found = repeats.periodic_runs(np.concatenate(texts), np.cumsum([len(t) for t in texts]))
        assert [tuple(r) for r in found.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in every_run(text.tolist())]


def test_wavelet_tree():
    rng = np.random.default_rng(2)
    values = rng.permutation(100)
    tree = repeats.WaveletTree(values)
    low = rng.integers(0, 60, 50)
    high, limit = low + rng.integers(1, 40, 50), rng.integers(0, 100, 50)
    ranges = [np.sort(values[a:b]) for a, b in zip(low, high)]
    assert tree.below(low, high, limit).tolist() == [int((r < x).sum()) for r, x in zip(ranges, limit)]
    assert tree.pick(low, high, high - low - 1).tolist() == [r[-1] for r in ranges]


TEXTS = [
    (1, "intro " + "buy it now " * 6 + "end"), (2, None), (3, ""), (4, " \n\t "), (5, "no " * 5), (5, "no " * 6), (None, "é é é é é é x"),
    (6, "word " * 150_000), (7, "a\x0bb\x0ca\x85b a b"), (8, "a a a a a a b a a a a a a b a a a a a a b a a a a a a b"),
]


def test_summary_of_documents(spark):
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in TEXTS], "doc_id bigint, text string, n_words int, runs string")
    want = []
    for i, text in TEXTS:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        want.append((i, len(runs), start, length, period, length and 1000 * length // period, digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)),
                     digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    found = jobs.repeat_summary(docs)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert jobs.repeat_summary(docs.limit(0)).collect() == []
