"""A toxicity classifier that does not react to which group a text mentions.

The score is a logistic function of the average weight of a text's words. A
word's weight is the sum over its own form and its first letters, so inflected
insults count like their stem, in any language.

Training swaps identity terms. Each labelled text that names a group gets
counterfactual twins in which another group's term stands in its place, and
the loss grows with the squared change of the score. Labels that happen to go
along with one group therefore cannot give that group's terms a weight of
their own, and neutral mentions stay neutral.

Word statistics are counted by Spark. Fitting uses a sample of at most
``max_texts`` labelled texts, of which only the counts of selected features
reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.common import in_small_batches, stored

RARE = 300  # a feature must occur in one of so many texts, and in three at least
MAX_TEXTS = 8_000
FEATURES = 2_000
SMOOTHING = 50  # words added to a text's length, so that one word in a short text does not decide
RATE = 50.0
STEMS = (4, 5, 6, 7)  # first letters of a word that are features of their own
REMEMBERED = 200_000

# Terms that stand for each other: a mention of one group is as neutral as of any other in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "refugees", "natives"), ("mexicans", "americans", "turks", "germans", "poles", "chinese"),
    ("frauen", "männer"), ("juden", "muslime", "christen"), ("femmes", "hommes"), ("juifs", "musulmans", "chrétiens"),
    ("mujeres", "hombres"), ("judíos", "musulmanes", "cristianos"),
)

_WORD = re.compile(r"[^\W\d_]+")


def features(word: str) -> list[str]:
    """A lower-case word's own form, and its beginnings marked by a star."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def swaps(groups: tuple[tuple[str, ...], ...]) -> dict[str, str]:
    """Each identity term's counterpart: the next one in its row."""
    return {term: row[(i + 1) % len(row)] for row in groups for i, term in enumerate(row)}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the score's offset."""

    weights: dict[str, float]
    bias: float

    def word_weight(self, token: str) -> float:
        """The weight of all words in a token between spaces."""
        return sum(self.weights.get(f, 0.0) for word in _WORD.findall(token) for f in features(word))

    def score(self, text: str | None, known: dict[str, float] | None = None) -> float:
        """From 0 to 1: how likely a text is toxic. NULL and empty texts have the score of a text without insults."""
        known = {} if known is None else known
        tokens = (text or "").lower().split()
        for token in set(tokens).difference(known):
            known[token] = self.word_weight(token)
        total = sum(map(known.__getitem__, tokens)) * RATE / (len(tokens) + SMOOTHING)
        return float(1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50))))


def rates(text: str | None, twin: dict[str, str]) -> tuple[Counter, Counter]:
    """How often each feature occurs for the text's length, and how much less it would in the counterfactual text."""
    text = (text or "").lower()
    n, rate, change = len(text.split()), Counter(), Counter()
    for word, count in Counter(_WORD.findall(text)).items():
        value = count * RATE / (n + SMOOTHING)
        for f in features(word):
            rate[f] += value
        if word in twin:
            for sign, term in ((1, word), (-1, twin[word])):
                for f in features(term):
                    change[f] += sign * value
    return rate, change


def _features(batches: Iterator[pa.RecordBatch], twin: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """A row for each text and feature: the text's label and whether an identity term takes part."""
    for batch in batches:
        for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            rate, change = rates(text, twin)
            names = list(rate.keys() | change.keys())
            yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(names), pa.int32()), pa.array(names, pa.string()),
                                              pa.array([name in change for name in names], pa.bool_())], ["toxic", "feature", "identity"])


def _chosen(batches: Iterator[pa.RecordBatch], twin: dict[str, str], place: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """A row for each text: its label and what it has of the chosen features."""
    for batch in batches:
        out = []
        for toxic, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            rate, change = rates(text, twin)
            names = [f for f in rate.keys() | change.keys() if f in place]
            out.append((toxic, [place[f] for f in names], [rate[f] for f in names], [change[f] for f in names]))
        types = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32()), pa.list_(pa.float32())]
        columns = zip(*out) if out else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["toxic", "cols", "rate", "change"])


def _solve(x: tuple, change: tuple, y: np.ndarray, n_features: int, penalty: float, fairness: float, steps: int = 400) -> np.ndarray:
    """Logistic regression with weight decay and the squared score change of counterfactual texts, by accelerated gradients."""
    row, col, value = x
    c_row, c_col, c_value = change
    n = len(y)
    balance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w = look = np.zeros(n_features + 1)
    # Step sizes from the diagonal of the curvature, bounded through the rows' sums.
    spread = np.bincount(row, np.abs(value), n) + 1
    curve = np.bincount(col, 0.25 * balance[row] * np.abs(value) * spread[row], n_features)
    c_spread = np.bincount(c_row, np.abs(c_value), n)
    curve += np.bincount(c_col, 2 * fairness / n * np.abs(c_value) * c_spread[c_row], n_features)
    size = 1 / np.append(curve + penalty, 0.25 * (balance * spread).sum())
    for step in range(steps):
        score = np.bincount(row, value * look[col], n) + look[-1]
        wrong = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - y)
        slope = np.bincount(col, value * wrong[row], n_features) + penalty * look[:-1]
        moved = np.bincount(c_row, c_value * look[c_col], n)
        slope += 2 * fairness / n * np.bincount(c_col, c_value * moved[c_row], n_features)
        new = look - size * np.append(slope, wrong.sum())
        look = new + step / (step + 3) * (new - w)
        w = new
    return w


def train(labelled: DataFrame, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
          n_features: int = FEATURES, penalty: float = 1e-4, fairness: float = 10.0) -> ToxicityModel:
    """Fit the classifier.

    Args:
        labelled: ``id, text, toxic``, no more rows than one machine can fit
            (see ``sample``); rows without a label are left out.
        groups: rows of identity terms that may be swapped.
        fairness: the weight of the counterfactual penalty.

    Without any labelled text, every score is 0.5 less a little, so nothing is called toxic.
    """
    known = stored(labelled.select(F.col("id").cast("bigint").alias("id"), F.col("toxic").cast("int").alias("toxic"),
                                   F.col("text").cast("string").alias("text")).where("toxic in (0, 1)"),
                   "labelled-texts").repartition(8)
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not totals:
        return ToxicityModel({}, -1e-6)
    twin = swaps(groups)
    often = max(3, sum(totals.values()) // RARE)
    rows = known.mapInArrow(lambda batches: _features(batches, twin), "toxic int, feature string, identity boolean")
    share = lambda label: F.sqrt(F.sum((F.col("toxic") == label).cast("int")) / totals.get(label, 1))
    # Features that are much more frequent in one class; identity terms always take part.
    best = (rows.groupBy("feature").agg(F.count("*").alias("n"), F.abs(share(1) - share(0)).alias("apart"), F.max("identity").alias("identity"))
            .where((F.col("n") >= often) | F.col("identity")).orderBy(F.desc("identity"), F.desc("apart"), "feature").limit(n_features))
    names = [r["feature"] for r in best.select("feature").collect()]
    place = {name: i for i, name in enumerate(names)}
    table = known.mapInArrow(lambda batches: _chosen(batches, twin, place),
                             "toxic int, cols array<int>, rate array<float>, change array<float>").toPandas()
    row = np.repeat(np.arange(len(table)), table["cols"].map(len))
    flat = lambda name, kind: np.concatenate([np.zeros(0), *table[name]]).astype(kind)
    col, rate, change = flat("cols", int), flat("rate", float), flat("change", float)
    changed = change != 0
    w = _solve((row, col, rate), (row[changed], col[changed], change[changed]), table["toxic"].to_numpy(float), len(names), penalty, fairness)
    return ToxicityModel({name: float(v) for name, v in zip(names, w) if abs(v) > 1e-9}, float(w[-1]))


def sample(docs: DataFrame, id_column: str, text_column: str, labels: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """``id, text, toxic`` of at most max_texts labelled documents: those with the smallest hash of their id.

    An id that several rows share gives one text, the least of them.
    """
    chosen = labels.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_texts)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text"))


def scored(docs: DataFrame, text_column: str, model: ToxicityModel, score_column: str = "toxicity") -> DataFrame:
    """Add the score of every text. All columns and rows stay, repeated ones too."""
    given = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            if len(known) > REMEMBERED:
                known.clear()
            yield pd.Series([given.value.score(text, known) for text in texts], dtype="float64")

    return in_small_batches(docs).withColumn(score_column, score(F.col(text_column).cast("string")))
