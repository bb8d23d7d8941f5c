"""How filters of a corpus interact, for every order in which they could run.

What a filter removes depends on those before it. Documents are counted by the
set of filters that they fail, which is all that matters for any order. Two
small matrices then give the step that removes a document: one says which
filters a set holds, the other at which step each order runs each filter. Their
min-plus product is the first step whose filter the document fails.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter that each order runs at each step, and the step at which each order removes each set of failures.

    Sets are numbers whose bit i stands for filter i. A set that no step
    removes has the number of filters as its step.
    """
    orders = np.array(list(permutations(range(filters))))
    position = np.argsort(orders, axis=1)
    held = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    mask = np.where(held == 1, 0, filters)
    steps = np.full((len(mask), len(orders)), filters)
    for i in range(filters):
        np.minimum(steps, mask[:, i, None] + position[:, i], out=steps)
    return orders, steps


def audited(weights: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Count what each step of each order does.

    Args:
        weights: a row for each set of failures: the number of documents, then any other counts of them.

    Returns:
        Arrays of orders by steps: those in COUNTS, ``shapley`` (what the
        step's filter removes, summed over all orders), and ``lost``, which has
        a last axis for the other counts.
    """
    orders, steps = removal_steps(filters)
    removed = np.zeros((len(orders), filters + 1, weights.shape[1]), np.int64)
    np.add.at(removed, (np.arange(len(orders))[None, :], steps), weights[:, None, :])
    removed = removed[:, :filters]
    documents, gone = weights[:, 0], removed[:, :, 0]
    failing = np.array([documents[np.arange(len(documents)) >> i & 1 == 1].sum() for i in range(filters)])
    shapley = np.bincount(orders.ravel(), gone.ravel(), filters).astype(np.int64)
    return {"kept": documents.sum() - np.cumsum(gone, axis=1), "removed": gone, "redundant": failing[orders] - gone,
            "unique_fails": documents[1 << orders], "shapley": shapley[orders], "lost": removed[:, :, 1:]}


def interactions(docs: DataFrame, part: Column, fails: dict[str, Column], lost: dict[str, Column], documents: Column | None = None) -> DataFrame:
    """Audit filters over all orders, separately for each part of a corpus.

    Args:
        docs: one row per document, or per group of like documents.
        part: what tells the parts apart; NULL is a part of its own.
        fails: for each filter, named by one letter, whether a document fails it; NULL is no failure. Six filters at most,
            since orders grow with the factorial.
        lost: kinds of documents whose removals are counted as well; NULL is not of the kind.
        documents: how many documents a row stands for.

    Returns:
        ``part, filter_order, step``, the counts of ``audited`` and one column
        for each kind; every order and step is there, zeros included. Counts
        are added up before they are shuffled, so a part may hold any share of
        the rows. Without documents there are no parts.
    """
    if not 0 < len(fails) <= 6:
        raise ValueError("one to six filters can be audited")
    letters, kinds = list(fails), list(lost)
    number = F.lit(1) if documents is None else documents
    failures = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    counted = docs.groupBy(part.alias("part"), failures.alias("failures")).agg(
        F.sum(number).alias("documents"), *(F.sum(F.when(c, number).otherwise(0)).alias(f"kind_{i}") for i, c in enumerate(lost.values())))

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        weights = np.zeros((1 << len(letters), 1 + len(kinds)), np.int64)
        weights[group["failures"]] = group[["documents", *(f"kind_{i}" for i in range(len(kinds)))]]
        found = audited(weights, len(letters))
        orders, _ = removal_steps(len(letters))
        names = np.repeat(["".join(letters[i] for i in order) for order in orders], len(letters))
        columns = {"part": [group["part"].iloc[0]] * len(names), "filter_order": names, "step": np.tile(np.arange(1, len(letters) + 1), factorial(len(letters)))}
        columns |= {name: found[name].ravel() for name in (*COUNTS, "shapley")}
        return pd.DataFrame(columns | {f"kind_{i}": found["lost"][:, :, i].ravel() for i in range(len(kinds))})

    kind = counted.schema["part"].dataType.simpleString()
    schema = f"part {kind}, filter_order string, step int, " + ", ".join(
        f"{c} bigint" for c in (*COUNTS, "shapley", *(f"kind_{i}" for i in range(len(kinds)))))
    return counted.groupBy("part").applyInPandas(audit, schema).withColumnsRenamed({f"kind_{i}": name for i, name in enumerate(kinds)})
