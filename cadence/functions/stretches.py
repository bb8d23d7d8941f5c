"""Cutting a weekly series into stretches of steady values.

Every cut must lower the squared differences from the stretches' means by more
than a penalty. Dynamic programming over the weeks finds the cheapest cuts; a
group has one row a week, so a task holds little however many values it counts.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

SAME = 1e-9  # relative difference up to which costs count as equal


def cut(n: np.ndarray, total: np.ndarray, squares: np.ndarray, weight: float = 3.0) -> list[int]:
    """Where new stretches start, as indices of weeks.

    Among equally cheap answers, the one with the fewest cuts is taken, then
    the one with the earliest.

    Args:
        n, total, squares: number, sum and sum of squares of each week's values.
        weight: the penalty of a cut, in variances times the logarithm of the number of values.
    """
    mean = total.sum() / n.sum()
    around, about = total - n * mean, squares - 2 * mean * total + n * mean * mean
    count, first, second = (np.concatenate([[0], np.cumsum(x)]) for x in (n, around, about))
    whole = max(second[-1], 0.0)
    penalty = weight * whole / count[-1] * math.log(count[-1])
    best, cuts = np.zeros(len(n) + 1), [()]
    for j in range(1, len(n) + 1):
        spread = second[j] - second[:j] - (first[j] - first[:j]) ** 2 / (count[j] - count[:j])
        cost = best[:j] + np.maximum(spread, 0) + penalty * (np.arange(j) > 0)
        equal = np.flatnonzero(cost <= cost.min() * (1 + SAME) + whole * 1e-13)
        best[j] = cost.min()
        cuts.append(min((cuts[i] + ((int(i),) if i else ()) for i in equal), key=lambda x: (len(x), x)))
    return list(cuts[-1])


def number_stretches(weeks: pd.DataFrame) -> pd.DataFrame:
    """One team's weeks (``teamName, week, n, total, squares, low, high``) with the number of their stretch."""
    weeks = weeks.sort_values("week")
    steady = weeks["low"].min() == weeks["high"].max()
    starts = [] if steady else cut(*(weeks[c].to_numpy(float) for c in ("n", "total", "squares")))
    return weeks[["teamName", "week"]].assign(stretch=1 + np.searchsorted(starts, np.arange(len(weeks)), side="right"))


# Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
