"""Loose text matching for review reports.

Spark has no Unicode NFKC normalisation built in, so the loose release
rule runs in a pandas UDF, which goes through its rows one by one. Callers let
only those rows reach it that ``loose_release_candidate`` can't decide.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

# The loose release rule, compared after NFKC, trimming and lower-casing.
LOOSE_BRANCHES = ("main", "master")
LOOSE_TITLE_PREFIXES = ("release", "【リリース】")
LOOSE_LABEL = "release"


def fold(text: str | None) -> str | None:
    """NFKC-normalise, trim white space and lower-case one string."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower()


@pandas_udf(BooleanType())
def _loose_release(title: pd.Series, base: pd.Series, labels: pd.Series) -> pd.Series:
    out = []
    for t, b, labs in zip(title, base, labels):
        fb, ft = fold(b), fold(t)
        branch = fb in LOOSE_BRANCHES
        titled = ft is not None and ft.startswith(LOOSE_TITLE_PREFIXES)
        labelled = labs is not None and any(fold(x) == LOOSE_LABEL for x in labs if x is not None)
        out.append(bool(branch and (titled or labelled)))
    return pd.Series(out, dtype=bool)


# Ship this module's code with the UDF, so Python workers need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loose_release(title: str = "title", base: str = "baseRefName", labels: str = "labelNames") -> Column:
    """True when a row looks like a release once case, width and spacing are ignored."""
    return _loose_release(F.col(title), F.col(base), F.col(labels))


_PLAIN = r"\A[\x20-\x7e]*\z"


def _plain(c: Column) -> Column:
    return F.coalesce(c.rlike(_PLAIN), F.lit(True))


def loose_release_candidate(title: str = "title", base: str = "baseRefName", labels: str = "labelNames") -> Column:
    """A JVM-side superset of ``loose_release``: rows the Python check must see.

    NFKC leaves printable ASCII unchanged, so each part of the loose rule
    (branch, title, labels) is decided here when its text is printable ASCII
    and left open otherwise; the parts combine as in the rule. Filtering by
    this first keeps the Python check to a small share of the rows.
    """
    b, t, labs = F.col(base), F.col(title), F.col(labels)

    def fold(c: Column) -> Column:
        return F.lower(F.trim(c))

    def possible(text_plain: Column, rule: Column) -> Column:
        return ~text_plain | F.coalesce(rule, F.lit(False))

    branch = possible(_plain(b), fold(b).isin(*LOOSE_BRANCHES))
    titled = possible(_plain(t), fold(t).startswith(LOOSE_TITLE_PREFIXES[0]))
    labelled = F.coalesce(
        F.exists(labs, lambda x: possible(_plain(x), fold(x) == F.lit(LOOSE_LABEL))), F.lit(False)
    )
    return branch & (titled | labelled)
