"""The audit of filters against running them in every order, document by document. All documents are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from cadence.llm import filter_audit, jobs


def every_order(rows: list[tuple[str, set, bool, bool]], letters: str) -> dict:
    """Apply the filters one after another to ``part, failures, good, toxic`` of each document."""
    want = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        removed_by = dict.fromkeys(letters, 0)
        for order in permutations(letters):
            left = own
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                removed_by[name] += len(gone)
                want[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in r[1] for r in own) - len(gone), sum(r[1] == {name} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return want


def found(audit) -> dict:
    return {(r["part"], r["filter_order"], r["step"]): [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
            for r in audit.collect()}


def test_random_failures(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["x", None]), {f for f in "PQR" if draw.random() < 0.4}, draw.random() < 0.5, draw.random() < 0.2) for _ in range(200)]
    table = spark.createDataFrame([(part, *(f in fails or None for f in "PQR"), good, toxic) for part, fails, good, toxic in rows],
                                  "part string, p boolean, q boolean, r boolean, good boolean, toxic boolean")
    kinds = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    audit = lambda df: filter_audit.interactions(df, F.col("part"), {f: F.col(f.lower()) for f in "PQR"}, kinds)
    assert found(audit(table)) == every_order(rows, "PQR")
    assert audit(table.limit(0)).collect() == []
    with pytest.raises(ValueError):
        filter_audit.interactions(table, F.col("part"), {}, kinds)


def test_five_filters_on_documents(spark, tmp_path):
    calm = " ".join(f"word{i}" for i in range(250))
    texts = [(1, calm, "en"), (2, calm, "en"), (2, calm, "en"), (3, calm, "de"), (None, calm, "en"), (4, None, None), (5, "", "en"), (0, "word " * 300, "en"),
             (6, "AB " + calm, "de"), (7, "ABCDEFGH" * 20 + calm, "de"), (8, calm + " a|b", "de"), (9, "x " * 100_000, "en"), (9, "short", "en"), (5, "", "de")]
    labels = [(1, 1, 0), (2, 1, 0), (2, 1, 0), (3, 0, 1), (5, None, 1), (None, 1, 1), (8, 1, 1)]
    spark.createDataFrame([(*row, 1) for row in texts], "doc_id bigint, text string, lang string, part int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = []
    for i, text, lang in texts:
        text = text or ""
        words = text.split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in texts)}
        marked = lambda k: any(i is not None and row[0] == i and row[k] == 1 for row in labels)
        rows.append((lang or "", {f for f in fails if fails[f]}, marked(1), marked(2)))
    assert found(jobs.filter_interactions(spark, str(tmp_path))) == every_order(rows, "ABCDE")
