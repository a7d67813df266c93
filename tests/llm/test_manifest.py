"""Merkle proofs against a plain recursive tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cityflow.llm.manifest import prove_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, tree string, rank int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    texts = [None if v is None else str(v) for v in row[:5]]
    return h(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def tree(digests):
    """The root and, for each digest, the (before, after) of every level from below."""
    if len(digests) == 1:
        return digests[0], [[]]
    runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
    root, above = tree([h(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1:])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf_of(r) for r in sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))])
             for s in order}
    root, tops = tree([trees[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        subroot, paths = trees[s]
        for row, path in zip(sorted(by_source[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))), paths):
            beside = "".join(a + b for a, b in path + top)
            out.append((row[0], leaf_of(row), subroot, root, h(beside)))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 300, "b": 16, "": 17, None: 1, "é": 33, "Z": 1},
                                   {f"s{i}": 1 + i % 3 for i in range(20)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng, rows = random.Random(1), []
    for source, n in sizes.items():
        for i in range(n):
            text = rng.choice([None, "", "Straße É", "Some Text. " * 50, "plain"])
            rows.append((len(rows) * 7 % 1009, source, rng.choice([None, "en"]), rng.choice([None, 5]), text, "x", 1))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, COLUMNS)
    got = prove_documents(df).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    changed = {r["doc_id"]: r["verified"] for r in prove_documents(df, F.lower("text")).collect()}
    assert all(changed[r[0]] == (r[4] is None or r[4] == r[4].lower()) for r in rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a", None, None, "x", None, None)] * 40 + [(None, None, None, None, None, None, None)] * 3
    df = spark.createDataFrame(rows, COLUMNS)
    got = prove_documents(df).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == expected(rows) and all(r["verified"] for r in got)
    assert prove_documents(df.limit(0)).count() == 0
