"""The Merkle manifest against plain Python, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tablewright.llm.merkle import audit

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, place int, tree string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc, text, lang, source, n_chars, *_):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, text)]
    return _hash(*values)


def _merge(digests, fanout):
    """(root, for each digest its siblings level by level as (before, after))."""
    paths, above = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + fanout, len(digests))) for i in range(0, len(digests), fanout)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    paths[leaf].append(("".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)))
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        digests = [_hash(*[digests[i] for i in run]) for run in runs]
    return digests[0], paths


def _rows():
    rows = [(i, f"text {i}", ["en", "de", None, "fr", "é"][i % 5 if i < 40 else 0], None if i % 6 == 0 else "web", None if i % 7 == 0 else i) for i in range(53)]
    rows += [(None, "lost", "en", "web", 4), (8, "again", "en", "web", 5), (9, None, "solo", None, None), (3, "text 3", "fr", "web", 3)]
    return [(*r, "x", 1, "y") for r in rows]


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_plain_python(spark, fanout):
    rows = _rows()
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    tops, want = [], []
    names = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r)))
        tops.append(_merge([_leaf(*r) for r in groups[name]], fanout))
    root, upper = _merge([top for top, _ in tops], fanout)
    for name, (subroot, paths), rest in zip(names, tops, upper):
        for row, path in zip(groups[name], paths):
            path = path + rest
            changed = row[0] is not None and row[0] % 4 == 0 and row[4] is not None
            folded = _leaf(*row[:4], row[4] + 1) if changed else _leaf(*row)
            for before, after in path:
                folded = _hash(before, folded, after)
            want.append((row[0], _leaf(*row), subroot, root, _hash(*[b + a for b, a in path]), folded, not changed))
            assert (folded == root) == (not changed)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = audit(docs, {"n_chars": F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}, fanout)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_one_row_and_none(spark):
    one = spark.createDataFrame(_rows()[:1], SCHEMA)
    got = audit(one, {}).first()
    assert got["leaf"] == got["subroot"] == got["root"] == got["folded_root"] and got["verified"]
    assert got["proof_sha256"] == hashlib.sha256(b"").hexdigest()
    assert audit(one.limit(0), {}).count() == 0
