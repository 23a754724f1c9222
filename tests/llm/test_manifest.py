"""The manifest against a tree hashed in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pennant.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, at long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """(top, for each leaf the hashes left and right of its path)."""
    paths, groups, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for x in groups[i]:
                    paths[x].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, groups = [h(*(nodes[i] for i in run)) for run in runs], [sum((groups[i] for i in run), []) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # with two levels, the larger sources take several rounds
    sizes = {None: 4, "": 1, "a": 100, "é": 28, "b": 3, "\U0001f600": 2, "￮": 9}
    rows = [(i, f"text {i}\n漢" if i % 5 else None, "en" if i % 3 else None, source, i % 7 or None, 0)
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "no id", None, "a", 1, 0), (7, "same id", None, "a", 1, 0), (7, "same id", None, "a", 1, 0)]
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))):
        by_source.setdefault(row[3], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    tops = [tree([leaf(r, r[1]) for r in by_source[s]]) for s in order]
    root, above = tree([top for top, _ in tops])
    expected = []
    for source, (subroot, paths), upper in zip(order, tops, above):
        for row, path in zip(by_source[source], paths):
            path, own = path + upper, leaf(row, row[1])
            node = leaf(row, row[1] and row[1].replace("\n", ""))
            for left, right in path:
                node = h(left, node, right)
            expected.append((row[0], own, subroot, root, h(*(x for pair in path for x in pair)), node, node == root))
    found = manifest.verified(spark.createDataFrame(rows, SCHEMA), F.translate("text", "\n", "")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert {r.verified for r in found} == {True, False}


def test_empty_table_and_single_document(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    row = (1, "alone", None, None, None, 0)
    [found] = manifest.verified(spark.createDataFrame([row], SCHEMA), F.col("text")).collect()
    assert found.root == found.subroot == found.leaf == leaf(row, "alone") and found.proof_sha256 == h() and found.verified
