"""Manifests against trees built level by level in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest

from layerhouse.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root and every leaf's siblings, from the whole tree."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                for leaf in members[at]:
                    proofs[leaf] += [nodes[k] for k in run if k != at]
        members = [[leaf for at in run for leaf in members[at]] for run in runs]
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 9, "z": 513, "é": 1}, {"a": 4100, None: 8}])
def test_manifest_matches_whole_trees(spark, sizes):
    rows = [(i, lang, f"{lang} {i % 700}", 0) for lang, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "id long, lang string, text string, root int").repartition(7)
    df = df.withColumn("leaf", merkle.leaf_hash("id", "text")).withColumn(
        "seen", merkle.leaf_hash("id", merkle.F.when(merkle.F.col("id") == 2, "changed").otherwise(merkle.F.col("text"))))
    got = {(r.id, r.leaf): r for r in merkle.manifest(df, key="id", claimed="seen").collect()}
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {g: [digest(f"{len(str(i))}:{i}", f"{len(t.encode())}:{t}") for i, lang, t, _ in rows if lang == g]
              for g in langs}
    trees = {g: tree(leaves[g]) for g in langs}
    root, outer = tree([trees[g][0] for g in langs])
    assert len(got) == len(rows)
    for g, above in zip(langs, outer):
        for i, leaf in enumerate(leaves[g]):
            row = got[i, leaf]
            assert (row.subroot, row.root) == (trees[g][0], root)
            assert "".join(b + a for b, a in zip(row.before, row.after)) == "".join(trees[g][1][i] + above)
            assert (row.folded_root == root) == (i != 2)


def test_repeated_rows_null_values_and_empty_tables(spark):
    schema = "doc_id long, lang string, text string"
    df = spark.createDataFrame([(None, None, None), (1, "a", "é"), (1, "a", "é")], schema)
    df = df.withColumn("leaf", merkle.leaf_hash("doc_id", "text"))
    rows = merkle.manifest(df).collect()
    assert sorted(r.leaf for r in rows) == sorted([digest("--"), digest("1:1", "2:é"), digest("1:1", "2:é")])
    assert all(r.folded_root == r.root for r in rows)
    assert merkle.manifest(df.limit(0)).count() == 0
