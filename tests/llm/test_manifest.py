"""Merkle manifests against a plain recursion over all leaves."""

from __future__ import annotations

from hashlib import sha256

import pytest

from ledgerflow.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_proofs(nodes, fanout):
    places, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for leaf, i in enumerate(places):
            start = i // fanout * fanout
            proofs[leaf] += "".join(nodes[start:i] + nodes[i + 1 : start + fanout])
            places[leaf] = i // fanout
        nodes = [digest(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


@pytest.mark.parametrize(("levels", "fanout"), [(2, 2), (4, 3), (12, 2)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels, fanout):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)  # small blocks, so that they exchange
    rows = [(i, None if i % 11 == 0 else "ab"[i % 3 > 0], f"é{i}" if i % 5 else None, "kept") for i in range(75)]
    rows += [rows[7], (None, "c", "x", "kept")]
    table = spark.createDataFrame([(*r, "changed" if r[0] == 3 else r[2]) for r in rows], "id long, lang string, text string, block string, now string")
    found = merkle.manifest(table, ["id", "text"], "lang", ["id"], ["id", "now"], fanout).collect()
    leaves = {}
    for i, lang, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        said = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, text)]
        leaves.setdefault(lang, []).append((i, digest(*said)))
    groups = sorted(leaves, key=lambda lang: (lang is not None, lang))
    trees = {lang: root_and_proofs([h for _, h in leaves[lang]], fanout) for lang in groups}
    root, tops = root_and_proofs([trees[lang][0] for lang in groups], fanout)
    expected = [(i, lang, h, trees[lang][0], root, proof + top) for lang, top in zip(groups, tops, strict=True)
                for (i, h), proof in zip(leaves[lang], trees[lang][1], strict=True)]
    assert sorted(((r.id, r.lang, r.leaf, r.subroot, r.root, r.proof) for r in found), key=repr) == sorted(expected, key=repr)
    assert {r.id for r in found if r.folded_root != root} == {3} and {r.block for r in found} == {"kept"}


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, None)], "id long, lang string")
    row = merkle.manifest(table, ["id"], "lang", ["id"]).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == digest("1:1") and row.proof == ""
    assert merkle.manifest(table.where("false"), ["id"], "lang", ["id"]).count() == 0
