"""Merkle proofs against a plain tree in memory."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fareflow.llm import manifest
from tests.llm.samples import by_id


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Top of a tree and the siblings of each leaf by level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for place, members in enumerate(groups):
            run, slot = runs[place // 8], place % 8
            for leaf in members:
                paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        groups = [sum(groups[i:i + 8], []) for i in range(0, len(groups), 8)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def expected(rows):
    """(leaf, subroot, root, path) by lang and doc_id; rows are (lang, doc_id, leaf)."""
    langs = sorted({r[0] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    leaves = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in langs}
    tops = {g: tree([r[2] for r in leaves[g]]) for g in langs}
    root, above = tree([tops[g][0] for g in langs])
    return sorted((str(g), str(r[1]), r[2], tops[g][0], root, tops[g][1][i] + above[k])
                  for k, g in enumerate(langs) for i, r in enumerate(leaves[g]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "é": 9}, {"en": 75, None: 1, "": 2, "Z": 64, "de": 7, **{f"x{i}": 1 for i in range(6)}}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(lang, i * 3 % 101, digest(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    rows += [r for r in rows[:2] if len(rows) > 20] + [("en", None, "a" * 64)] * (len(rows) > 20)  # repeated rows, a null id
    found = manifest.merkle_manifest(spark.createDataFrame(rows, "lang string, doc_id long, leaf string"))
    got = found.withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert all(r["again"] == r["root"] for r in got)
    assert sorted((str(r["lang"]), str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]])
                  for r in got) == expected(rows)


def test_empty_table_has_no_proofs(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], "lang string, doc_id long, leaf string")).count() == 0


def test_changed_documents_are_found(spark, tmp_path):
    texts = {1: "Some Text", 2: "no capitals", 3: None, 4: "", 5: "ÉTÉ only accents", 6: "X" * 200_000, **{i: f"Text {i}" for i in range(7, 40)}}
    rows = [(i, t, "src" if i % 2 else None, "en" if i % 5 else None, None if t is None else len(t), "r", "p") for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, root string, path string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(manifest.document_proofs(spark, str(tmp_path)))
    fields = lambda r: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2], r[3], r[4], r[1]))
    for row in rows:
        changed = crc32(str(row[0]).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in row[1] or "")
        assert found[row[0]]["leaf"] == digest(fields(row))
        assert found[row[0]]["verified"] == (not changed)
    assert len({r["root"] for r in found.values()}) == 1 and len(found) == len(rows)
