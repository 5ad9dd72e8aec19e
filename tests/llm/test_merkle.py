import random
from hashlib import sha256

import pytest

from lifelog.llm import merkle

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of a list of digests, and each one's siblings from the bottom up, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + merkle.FAN] for i in range(0, len(nodes), merkle.FAN)]
    root, above = climb([H(*run) for run in runs])
    return root, [run[:k] + run[k + 1:] + above[i] for i, run in enumerate(runs) for k in range(len(run))]


def expected(groups):
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf for _, leaf in sorted(groups[g])]) for g in names]
    root, above = climb([subroot for subroot, _ in trees])
    return {(g, i): (leaf, subroot, root, H(*(path + up)))
            for g, (subroot, paths), up in zip(names, trees, above) for (i, leaf), path in zip(sorted(groups[g]), paths)}


@pytest.mark.parametrize("sizes", [[1], [8], [1, 9, 64], [2, 65, 513], [1] * 9 + [520], [4700, 3]])
def test_manifest_equals_plain_recursion(spark, sizes):
    names = [None, "", "z", "é", "Z", "𝄞", "￮", *map(str, range(9))]
    groups = {names[g]: [(i, H(str(g), str(i))) for i in range(n)] for g, n in enumerate(sizes)}
    rows = [(g, i, leaf, 7) for g, leaves in groups.items() for i, leaf in leaves]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "lang string, id long, leaf string, node int")
    proven = merkle.with_proofs(table, "lang", ["id"])
    found = proven.select("lang", "id", "leaf", "subroot", "root", merkle.path_digest("path"), merkle.fold("leaf", "path").alias("folded"), "node").collect()
    assert {(r.lang, r.id): tuple(r[2:6]) for r in found} == expected(groups)
    assert len(found) == len(rows) and all(r.folded == r.root and r.node == 7 for r in found)


def test_a_changed_leaf_leads_to_another_root(spark):
    table = spark.createDataFrame([("a", i, H(str(i))) for i in range(70)], "lang string, id long, leaf string")
    proven = merkle.with_proofs(table, "lang", ["id"]).withColumn("other", merkle.digest("leaf"))
    assert not proven.where(merkle.fold("other", "path") == proven.root).count()


def test_row_digests_and_odd_rows(spark):
    rows = [(None, None, None), (1, "é:", "de"), (1, "é:", "de"), (2, "", None), (None, "x" * 300_000, "de")]
    table = spark.createDataFrame(rows, "id long, text string, lang string")
    leaves = table.select("id", "lang", merkle.row_digest("id", "text").alias("leaf"))
    assert [r.leaf for r in leaves.collect()] == [H("--"), H("1:13:é:"), H("1:13:é:"), H("1:20:"), H("-300000:" + "x" * 300_000)]
    proven = merkle.with_proofs(leaves, "lang", ["id"])
    found = proven.select("lang", "id", "leaf", "subroot", "root", merkle.fold("leaf", "path").alias("folded")).collect()
    assert len(found) == 5 and all(r.folded == r.root for r in found)
    assert {r.subroot for r in found if r.lang} == {H(H("-300000:" + "x" * 300_000), H("1:13:é:"), H("1:13:é:"))}
    assert not merkle.with_proofs(leaves.limit(0), "lang", ["id"]).count()
