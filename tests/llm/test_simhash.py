import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lifelog.llm import simhash
from lifelog.llm.components import components


def plain_simhash(text, size):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    texts = ["", " \n ", "One", "a b c", "A b c d", "É a b c\td e " * 30, "the cat sat on the mat " * 9]
    for text in texts:
        assert simhash.simhash(text, 4) % 2**64 == plain_simhash(text, 4)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_every_close_pair_is_connected(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(300)}
    for value in list(prints)[:60]:  # chains and dense balls around some of them
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
            prints.add(value)
    signed = [int(np.uint64(p).astype(np.int64)) for p in sorted(prints)]
    found = components(simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), distance))
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= distance]
    expected = roots(signed, near)
    got = {r.node: r.root for r in found.collect()}
    groups = lambda of: sorted(sorted(n for n in signed if of.get(n, n) == r) for r in {of.get(n, n) for n in signed})
    assert groups(got) == groups(expected)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000), (6001, 6000), (6000, 6001)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(201)}) == 1 and len({found[i] for i in range(1000, 1100)}) == 1
    assert len(set(found.values())) == 3 and 5000 not in found


def test_documents_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base), (3, base), (9, base + " tail"), (7, None), (8, ""), (2, " \n"), (None, base), (4, "quite another text with words"), (4, base)]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, component_id string, print int")
    found = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(rows)
    groups = {(r.doc_id, r.component_id) for r in found}
    assert groups == {(5, 3), (3, 3), (9, 3), (None, 3), (4, 3), (7, 2), (8, 2), (2, 2), (4, 4)}
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0
