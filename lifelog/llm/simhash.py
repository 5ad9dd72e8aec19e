"""Near-duplicate documents by SimHash fingerprints and covering anchors.

Two fingerprints that differ in few bits differ in at most one bit in one of
their blocks. There a covering code supplies anchors: 15 bits of a block use the
(15, 11) Hamming code, whose words come within one bit of any value, and the
other bits stand for themselves. A fingerprint is at home at its nearest anchor
and a guest at every anchor within the covering radius plus that one bit, so
close fingerprints always meet, as host and guest of an anchor.

Equal fingerprints are compared once. Each anchor reports a spanning forest
instead of all close pairs, and connected groups follow from those links, so a
large group of copies costs no more than its size.

Null, empty and blank texts have fingerprint zero and are linked like others.
Columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lifelog.llm.common import materialise, read_table
from lifelog.llm.components import components

SEED = 42
CODE_BITS = 15
#: Pairs compared at a time.
PAIRS = 2_000_000
#: Ways to which the guests of an anchor are dealt, so that many tasks share a busy one.
SALTS = 4


def simhash(text: str, shingle_words: int) -> int:
    """Fingerprint of a text, as a signed 64-bit integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for some in np.split(hashes, range(50_000, len(hashes), 50_000)):
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    return F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t or "", shingle_words)).astype("int64"), "long")(text)


def hamming_check(word: int) -> int:
    """Number of the code bit (from 1) to flip to reach the nearest code word; 0: none."""
    check = 0
    for bit in range(CODE_BITS):
        check ^= (bit + 1) * (word >> bit & 1)
    return check


def anchor_table(width: int) -> list[np.ndarray]:
    """By check value: the changes of at most two bits that turn a block into an anchor."""
    changes = [0, *(1 << i for i in range(width)), *(1 << i | 1 << j for i, j in combinations(range(width), 2))]
    return [np.array([c for c in changes if hamming_check(c) == check], np.int64) for check in range(CODE_BITS + 1)]


def anchored(prints: DataFrame, distance: int) -> DataFrame:
    """Rows (anchor, salt, guest, print) of each fingerprint at its anchors."""
    blocks = max(3, distance // 2 + 1)
    if not 0 <= distance <= 7:
        raise ValueError("distance must be from 0 to 7")
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    checks = np.array([hamming_check(w) for w in range(1 << CODE_BITS)])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {b - a: anchor_table(b - a) for a, b in zip(cuts, cuts[1:])}
        for prints in (some for batch in batches for some in np.array_split(batch["print"].to_numpy(), len(batch) // 5000 + 1)):
            rows = []
            for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
                block = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & (1 << high - low) - 1
                check = checks[block & (1 << CODE_BITS) - 1]
                home = block ^ np.where(check > 0, 1 << np.maximum(check - 1, 0), 0)
                rows += [(number, home, salt, 0, prints) for salt in range(SALTS)]
                for value, changes in enumerate(tables[high - low]):
                    guests = prints[check == value]
                    anchors = (block[check == value][:, None] ^ changes).ravel()
                    guests = np.repeat(guests, len(changes))
                    rows.append((number, anchors, (guests ^ guests >> 29) % SALTS, 1, guests))
            # one number holds block, anchor, salt and whether the fingerprint is a guest
            keys = [((home << 2 | n) * SALTS + salt) << 1 | guest for n, home, salt, guest, _ in rows]
            yield pd.DataFrame({"key": np.concatenate(keys), "print": np.concatenate([r[4] for r in rows])})

    placed = prints.select("print").mapInPandas(place, "key long, print long")
    return placed.select(F.shiftright("key", 1).alias("anchor"), F.col("key").bitwiseAND(1).alias("guest"), "print")


def forest(left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Links (a, b) that connect the same values as the given pairs, one for each value at most."""
    values, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    label, (a, b) = np.arange(len(values)), ends.reshape(2, -1)
    while (apart := label[a] != label[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    linked = label != np.arange(len(values))
    return pd.DataFrame({"a": values[label[linked]], "b": values[linked]})


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, hosts = np.zeros(0, np.int64), np.zeros(0, np.int64)  # of the anchor that the last batch broke off at
        for batch in batches:
            anchor, value, guest = (batch[c].to_numpy() for c in ("anchor", "print", "guest"))
            at, hosts = np.concatenate([at, anchor[guest == 0]]), np.concatenate([hosts, value[guest == 0]])
            anchor, value = anchor[guest == 1], value[guest == 1]
            first, last = np.searchsorted(at, anchor), np.searchsorted(at, anchor, "right")
            many = last - first
            total = np.cumsum(many)
            begin = 0
            while begin < len(many):
                end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PAIRS, "right")))
                n = many[begin:end]
                host = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[begin:end], n)
                a, b = hosts[host], np.repeat(value[begin:end], n)
                near = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
                if near.any():
                    yield forest(a[near], b[near])
                begin = end
            if len(batch):
                open_ = at == batch["anchor"].iloc[-1]
                at, hosts = at[open_], hosts[open_]

    count = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = anchored(prints, distance).repartition(count, "anchor").sortWithinPartitions("anchor", "guest")
    return met.mapInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """(doc_id, print, component_id): groups of documents linked by close fingerprints.

    ``component_id`` is the smallest doc_id of the group; null ids don't count for it.
    """
    marked = materialise(docs.select("doc_id", fingerprint("text", shingle_words).alias("print")))
    distinct = materialise(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = components(close_links(distinct, distance)).withColumnRenamed("node", "print")
    rooted = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.select("print", "root").join(first, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (four-word shingles, four bits)."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
