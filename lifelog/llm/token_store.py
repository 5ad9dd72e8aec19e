"""Token-id shards with constant-time access by document key.

A shard is two files: ``.ids`` holds the raw ids of its documents one after
another (16-bit where the vocabulary allows, else 32-bit, little-endian), and
``.index`` maps each document key through a minimal perfect hash to the
document's place, with a stored fingerprint that turns unknown keys away.

Documents are stored in ascending key order. A null text counts as empty, a
null key sorts first and is reached by scanning only, and rows that share a
key all stay, next to each other. Other columns are not read.
"""

from __future__ import annotations

import io
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, open_store, read_table, run_folder
from lifelog.llm.perfect_hash import PerfectHash, fingerprints
from lifelog.llm.tokenise import chunk_encoder, tokenizer_json

SHARD = "shard string, documents long, ids long, first_key long"
ENTRY = "doc_id long, start long, n_tokens long, ids_crc32 long"
#: Ids read from a payload at a time.
READ_IDS = 4_000_000


def build_index(keys: pd.Series, counts: list[int], width: int) -> bytes:
    """Index of one shard; ``keys`` ascend, nulls first, as the payload does."""
    known = keys.notna().to_numpy()
    values = keys[known].astype("int64").to_numpy()
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    distinct = values[first]
    runs = np.diff(np.r_[first, len(values)])
    hashed = PerfectHash.build(distinct)
    place = hashed.numbers(distinct)
    table = np.zeros((3, len(distinct)), np.int64)
    table[:, place] = [fingerprints(distinct), first + (~known).sum(), runs]
    out = io.BytesIO()
    np.savez(out, width=width, levels=hashed.sizes, bits=np.packbits(hashed.bits), fingerprints=table[0].astype(np.uint32),
             documents=table[1], runs=table[2], offsets=np.cumsum([0, *counts]), keys=values, nulls=(~known).sum())
    return out.getvalue()


class Shard:
    """Keyed access to one shard."""

    def __init__(self, folder: str, name: str):
        self.store, self.path = open_store(folder)
        self.path += f"/{name}"
        with self.store.open_input_file(f"{self.path}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.width, self.keys, self.nulls = int(index["width"]), index["keys"], int(index["nulls"])
        self.offsets, self.documents, self.runs, self.marks = (index[k] for k in ("offsets", "documents", "runs", "fingerprints"))
        sizes = index["levels"]
        self.hash = PerfectHash(sizes, np.unpackbits(index["bits"], count=int(sizes.sum())).astype(bool))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key (0 if absent)."""
        if not len(self.marks):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        number = self.hash.numbers(keys)
        known = (number >= 0) & (self.marks[number] == fingerprints(keys))
        return np.where(known, self.documents[number], 0), np.where(known, self.runs[number], 0)

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids of the documents from ``first`` up to ``last``, not included."""
        with self.store.open_input_file(f"{self.path}.ids") as file:
            file.seek(int(self.offsets[first]) * self.width)
            return np.frombuffer(file.read(int(self.offsets[last] - self.offsets[first]) * self.width), f"<u{self.width}")

    def get(self, key: int) -> list[np.ndarray]:
        """Ids of each document that has this key."""
        first, runs = self.find(np.array([key], np.int64))
        return [self.read(d, d + 1) for d in range(first[0], first[0] + runs[0])]


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int, spaces: str = "dropped",
                       shards: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into shards under ``folder``; returns their list.

    ``tokenizer`` is the JSON definition and ``end_id`` closes each document.
    Files are named by attempt and count only once their row is in the list, so
    a repeated task leaves at most an unlisted file.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    width = 2 if max([end_id, *json.loads(tokenizer)["model"]["vocab"].values()]) < 65536 else 4

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = chunk_encoder(definition.value, spaces), np.array([end_id], "<u4").tobytes()
        store, path = open_store(folder)
        name, keys, counts = f"shard-{os.urandom(8).hex()}", [], []
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch["doc_id"])
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4")
                    counts.append(len(ids))
                    out.write(ids.astype(f"<u{width}").tobytes())
        keys = pd.concat(keys, ignore_index=True) if keys else pd.Series([], dtype="int64")
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(build_index(keys, counts, width))
        if counts:
            first = keys.iloc[0]
            yield pd.DataFrame({"shard": [name], "documents": [len(counts)], "ids": [sum(counts)],
                                "first_key": pd.array([None if pd.isna(first) else int(first)], "Int64")})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return materialise(ordered.select(F.col("doc_id"), "text").mapInPandas(write, SHARD))


def read_token_shards(spark: SparkSession, folder: str, listed: DataFrame) -> DataFrame:
    """One row per stored document, found by its key and read from the payload.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian unsigned 32-bit integers. Only the shard list
    (a row per file) passes through the driver.
    """
    shards = sorted(listed.collect(), key=lambda s: (s.first_key is not None, s.first_key or 0))
    bases = np.cumsum([0, *(s.ids for s in shards)]).tolist()
    names = [s.shard for s in shards]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (n for batch in batches for n in batch["id"]):
            shard = Shard(folder, names[number])
            first, runs = shard.find(shard.keys)
            assert (runs > 0).all(), f"{names[number]}: its index misses stored keys"
            place = np.r_[np.arange(shard.nulls), first + np.arange(len(first)) - np.searchsorted(shard.keys, shard.keys)]
            keys = pd.array([None] * shard.nulls + shard.keys.tolist(), "Int64")
            last = 0
            while last < len(place):
                begin, last = last, max(last + 1, int(np.searchsorted(shard.offsets, shard.offsets[last] + READ_IDS)) - 1)
                ids = shard.read(begin, last).astype("<u4")
                at = place[begin:last]
                lengths = shard.offsets[at + 1] - shard.offsets[at]
                starts = shard.offsets[at] - shard.offsets[begin]
                yield pd.DataFrame({"doc_id": keys[begin:last], "start": bases[number] + shard.offsets[at], "n_tokens": lengths,
                                    "ids_crc32": [zlib.crc32(ids[s:s + n]) for s, n in zip(starts, lengths)]})

    if not names:
        return spark.createDataFrame([], ENTRY)
    return spark.range(0, len(names), 1, len(names)).mapInPandas(read, ENTRY)


def token_file_entries(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id shards and list them as read back."""
    folder = run_folder(spark, "token-ids")
    listed = write_token_shards(read_table(spark, root, "documents"), folder, tokenizer_json("word_bpe_49k.json"), end_id=2)
    return read_token_shards(spark, folder, listed)
