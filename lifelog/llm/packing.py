"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents and gaps are both kept sorted by size, and matched in rounds from
the longest document down: each takes the smallest gap that still holds it,
documents that want the same gaps are served by rank, and the gaps shrink
before the next round. Sizes are whole numbers up to the sequence length, so a
sorted list is a count per size. The rounds work on those counts, whose number
does not grow with the corpus, and hand out ranges of ranks; Spark ranks
the documents of each size and looks their places up, all in parallel.

A null text counts as empty and still gets its end id. Repeated rows are
packed as often as they occur. Columns other than doc_id and text are not read.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, read_table
from lifelog.llm.tokenise import chunk_encoder, tokenizer_json

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, spaces: str = "kept") -> DataFrame:
    """Pieces of every document, with their place among those of equal length in their task."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = chunk_encoder(definition.value, spaces), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = encoder.encode(text) + end
                total, start = len(ids) // 4, 0
                for piece, stop in enumerate(range((total - 1) % capacity + 1, total + 1, capacity)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start = stop
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])
            yield out.astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, PIECE)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Match sizes with gaps; rows of (length, first rank, first sequence, offset), sorted.

    A row places documents of one length, from its first rank up to the next
    row's, in consecutive sequences at one offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> (first sequence, how many)
    sizes: list[int] = []  # gaps in use, ascending
    opened, placed = 0, []

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length  # the gap that was just narrowed is again the smallest that fits
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            if full:
                for row in range(each):
                    placed.append((length, rank, first, capacity - gap + row * length))
                    rank += full
            for row in range(rest):
                placed.append((length, rank, first + full, capacity - gap + row * length))
                rank += 1
            left -= full * each + rest
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
    return np.array(sorted(placed), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece its sequence and its offset there; ``pieces`` must be materialised."""
    by_part = materialise(pieces.groupBy("length", "part").agg(F.count("*").alias("many")))
    counts = {r.length: r.many for r in by_part.groupBy("length").agg(F.sum("many").alias("many")).collect()}
    plan = best_fit(counts, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank = (batch["before"] + batch["place"]).to_numpy()
            row = plan[np.searchsorted(keys, batch["length"].to_numpy() << 44 | rank, "right") - 1]
            batch["sequence_id"], batch["offset"] = row[:, 2] + rank - row[:, 1], row[:, 3]
            batch["doc_id"] = batch["doc_id"].astype("Int64")
            yield batch[[name.split()[0] for name in PACKED.split(", ")]]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    return pieces.join(offsets, ["length", "part"]).mapInPandas(assign, PACKED)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    docs = read_table(spark, root, "documents")
    return pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=2048)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), cut what is too long and pack the pieces."""
    return pack_pieces(materialise(cut_pieces(docs, tokenizer, end_id, capacity)), capacity)
