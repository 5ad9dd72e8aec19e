"""Find benchmark passages in documents by SimHash windows.

Where a document shares five-word shingles with a benchmark item, a window as long as
the item is laid so that the shared shingles fall in place: one window for each offset
between the two texts, however many shingles agree on it. Where a window reaches past
either end of the document, it is clipped, and others are laid that start or end
where a run of shared shingles does. Windows and items get SimHash fingerprints. An index
on blocks of four bits finds every item within ``RADIUS`` bits of a window (of 16 blocks
one must agree), and the exact weighted similarity of their shingle multisets decides.

A window that shares no shingle can't reach the similarity, nor can one clipped to less
than that share of the item, so none is lost by not looking at them. The work grows
with the length of texts and items, not with its square. A shingle that an item repeats counts
in its first and last place.

Words are runs of letters and digits in lower case. A text of fewer than five words is one
shingle, so such items are found where they are a document's whole text. Null and empty texts
hold none. Rows that repeat a document give the same finding once. All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, read_table

SHINGLE, SIMILARITY = 5, 0.8
BLOCKS = 16
RADIUS = BLOCKS - 1
#: Bytes, for each shingle of the benchmark and at most in all, of the filter that passes over other shingles.
BYTES_A_SHINGLE, MOST_BYTES = 32, 1 << 22
#: Shingles of benchmark items up to which their table is sent to all executors.
BROADCAST_SHINGLES = 1_000_000


def within(value: Column, function) -> Column:
    """``function(value)`` with ``value`` computed once, also where a lambda uses it."""
    return F.transform(F.array(value), function)[0]


def shingles(text: str) -> Column:
    """Hashes of all five-word shingles of a text, in order; of fewer words, one of them all."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE)))
    return within(words, lambda w: F.when(F.size(w) >= SHINGLE, hashed(w)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: str) -> Column:
    """Fingerprint of a shingle multiset: each bit as in more than half of the hashes."""
    ones = lambda bit: F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
    value = lambda bit: F.when(2 * ones(bit) > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit)).otherwise(F.lit(0).cast("long"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda all_, bit: all_.bitwiseOR(value(bit)))


def blocks(print_: str) -> Column:
    """(number, value) of each four-bit block of a fingerprint."""
    width = 64 // BLOCKS
    cut = lambda n: F.shiftrightunsigned(print_, n * width).bitwiseAND((1 << width) - 1)
    return F.array(*(F.struct(F.lit(n).alias("number"), cut(n).alias("value")) for n in range(BLOCKS)))


def weighted_similarity(left: str, right: str) -> Column:
    """Shared shingles over all shingles, each counted as often as it occurs.

    Both lists are sorted as one. On the way through it, each shingle on the right
    takes up an equal one from the left, if any remains.
    """
    side = lambda of, right_: F.transform(of, lambda h: F.struct(h.alias("hash"), F.lit(right_).alias("right")))

    def step(state: Column, e: Column) -> Column:
        left_over = F.when(e["hash"] == state["hash"], state["left"]).otherwise(0)
        taken = F.when(e["right"] & (left_over > 0), 1).otherwise(0)
        return F.struct(e["hash"].alias("hash"), (left_over + F.when(e["right"], -taken).otherwise(1)).alias("left"), (state["shared"] + taken).alias("shared"))

    start = F.struct(F.lit(0).cast("long").alias("hash"), F.lit(0).alias("left"), F.lit(0).alias("shared"))
    shared = F.aggregate(F.sort_array(F.concat(side(left, False), side(right, True))), start, step)["shared"]
    return within(shared, lambda n: n / (F.size(left) + F.size(right) - n))


def shingle_filter(terms: DataFrame) -> Callable[[Column], Column]:
    """A test for hashes that passes all of ``terms`` and few others.

    Each hash sets two bits. They come through the driver, seven to a byte so that each
    byte reads as a character; their number is bounded.
    """
    size = min(MOST_BYTES, BYTES_A_SHINGLE * (terms.count() + 1))
    places = lambda h: [F.pmod(part, F.lit(7 * size)).cast("int") for part in (h, F.shiftright(h, 24))]
    used = terms.select(F.explode(F.array(*places(F.col("hash")))).alias("place")).distinct().groupBy(F.expr("place div 7").alias("byte")).agg(F.sum(F.pow(F.lit(2), F.col("place") % 7)).cast("int").alias("bits"))
    table = bytearray(size)
    for row in used.collect():
        table[row.byte] = row.bits

    def is_set(at: Column) -> Column:
        byte = F.substring(F.lit(table), F.floor(at / 7).cast("int") + 1, F.lit(1)).cast("string")
        return F.getbit(F.ascii(byte), at % 7) == 1

    return lambda hash_: reduce(Column.__and__, map(is_set, places(hash_)))


def window_places(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """(row, length, first, size) of the windows to look at, given shingles that rows share with items.

    ``length`` is the item's, ``size`` what the document's ends leave of it. Nothing
    wider than a few numbers goes through these steps.
    """
    known = F.broadcast(terms) if terms.count() <= BROADCAST_SHINGLES else terms
    placed = hits.join(known, "hash").select("row", "total", "length", "at", (F.col("at") - F.col("offset")).alias("start"))
    run = Window.partitionBy("row", "length", "start").orderBy("at")
    apart = lambda neighbour: F.coalesce(F.abs(neighbour - F.col("at")) > 1, F.lit(True))
    placed = placed.withColumns({"begins": apart(F.lag("at").over(run)), "ends": apart(F.lead("at").over(run))}).where("begins OR ends")
    clipped = (F.when(F.col("begins") & (F.col("at") + F.col("length") > F.col("total")), F.col("at")),
               F.when(F.col("ends") & (F.col("at") + 1 < F.col("length")), F.col("at") + 1 - F.col("length")))
    starts = placed.select("row", "total", "length", F.explode(F.array_compact(F.array("start", *clipped))).alias("start")).distinct()
    first, last = F.greatest(F.lit(0), "start"), F.least(F.col("start") + F.col("length"), "total")
    return starts.select("row", "length", first.alias("first"), (last - first).alias("size")).where(F.col("size") / F.col("length") >= SIMILARITY)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text); ``benchmark``: item_id, text.

    One row per document and item, for the most similar window: its first
    shingle and length, the fingerprints' distance and the similarity.
    """
    items = benchmark.select("item_id", shingles("text").alias("item")).where("size(item) > 0").distinct()
    items = materialise(items.withColumn("item_print", simhash("item")))
    places = items.select("item_id", F.size("item").alias("length"), F.posexplode("item").alias("offset", "hash")).groupBy("item_id", "length", "hash")
    ends = places.agg(F.explode(F.array_distinct(F.array(F.min("offset"), F.max("offset")))).alias("offset"))
    terms = materialise(ends.select("length", "offset", "hash").distinct())
    passes = shingle_filter(terms.select("hash").distinct())

    shared = F.filter(F.transform("all", lambda h, i: F.when(passes(h), F.struct(h.alias("hash"), i.alias("at")))), lambda s: s.isNotNull())
    texts = docs.select("doc_id", shingles("text").alias("all")).withColumn("shared", shared).where("size(shared) > 0")
    texts = materialise(texts.withColumn("row", F.monotonically_increasing_id()))
    windows = window_places(texts.select("row", F.size("all").alias("total"), F.inline("shared")), terms)
    windows = windows.join(texts.select("row", "doc_id", "all"), "row").withColumn("window", F.slice("all", F.col("first") + 1, F.col("size")))

    marked = windows.withColumn("print", simhash("window")).withColumn("block", F.explode(blocks("print")))
    index = items.select("item_id", "item", "item_print", F.size("item").alias("length"), F.explode(blocks("item_print")).alias("block"))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    close = marked.join(index, ["length", "block"]).withColumn("distance", distance).where(F.col("distance") <= RADIUS)
    found = close.withColumn("similarity", weighted_similarity("window", "item")).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by(F.struct(F.col("first").alias("start"), F.col("size").alias("length"), "distance", "similarity"), F.struct("similarity", -F.col("first")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
