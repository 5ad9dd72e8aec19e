"""Merkle manifests: prove that a row belongs to a dataset, and notice any change to it.

Rows are the leaves of one tree per group, and the trees' roots are the leaves of
one tree above them. Up to ``FAN`` neighbours share a parent, the SHA-256 of their
digests in order, written as hexadecimal text. A tree of one leaf is that leaf.

A block is ``BLOCK`` neighbours, aligned, so that it holds whole families of
several levels. Each of its levels is one string of digests of fixed width:
substrings of a family's width hash to the parents, and what flanks a node in
its family is that node's share of the proof. The blocks' roots are the nodes of the
next, much smaller table. So every table is dealt by block, whatever the size
of a group, and no task holds more than one block.

Leaves of a group are ordered by the given columns, nulls first, then by digest;
the groups by their UTF-8 bytes, a null group first. Repeated rows are leaves of
their own. An empty table has no rows, thus no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, run_folder

FAN = 8
#: Levels that a block climbs, and the leaves that it holds.
LEVELS = 3
BLOCK = FAN ** LEVELS
#: Characters of a digest, and of a family of digests.
WIDTH = 64
FAMILY = FAN * WIDTH
PATH = "array<struct<left:binary,right:binary>>"


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to the shared folder; their size is known when they are read."""
    path = run_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place in their tree (``pos``, from 0) and the tree's size (``total``).

    The rows are range-sorted, so a tree of any size spans many tasks. Each
    task's runs are counted, and the runs before it give the shift to its row numbers.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.withColumn("row", F.monotonically_increasing_id()), "merkle-rows")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    found = rows.join(stored(runs, "merkle-runs"), ["tree", "part"])
    return found.select("tree", (F.col("row") + F.col("shift")).alias("pos"), "total", "node", "item")


def parents(level: Column) -> Column:
    """The level above: the digest of every family's substring."""
    starts = F.sequence(F.lit(1), F.octet_length(level), F.lit(FAMILY))
    return F.array_join(F.transform(starts, lambda at: digest(F.substr(level, at, F.lit(FAMILY)))), "").cast("binary")


def with_levels(nodes: DataFrame) -> DataFrame:
    """One row per block: its items in order, its levels as strings of digests, and its root."""
    members = F.sort_array(F.collect_list(F.struct("pos", "node", "item")))
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("pos") / BLOCK).alias("block")).agg(members.alias("members"))
    leaves = F.array_join(F.transform("members", lambda m: m["node"]), "")
    blocks = blocks.select("tree", "block", "total", F.transform("members", lambda m: m["item"]).alias("items"),
                           leaves.cast("binary").alias("level0"))
    for k in range(LEVELS):
        # A lone node is a root, unless other blocks hold more of its tree.
        unfinished = (F.col("total") > BLOCK) | (F.octet_length(f"level{k}") > WIDTH)
        blocks = blocks.withColumn(f"level{k + 1}", F.when(unfinished, parents(F.col(f"level{k}"))))
    root = F.coalesce(*[F.col(f"level{k}") for k in reversed(range(LEVELS + 1))]).cast("string")
    return blocks.withColumn("root", root)


def siblings(at: Column, k: int) -> Column:
    """What flanks the ancestor, on level ``k``, of a block's node number ``at``; null above the root."""
    number = F.floor(at / FAN ** k).cast("int")
    inside = (number % FAN) * WIDTH
    family = F.substr(F.col(f"level{k}"), number * WIDTH - inside + 1, F.lit(FAMILY))
    flanks = F.struct(F.substr(family, F.lit(1), inside).alias("left"),
                      F.substr(family, inside + WIDTH + 1, F.lit(FAMILY)).alias("right"))
    return F.when(F.col(f"level{k + 1}").isNotNull(), flanks)


def climb(nodes: DataFrame, forest: bool) -> DataFrame:
    """(item, node, path, roots) of each node: its siblings up to the last root, and the roots passed.

    With ``forest`` the trees' roots are joined in one more tree above them.
    """
    blocks = stored(with_levels(nodes), "merkle-blocks")
    name = F.struct("tree", "block").alias("item")
    one_block_each = blocks.where(F.col("total") > BLOCK).isEmpty()
    if not one_block_each:
        size = F.ceil(F.col("total") / BLOCK).alias("total")
        above = climb(blocks.select("tree", F.col("block").alias("pos"), size, F.col("root").alias("node"), name), forest)
    elif forest:
        roots = materialise(blocks.select(F.lit("").alias("tree"), F.col("root").alias("node"), name))
        above = climb(placed(roots, ["item"]), forest=False)
    if one_block_each and not forest:
        blocks = blocks.withColumns({"upper": F.array().cast(PATH), "roots": F.array("root")})
    else:
        roots = F.concat(F.array("node"), "roots") if one_block_each else F.col("roots")
        above = stored(above.select("item.*", F.col("path").alias("upper"), roots.alias("roots")), "merkle-paths")
        blocks = blocks.join(above, ["tree", "block"])

    def member(item: Column, at: Column) -> Column:
        own = F.filter(F.array(*[siblings(at, k) for k in range(LEVELS)]), lambda step: step.isNotNull())
        node = F.substr(F.col("level0"), at * WIDTH + 1, F.lit(WIDTH)).cast("string")
        return F.struct(item.alias("item"), node.alias("node"), F.concat(own, "upper").alias("path"))

    return blocks.select(F.explode(F.transform("items", member)).alias("m"), "roots").select("m.*", "roots")


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with the root of their group, the root of all, and the path of siblings between.

    ``leaf`` names the column with each row's digest. Keep ``rows`` slim: keys
    and digests, not texts.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    item = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rows.columns if c not in (*order, leaf)])
    nodes = materialise(rows.select(tree, F.col(leaf).alias("node"), item.alias("item")))
    proven = climb(placed(nodes, [*(f"item.{c}" for c in order), "node"]), forest=True)
    columns = [F.col("node").alias(c) if c == leaf else F.col(f"item.{c}") for c in rows.columns]
    return proven.select(*columns, F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf and its path of siblings lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["left"], node.cast("binary"), step["right"])))


def path_digest(path: str | Column) -> Column:
    """Digest of all siblings on a path, from the leaf up, left to right."""
    joined = F.aggregate(path, F.lit(b""), lambda text, step: F.concat(text, step["left"], step["right"]))
    return digest(joined)
