"""Prepare a text corpus: drop toxic texts, copies and benchmark leaks, mask secrets, pack.

``STAGES`` lists (name, function). Each function takes the session, the documents
its predecessor kept and the folder of the landed tables. All but the last
return the columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelog.llm import decontamination, packing, secrets, simhash, toxicity
from lifelog.llm.common import read_table, run_folder
from lifelog.llm.tokenise import tokenizer_json


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below 0.5 for toxicity."""
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity_score(model, "text") < 0.5)


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with a unique ``row_key``, stored so that every reading sees the same keys.

    Ids don't serve for that: they may be missing, or repeat with other texts.
    """
    path = run_folder(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")).write.parquet(path)
    return spark.read.parquet(path)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, if any has an id.

    Null texts and texts without words are copies of each other.
    """
    rows = with_row_keys(spark, docs)
    groups = simhash.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text"), shingle_words=4, distance=4)
    named = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "row.doc_id"), "row_key")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key"))
    kept = named.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no benchmark passage; null texts hold none."""
    rows = with_row_keys(spark, docs)
    leaks = decontamination.find_passages(rows.select(F.col("row_key").alias("doc_id"), "row.text"), read_table(spark, root, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; documents without any stay as they are, null texts too."""
    rows = docs.select(F.struct("*").alias("row"), secrets.mask_secrets("text").alias("masked"))
    size = F.when(F.col("masked") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.char_length("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.coalesce(size, "row.n_chars").cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is kept as Parquet for the next."""
    docs, folder = read_table(spark, root, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
