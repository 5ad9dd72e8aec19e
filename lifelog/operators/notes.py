"""What owners write in their notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions import composed
from lifelog.operators import journal
from lifelog.operators.calendar import mood_groups

# A letter, then letters and marks; anything else separates words.
WORD = r"\p{L}[\p{L}\p{M}]*"


def words(text: Column) -> Column:
    """Lower-case words of a text in Unicode's composed form; none for null."""
    found = F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def word_moods(entries: DataFrame, moods: DataFrame, groups: DataFrame) -> DataFrame:
    """Per owner and word: the entries that hold it and their mean mood, beside the owner's mean.

    Words are counted once per entry, and per mood before moods get their values, so no text
    passes through a join. A null word stands for the entry itself.
    """
    known = moods.join(F.broadcast(groups.select(F.col("id").alias("mood_group_id"))), "mood_group_id", "left_semi")
    held = F.array_distinct(F.concat(words(F.col("note_title")), words(F.col("note")), F.array(F.lit(None).cast("string"))))
    counted = entries.select("owner_id", "mood", F.explode(held).alias("word")).groupBy("owner_id", "mood", "word").agg(F.count("*").alias("n"))
    rated = counted.join(known.select("owner_id", F.col("id").alias("mood"), "mood_value"), ["owner_id", "mood"])
    means = rated.groupBy("owner_id", "word").agg(F.sum("n").alias("entries"), (F.sum(F.col("n") * F.col("mood_value")) / F.sum(
        F.when(F.col("mood_value").isNotNull(), F.col("n")))).alias("avg_mood"))
    owner_avg = F.max(F.when(F.col("word").isNull(), F.col("avg_mood"))).over(Window.partitionBy("owner_id"))
    return means.withColumn("owner_avg", owner_avg).where(F.col("word").isNotNull()).select("owner_id", "word", "entries", "avg_mood", "owner_avg")


def note_words(spark: SparkSession, root: str) -> DataFrame:
    """Which words in an owner's notes go with better or worse moods, over all time."""
    return word_moods(journal.entries_table(spark, root), journal.moods_table(spark, root), mood_groups(spark))
