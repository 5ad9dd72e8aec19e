"""Activity (tag) reports, per owner and across owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.functions import month_start, normalized_name
from lifelog.operators import journal
from lifelog.operators.views import AS_OF, DAYS, recent_current_entries


def tag_cooccurrence(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS) -> DataFrame:
    """Pairs of distinct tags listed together on a recent entry, counted per owner.

    Pairs are generated inside each entry's own tag list (a narrow step, no
    self-join), then counted with a map-side-combined aggregate.
    """
    entries = recent_current_entries(spark, root, as_of, days)
    tags = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col("tags"), F.array()),
                                                  lambda t: t.isNotNull() & (t != 0))))
    with_set = entries.select("owner_id", tags.alias("_set")).where(F.size("_set") >= 2)
    n = F.size("_set")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice(F.col("_set"), i + 1, n),
                              lambda b: F.struct(F.element_at(F.col("_set"), i).alias("tag_a"),
                                                 b.alias("tag_b")))))
    return (with_set.select("owner_id", F.explode(pairs).alias("_p"))
            .groupBy("owner_id", "_p.tag_a", "_p.tag_b").agg(F.count("*").alias("entries")))


def tag_usage_by_month(spark: SparkSession, root: str) -> DataFrame:
    """All-time uses of each tag per owner and month, with its name and group."""
    current = journal.snapshot(spark, root, "journal_entries")
    month = month_start(journal.entry_day()).alias("month")
    uses = (journal.entry_tags(current, month)
            .where((F.col("tag") != 0) & F.col("month").isNotNull())
            .groupBy("owner_id", "tag", "month").agg(F.count("*").alias("uses")))
    tags = journal.tags_table(spark, root).select(
        "owner_id", F.col("id").alias("tag"), F.col("name").alias("activity"), "id_tag_group")
    groups = journal.tag_groups_table(spark, root).select(
        "owner_id", F.col("id").alias("id_tag_group"), F.col("name").alias("tag_group"))
    return (uses.join(tags, ["owner_id", "tag"], "left")
            .join(groups, ["owner_id", "id_tag_group"], "left")
            .select("owner_id", "tag", "month", "activity", "tag_group", "uses"))


def _named_uses_by_owner(spark, root, current: DataFrame) -> DataFrame:
    """Uses per owner and normalised activity name, for tags that resolve to a name.

    Uses are counted per (owner, tag) before the name is looked up, so the
    name normalisation runs once per tag, not once per use.
    """
    per_tag = (journal.entry_tags(current).groupBy("owner_id", "tag")
               .agg(F.count("*").alias("uses")))
    tags = journal.tags_table(spark, root).where(F.col("name").isNotNull()).select(
        "owner_id", F.col("id").alias("tag"), "name")
    named = per_tag.join(tags, ["owner_id", "tag"])
    return (named.select("owner_id", normalized_name(F.col("name")).alias("activity"), "uses")
            .groupBy("owner_id", "activity").agg(F.sum("uses").alias("uses")))


def global_top_activities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most used activities across all owners, by normalised name."""
    by_owner = _named_uses_by_owner(spark, root, journal.snapshot(spark, root, "journal_entries"))
    overall = by_owner.groupBy("activity").agg(F.sum("uses").cast("long").alias("uses"),
                                               F.count("*").alias("owners"))
    top = overall.orderBy(F.desc("uses"), F.asc("activity")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("uses"), F.asc("activity")))
    return top.select(rank.cast("int").alias("rank"), "activity", "uses", "owners")


def approx_distinct_activities(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct normalised activity names per normalised tag group.

    HyperLogLog++ sketches merge map-side, so no set of names is ever held.
    """
    tags = journal.tags_table(spark, root).select("owner_id", "name", "id_tag_group")
    groups = journal.tag_groups_table(spark, root).select(
        "owner_id", F.col("id").alias("id_tag_group"), F.col("name").alias("_group"))
    named = tags.join(groups, ["owner_id", "id_tag_group"])
    return (named.select(normalized_name(F.col("_group")).alias("tag_group"),
                         normalized_name(F.col("name")).alias("_name"))
            .groupBy("tag_group")
            .agg(F.approx_count_distinct("_name", rsd).cast("long").alias("activities")))


def approx_top_activities(spark: SparkSession, root: str, as_of=AS_OF, days=DAYS,
                          share: float = 0.01) -> DataFrame:
    """Activities holding more than ``share`` of all recent uses across owners.

    Counts per name are exact (a map-side-combined aggregate over a small
    dimension); the total is a scalar subquery, so nothing is broadcast that
    grows with the data.
    """
    current = recent_current_entries(spark, root, as_of, days)
    overall = (_named_uses_by_owner(spark, root, current).groupBy("activity")
               .agg(F.sum("uses").cast("long").alias("uses")))
    total = overall.agg(F.sum("uses")).scalar()
    return overall.where(F.col("uses") > F.lit(share) * total).select("activity", "uses")
