"""Judge URLs by site rules and, where none fits, by two character models.

URLs that the rules accept or reject train one Markov model each, over a small
alphabet of letters, marks and one sign for all digits. The rules look at host
and path, the models at the whole URL with its query and fragment. A character's chance
mixes those after the two, one and no characters before it, in proportion to
what was seen. A URL's score is the mean log ratio of the two models, and the
cutoff is the one that best separates rule-judged URLs kept out of training.

The models need a number per three characters, 64,000 in all, whatever the
table's size; scoring is then a lookup inside each row. Counting, smoothing
and scoring are DataFrame expressions throughout.

A null URL, or one without ``://``, has an empty host and path and fits no rule;
a null or empty one scores zero. If the rules accept or reject nothing, the cutoff is zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, read_table

#: Site rules: host (with its subdomains), start of the path, verdict.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Signs of the models; ``^`` stands before a URL and ``~`` for any other character.
ALPHABET = "^~abcdefghijklmnopqrstuvwxyz0-./:@_%&=?#"
SIZE = 40
#: Weight of the shorter context, as a number of characters seen.
BACKING = 5.0
#: Share of rule-judged URLs kept for the cutoff, and steps of a score.
HELD_OUT, STEPS = 5, 200


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None)
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = F.concat(F.lit("."), host).endswith(f".{site}") & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(url: Column) -> Column:
    """Number of each character with the two before it, as an array."""
    text = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]+", "0"), f"[^{ALPHABET[2:].replace('-', '')}-]", "~")
    signs = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def numbered(signs: Column) -> Column:
        before = lambda i, n: F.when(i >= n, F.get(signs, i - n)).otherwise(0)
        return F.transform(signs, lambda c, i: before(i, 2) * SIZE**2 + before(i, 1) * SIZE + c)

    # Inside a transform of one element the signs are computed once, not for every character.
    return F.transform(F.array(signs), numbered)[0]


def log_ratios(spark: SparkSession, judged: DataFrame) -> DataFrame:
    """One row, ``model``: the log ratio of accepted to rejected for every gram.

    ``judged`` has ``grams`` and ``accepted`` (boolean).
    """
    seen = judged.select("accepted", F.explode("grams").alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    cells = spark.range(SIZE**3).withColumnRenamed("id", "gram").join(seen, "gram", "left").na.fill(0, ["yes", "no"])
    cells = cells.withColumns({"a": F.expr(f"gram div {SIZE**2}"), "b": F.expr(f"gram div {SIZE} % {SIZE}"), "c": F.expr(f"gram % {SIZE}")})
    logs = []
    for side in ("yes", "no"):
        count = lambda *of: F.sum(side).over(Window.partitionBy(*of))
        one = (count("c") + 1) / (F.sum(side).over(Window.partitionBy()) + SIZE)
        two = (count("b", "c") + BACKING * one) / (count("b") + BACKING)
        logs.append(F.log((F.col(side) + BACKING * two) / (count("a", "b") + BACKING)))
    ratios = cells.select(F.struct("gram", (logs[0] - logs[1]).alias("ratio")).alias("cell"))
    return ratios.agg(F.transform(F.array_sort(F.collect_list("cell")), lambda x: x["ratio"]).alias("model"))


def score(model: str, grams: str) -> Column:
    """Mean log ratio over a URL's characters; 0 if it has none."""
    total = F.aggregate(grams, F.lit(0.0), lambda sum_, g: sum_ + F.get(model, g.cast("int")))
    return F.coalesce(total / F.nullif(F.size(grams), F.lit(0)), F.lit(0.0))


def best_cutoff(scored: DataFrame) -> DataFrame:
    """One row, ``cutoff``: the score from which on URLs are best accepted."""
    steps = scored.groupBy(F.floor(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * STEPS).alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    upwards = Window.orderBy("step").rowsBetween(0, Window.unboundedFollowing)  # 4,001 steps at most
    share = lambda side: F.sum(side).over(upwards) / F.nullif(F.sum(side).over(Window.partitionBy()), F.lit(0))
    return steps.select("step", (share("yes") - share("no")).alias("gain")).agg(
        F.coalesce(F.max_by(F.col("step") / STEPS, F.when(F.col("gain") > 0, F.col("gain"))), F.lit(0.0)).alias("cutoff"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """host, path, rule, score and verdict of each row of ``pages`` (page_id, url)."""
    host, path = url_parts("url")
    split = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    split = split.withColumn("fit", rule_for(F.col("host"), F.col("path"), rules)).withColumn("grams", grams(F.col("url")))
    known = split.where("fit is not null").select("grams", (F.col("fit.verdict") == "allow").alias("accepted"), (F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0).alias("held"))
    model = materialise(log_ratios(pages.sparkSession, known.where("not held")))
    tested = known.where("held").withColumn("model", model.scalar()).select("accepted", score("model", "grams").alias("score"))
    cutoff = materialise(best_cutoff(tested))
    scored = split.withColumn("model", model.scalar()).withColumn("score", score("model", "grams"))
    judged = F.when(F.col("score") >= cutoff.scalar(), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", judged).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_table(spark, root, "pages"))
