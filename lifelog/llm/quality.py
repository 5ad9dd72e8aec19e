"""Quality rules whose cutoffs carry a guarantee against rejecting good texts.

Each text gets a few counts. Labelled documents then choose the cutoffs of each
language, which are tightened in a fixed order from the loosest to the
strictest for as long as they are safe together: an exact binomial test must
show that at most ``RISK`` of the language's good documents fall beyond any of
them. As the first failure ends the search, the error level is shared only
among languages, not among tests. A language with too few labels to prove
anything gets no cutoff.

Null and blank texts have no words and fail the base rule. A null language is
a stratum of its own. Repeated rows each get their result.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lifelog.llm.common import materialise, read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 8
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
#: Measures, all higher for worse texts, with the cutoffs that are tried.
MEASURES = {
    "symbol_share": ("n_symbols / nullif(word_chars, 0)", (0.02, 0.05, 0.1, 0.15, 0.2, 0.3)),
    "repeated_line_share": ("n_dup_lines / nullif(n_lines, 0)", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_word_share": ("n_repeat_words / nullif(n_words, 0)", (0.05, 0.1, 0.15, 0.2, 0.25)),
    "mean_word_length": ("word_chars / nullif(n_words, 0)", (7.0, 8.0, 9.0, 10.0, 12.0, 15.0)),
}
#: Good documents of a language that its rules together may reject, and the
#: chance that any of these promises fails.
RISK, ERROR = 0.02, 0.05


def repeated_words(words: list[str]) -> int:
    """Words inside ``WINDOW``-word windows that occur at least twice."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    if len(words) <= WINDOW or len(numbers) == len(words):
        return 0
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    step = 1
    while step < WINDOW:  # number the pairs of windows: 1, 2, 4, then 8 words
        codes = np.unique(codes[:-step] * (codes.max() + 1) + codes[step:], return_inverse=True)[1]
        step *= 2
    again = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:len(again)] += again
    edges[WINDOW:WINDOW + len(again)] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words), len(lines))


def quality_counts(text: str | Column) -> Column:
    """The counts of each text, as a struct."""
    names = [c.split()[0] for c in COUNTS.split(", ")]
    return F.pandas_udf(lambda texts: pd.DataFrame([text_counts(t or "") for t in texts], columns=names), COUNTS)(text)


def is_safe(rejected: int, good: int, risk: float, error: float) -> bool:
    """Whether the exact upper bound on the rejected share is at most ``risk``.

    That is so where as few as ``rejected`` of ``good`` documents would be seen
    with probability at most ``error``, were the true share ``risk``.
    """
    if good == 0 or rejected >= risk * good:
        return False
    ways = lambda k: math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
    return sum(math.exp(ways(k) + k * math.log(risk) + (good - k) * math.log1p(-risk)) for k in range(rejected + 1)) <= error


def tighten(groups: list[Row], risk: float, error: float) -> list[float | None]:
    """The strictest cutoffs of one stratum that are safe together (None: no cutoff).

    ``groups`` count good and bad documents by the number of cutoffs they exceed
    in each measure. Steps that catch no further bad document are passed over;
    good documents have no say in that, so the order stays fixed for their test.
    """
    cuts = {name: cuts for name, (_, cuts) in MEASURES.items()}
    beyond = lambda chosen, kind: sum(g[kind] for g in groups if any(g[name] > at for name, at in chosen.items()))
    chosen, good = {}, sum(g["good"] for g in groups)
    for back in range(1, max(map(len, cuts.values())) + 1):
        for name in (n for n in cuts if back <= len(cuts[n])):
            tighter = chosen | {name: len(cuts[name]) - back}
            if beyond(tighter, "bad") == beyond(chosen, "bad"):
                continue
            if not is_safe(beyond(tighter, "good"), good, risk, error):
                return [cuts[n][chosen[n]] if n in chosen else None for n in cuts]
            chosen = tighter
    return [cuts[n][chosen[n]] if n in chosen else None for n in cuts]


def safe_cutoffs(labelled: DataFrame, stratum: Column, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The strictest cutoffs of each stratum that are safe together (null: none).

    ``labelled`` has the counts and ``quality`` (1 good, 0 bad). Some counts per
    stratum come to the driver, so strata must be few, as languages are.
    """
    exceeded = [sum((F.coalesce(F.expr(measure) > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0)).alias(name) for name, (measure, cuts) in MEASURES.items()]
    counts = labelled.groupBy(stratum.alias("stratum"), *exceeded).agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
    strata = defaultdict(list)
    for row in counts.collect():
        strata[row["stratum"]].append(row)
    found = [(name, *tighten(groups, risk, error / len(strata))) for name, groups in strata.items()]
    return labelled.sparkSession.createDataFrame(found, "stratum string, " + ", ".join(f"{name}_cut double" for name in MEASURES))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict of each row of ``docs`` (doc_id, text, lang); ``labels``: doc_id, quality."""
    stratum = F.coalesce("lang", F.lit(""))
    counted = materialise(docs.select("doc_id", stratum.alias("stratum"), F.xxhash64("text").alias("text_key"), quality_counts("text").alias("c"))
                          .select("doc_id", "stratum", "text_key", "c.*"))
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # What fails the base rule is rejected whatever the cutoffs, so it has no say in them.
    # Copies of a text are one piece of evidence, a good one if any label says so.
    evidence = counted.where(~failed).join(known, "doc_id").drop("doc_id")
    evidence = evidence.groupBy(*(c for c in evidence.columns if c != "quality")).agg(F.max("quality").alias("quality"))
    cutoffs = safe_cutoffs(evidence, F.col("stratum"))
    beyond = [F.coalesce(F.expr(measure) > F.col(f"{name}_cut"), F.lit(False)) for name, (measure, _) in MEASURES.items()]
    reasons = F.array_compact(F.array(*(F.when(b, F.lit(name)) for b, name in zip(beyond, MEASURES))))
    # One row per language: small enough to send to every executor.
    judged = counted.join(F.broadcast(cutoffs), "stratum", "left").withColumns({"base_failed": failed, "beyond": reasons})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("beyond") == 0)).drop("stratum", "text_key", *(f"{n}_cut" for n in MEASURES))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document, with the rules it broke."""
    judged = judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "beyond")
