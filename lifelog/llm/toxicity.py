"""Find toxic passages and score whole documents for toxicity.

Labelled documents give every word its log-odds of standing in a toxic text.
The estimate of a word starts from that of its first five letters, theirs from
the first four, and so on up to the overall rate, as Dirichlet (here Beta)
priors; unknown inflections of a known stem thus still count. A linear scan
finds all maximal-scoring runs of words in a text. How strong a run clean texts
reach by chance follows an extreme-value distribution that shifts with length;
a document's evidence adds up how far its runs exceed that.

Null and empty texts have no evidence. Without labels of both kinds every text
scores 0. Rows are scored one by one, so repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from lifelog.llm.common import materialise, read_table

WORDS = re.compile(r"[^\W\d_]+").findall
STEMS = (5, 4, 3)
#: Documents seen that a prior counts for, and what each word costs a run.
PRIOR, COST = 10.0, 1.0
#: Labelled documents used at most, and looked-up words that a process remembers.
SAMPLE, REMEMBERED = 20_000, 400_000
#: Runs below this score are no passages.
LEAST = 1.0


def features(word: str) -> list[str]:
    """The word and its stems, longest first; ``*`` marks a stem."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def runs(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (start, end, score), in linear time."""
    after = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last run with less before it
    for i in np.flatnonzero(scores > 0).tolist():
        start, high = i, float(after[i])
        low, back = high - float(scores[i]), len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= low:
                back = found[back][4]
            if back < 0 or found[back][3] >= high:
                found.append((start, i + 1, low, high, back))
                break
            start, _, low, _, earlier = found[back]
            del found[back:]
            back = earlier
    return [(start, end, high - low) for start, end, low, high, _ in found]


def feature_key(feature: str) -> int:
    return int.from_bytes(xxh64_digest(feature.encode()), "big", signed=True)


class WordScores(dict):
    """Log-odds of words; those not seen in training follow their longest known stem.

    All that was learned is in two arrays, the sorted keys of words and stems and
    their scores; the dictionary only remembers words that were looked up.
    """

    def __init__(self, learned: np.ndarray = np.zeros(0, np.int64), scores: np.ndarray = np.zeros(0)):
        super().__init__()
        self.learned, self.scores = learned, scores

    def __missing__(self, word: str) -> float:
        score = -COST
        for key in map(feature_key, features(word)):
            at = int(self.learned.searchsorted(key))
            if at < len(self.learned) and self.learned[at] == key:
                score = float(self.scores[at])
                break
        if len(self) < REMEMBERED:
            self[word] = score
        return score


@dataclass
class ToxicityModel:
    scores: WordScores = field(default_factory=WordScores)
    centre: float = 0.0  # of the best run in clean texts, less ``scale`` times the log of their length
    scale: float = 1.0
    cutoff: float = math.inf  # evidence at which a text is as likely toxic as not

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the runs of toxic words."""
        words = WORDS(text.lower())
        scores = np.fromiter(map(self.scores.__getitem__, words), float, len(words))
        return len(words), [r for r in runs(scores) if r[2] >= LEAST]

    def evidence(self, words: int, strengths: list[float]) -> float:
        """Sum over runs of minus the log of how many as strong a clean text of this length has."""
        expected = self.centre + self.scale * math.log(max(words, 1))
        return sum(max(0.0, (s - expected) / self.scale) for s in strengths)

    def score(self, text: str) -> float:
        words, found = self.passages(text)
        distance = self.cutoff - self.evidence(words, [r[2] for r in found])
        return 1 / (1 + math.exp(min(distance, 700.0)))


def log_odds(key: np.ndarray, stem: np.ndarray, yes: np.ndarray, no: np.ndarray, toxic: int, clean: int) -> WordScores:
    """Smoothed log-odds of each feature from the toxic and clean documents that have it.

    ``stem`` is the key of the next shorter stem, or the feature's own if it has none.
    A stem is in every document that its words are in, so it is always among the keys.
    """
    order = np.argsort(key)
    key, stem, yes, no = (a[order] for a in (key, stem, yes, no))
    base, at = (toxic + 1) / (toxic + clean + 2), np.searchsorted(key, stem)
    prior = np.full(len(key), base)
    for _ in STEMS:  # each time the priors of the next longer features come right
        besides = yes[at] - yes, no[at] - no  # what the stem has seen besides this feature
        prior = np.where(stem == key, base, (besides[0] + PRIOR * prior[at]) / (sum(besides) + PRIOR))
    rate = (yes + PRIOR * prior) / (yes + no + PRIOR)
    return WordScores(key, np.log(rate / (1 - rate)) - math.log(base / (1 - base)) - COST)


def count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            seen[toxic].update({f for w in set(WORDS(text.lower())) for f in features(w)})
        names = list(seen[0] | seen[1])
        stems = [next(iter(features(f.rstrip("*"))[1:]), f) for f in names]
        yield pd.DataFrame({"key": [*map(feature_key, names)], "stem": [*map(feature_key, stems)], "yes": [seen[1][f] for f in names], "no": [seen[0][f] for f in names]})


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) of ``docs`` (doc_id, text).

    At most ``sample`` labelled documents are used, drawn by a hash of their id;
    three quarters give the word scores and the rest the calibration.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``sample`` ids and labels
    texts = materialise(texts.select(F.coalesce("text", F.lit("")).alias("text"), "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("held")))
    sizes = {r.toxic: r.many for r in texts.where("not held").groupBy("toxic").agg(F.count("*").alias("many")).collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    counted = texts.where("not held").mapInPandas(count_features, "key long, stem long, yes long, no long")
    counted = counted.groupBy("key", "stem").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).where("yes + no > 1")
    columns = [c.to_numpy() for c in counted.select("key", "stem", "yes", "no").toArrow().columns]
    model = ToxicityModel(log_odds(*columns, sizes[1], sizes[0]))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.passages(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": [n for n, _ in found], "strengths": [[r[2] for r in rs] for _, rs in found]})

    calibrate(model, texts.where("held").mapInPandas(measure, "toxic int, words long, strengths array<double>").collect())
    return model


def calibrate(model: ToxicityModel, held: list) -> None:
    """Fit the extreme-value distribution to clean texts, then choose the cutoff."""
    best = np.array([(max(r.strengths, default=0.0), math.log(max(r.words, 1))) for r in held if not r.toxic]).reshape(-1, 2)
    if len(best) > 1:
        for _ in range(20):  # by moments; the shift with length depends on the scale itself
            rest = best[:, 0] - model.scale * best[:, 1]
            model.scale = max(0.25, float(rest.std()) * math.sqrt(6) / math.pi)
        model.centre = float((best[:, 0] - model.scale * best[:, 1]).mean()) - 0.5772 * model.scale
    scored = sorted((model.evidence(r.words, r.strengths), r.toxic) for r in held)
    wrong = sum(toxic == 0 for _, toxic in scored)  # if every text were called toxic
    choices = [(wrong, 0.0)]
    for (low, toxic), (high, _) in zip(scored, [*scored[1:], (scored[-1][0] + 2, 0)] if scored else []):
        wrong += 1 if toxic else -1
        if high > low:
            choices.append((wrong, (low + high) / 2))
    fewest = min(choices)[0]
    model.cutoff = max(1.0, float(np.median([c for w, c in choices if w == fewest])))


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """Score of each text from 0 to 1; from 0.5 on it is judged toxic."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    return F.pandas_udf(lambda texts: texts.map(lambda t: shared.value.score(t or "")).astype(float), "double")(text)


def toxic_passages(model: ToxicityModel, text: str | Column) -> Column:
    """The toxic runs of each text: first word, word after the last, strength."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    found = lambda t: [dict(zip(("start", "end", "strength"), r)) for r in shared.value.passages(t or "")[1]]
    return F.pandas_udf(lambda texts: texts.map(found), "array<struct<start:int,end:int,strength:double>>")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
