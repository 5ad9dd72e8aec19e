import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lifelog.llm import toxicity


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(-4, 4), max_size=14))
def test_runs_are_the_best_run_and_then_the_best_of_each_side(scores):
    def split(lo, hi):
        best = max(((sum(scores[i:j]), i - j, -i) for i in range(lo, hi) for j in range(i + 1, hi + 1)), default=(0, 0, 0))
        if best[0] <= 0:
            return 0
        i = -best[2]
        return best[0] + split(lo, i) + split(i - best[1], hi)

    found = toxicity.runs(np.array(scores, float))
    assert sum(s for *_, s in found) == split(0, len(scores))
    assert all(s == sum(scores[a:b]) > 0 for a, b, s in found)
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def made_up_documents(count, rng):
    """Texts of invented words; the toxic ones hold inflections of two invented stems."""
    clean = ["".join(rng.choices("abdeilmnorst", k=rng.randint(2, 7))) for _ in range(400)]
    for i in range(count):
        words = rng.choices(clean, k=rng.randint(5, 300))
        toxic = int(rng.random() < 0.2)
        for at in rng.sample(range(len(words)), min(len(words), rng.randint(2, 5))) if toxic else []:
            words[at] = rng.choice(["zugrak", "quopfel"]) + rng.choice(["", "en", "isch", "s", "ung", "".join(rng.choices("aeiou", k=3))])
        yield i, " ".join(words), toxic


def test_unseen_documents_are_told_apart(spark):
    rows = list(made_up_documents(1500, random.Random(5)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 1000] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    unseen = [((model.score(text) >= 0.5), toxic) for i, text, toxic in rows if i >= 1000]
    assert sum(a == b for a, b in unseen) >= 0.98 * len(unseen)
    text = "abda zugrakung rest"
    assert [text.split()[a:b] for a, b, _ in model.passages(text)[1]] == [["zugrakung"]]
    odd = spark.createDataFrame([(None, 1), ("", 1), (text, 2), (text, 2), ("rest " * 100_000, 3)], "text string, score int")
    scores = [r.s for r in odd.select(toxicity.toxicity_score(model, "text").alias("s")).collect()]
    assert scores[0] == scores[1] < 0.5 <= scores[2] == scores[3] and scores[4] < 0.5
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(text) < 1e-9


def test_rare_toxic_words_keep_their_score_among_many_others(spark):
    rng = random.Random(2)
    common = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=8)) for _ in range(45_000))
    rows = [(i, common if i < 16 else "zuq", int(i >= 16)) for i in range(24)]  # invented words
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert model.scores["zuq"] > model.scores["zzz"] > model.scores[common[:8]]  # toxic, unknown, clean
