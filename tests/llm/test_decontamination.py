import random
import re
import time
from collections import Counter

from lifelog.llm import decontamination


def similarity(a, b):
    a, b = (Counter(zip(*(w[i:] for i in range(5)))) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_passages_match_a_search_of_all_windows(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["été", "über"]
    words = lambda n: rng.choices(vocabulary, k=n)
    items = {i: words(rng.randint(15, 60)) for i in range(25)} | {90: words(4), 91: []}
    items[25] = (items[0][:5] * 9)[:40]  # repeats itself, so weights matter
    docs = {}
    for i in range(150):
        passage = list(items[rng.choice(range(26))])
        for _ in range(rng.choice([0, 0, 0, 1, 2, 6])):
            passage[rng.randrange(len(passage))] = "changed"
        docs[i] = words(rng.randint(0, 200)) + passage * (i % 3 > 0) + words(rng.randint(0, 50))
    for i, item in items.items():  # documents that start, end or wholly lie inside an item
        if i % 6 == 0 and len(item) > 14:
            docs |= {1000 + i: item[1:] + words(30), 2000 + i: words(30) + item[:-1], 3000 + i: item[:7] + item[8:], 4000 + i: item[1:-1], 5000 + i: item[len(item) // 2:] + words(9)}
    docs |= {7000: items[90], 7001: items[90][:3], 7002: [*items[90], "more"]}  # a short item counts as a whole text
    frame = spark.createDataFrame([(i, ", ".join(w).upper() + ".\n", "clash") for i, w in docs.items()] + [(500, None, ""), (501, "", ""), (None, " ".join(items[1]), ""), (None, " ".join(items[1]), "")],
                                  "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(92, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_passages(frame, benchmark).collect()}
    assert found.pop((None, 1)) == 1
    expected = {}
    for d, text in docs.items():
        text = re.findall(r"\w+", " ".join(text))
        for i, item in items.items():
            best = max((similarity(text[max(0, s):s + len(item)], item) for s in range(-len(item), len(text))), default=0) if len(item) > 4 else float(text == item != [])
            if best >= 0.8:
                expected[d, i] = best
    assert found == expected and len(found) > 50
    assert decontamination.find_passages(frame.limit(0), benchmark).count() == 0
    assert decontamination.find_passages(frame, benchmark.limit(0)).count() == 0


def test_long_items_and_repetitive_texts(spark):
    """Far from quadratic: a 5,000-word item, and texts that repeat an item's words for pages."""
    rng = random.Random(4)
    long = [f"w{rng.randrange(9999)}" for _ in range(5000)]
    edited = [w if i % 100 else "edited" for i, w in enumerate(long)]
    refrain = [f"r{i}" for i in range(7)]
    items = {1: long, 2: refrain * 6, 3: refrain + long[:20]}
    docs = {1: long, 2: ["x"] * 50 + edited + ["y"], 3: long[300:], 4: refrain * 3000, 5: long[:1000]}
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items))]
    started = time.time()
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_passages(*frames).collect()}
    assert time.time() - started < 100
    assert set(found) == {(1, 1), (2, 1), (3, 1), (4, 2)}
    assert all(abs(found[d, i] - similarity(docs[d][50:-1] if d == 2 else docs[d][:42] if d == 4 else docs[d], items[i])) < 1e-9 for d, i in found)
