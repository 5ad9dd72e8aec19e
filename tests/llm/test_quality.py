import re
from math import comb

from hypothesis import given, settings
from hypothesis import strategies as st

from lifelog.llm import quality


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 3))
def test_repeated_words_match_a_plain_count(words, times):
    words = (words * times)[:80]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality.repeated_words(words) == len(inside)


def test_counts_of_a_text():
    text = "a b# <c>\n\nsame line\n \t\nsame line\nsame line  "
    words = re.findall(r"[^ \t-\r]+", text)
    assert quality.text_counts(text) == (len(words), sum(map(len, words)), 3, 1, 0, 4)
    assert quality.text_counts("") == (0, 0, 0, 0, 0, 0)


def test_safety_is_the_exact_binomial_bound():
    below = lambda k, n, p: sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
    for good, rejected in [(100, 0), (148, 0), (149, 0), (500, 2), (500, 4), (0, 0), (10, 9)]:
        assert quality.is_safe(rejected, good, 0.02, 0.05) == (good > 0 and rejected < 0.02 * good and below(rejected, good, 0.02) <= 0.05)


def test_only_proven_cutoffs_reject(spark):
    plain, junk = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}***" for i in range(40))
    rows = [(i, f"{plain if i % 5 else junk} {i}", "en") for i in range(6000)] + [(10_000 + i, junk, "xx") for i in range(5)]
    rows += [(None, None, None), (20_000, "", None), (20_001, "few words", "en"), (20_002, "one two " * 30, "en"), (20_002, "one two " * 30, "en")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, quality string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(6000)] + [(None, None)], "doc_id long, quality int")
    found = quality.judge_quality(docs, labels).collect()
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in found if r.doc_id is not None and r.doc_id < 6000)
    assert all(r.kept for r in found if r.doc_id is not None and 10_000 <= r.doc_id < 20_000)  # too few labels to reject
    assert not any(r.kept for r in found if r.doc_id is None or r.doc_id >= 20_000)
    assert quality.judge_quality(docs.limit(0), labels.limit(0)).count() == 0


def test_a_few_hundred_good_labels_suffice(spark):
    plain, junk = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}***" for i in range(40))
    rows = [(1000 * n + i, f"{plain if i < 230 else junk} {i}", lang) for n, lang in enumerate(("de", "en", "es", "fr")) for i in range(250)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 1000 < 230) as quality")
    assert all(r.kept == (r.doc_id % 1000 < 230) for r in quality.judge_quality(docs, labels).collect())


def test_copies_are_one_piece_of_evidence(spark):
    """A dozen good texts prove no cutoff, however often each is copied or labelled."""
    plain, junk = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}***" for i in range(40))
    docs = spark.createDataFrame([(i, f"{plain} {i % 12}" if i < 600 else f"{junk} {i}", "en") for i in range(620)], "doc_id long, text string, lang string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 600) as quality")
    assert all(r.kept for r in quality.judge_quality(docs, labels.union(labels)).collect())
