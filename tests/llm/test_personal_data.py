"""All personal data here is made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lifelog.llm import personal_data as personal

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    yield from ((0, *m.span()) for m in re.finditer(EMAIL, text))
    yield from ((1, *m.span()) for m in re.finditer(ADDRESS, text) if max(map(int, m[0].split("."))) < 256)
    yield from ((2, *m.span()) for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m)))
    yield from ((3, *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15)


PIECES = ["a", "é", "@", "@b.c", ".", "-", " ", "+", "4", "25", "256", "1.2.3.4", "0001.2.3", "+1 (017) 555-77", "4111 1111 1111 1111", "411111111111111", "%", "\n", "٣"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_pattern_spans_equal_plain_patterns(text):
    assert personal.base_spans(text) == list(expected(text))


def test_long_texts_take_linear_time():
    for text in ("a" * 2_000_000, "a@" * 1_000_000, "1 " * 1_000_000, "+1 " * 700_000, "1.2." * 500_000):
        personal.places(text, lambda word: False)


def corpus(rng, n=400):
    """Different texts; some name one of two people's addresses, one beside a telling word."""
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    texts = [rng.choices(words, k=60) for _ in range(n)]
    for i in range(8):
        texts[i][30:30] = ["Please", "ask", "Quimby" if i < 6 else "us", "at", "jq@example.com", "or", "room", "B1217"]
    texts[8][5] = texts[9][50] = "quimby"
    for i in range(10, 14):  # one text with an address, copied with an edit each
        texts[i] = [*texts[10][:i], "edited", *texts[10][i + 1:59], "xk@example.com"]
    for i in range(20, 60):  # an address so common that it is public
        texts[i][10:10] = ["Zanzibar", "press@example.com"]
    return [" ".join(t) for t in texts]


def test_disclosing_terms_are_those_near_one_entity(spark):
    texts = corpus(random.Random(3))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, spans long")
    found = {r.doc_id: r.spans for r in personal.with_spans(docs, keep=["doc_id", "spans"]).collect()}
    terms = {i: {texts[i][s.start:s.end] for s in spans if s.kind > 3} for i, spans in found.items()}
    assert terms[0] == {"Quimby", "B1217", "room", "Please", "ask"} and terms[7] == terms[0] - {"Quimby"}
    assert terms[8] == terms[9] == {"quimby"}
    assert not any(terms[i] for i in range(10, 400))
    assert {i: [tuple(s) for s in spans if s.kind < 4] for i, spans in found.items()} == {i: list(expected(t)) for i, t in enumerate(texts)}
    kinds = {texts[0][s.start:s.end]: personal.KINDS[s.kind] for s in found[0]}
    assert (kinds["Quimby"], kinds["B1217"], kinds["room"]) == ("name", "number", "term")


def test_sanitised_texts_and_odd_rows(spark):
    text = "Ann (é) is at ann@example.com, +49 30 555 0100."
    rows = [(None, text), (1, text), (1, text), (2, ""), (3, None), (4, "x" * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal.with_spans(docs)
    clean = found.select("doc_id", personal.sanitise("text", "spans").alias("text")).collect()
    masked = "Ann (é) is at [email], [phone]."
    assert sorted(map(tuple, clean), key=str) == sorted([(i, masked if t == text else t) for i, t in rows], key=str)
    assert personal.with_spans(docs.limit(0)).count() == 0
