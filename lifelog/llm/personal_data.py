"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Each
distinct value is an entity to protect, unless so many texts hold it that it is public.
A term discloses an entity if knowing the term tells nearly as much as knowing the
entity: their pointwise mutual information comes within ``OPEN_BITS`` of the entity's
own information. That is estimated from all texts, by how many hold the term, and how
many hold it close to the entity. Disclosing terms are reported wherever they occur, even
where the entity itself is missing.

Texts repeat, and every rare word of a copied text would seem to disclose what stands
beside it. So a term also needs ``EVIDENCE`` different texts, and at least one in
``COPIES`` must differ. Texts with the same longest word (the term aside) count as
copies, so a few edits don't make a text another one.

The texts are read three times: for the words near entities, for how many texts hold
those words, and for the places of the disclosing ones. What the tasks look for there is
a bit filter sized by the number of words; joins on the words themselves settle the rest.

A null or empty text has no spans. Spans are (kind, start, end) in code points, end
exclusive, ordered by ``KINDS`` and then by start; patterns may overlap, terms lie outside
of them. Repeated rows, and rows with null or equal ids, are judged each on their own.
An empty table gives none.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import nlargest

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lifelog.llm.common import materialise, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds of disclosing terms: names and numbers are generalised, other terms removed.
TERM_KINDS = ("name", "number", "term")
KINDS = BASE_KINDS + TERM_KINDS
#: Bits about an entity that a term must leave open.
OPEN_BITS = 1
#: An entity in more than one of so many texts is public.
PUBLIC = 16
EVIDENCE, COPIES = 3, 4
#: Code points on either side of an entity that surround it.
REACH = 80
#: Bits of the term filter for each term, and at most in all (128 MB).
BITS_A_TERM, MOST_BITS = 16, 1 << 30
#: Bits of one aggregated piece of the filter, as Spark's bitmap functions have it.
PIECE = 1 << 15
SEED = 42

SPANS = "array<struct<kind:int,start:int,end:int>>"
FOUND = f"struct<base:{SPANS},terms:array<struct<kind:int,start:int,end:int,term:string>>>"
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\w{3,}")
NO_DIGIT = re.compile("[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from their ``@``, so that long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def is_address(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def is_card(digits: str) -> bool:
    """13 to 19 digits whose last one fits the others (Luhn)."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Pattern spans of a text by kind and start; matches that fail a check are dropped."""
    digits = lambda m: NO_DIGIT.sub("", m[0])
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in ADDRESS.finditer(text) if is_address(m[0])]
    spans += [(2, *m.span()) for m in NUMBER.finditer(text) if m.end() - m.start() >= 13 and is_card(digits(m))]
    return spans + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of its spans."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1:]):
        if end > at:
            out += [text[at:start], " " * (end - max(at, start))]
            at = end
    return "".join(out) + text[at:]


def entity(text: str, kind: int, start: int, end: int) -> int:
    """Key of a value, whatever its case or punctuation."""
    value = text[start:end].lower() if kind < 2 else NO_DIGIT.sub("", text[start:end])
    return word_hash(f"{kind}:{value}")


def word_hash(word: str) -> int:
    """Spark's ``xxhash64`` of the word."""
    return (xxh64_intdigest(word.encode(), SEED) ^ 1 << 63) - (1 << 63)


def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per text and entity: the lower-case words near it, and the text's two longest words."""
    for batch in batches:
        rows = []
        for text in batch["text"]:
            spans = base_spans(text)
            if not spans:
                continue
            rest = blanked(text, spans)
            longest = nlargest(2, {w.lower() for w in WORD.findall(rest)}, key=lambda w: (len(w), w))
            marks = [word_hash(w) for w in (*longest, "", "")[:2]]
            near: dict[int, set[str]] = {}
            for span in spans:
                left, right = max(0, span[1] - REACH), min(len(text), span[2] + REACH)
                left += len(re.match(r"\w*", rest[left:])[0]) if left and rest[left - 1].isalnum() else 0
                words = near.setdefault(entity(text, *span), set())
                for m in WORD.finditer(rest, left):
                    if m.start() >= right:
                        break
                    words.add(m[0].lower())
            rows += [(key, *marks, list(words)) for key, words in near.items()]
        yield pd.DataFrame(rows, columns=["entity", "longest", "second", "terms"])


def suspects(texts: DataFrame, total: int) -> DataFrame:
    """(term, near): words that often stand near one private entity, and in how many texts they do."""
    beside = materialise(texts.mapInPandas(surroundings, "entity long, longest long, second long, terms array<string>"))
    private = beside.groupBy("entity").count().where((F.col("count") * PUBLIC <= total) & (F.col("count") >= EVIDENCE))
    near = beside.join(private, "entity", "left_semi").select("entity", "longest", "second", F.explode("terms").alias("term"))
    other = F.when(F.col("longest") == F.xxhash64("term"), F.col("second")).otherwise(F.col("longest"))
    pairs = near.groupBy("entity", "term", other.alias("other")).count().groupBy("entity", "term").agg(
        F.sum("count").alias("near"), F.count("*").alias("texts"))
    trusted = pairs.where((F.col("texts") >= EVIDENCE) & (F.col("texts") * COPIES >= F.col("near")))
    return materialise(trusted.groupBy("term").agg(F.max("near").alias("near")))


def term_filter(terms: DataFrame) -> Broadcast:
    """Bits of the terms' hashes, as bytes; their number is a power of two."""
    wanted = BITS_A_TERM * terms.count()
    bits = min(MOST_BITS, max(PIECE, 1 << wanted.bit_length()))
    slot = F.xxhash64("term").bitwiseAND(bits - 1)
    pieces = terms.groupBy(F.floor(slot / PIECE).alias("piece")).agg(F.bitmap_construct_agg(slot % PIECE).alias("bits"))
    whole = bytearray(bits // 8)
    for row in pieces.toLocalIterator():
        whole[row.piece * PIECE // 8:(row.piece + 1) * PIECE // 8] = row.bits
    return terms.sparkSession.sparkContext.broadcast(bytes(whole))


def passes(wanted: bytes) -> Callable[[str], bool]:
    """Whether a word, in lower case, may be among the terms of a filter."""
    last = len(wanted) * 8 - 1

    @lru_cache(1 << 18)
    def check(word: str) -> bool:
        at = xxh64_intdigest(word.lower().encode(), SEED) & last
        return bool(wanted[at >> 3] >> (at & 7) & 1)

    return check


def texts_with(texts: DataFrame, wanted: Broadcast) -> DataFrame:
    """(term, n): how many texts hold each term of a filter outside of pattern spans."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        check = passes(wanted.value)
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                words = set(WORD.findall(blanked(text, base_spans(text))))
                found.update({w.lower() for w in filter(check, words)})
            yield pd.DataFrame(found.items(), columns=["term", "n"])

    return texts.mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Terms (lower-case words) of the column ``text`` that disclose a private entity."""
    texts = texts.select("text").where("text != ''")
    found = suspects(texts, texts.count())
    return materialise(found.join(texts_with(texts, term_filter(found)), "term")
                       .where(F.col("near") * 2 ** OPEN_BITS >= F.col("n")).select("term"))


def places(text: str | None, check: Callable[[str], bool]) -> dict[str, list[dict]]:
    """Pattern spans of a text, and places of the words that pass a filter."""
    base = base_spans(text := text or "")
    rest = blanked(text, base)
    words = {w for w in set(WORD.findall(rest)) if check(w)}
    terms = []
    for m in WORD.finditer(rest) if words else ():
        if m[0] in words:
            kind = "number" if any(map(str.isdigit, m[0])) else "name" if m[0][0].isupper() else "term"
            terms.append({"kind": KINDS.index(kind), "start": m.start(), "end": m.end(), "term": m[0].lower()})
    return {"base": [dict(zip(("kind", "start", "end"), s)) for s in base], "terms": terms}


def with_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all, if not given) with ``spans`` of the column ``text``.

    The kept columns are written to the shared folder, so leave the text out where it
    isn't needed. A column ``spans`` in ``docs`` is replaced.
    """
    terms = disclosing_terms(docs.select(F.col(text).alias("text")))
    wanted = term_filter(terms)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.Series:
        check = passes(wanted.value)
        return pd.DataFrame([places(t, check) for t in texts], columns=["base", "terms"])

    kept = [c for c in keep or docs.columns if c != "spans"]
    rows = materialise(docs.select(F.struct(*kept).alias("item"), find(text).alias("found"), F.monotonically_increasing_id().alias("row")))
    hits = rows.select("row", F.explode("found.terms").alias("hit")).select("row", "hit.*").join(terms, "term", "left_semi")
    hits = hits.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("hits"))
    spans = F.concat("found.base", F.array_sort(F.coalesce("hits", F.array().cast(SPANS))))
    return rows.join(hits, "row", "left").select("item.*", spans.alias("spans"))


def sanitise(text: str | Column, spans: str | Column) -> Column:
    """The text with personal data, names and numbers replaced by their kind, other terms removed."""
    def clean(value: str | None, found: list[dict]) -> str | None:
        out, at = [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if s["start"] >= at:
                out += [value[at:s["start"]], f"[{KINDS[s['kind']]}]" if KINDS[s["kind"]] != "term" else ""]
            at = max(at, s["end"])
        return value and "".join(out) + value[at:]

    return F.pandas_udf(lambda texts, found: pd.Series(map(clean, texts, found)), "string")(text, spans)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the pattern spans."""
    found = with_spans(read_table(spark, root, "documents"), keep=["doc_id"])
    count = lambda k, kind: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kind}")
    counts = [count(k, kind) for k, kind in enumerate(KINDS)]
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts[:len(BASE_KINDS)], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), *counts[len(BASE_KINDS):])
