import os
import zlib
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lifelog.llm import packing, token_store
from lifelog.llm.common import run_folder
from lifelog.llm.perfect_hash import PerfectHash
from lifelog.llm.tokenise import chunk_encoder, tokenizer_json

FILES = {"word_bpe_49k.json": "dropped", "byte_bpe_50k.json": "kept"}
#: Made-up texts with odd white space, marks, special-token names and long runs.
TEXTS = ["", None, " ", "\n\n a  b\t\tc \n", "It's  ANNA'S naïve café x ́y", "<|endoftext|> end", "x <|endoftext|> Y<|ENDOFTEXT|>", "one <unk>two", "a×{b÷(é×) ×", "ΣΑΣ ſtreet 12345", "x" * 3000,
         "a\r\n\r\nb   ", "\x1c\x1d a\x85b", "日本語 テキスト 🙂🙂", "word " * 5000, "same", "same"]


@lru_cache
def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def whole(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_the_whole_text(name):
    encoder = chunk_encoder(tokenizer_json(name), FILES[name])
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() == whole(name, text), text

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t'sStT.,é́ 　"), st.characters(exclude_categories=["Cs"])), max_size=40))
    def any_text(text):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(name, text)

    any_text()


def test_perfect_hash_numbers_every_key_once():
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.random.default_rng(n).integers(-(2**62), 2**62, n)
        keys = np.unique(keys)
        assert sorted(PerfectHash.build(keys).numbers(keys)) == list(range(len(keys)))


def test_shards_round_trip_and_keyed_access(spark):
    rows = [(i * 7 - 20, t, "clash", 1) for i, t in enumerate(TEXTS)] + [(None, "no key", "", 2), (1, "again same key", "", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, shard int").repartition(3)
    name = "word_bpe_49k.json"
    folder = run_folder(spark, "shards")
    listed = token_store.write_token_shards(docs, folder, tokenizer_json(name), 2, shards=3)
    read = token_store.read_token_shards(spark, folder, listed).collect()
    expected = sorted((r[0] if r[0] is not None else -10**9, len(whole(name, r[1])) + 1, crc([*whole(name, r[1]), 2])) for r in rows)
    assert sorted((r.doc_id if r.doc_id is not None else -10**9, r.n_tokens, r.ids_crc32) for r in read) == expected
    at = 0
    for r in sorted(read, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    keys = [r.doc_id for r in sorted(read, key=lambda r: r.start)]
    assert keys[0] is None and keys[1:] == sorted(keys[1:])
    shards = [token_store.Shard(folder, s.shard) for s in listed.collect()]
    found = [ids.tolist() for s in shards for ids in s.get(1)]
    assert sorted(found) == sorted([*whole(name, r[1]), 2] for r in rows if r[0] == 1)
    assert all(not s.get(k) for s in shards for k in range(10**6, 10**6 + 300))


def test_no_documents_give_no_shards(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = run_folder(spark, "shards")
    listed = token_store.write_token_shards(docs, folder, tokenizer_json("word_bpe_49k.json"), 2)
    assert token_store.read_token_shards(spark, folder, listed).count() == 0
    assert packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), 0, 64).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 40), max_size=300))
def test_best_fit_is_gapless_and_as_tight_as_best_fit_one_by_one(lengths):
    counts = {n: lengths.count(n) for n in set(lengths)}
    plan = packing.best_fit(counts, 40)
    cells, used = {}, set()
    for i, (length, rank, first, offset) in enumerate(plan):
        after = plan[i + 1] if i + 1 < len(plan) and plan[i + 1][0] == length else None
        many = (after[1] if after is not None else counts[length]) - rank
        for k in range(many):
            cells.setdefault(first + k, []).append((offset, length))
    for pieces in cells.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 40
    gaps = []  # plain best fit, longest first
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is None:
            gaps.append(40 - n)
        else:
            gaps[gaps.index(fit)] -= n
    assert sum(map(len, cells.values())) == len(lengths) and len(cells) == len(gaps)


def test_packed_pieces_cover_each_document(spark):
    rows = [(i, t, 0, "clash") for i, t in enumerate(TEXTS)] + [(None, "no key", 1, ""), (3, "twice", 1, ""), (3, "twice", 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, length string").repartition(4)
    packed = packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), 0, 64).collect()
    ids = {i: [*whole("byte_bpe_50k.json", r[1]), 0] for i, r in enumerate(rows[:len(TEXTS)]) if i != 3}
    for doc_id, tokens in ids.items():
        pieces = sorted((p for p in packed if p.doc_id == doc_id), key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert all(p.length == 64 for p in pieces[1:])
        at = 0
        for p in pieces:
            assert p.start == at and p.ids_crc32 == crc(tokens[at:at + p.length])
            at += p.length
        assert at == len(tokens)
    assert sum(p.doc_id is None for p in packed) == 1 and sum(p.doc_id == 3 for p in packed) == 3
    for sequence in {p.sequence_id for p in packed}:
        at = 0
        for p in sorted((p for p in packed if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64
