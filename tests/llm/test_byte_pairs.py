"""Encoding and decoding against the tiktoken library. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import tiktoken

from tidemark.llm.byte_pairs import decode_ids, encode_texts, vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=vocabulary(None).ranks, special_tokens={})


def ids_of(text):
    return np.frombuffer(vocabulary(None).encode(text), "<u4").tolist()


def test_ids_equal_the_library(library):
    draw = random.Random(5)
    every = [*range(0xD800), *range(0xE000, 0x110000)]
    for _ in range(2000):
        signs = [draw.choice([draw.choice("ab 'stre\n\t 01é中"), chr(draw.choice(every)), " ", "ing"]) for _ in range(draw.randrange(50))]
        text = "".join(signs)
        assert ids_of(text) == library.encode_ordinary(text)


def test_both_ways_to_merge_agree_and_words_take_the_short_one(monkeypatch):
    pairs, draw = vocabulary(None), random.Random(6)
    for size in [1, 2, 3, *range(4, 260, 3)]:
        raw = "".join(draw.choices("aabeinrst é中", k=size)).encode()
        assert pairs.merge_word(raw) == pairs.merge(raw)
    monkeypatch.setattr(type(pairs), "merge", None)
    assert pairs.decode(pairs.encode("unheardofwordlike")) == b"unheardofwordlike"


@pytest.mark.parametrize("part", ["a", "abcab", " ", "\n", "é", "xq7"])
def test_long_pieces(library, part):
    text = part * 70_000
    assert ids_of(text) == library.encode_ordinary(text)


def test_white_space_beyond_what_the_library_takes():
    text = " " * 2_000_000 + "x"
    assert vocabulary(None).decode(vocabulary(None).encode(text)).decode() == text


def test_documents_round_trip(spark):
    texts = [None, "", "one two", "one two", " \n\n ", "<|endoftext|>", "naïve 東京 " * 3000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, token_ids string, _in string")
    encoded = encode_texts(documents)
    assert encoded.columns == ["doc_id", "text", "_in", "token_ids"]
    got = decode_ids(encoded).collect()
    assert sorted((r.doc_id, r.decoded.decode()) for r in got) == sorted((i, t or "") for i, t, *_ in [*rows, rows[2]])
    assert encode_texts(documents.limit(0)).count() == 0
    assert decode_ids(spark.createDataFrame([(None,)], "token_ids binary")).first().decoded is None
