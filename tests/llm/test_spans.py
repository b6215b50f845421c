"""Places of matches against a plain scan, also in texts full of them. All texts are made up for the tests."""

import re
import time

import pytest
from pyspark.sql import functions as F

from tidemark.llm.packing import patient_encoder, token_ids
from tidemark.llm.personal_data import BASE, examples, find_personal_data
from tidemark.llm.spans import located, matches

TEXTS = ["", "none", "12", "a 1 b22 é333\n4", "7" * 50, "x 1 " * 1500, None]


def test_places_equal_a_plain_scan(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").withColumn("found", matches(F.col("text"), "[0-9]+"))
    got = {r.id: [tuple(s) for s in r.at] for r in rows.select("id", located(F.col("text"), "[0-9]+", F.col("found")).alias("at")).collect()}
    for i, text in enumerate(TEXTS):
        found = list(re.finditer("[0-9]+", text or ""))
        ends = [0, *(m.end() for m in found)]
        starts = [*(m.start() for m in found[1:]), len(text or "")]
        want = [(m.start(), m.end(), m[0], text[ends[k] : m.start()][-40:], text[m.end() : starts[k]][:12]) for k, m in enumerate(found)]
        assert got[i] == want


def test_many_numbers_take_seconds(spark):
    rows = spark.createDataFrame([(1, " ".join(f"{i * 7919 % 100_000};" for i in range(100_000)))], "doc_id int, text string")
    began = time.monotonic()
    assert find_personal_data(rows).select(*[F.size(k) for k in BASE]).first() == (0, 0, 0, 0)
    assert time.monotonic() - began < 120


@pytest.mark.parametrize("space", [" ", "\n"])
def test_tokens_of_long_white_space(space):
    text = f"one {space * 2_000_000}two"
    assert token_ids(text, None) == patient_encoder(None).encode(text, add_special_tokens=False).ids


def test_further_spans_on_sentences_not_trained_on(spark):
    made = examples(600, seed=77)
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id int, text string")
    right = wrong = wanted = 0
    for r in find_personal_data(rows).collect():
        value = made[r.doc_id][1]
        wanted += value is not None
        right += value is not None and value in [s.value for kind in (*BASE, "further") for s in r[kind]]
        wrong += any(s.value != value for s in r.further)
    assert right >= 0.8 * wanted and wrong <= 0.05 * len(made)


def test_numbers_side_by_side(spark):
    texts = ["order 12345 (415) 867-5309", "call 415-867-5309 212-555-0147 today"]
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [s.value for s in r.further] for r in found} == {0: ["(415) 867-5309"], 1: ["415-867-5309", "212-555-0147"]}
