"""Documents that only repetition coverage rejects. All texts are made up for the tests."""

import random

import pytest

from tidemark.llm.repetition import repetition_quality


def prose(words, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(words)]


CASES = {
    "clean": (" ".join(prose(200, 1)), True),
    "some_symbols": (" ".join(prose(200, 2)) + " A&B costs $5, 10% off * #1", True),
    "short_passages": (" ".join(w for i in range(12) for w in [*prose(6, 3), *prose(9, 100 + i)]), False),
    "lines": ("\n".join(line for i in range(7) for line in (" ".join(prose(5, 4)), " ".join(prose(7, 200 + i)))), False),
    "table_remains": (" | ".join(prose(60, 5)), False),
    "symbol_runs": (" ".join(w + s for w, s in zip(prose(60, 6), ["###", "$$$", "%%%"] * 20, strict=True)), False),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = spark.createDataFrame([(name, text) for name, (text, _) in CASES.items()], "doc_id string, text string")
    return {r.doc_id: r for r in repetition_quality(rows.coalesce(1)).collect()}


@pytest.mark.parametrize("name", CASES)
def test_coverage_decides(judged, name):
    assert not judged[name].base_failed
    assert judged[name].kept == CASES[name][1]
