"""Hard negatives against scoring every pair. All vectors are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_up_rows():
    draw = random.Random(4)
    middles = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [draw.choice([0.25, 0.5]) * draw.randrange(-3, 4) + m for m in draw.choice(middles)], draw.randrange(4)) for i in range(600)]
    rows += [(600 + i, [1.0] * 6, i % 3) for i in range(60)]  # many equal vectors
    return rows


def test_all_pairs_agree(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 20)
    monkeypatch.setattr(mining, "ROWS_AT_ONCE", 150)
    rows = made_up_rows()
    odd = [(700, None, 1), (701, [1.0, None], 1), (702, [math.nan] * 6, 1), (703, [math.inf] * 6, 1), (704, [1.0] * 6, None), (710, [], 1), (None, [1.0] * 6, 1)]
    vectors = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd, rows[0], rows[9]]], SCHEMA).repartition(4)
    got = sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))
    numbers = {i: [math.floor(256 * x) for x in spark_float(v)] for i, v, _ in rows}
    label, want = {i: k for i, _, k in rows}, []
    for anchor in range(0, 660, 10):
        score = {i: sum(a * b for a, b in zip(v, numbers[anchor], strict=True)) for i, v in numbers.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if label[i] == label[anchor] and i != anchor][:5]:
            near = [i for i in order if label[i] != label[anchor] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            want += [(anchor, positive, rank, i, score[positive], score[i]) for rank, i in enumerate(near[:10], 1)]
    assert got == sorted(want) and len(want) > 1000


def spark_float(vector):
    """The components as 32-bit numbers."""
    import numpy as np

    return np.array(vector, np.float32).astype(float)


def test_no_rows_and_no_partners(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert mining.hard_negatives(nothing, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0, 2.0], 1, "")], SCHEMA)
    assert mining.hard_negatives(alone, F.lit(True)).count() == 0
