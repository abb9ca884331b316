"""Hard negatives against a ranking of all pairs. All vectors are made up."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snaprank.llm import negatives
from snaprank.llm.negatives import Shard, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, is_anchor, k=5):
    rows = {
        i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for anchor, (vector, label) in rows.items():
        if not is_anchor(anchor):
            continue
        scores = {i: int(v @ vector) for i, (v, _) in rows.items() if len(v) == len(vector) and i != anchor}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][1] == label][:k]:
            score = scores[positive]
            near = [i for i in ranked if rows[i][1] != label and 80 * score <= 100 * scores[i] <= 100 * score]
            found += [(anchor, positive, n, i, score, scores[i]) for n, i in enumerate(near[:k], 1)]
    return sorted(found)


def made_up_rows(dims, n=400):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    vectors = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, dims)) / 3
    vectors[50:120] = vectors[7]  # a vector that many rows share
    rows = [(i, v.astype(np.float32).tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)]
    odd = [(None, 1), ([None] * dims, 1), ([math.nan] * dims, 1), ([math.inf] * dims, 2), ([0.0] * dims, 3), ([], 2), ([1.0], 2)]
    return rows + [(n + i, v, label) for i, (v, label) in enumerate(odd)] + [(n + 10, rows[0][1], None)]


@pytest.mark.parametrize("dims", [2, 24])
def test_negatives_equal_a_ranking_of_all_pairs(spark, monkeypatch, dims):
    rows = made_up_rows(dims)
    table = spark.createDataFrame(rows + rows[:40], SCHEMA).selectExpr("*", "1 as id", "2 as rank", "3 as vector")
    wanted = expected(rows, lambda i: i % 9 == 0)
    for size in (16_384, 60):
        monkeypatch.setattr(negatives, "SHARD_ROWS", size)
        monkeypatch.setattr(negatives, "BLOCK_ANCHORS", size)
        found = hard_negatives(table, F.col("vec_id") % 9 == 0)
        assert sorted(map(tuple, found.collect())) == wanted and wanted
    assert hard_negatives(table.limit(0), F.col("vec_id") % 9 == 0).count() == 0


def test_search_stops_before_the_end_of_its_lists():
    n = 20_000
    vectors = np.random.default_rng(1).integers(-1000, 1000, (n, 2))
    table = pa.table({
        "id": np.arange(n), "label": np.arange(n) % 2,
        "vector": pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), 2).cast(pa.list_(pa.int64())),
    })
    shard, anchor = Shard(table, 2), np.array([[900, -800]])
    everything = [[{"place": 0, "low": negatives.ANY_SCORE[0], "high": negatives.ANY_SCORE[1]}]]
    found, scored = shard.search(np.array([-1]), np.array([0]), anchor, everything, True, 5)
    scores = vectors @ anchor[0]
    best = sorted((i for i in range(0, n, 2)), key=lambda i: (-scores[i], i))[:5]
    assert [row[2] for row in found] == best and scored < n / 2
