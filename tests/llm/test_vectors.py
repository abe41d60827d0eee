"""Vector operators against plain versions, over small vectors made up for the tests."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tarmac.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(count, width=10, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    labels = rng.integers(0, 4, count)
    # Rounded coarsely, so that many scores tie.
    return [(i, np.round(centres[k] + rng.normal(size=width) * 0.6, 1).tolist(), int(k)) for i, k in enumerate(labels)]


def _odd():
    last = [1.0] * 10
    return [(None, last, 1), (900, None, 1), (950, last, None), (901, [math.nan] + last[1:], 1), (902, [None] + last[1:], 1), (903, [math.inf] + last[1:], 2)]


def _whole(vector):
    return np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int)


def test_products_from_residues_are_exact():
    rng = np.random.default_rng(2)
    for width, largest in ((1, 1 << 18), (64, 200), (64, 1 << 18), (5000, 1 << 18)):
        a, b = rng.integers(-largest, largest + 1, (2, 7, width))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()
    assert hard_negatives.exact_products(np.zeros((2, 0), int), np.zeros((3, 0), int)).tolist() == [[0] * 3] * 2


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 7])
def test_hard_negatives_match_a_full_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = _vectors(300)
    table = spark.createDataFrame([*rows, *_odd()], SCHEMA).withColumn("score", F.lit("other")).repartition(5)
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    ids, labels, vectors = np.array([r[0] for r in rows]), np.array([r[2] for r in rows]), np.array([_whole(r[1]) for r in rows])
    expected = set()
    for anchor in range(0, 300, 10):
        scores = vectors @ vectors[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 50 * scores[positive] <= 100 * scores[i] <= 95 * scores[positive]]
            expected |= {(anchor, positive, rank, i, scores[positive], scores[i]) for rank, i in enumerate(fits[:3], 1)}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 100


def test_repeated_ids_are_no_partners_of_their_own(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.9, 0.0, 5.0], 2)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 230 * 256)] * 2


def _quantized(rows, positions, entries, rounds):
    vectors = np.array([_whole(v) for _, v, _ in rows]).reshape(len(rows), positions, -1).transpose(1, 0, 2)
    books = vectors[:, :entries].copy()
    for turn in range(rounds + 1):
        squares = ((vectors[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = squares.argmin(axis=2)
        if turn < rounds:
            for position in range(positions):
                for entry in set(codes[position].tolist()):
                    own = vectors[position][codes[position] == entry]
                    books[position, entry] = own.sum(axis=0) // len(own)
    return codes.T, squares.min(axis=2).sum(axis=0), books


def test_codes_match_a_full_search_in_every_round(spark):
    rows = _vectors(400, seed=3)
    table = spark.createDataFrame([*rows, *_odd()[1:2], *_odd()[3:]], SCHEMA).withColumn("codes", F.lit(1)).repartition(4)
    coded, books = vector_codes.compress_vectors(table, positions=5, entries=9, rounds=6)
    codes, errors, expected = _quantized(rows, 5, 9, 6)
    found = {r.vec_id: r for r in coded.collect()}
    assert (books == expected).all() and len(found) == len(rows)
    assert all(list(found[i].code) == codes[i].tolist() and found[i].error == errors[i] for i in found)


def test_bounds_spare_most_searches():
    parts = np.random.default_rng(4).integers(0, 200, (2000, 3))
    history = [parts[:12].copy()]
    codes, stamps, bounds = np.zeros(2000, np.uint8), np.zeros(2000, np.uint8), np.full(2000, -1.0)
    searched = []
    for _ in range(12):
        searched.append(vector_codes.reassign(parts, codes, bounds, stamps, np.stack(history)))
        assert (codes == vector_codes.nearest(parts, history[-1])[0]).all()
        history.append(np.stack([parts[codes == k].sum(axis=0) // max(1, (codes == k).sum()) for k in range(12)]))
    assert searched[0] == 2000 and sum(searched[1:]) < 0.5 * 11 * 2000


def test_errors_add_up_by_label(spark):
    rows = [*_vectors(80), (None, [1.0] * 10, None), (None, [1.0] * 10, None), (5, [2.0] * 10, 1)]
    found = vector_codes.compression_report(spark.createDataFrame(rows, SCHEMA)).collect()
    sums = collections.Counter()
    for r, label in ((r, {i: k for i, _, k in rows[:80]}.get(r.vec_id)) for r in found if r.vec_id != 5):
        sums[label] += r.error
    assert len(found) == 83 and all(len(r.code) == 32 for r in found)
    assert {r.label_error for r in found if r.vec_id is None} == {sums[None]}


def test_no_vectors_give_no_rows(spark):
    for rows in ([], [(1, None, 2)], [(50, [], 1)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
        assert vector_codes.compression_report(table).count() == sum(v is not None for _, v, _ in rows)
