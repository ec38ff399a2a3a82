import numpy as np
import pytest

from eventide.llm import negatives

ROWS = "vec_id long, label int, v array<double>"


def brute(rows, anchors, positives=5, wanted=10):
    """Each pair's negatives by scoring everything."""
    out = set()
    for a, label, v in anchors:
        score = lambda r: int(np.dot(r[2], v))
        order = sorted((r for r in rows if r[0] != a and len(r[2]) == len(v)), key=lambda r: (-score(r), r[0]))
        for p in [r for r in order if r[1] == label][:positives]:
            hard = [r for r in order if r[1] != label and 30 * score(p) <= 100 * score(r) <= 90 * score(p)][:wanted]
            out |= {(a, p[0], k, n[0], score(p), score(n)) for k, n in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("size", [3, 64, 70])
def test_hard_negatives_equal_brute_force(spark, size):
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(6, size))
    rows = [(i, i % 3, np.floor(60 * (centres[i % 6] + rng.normal(size=size))).tolist()) for i in range(400)]
    # Made-up odd rows: equal vectors, a zero vector, vectors of another length, and a label of its own.
    rows += [(1000 + i, i % 2, rows[10][2]) for i in range(30)] + [(2000, 1, [0.0] * size), (2001, 0, [1.0, 2.0]), (2002, 1, [1.0, 1.0]), (2003, 9, rows[3][2])]
    frame = spark.createDataFrame(rows, ROWS).repartition(3)
    got = negatives.hard_negatives(frame, frame.where("vec_id % 20 = 0 OR vec_id > 1999")).collect()
    assert {tuple(r) for r in got} == brute(rows, [r for r in rows if r[0] % 20 == 0 or r[0] > 1999]) and len(got) == len(set(got)) > 100


def test_intervals_hold_every_product():
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(300, 64)), np.ones((1, 64)), np.zeros((1, 64))]) * 50
    low, high = negatives.Codes(vectors).intervals(vectors[::7])
    product = vectors[::7] @ vectors.T
    assert (low <= product).all() and (product <= high).all()
    # The intervals say something: they are narrower than the product of the lengths allows.
    lengths = np.sqrt((vectors**2).sum(1))
    assert (high - low).mean() < 0.7 * (2 * lengths[::7, None] * lengths).mean()


def test_no_anchors_or_one_label(spark):
    rows = spark.createDataFrame([(i, 1, [float(i), 1.0]) for i in range(5)], ROWS)
    assert negatives.hard_negatives(rows, rows.limit(0)).count() == 0
    assert negatives.hard_negatives(rows, rows).count() == 0


def test_bands_of_an_anchor_share_one_search():
    rng = np.random.default_rng(2)
    vectors, ids = np.floor(rng.normal(size=(500, 8)) * 9), rng.permutation(500)
    anchors, allowed = vectors[:3], rng.random((3, 500)) < 0.7
    least = np.array([[10.0, -50.0], [100.0, np.nan], [0.0, 5000.0]])
    found = list(negatives.best_in_bands(negatives.Codes(vectors), vectors, ids, anchors, allowed, least, least + 80, 4))
    assert [(row, band) for row, band, _, _ in found] == [(0, 0), (0, 1), (1, 0), (2, 0), (2, 1)]
    for row, band, near, scores in found:
        every = vectors @ anchors[row]
        fits = [i for i in range(500) if allowed[row, i] and least[row, band] <= every[i] <= least[row, band] + 80]
        assert near.tolist() == sorted(fits, key=lambda i: (-every[i], ids[i]))[:4] and scores.tolist() == every[near].tolist()


def test_rows_that_repeat_an_id_each_take_part(spark):
    rng = np.random.default_rng(4)
    rows = [(i, i % 2, np.floor(40 * (1 + rng.normal(size=5))).tolist()) for i in range(60)]
    frame = spark.createDataFrame(rows + rows[:20], ROWS)
    got = negatives.hard_negatives(frame, frame.where("vec_id < 6")).collect()
    assert {tuple(r) for r in got} == brute(rows + rows[:20], rows[:6]) != set()
