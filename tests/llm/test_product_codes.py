"""Codes of vectors against an assignment that compares every point with every entry. All vectors are made up."""

import hashlib

import numpy as np
import pytest

from opsframe.llm.product_codes import BallTree, compress_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, code string, points string"


def brute_force(rows, entries, rounds, parts=4):
    vectors = np.floor(np.array([v for _, v in rows], np.float64) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        nearest = lambda part=part, book=book: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            owner = nearest().argmin(axis=1)
            for entry in set(owner.tolist()):
                own = part[owner == entry]
                book[entry] = own.sum(axis=0) // len(own)
        codes.append(nearest().argmin(axis=1))
        errors = errors + nearest().min(axis=1)
        books.append(book)
    text = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return ["".join(f"{x:02x}" for x in row) for row in zip(*codes, strict=True)], errors.tolist(), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("entries", [7, 256])
def test_codes_match_brute_force(spark, entries):
    random = np.random.default_rng(5)
    centres = random.normal(size=(9, 8))
    vectors = (centres[random.integers(0, 9, 700)] + random.normal(scale=0.05, size=(700, 8))).astype(np.float32)
    vectors[100:300] = vectors[100]  # many rows share one vector
    vectors[5] = vectors[3]  # two equal entries: ties go to the first
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None, *[0.5] * 7]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [1.0, 2.0]), (905, [])]
    table = spark.createDataFrame([(i, v, None if i % 3 else i % 5, "mine", "too") for i, v in [*rows, *odd]], COLUMNS).repartition(3)
    coded, digest = compress_vectors(table, entries=entries, rounds=3)
    assert coded.columns == ["vec_id", "label", "points", "code", "error"]
    found = sorted((r.vec_id, r.code, r.error, r.label, r.points) for r in coded.collect())
    codes, errors, expected = brute_force(rows, entries, 3)
    assert digest == expected
    assert found == [(i, code, error, None if i % 3 else i % 5, "too") for (i, _), code, error in zip(rows, codes, errors, strict=True)]


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "", ""), (2, [], 1, "", "")], COLUMNS)
    assert compress_vectors(table)[0].collect() == []
    assert compress_vectors(table.limit(0))[0].columns == ["vec_id", "label", "points", "code", "error"]


def test_balls_hold_their_points_and_shorten_lists():
    random = np.random.default_rng(8)
    centres = random.integers(-5000, 5000, (20, 4))
    points = (centres[random.integers(0, 20, 3000)] + random.integers(-9, 10, (3000, 4))).astype(np.float64)
    tree = BallTree.load(BallTree.build(points).save())
    assert sorted(tree.order.tolist()) == list(range(3000))
    for ball in range(len(tree.first)):
        own = points[tree.order[tree.first[ball] : tree.end[ball]]]
        assert np.linalg.norm(own - tree.pivot[ball], axis=1).max() <= tree.radius[ball] + 1e-6
        assert (tree.total[ball] == own.sum(axis=0)).all()
    whole = sum(len(rows) for rows, _, ball in tree.owners(points, centres.astype(np.float64)) if ball is not None)
    assert whole > 2500
