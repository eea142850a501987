"""Neighbours under two encoders, against brute force and hand-made pages."""

import datetime as dt

import numpy as np

from pagevec.operators.encoders import compare_encoders, nearest_rows

PAGES = ("page_id long, document_id string, page_number int, encoder_id string, written_at timestamp, "
         "tokens array<array<float>>")


def page(i, document, number, encoder, vector, hour=0):
    return (i, document, number, encoder, dt.datetime(2027, 1, 1, hour), None if vector is None else [vector])


def test_overlap_equals_brute_force_in_many_blocks(spark):
    rng = np.random.default_rng(3)
    old = rng.integers(-2, 3, (30, 3)).astype(float) + [0, 0, 0.5]  # never zero, with ties
    new = np.where(rng.random((30, 1)) < 0.5, old, rng.standard_normal((30, 3)).astype(np.float32))
    keys = [(f"d{i // 4}", i % 4) for i in range(30)]
    rows = [page(2 * i + k, *keys[i], e, v[i].tolist()) for i in range(30) for k, (e, v) in enumerate((("a", old), ("b", new)))]
    rows += [page(100, "d0", 0, "a", [9.0, 9.0, 9.0]), page(101, "only", 1, "a", [1.0, 1.0, 1.0]),
             page(102, "zero", 1, "a", [0.0, 0.0, 0.0]), page(103, "zero", 1, "b", [1.0, 0.0, 0.0]),
             page(104, "null", 1, "a", None), page(105, "null", 1, "b", [1.0, 0.0, 0.0]),
             page(106, "long", 1, "a", [1.0] * 4), page(107, "long", 1, "b", [1.0] * 4)]
    old[0] = 9.0  # equally late, with a higher page_id

    def nearest(v, i):
        score = [float(np.dot(v[i], w) / np.sqrt(np.dot(v[i], v[i])) / np.sqrt(np.dot(w, w))) for w in v]
        return {j for j in sorted((j for j in range(30) if j != i), key=lambda j: (-round(score[j], 12), keys[j]))[:4]}

    found = compare_encoders(spark.createDataFrame(rows, PAGES), "a", "b", 3, neighbours=4, block_rows=8).collect()
    assert {(r.document_id, r.page_number): (r.neighbours, r.shared, r.overlap) for r in found} == {
        keys[i]: (4, n, n / 4) for i in range(30) for n in [len(nearest(old, i) & nearest(new, i))]}


def test_few_pages(spark):
    one = [page(1, "", 1, "a", [1.0, 2.0]), page(2, "", 1, "b", [1.0, 2.0])]
    two = one + [page(3, "x", 1, "a", [1.0, 0.0]), page(4, "x", 1, "b", [0.0, 2.0])]
    for rows, expected in (([], []), (one, [("", 1, 0, 0, None)]), (two, [("", 1, 1, 1, 1.0), ("x", 1, 1, 1, 1.0)])):
        found = compare_encoders(spark.createDataFrame(rows, PAGES), "a", "b", 2)
        assert sorted(map(tuple, found.collect())) == expected


def test_equal_vectors_tie():
    copies = np.tile([[0.1, 0.7, 0.3]], (500, 1))
    i, j, _ = nearest_rows(copies, copies, 2, same=True)
    assert [j[i == k].tolist() for k in (0, 1, 2, 499)] == [[1, 2], [0, 2], [0, 1], [0, 1]]
