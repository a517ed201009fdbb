"""Vector codes against brute force. All vectors are made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from rentalytics.llm import vector_codes as V


def brute_force(rows, parts=4, entries=256, rounds=4):
    """``{id: (code, error)}`` and the digest of the codebooks, comparing every part with every entry."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size:(p + 1) * size] for _, v in kept] for p in range(parts)]
    books = [[list(x) for x in c[:entries]] for c in cut]

    def assign():
        return [[min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book)) for x in c]
                for c, book in zip(cut, books)]

    for _ in range(rounds):
        for c, book, found in zip(cut, books, assign()):
            for k in range(len(book)):
                own = [x for x, (_, j) in zip(c, found) if j == k]
                if own:
                    book[k] = [sum(col) // len(own) for col in zip(*own)]
    found = assign()
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{f[n][1]:02x}" for f in found), sum(f[n][0] for f in found))
            for n, (i, _) in enumerate(kept)}, digest


def made_up(n, seed=2):
    rng = random.Random(seed)
    rows = [(i * 2, [rng.gauss(rng.choice([-.3, .3]), .1) for _ in range(8)], rng.choice([1, 1, 2, None])) for i in range(n)]
    rows += [(1, None, 1), (3, [None] * 8, 1), (5, [float("nan")] + [0.0] * 7, 2), (7, [float("inf")] * 8, 1), (9, [], 1)]
    return rows + [(2 * n + i, rows[0][1], 2) for i in range(5)] + [(3 * n, [0.0] * 8, None)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)


def as_floats(rows):
    return [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]


def test_query_matches_brute_force(spark, tmp_path):
    rows = made_up(500)
    frame(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, digest = brute_force(as_floats(rows))
    labels = {i: label for i, _, label in rows}
    sums = {}
    for i, (_, error) in expected.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    found = V.embedding_codes(spark, str(tmp_path)).collect()
    assert len(found) == len(expected)
    for r in found:
        assert tuple(r) == (r.vec_id, *expected[r.vec_id], sums[labels[r.vec_id]], digest)


def test_pruned_search_is_exact_with_ties():
    rng = np.random.default_rng(3)
    for spread in (2, 50, 100_000):
        parts, entries = rng.integers(-spread, spread, (700, 4)), rng.integers(-spread, spread, (60, 4))
        pivots = V.far_apart(entries, 5)
        found, least = V.nearest(parts, V.distances(parts, pivots).astype(np.float32), entries, pivots)
        every = ((parts[:, None] - entries) ** 2).sum(2)
        assert (found == every.argmin(1)).all() and (least == every.min(1)).all()


def test_few_vectors_no_vectors_and_unequal_ones(spark):
    few = frame(spark, [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [1.0] * 4, 1)])
    codes, books = V.compress(few.withColumnRenamed("label", "near"))
    assert {(r.vec_id, r.error) for r in codes.collect()} == {(1, 0), (2, 0)} and len(books.entries[0]) == 3
    codes, _ = V.compress(few.where("false"))
    assert codes.count() == 0
    with pytest.raises(Exception, match="no common codebooks|inhomogeneous"):
        V.compress(frame(spark, [(1, [0.5] * 4, 1), (2, [0.5] * 8, 1)]))[0].collect()
