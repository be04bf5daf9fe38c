"""Whitening against numpy's own eigensolver, on made-up vectors."""

import numpy as np
import pytest

from touchline.llm.whitening import leading_components, whiten, whitened_embeddings


def made_up(n=400, width=12, seed=2):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) * 0.1


@pytest.mark.parametrize("matrix", [
    np.cov(made_up().T), np.eye(6) * 3, np.diag([5.0, 5, 5, 1, 0]), np.zeros((3, 3)), np.array([[2.5]]),
    np.ones((7, 7)), np.diag([1e-9, 1, 1 + 1e-12, 1 - 1e-12]), np.array([[2.0, 1], [1, 2]])])
def test_leading_components(matrix):
    values, vectors = leading_components(matrix, 4)
    expected = np.linalg.eigvalsh(matrix)[::-1][:4]
    expected = expected[expected > len(matrix) * 1e-14 * max(expected.max(), 1e-300)]
    assert np.allclose(values, expected, rtol=1e-10, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * max(expected.max(initial=0), 1))


def test_query_equals_numpy(spark, scratch):
    kept = made_up()
    odd = [(-1, None), (-2, [float("nan")] * 12), (-3, [float("inf")] * 12), (-4, [None] + [0.5] * 11)]
    rows = [(i, v.tolist()) for i, v in enumerate(kept)] + odd
    spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id bigint, embedding array<float>, n double") \
        .repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    got = whitened_embeddings(spark, scratch).collect()

    x = np.floor(1024 * kept.astype(np.float32).astype(float)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    deviation = ((n * x - total) ** 2).sum(1)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = (x - total / n) @ vectors / np.sqrt(values)
    assert len(got) == 8 * n
    found = np.zeros((n, 8))
    for row in got:
        assert (row.n, row.deviation) == (n, deviation[row.vec_id])
        assert row.explained == pytest.approx(values[row.component - 1] / np.trace(covariance), rel=1e-9)
        assert row.identity_error < 1e-9
        found[row.vec_id, row.component - 1] = row.whitened
    signs = np.sign((found * white).sum(0))
    assert np.allclose(found * signs, white, atol=1e-8)


def test_exact_beyond_64_bits(spark):
    x = np.array([[2 ** 50, 3], [5, -2 ** 50], [1, 1]])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<bigint>")
    total = [int(t) for t in x.sum(0)]
    for row in whiten(rows).collect():
        assert int(row.deviation) == sum((3 * int(v) - t) ** 2 for v, t in zip(x[row.vec_id], total))


def test_without_variance(spark):
    kind = "vec_id bigint, vector array<bigint>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [4, 5])], [(1, [4, 5]), (1, [4, 5]), (None, [4, 5])]):
        assert whiten(spark.createDataFrame(rows, kind)).collect() == []
    short = whiten(spark.createDataFrame([(1, [4]), (2, [4, 1]), (None, [None, 1])], kind)).collect()
    assert sorted({r.component for r in short}) == [1, 2]
