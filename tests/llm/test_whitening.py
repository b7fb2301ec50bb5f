import numpy as np
import pytest
from pyspark.sql import types as T

from rxledger.llm.whitening import leading_eigenvectors, whiten

VECTORS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    # Columns of no meaning whose names the operator uses inside.
    T.StructField("steps", T.StringType()),
    T.StructField("n", T.StringType()),
])


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if row is None else [None if c is None else float(c) for c in row], "x", "x")
                                  for i, row in rows], VECTORS).repartition(3)


def test_matches_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.standard_normal((400, 40)) * np.linspace(3, 0.1, 40) @ rng.standard_normal((40, 40))).astype(np.float32)
    rows = list(enumerate(data.tolist())) + [(7, data[7].tolist())] * 150
    odd = [(900, None), (901, []), (902, [None] * 40), (903, [float("nan")] * 40), (904, [float("inf")] * 40), (905, [1.0, 2.0])]
    found = whiten(vectors(spark, rows + odd)).collect()
    steps = np.floor(64 * np.array([row for _, row in rows], float)).astype(int) + 1_000_000
    n = len(rows)
    values, directions = np.linalg.eigh(np.cov((steps - steps.mean(axis=0)).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 32 * n and {row["vec_id"] for row in found} == set(range(400))
    whitened = (steps - steps.mean(axis=0)) @ directions[:, :32] / np.sqrt(values[:32])
    deviation = ((n * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    signs = {}
    for row in found:
        i, c = row["vec_id"], row["component"] - 1
        sign = signs.setdefault(c, np.sign(row["whitened"] * whitened[i, c]))
        assert row["whitened"] == pytest.approx(sign * whitened[i, c], abs=1e-8)
        assert int(row["deviation"]) == int(deviation[i]) and row["n"] == n
        assert row["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


@pytest.mark.parametrize("size", [1, 3, 33, 400])
def test_eigenvectors_of_large_and_small_matrices(size):
    rng = np.random.default_rng(size)
    q = np.linalg.qr(rng.standard_normal((size, size)))[0]
    true = np.sort(rng.exponential(size=size) ** 3)[::-1]
    matrix = (q * true) @ q.T
    values, found = leading_eigenvectors(lambda x: matrix @ x, size, min(32, size))
    assert np.allclose(values, true[:32], rtol=1e-9)
    assert np.abs(matrix @ found - found * values).max() < 1e-12 * true[0]


def test_vectors_without_spread_have_no_components(spark):
    assert whiten(vectors(spark, [(i, [1.0, 2.0]) for i in range(5)])).count() == 0
    assert whiten(vectors(spark, [(0, [1.0, 2.0])])).count() == 0
    assert whiten(vectors(spark, [(0, [1.0, 2.0]), (1, [1.0, 3.0])])).count() == 2
    assert whiten(vectors(spark, [(0, None)])).count() == 0


def test_distances_beyond_64_bits_stay_exact(spark):
    rows = [(i, [1e9 * i]) for i in range(60)]
    steps = [int(np.floor(64 * float(np.float32(1e9 * i)))) + 1_000_000 for i in range(60)]
    found = {row["vec_id"]: int(row["deviation"]) for row in whiten(vectors(spark, rows)).collect()}
    assert found == {i: (60 * x - sum(steps)) ** 2 for i, x in enumerate(steps)}
