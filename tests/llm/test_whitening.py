"""Whitened components against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from lienspark.llm import whitening


def test_components_equal_those_of_the_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    rows = [(k, v, "kept") for k, v in enumerate(vectors)] + [(200 + k, vectors[0], None) for k in range(30)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 5 + [None], ""), (903, [float("nan")] * 6, ""), (904, [float("inf")] * 6, ""),
           (905, [1.0] * 7, ""), (906, [3e38] * 6, "")]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string"), components=4).toPandas()
    assert got.columns.tolist().count("n") == 2  # a column of the input keeps its name
    got.columns = ["vec_id", "own", *got.columns[2:]]
    assert set(got["vec_id"]) == set(range(230)) and len(got) == 230 * 4

    x = np.floor(np.array([v for _, v, _ in rows], float) * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    signs = np.sign((table * white[:, :4]).sum(0))
    assert np.allclose(table, white[:, :4] * signs, atol=1e-7)
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:4] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {200}
    exact = {k: sum((200 * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(0))) for k, row in enumerate(x)}
    assert got.groupby("vec_id")["deviation"].first().to_dict() == exact


def test_equal_variances_still_give_uncorrelated_components(spark):
    rows = [(2 * k + side, [float((2 * side - 1) * (k == j)) for j in range(5)] + [7.0]) for k in range(5) for side in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert sorted(set(got["component"])) == [1, 2, 3, 4, 5]  # the sixth direction has no variance
    assert np.allclose(got["explained"], 0.2) and got["identity_error"].max() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]])
def test_nothing_is_left_without_variance(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(2)
    half = rng.integers(-(10**6), 10**6, (7, 7)).astype(object)
    matrix = (half @ half.T).tolist()
    found = whitening.characteristic_polynomial(spark, matrix)
    # Newton's identities give the same polynomial from the traces of the matrix's powers.
    power, traces, plain = np.array(matrix, object), [], [1]
    for k in range(1, 8):
        traces.append(int(np.trace(power)))
        power = power @ np.array(matrix, object)
        plain.append(-sum(plain[k - i] * traces[i - 1] for i in range(1, k + 1)) // k)
    assert found == plain[::-1]
    roots = [float(r) for r in whitening.largest_roots(found, 9)]
    assert np.allclose(roots, np.linalg.eigvalsh(np.array(matrix, float))[::-1], rtol=1e-6)
