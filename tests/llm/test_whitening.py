import numpy as np

from wallscope.llm.whitening import fit_whitening, identity_error, principal_components, usable_vectors, whiten


def correlated(rng, n, d):
    return rng.normal(size=(n, d)) @ rng.normal(size=(d, d)) + 100 * rng.normal(size=d)


def test_components_equal_an_eigendecomposition():
    rng = np.random.default_rng(1)
    for d in (1, 2, 7, 40):
        x = correlated(rng, 500, d)
        covariance = np.cov(x.T, bias=True).reshape(d, d)
        vectors, values = principal_components(covariance)
        assert np.allclose(values, np.linalg.eigvalsh(covariance)[::-1], rtol=1e-9)
        assert np.allclose(vectors.T @ vectors, np.eye(d), atol=1e-12)
        assert np.allclose(covariance @ vectors, vectors * values, atol=1e-9 * values[0])


def test_empty_directions_are_no_components():
    x = np.random.default_rng(2).normal(size=(300, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.full(300, 5.0)])
    vectors, values = principal_components(np.cov(x.T, bias=True))
    assert vectors.shape == (5, 3) and (values > 0.1).all()
    assert principal_components(np.zeros((4, 4)))[0].shape == (4, 0)


def test_whitened_vectors_are_uncorrelated(spark):
    x = correlated(np.random.default_rng(3), 800, 10)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>").repartition(5)
    model = fit_whitening(df, "v", components=4)
    got = np.array([r.whitened for r in whiten(df, "v", model).orderBy("id").collect()])
    assert got.shape == (800, 4)
    assert np.allclose(got.T @ got / 800, np.eye(4), atol=1e-9) and np.allclose(got.mean(axis=0), 0, atol=1e-9)
    assert identity_error(df, "v", model) < 1e-9
    assert model.n == 800 and np.isclose(model.total_variance, x.var(axis=0).sum())


def test_whole_numbers_are_summed_exactly(spark):
    rows = [(2**53 + 1, 1), (2**53 + 3, 2), (1, 4)]
    model = fit_whitening(spark.createDataFrame([(list(r),) for r in rows], "v array<long>"), "v")
    assert model.sums == [sum(r[0] for r in rows), 7] and model.n == 3


def test_incomplete_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, -inf], [1.0], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 2.0], [3.0, 4.0]]
    df = spark.createDataFrame([(v, "x") for v in odd], "v array<double>, whitened string")
    usable = usable_vectors(df, "v")
    assert sorted(r.v for r in usable.collect()) == [[1.0, 2.0], [1.0, 2.0], [3.0, 4.0]]
    assert fit_whitening(usable, "v").components.shape == (2, 1)
    none = usable_vectors(df.where("v is null"), "v")
    assert none.count() == 0 and fit_whitening(none, "v") is None


def test_equal_vectors_have_no_components(spark):
    df = spark.createDataFrame([([1.0, 2.0],)] * 5, "v array<double>")
    model = fit_whitening(df, "v")
    assert [r.whitened for r in whiten(df, "v", model).collect()] == [[]] * 5
    assert identity_error(df, "v", model) == 0.0
