from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwatch.llm import feast
from ledgerwatch.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<double>, vector string, whitened string"
SPECTRA = st.lists(
    st.one_of(
        st.floats(0.5, 1),
        st.sampled_from([0, 1e-9, 1e-4, 0.5, 0.5 + 1e-12, 0.5 + 1e-5, 1, 300]),
    ),
    min_size=1,
    max_size=40,
).filter(any)


def make_matrix_with_spectrum(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = rotation * eigenvalues @ rotation.T if seed else np.diag(eigenvalues)
    return (matrix + matrix.T) / 2


def table(spark, vectors):
    return spark.createDataFrame(
        [(n, vector, "x", None) for n, vector in enumerate(vectors)], SCHEMA
    ).coalesce(3)


@given(SPECTRA, st.integers(0, 3), st.integers(1, 20))
def test_feast_finds_leading_eigenpairs_of_clustered_and_graded_spectra(
    spectrum, seed, n_components
):
    spectrum = np.sort(spectrum)[::-1] / sum(spectrum)
    matrix = make_matrix_with_spectrum(spectrum, seed)
    solutions = [
        feast.solve_interval(matrix, interval)
        for interval in feast.plan_intervals(
            feast.InertiaCounter(matrix), n_components, 6
        )
    ]
    eigenvalues, eigenvectors = map(np.concatenate, zip(*solutions))
    assert len(eigenvalues) >= min(
        n_components, (spectrum > 1.01 * feast.ZERO_TOLERANCE).sum()
    )
    assert np.sort(eigenvalues)[::-1] == pytest.approx(
        spectrum[: len(eigenvalues)], abs=1e-14
    )
    assert eigenvectors @ matrix @ eigenvectors.T / np.sqrt(
        np.outer(eigenvalues, eigenvalues)
    ) == pytest.approx(np.eye(len(eigenvalues)), abs=1e-4)


def test_inertia_counts_eigenvalues_above_each_shift():
    eigenvalues = np.linspace(-1, 1, 30)
    shifts = np.linspace(-1.5, 1.5, 101)
    assert (
        feast.InertiaCounter(make_matrix_with_spectrum(eigenvalues, 1)).above(shifts)
        == (eigenvalues > shifts[:, None]).sum(1)
    ).all()


def test_contour_projection_keeps_only_eigenvalues_inside_interval():
    projector = feast.contour_projection(
        np.diag([0.1, 0.45, 0.55, 0.9]), feast.Interval(0.5, 0.2, 2, 2), np.eye(4)
    )
    assert projector == pytest.approx(np.diag([0, 1, 1, 0]), abs=1e-6)


def test_subspace_size_is_bounded_and_missed_eigenpair_raises():
    matrix = make_matrix_with_spectrum(np.linspace(1, 2, 200) / 300, 1)
    intervals = list(feast.plan_intervals(feast.InertiaCounter(matrix), 30, 8))
    assert (
        max(interval.subspace for interval in intervals) <= 8
        and sum(interval.count for interval in intervals) == 30
    )
    with pytest.raises(ArithmeticError):
        feast.solve_interval(
            matrix, intervals[0]._replace(subspace=intervals[0].count - 1)
        )


def test_whitening_matches_dense_eigendecomposition_of_distinct_valid_vectors(spark):
    rng = np.random.default_rng(1)
    valid = rng.standard_normal((200, 24)) @ rng.standard_normal((24, 24)) + 1e6
    invalid = [
        None,
        [],
        [1.0] * 5,
        *([bad_value, *valid[0, 1:].tolist()] for bad_value in (None, nan, inf, -inf)),
    ]
    df = table(spark, [*valid.tolist(), *[valid[0].tolist()] * 100, *invalid])
    model = fit_whitening(df, 5)

    covariance = np.cov(valid.T, bias=True)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    eigenvalues = eigenvalues[:-6:-1]
    eigenvectors = eigenvectors.T[:-6:-1]
    assert model.count == 200 and model.identity_error < 1e-10
    assert model.explained == pytest.approx(
        eigenvalues / np.trace(covariance), rel=1e-10
    )
    eigenvectors *= np.sign((eigenvectors * model.components).sum(1, keepdims=True))
    expected = (
        (np.vstack((valid, [valid[0]] * 100)) - valid.mean(0))
        @ eigenvectors.T
        / np.sqrt(eigenvalues)
    )
    ids, whitened = zip(
        *sorted(whiten(df, model).select("vec_id", "whitened").collect())
    )
    assert ids == tuple(range(300)) and np.array(whitened) == pytest.approx(
        expected, abs=1e-8
    )


def test_whitens_equal_variances_and_drops_zero_variance_directions(spark):
    model = fit_whitening(
        table(spark, [[x, y, 7.0] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]), 3
    )
    assert model.variances == pytest.approx([1, 1]) and model.identity_error < 1e-12


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None, []], []), ([[1.0, 2.0]] * 2, [[], []])]
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors, expected):
    df = table(spark, vectors)
    assert [
        row.whitened for row in whiten(df, fit_whitening(df, 4)).collect()
    ] == expected
