import numpy as np
import pyarrow as pa
import pytest

from riskloom.domain import InputError
from riskloom.llm import whitening
from riskloom.llm.eigen import leading_eigenpairs, tridiagonalise
from riskloom.llm.whitening import Whitening, fit_whitening, whiten
from tests.llm.texts import conflicting_columns_preserved, with_conflicting_columns


def make_embeddings_df(spark, vectors, ids=None):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def make_matrix_with_eigenvalues(eigenvalues) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )[0]
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


MATRICES = {
    "spread": make_matrix_with_eigenvalues(np.linspace(-3, 9, 64)),
    "repeated": make_matrix_with_eigenvalues([5.0] * 7 + [2.0] * 20 + [0.0] * 5),
    "nearly repeated": make_matrix_with_eigenvalues(1 + np.arange(40) * 1e-13),
    "graded": make_matrix_with_eigenvalues(0.1 ** np.arange(30)),
    "huge": make_matrix_with_eigenvalues(np.arange(5) * 1e200),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "equal blocks": np.kron(np.eye(6), [[2.0, 1], [1, 2]]),
    "rank one": np.ones((20, 20)),
    "identity": np.eye(18),
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_and_orthonormal_even_with_clustered_eigenvalues(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
    tolerance = 1e-13 * np.abs(matrix).sum(axis=1).max()
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:16], rel=0, abs=tolerance
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), rel=0, abs=1e-12
    )


def test_sturm_count_returns_number_of_eigenvalues_below_shift():
    tridiagonal, _ = tridiagonalise(MATRICES["repeated"])
    assert list(tridiagonal.count_below(np.array([-1, 1, 2.5, 6]))) == [0, 5, 25, 32]


def test_whitening_matches_dense_solution_with_large_offset_and_duplicates(
    spark, like_a_cluster, tmp_path
):
    rng = np.random.default_rng(1)
    base_vectors = np.rint(
        rng.standard_normal((500, 24)) @ rng.standard_normal((24, 24)) * 8
    )
    df = make_embeddings_df(
        spark, [*(base_vectors + 1e12), *[base_vectors[0] + 1e12] * 250]
    ).repartition(5)
    model = fit_whitening(df, 6)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(base_vectors.T, bias=True))
    expected = (
        (base_vectors - base_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-7:-1]

    model.save(spark, str(tmp_path / "model"))
    reloaded = Whitening.load(spark, str(tmp_path / "model"))
    actual = np.array([row.whitened for row in sorted(whiten(df, reloaded).collect())])
    assert actual[:500] * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    assert actual[500:] == pytest.approx(np.tile(actual[0], (250, 1)))
    assert model.explained == pytest.approx(
        eigenvalues[:-7:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (model.n_vectors, list(model.sums)) == (
        500,
        list(base_vectors.sum(axis=0) + 5e14),
    )
    assert 0 < model.identity_error == reloaded.identity_error < 1e-12


def test_wide_float32_vectors_are_summed_in_float64_with_one_partition_per_core(
    spark, like_a_cluster, configure, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    original_summed = whitening._summed
    partition_counts = []
    configure("spark.sql.shuffle.partitions", 4 * num_cores)
    configure("spark.sql.files.maxPartitionBytes", "1m")

    def summed_spy(vectors, batch_fn):
        partition_counts.append(vectors.rdd.getNumPartitions())
        return original_summed(vectors, batch_fn)

    monkeypatch.setattr(whitening, "_summed", summed_spy)
    vectors = (
        (np.random.default_rng(2).standard_normal((300, 96)) + 1e4)
        .astype(np.float32)
        .astype(float)
    )
    model = fit_whitening(
        make_embeddings_df(spark, [*vectors] * 2).selectExpr(
            "CAST(embedding AS array<float>)"
        ),
        4,
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-5:-1], rel=1e-12
    )
    assert model.n_vectors == 300 and set(partition_counts) == {num_cores}


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(
    spark, caplog
):
    invalid_vectors = [
        None,
        [],
        [1.0, None, 0.0],
        [np.nan, 0, 0],
        [np.inf, 0, 0],
        [1.0, 2.0],
    ]
    df = make_embeddings_df(
        spark,
        [[0.0, 0, 5], [-0.0, 0, 5], [2.0, 2, 5], *invalid_vectors],
        [None, 1, 1, *range(2, 8)],
    )
    df = with_conflicting_columns(df).coalesce(1)
    model = fit_whitening(df)
    result = whiten(df, model)
    assert [row.whitened for row in result.collect()] == [
        *map(pytest.approx, ([-1], [-1], [1])),
        *[None] * 6,
    ]
    assert (model.n_vectors, list(model.explained)) == (
        2,
        pytest.approx([1]),
    ) and conflicting_columns_preserved(result, "whitened")
    assert "1 distinct vectors do not have 3 dimensions" in caplog.text
    with pytest.raises(InputError, match="more than 2"):
        fit_whitening(df, max_dimensions=2)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None] * 2), ([[1.0, 2]] * 2, [[]] * 2)],
)
def test_fewer_than_two_distinct_vectors_yield_no_components(spark, vectors, expected):
    df = make_embeddings_df(spark, vectors)
    assert [row.whitened for row in whiten(df, fit_whitening(df)).collect()] == expected
