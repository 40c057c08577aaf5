import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.domain import InputError
from riskloom.llm import jobs
from riskloom.llm.neighbours import ShardScan, build_index, measure_recall, search
from tests.compare import to_sorted_tuples
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        matches += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], rel=1e-12))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return matches


def recall(actual: list[tuple], ground_truth: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


@pytest.fixture(scope="module")
def clustered(spark):
    """Return clustered vectors of varying norms, queries and an index. A third of the rows are the same vector."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, 96))[rng.integers(12, size=1_500)] + rng.normal(
        0, 0.4, (1_500, 96)
    )
    vectors *= rng.uniform(0.8, 1.2, (1_500, 1))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(1_500), "embedding": list(vectors)})
    )
    return vectors, vectors_df.filter("vec_id % 20 = 0"), build_index(vectors_df)


def test_search_is_exact_with_all_lists_probed_and_conservative_pruning(
    clustered, like_a_cluster
):
    vectors, queries_df, index = clustered
    matches_df = search(
        index,
        queries_df,
        10,
        probes=len(index.list_sizes),
        caution=100,
        queries_per_task=30,
    )
    assert to_sorted_tuples(matches_df) == brute_force_knn(
        vectors, range(0, 1_500, 20), 10
    )


def test_measured_recall_matches_brute_force_recall(clustered):
    vectors, queries_df, index = clustered
    queries_df = queries_df.filter("vec_id % 3 != 0")
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in range(0, 1_500, 20) if vec_id % 3], 10
    )
    matches_df = search(index, queries_df, 10)
    assert (
        measure_recall(index, queries_df, matches_df, 10)
        == recall(to_sorted_tuples(matches_df), ground_truth)
        >= 0.9
    )


def test_prunes_most_candidates_after_first_block(clustered):
    vectors, _, index = clustered
    query = pa.table(
        {
            "vec_id": [1],
            "embedding": [vectors[1]],
            "lists": [np.arange(len(index.list_sizes))],
        }
    )
    scan = ShardScan(query, index.rows.toArrow(), index.layout, 5, caution=2.1)
    assert scan.matches()["vec_id"].to_pylist() == [
        row[2] for row in brute_force_knn(vectors, [1], 5)
    ]
    scan.blocks = scan.blocks[:1]
    assert len(scan.survivors(np.array([0]), slice(0, 1_500))[1]) < 300

    query_with_threshold = query.append_column("to_beat", [scan.best.scores[:, -1]])
    seeded_scan = ShardScan(
        query_with_threshold, index.rows.toArrow(), index.layout, 5, caution=2.1
    )
    seeded_scan.blocks = seeded_scan.blocks[:1]
    assert len(seeded_scan.survivors(np.array([0]), slice(0, 1_500))[1]) < 300


def test_handles_invalid_and_edge_case_vectors(spark, caplog):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-1e6, 0.0]),
        (4, [1e-6, 5.0]),
        (3, [1e-6, -5.0]),
    ]
    valid_rows.append((None, [1.0, 1.0]))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*enumerate(invalid_vectors, 10), *valid_rows], SCHEMA)
    )
    matches_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert to_sorted_tuples(matches_df) == [
        (1, 1, 3, 1e-6),
        (1, 2, 4, 1e-6),
        (1, 3, 2, -1e6),
    ]
    assert "1 vectors do not have 2 dimensions" in caplog.text
    with pytest.raises(InputError, match="1 lists, not 3"):
        build_index(vectors_df, n_lists=3)


@pytest.mark.parametrize("rows", [[], [(20, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_matches_without_candidates_or_queries(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    matches_df = search(build_index(vectors_df), vectors_df.filter("vec_id = 20"), 20)
    assert matches_df.isEmpty() and matches_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_job_meets_recall_target(spark, large):
    vectors = np.array(
        pq.read_table(f"{large}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = to_sorted_tuples(jobs.nearest_neighbours(spark, large))
    ground_truth = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth] and recall(
        actual, ground_truth
    ) >= 0.93
    assert [row[3] for row in actual] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in actual], rel=1e-12
    )
