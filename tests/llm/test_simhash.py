from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import jobs, simhash
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.simhash import (
    SegmentRing,
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_simhash,
    near_duplicate_groups,
)
from tests.compare import to_sorted_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_document_texts,
    conflicting_columns_preserved,
    with_conflicting_columns,
)


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_duplicate_groups(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


def flip_random_bits(value: int, num_bits: int, rng: Random) -> int:
    return (
        (value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))) + 2**63
    ) % 2**64 - 2**63


def test_fingerprints_match_sql_reference(spark):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "One two THREE four",
        "a b c d e",
        "a a a a a a b",
        generate_text(70_000, 4),
    ]
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    bit_exprs = (
        f"if(2 * sum(getbit(h, {bit})) > count(h), shiftleft(1L, {bit}), 0)"
        for bit in range(64)
    )
    shingle_expr = "concat_ws(' ', w[i], get(w, i + 1), get(w, i + 2), get(w, i + 3))"
    expected = (
        make_documents_df(spark, enumerate(texts))
        .selectExpr(
            "doc_id",
            rf"regexp_extract_all({lowercase_expr}, r'[^\x20\x09-\x0D]+', 0) AS w",
        )
        .selectExpr("*", "explode(sequence(0, greatest(size(w) - 4, 0))) AS i")
        .selectExpr("doc_id", f"if(size(w) = 0, 0, xxhash64({shingle_expr})) AS h")
        .groupBy("doc_id")
        .agg(F.expr(" | ".join(bit_exprs)))
    )
    assert [
        (doc_id, compute_simhash(text.encode())) for doc_id, text in enumerate(texts)
    ] == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("distance", "length"), [(0, 2), (1, 2), (3, 4), (4, 2), (4, 3), (4, 4), (7, 3)]
)
def test_blocking_keys_and_chain_filter_find_exactly_the_pairs_within_hamming_distance(
    distance, length
):
    ring, rng = SegmentRing(distance), Random(0)
    bit_counts = np.arange(6_000) % (distance + 3)
    differences = np.array([flip_random_bits(0, count, rng) for count in bit_counts])
    is_match = np.zeros(len(bit_counts), bool)
    for start, mask in ring.keys(length):
        candidates = np.flatnonzero(differences & mask == 0)
        is_match[
            candidates[
                ring.close(differences[candidates], np.full(len(candidates), start))
            ]
        ] = True
    assert is_match.tolist() == (bit_counts <= distance).tolist()


def test_key_length_grows_with_fingerprint_count():
    assert [len(SegmentRing(4).keys_for(10**power)) for power in (3, 8, 10, 12)] == [
        15,
        15,
        60,
        275,
    ]


def test_skewed_buckets_preserve_connected_components(spark, like_a_cluster):
    rng, chain = Random(1), [-1]
    for _ in range(60):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 4, 4, 5]), rng))
    fingerprints = {
        *chain,
        *(flip_random_bits(0, rng.randint(2, 7), rng) for _ in range(400)),
    }
    edges = find_near_duplicate_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        4,
        cell_rows=9,
    )
    assert find_connected_components(
        fingerprints, to_sorted_tuples(edges)
    ) == brute_force_duplicate_groups({value: value for value in fingerprints})


def test_only_unconnected_fingerprints_are_compared_across_skewed_bucket(spark):
    num_connected = 6_000
    num_unconnected = 3
    cell_rows = 20
    members = spark.range(num_connected + num_unconnected).selectExpr(
        "id AS fingerprint", "0 AS start", "7L AS bucket"
    )
    roots = spark.range(1, num_connected).selectExpr("id AS node", "0L AS root")
    cells = (
        simhash._assign_unsettled_cells(members, roots, cell_rows)
        .groupBy("cell")
        .agg(F.collect_set("fingerprint"))
    )
    cells = [set(fingerprints) for _, fingerprints in cells.collect()]
    assert (
        sum(map(len, cells)) < 1.2 * num_connected
        and max(map(len, cells)) < 3 * cell_rows
    )
    for fingerprint in range(num_connected, num_connected + num_unconnected):
        assert (
            len(set().union(*(cell for cell in cells if fingerprint in cell)))
            == num_connected + num_unconnected
        )
    assert simhash._assign_unsettled_cells(
        members.filter(f"fingerprint < {num_connected}"), roots, cell_rows
    ).isEmpty()


def test_connected_components_handles_long_paths_and_hubs_with_small_partitions(spark):
    path = Random(2).sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (900, 901),
        (901, 900),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=60
    )
    assert to_sorted_tuples(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_job_matches_brute_force(spark, medium):
    fingerprints = {
        doc_id: compute_simhash(text.encode())
        for doc_id, text in load_document_texts(medium).items()
    }
    groups = brute_force_duplicate_groups(fingerprints)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in groups.items()
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", groups[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert to_sorted_tuples(jobs.simhash_groups(spark, medium)) == expected


def test_edge_case_rows(spark):
    text = generate_text(5_000, 5)
    rows = [
        (1, None),
        (2, " \n"),
        (-3, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (5, "alone"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(None, -3), (-3, -3), (1, 1), (2, 1), (4, -3), (4, -3), (5, 5)]
    assert (
        to_sorted_tuples(near_duplicate_groups(docs), "doc_id", "component_id")
        == expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert (
        to_sorted_tuples(deduplicated, "doc_id") == [(None,), (-3,), (1,), (5,)]
        and deduplicated.columns == docs.columns
        and conflicting_columns_preserved(deduplicated)
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
