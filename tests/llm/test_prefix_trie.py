"""Test the prefix trie against a brute-force reference. All conversations are synthetic."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.llm import prefix_trie
from riskloom.llm.prefix_trie import PrefixTrie, build_trie
from riskloom.llm.ternary import ROOT, TernarySearchTree
from tests.llm.chats import flatten_chats, build_reference_trie, make_turns_df
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns


def summarize_trie(trie: PrefixTrie) -> dict[tuple[int, int], tuple]:
    terminal_ids = defaultdict(list)
    for conv_id, depth, id_chunk in sorted(trie.endings.collect()):
        terminal_ids[conv_id, depth] += id_chunk
    rows = trie.nodes.drop("n_chars").collect()
    assert len(rows) == len({row[:2] for row in rows})
    return {row[:2]: (*row[2:], terminal_ids[row[:2]]) for row in rows}


def test_median_insertion_keeps_search_tree_balanced():
    tree = TernarySearchTree([[7, symbol] for symbol in range(1023)])
    level, height = [tree.equal[tree.equal[ROOT]]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert (len(tree), height) == (1025, 10)
    assert [tree.symbol[node] for node in tree.ends] == list(range(1023))


@pytest.mark.parametrize("turns_per_shard", [1, 13, 10_000])
def test_trie_matches_reference_for_any_shard_size(
    spark, like_a_cluster, turns_per_shard
):
    rng = Random(turns_per_shard)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "🙂é"),
        ("us", "erhi"),
        ("", ""),
    ]
    ids = rng.sample(range(-(10**12), 10**12), 240)
    chats = {
        conv_id: rng.choices(turns, [8, 3, 1, 1, 1], k=rng.randint(0, 6))
        for conv_id in ids
    }
    chats |= {conv_id: turns[:3] for conv_id in ids[:80]}
    conv_ids_df = spark.createDataFrame([(conv_id,) for conv_id in ids], "conv_id long")
    trie = build_trie(
        make_turns_df(spark, flatten_chats(chats)), conv_ids_df, turns_per_shard
    )
    assert summarize_trie(trie) == build_reference_trie(chats)


def test_handles_nulls_edge_case_texts_duplicates_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000 + "a", "long " * 200_000 + "b"]
    rows = [(conv_id, 5, "user", text) for conv_id, text in enumerate(texts * 2)]
    rows += [
        (0, None, None, "first"),
        (1, 5, "user", ""),
        (None, 0, "user", "nobody's"),
    ]
    chats = {conv_id: [("user", text or "")] for conv_id, text in enumerate(texts * 2)}
    chats |= {0: [("", "first"), ("user", "")], 1: [("user", "")] * 2}
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).withColumns(
        {"path": F.lit(1), "placed": F.lit(1)}
    )
    assert summarize_trie(build_trie(turns_df)) == build_reference_trie(chats)


def test_tied_turns_give_same_path_regardless_of_row_order(spark):
    tied_turns = [("user", "a"), ("user", "b"), ("tool", "c")]
    rows = [
        (conv_id, 0, *turn)
        for conv_id in range(12)
        for turn in Random(conv_id).sample(tied_turns, 3)
    ]
    assert summarize_trie(
        build_trie(make_turns_df(spark, rows))
    ) == build_reference_trie(dict.fromkeys(range(12), tied_turns))


def test_trie_is_empty_without_conversations_and_root_only_without_turns(spark):
    assert summarize_trie(build_trie(make_turns_df(spark, []))) == {}
    conv_ids_df = spark.range(3).toDF("conv_id")
    assert summarize_trie(build_trie(make_turns_df(spark, []), conv_ids_df, 2)) == {
        (0, 0): (None, 3, 0, 1, 0, [0, 1, 2])
    }


def test_handles_deep_conversations_and_many_duplicates(spark):
    deep_df = spark.range(40_000).selectExpr(
        "-1 - id % 2 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    duplicates_df = spark.range(30_000).selectExpr("id", "0", "'user'", "'same'")
    trie = build_trie(deep_df.union(duplicates_df), turns_per_shard=1_000)
    root = trie.nodes.filter("depth = 0").first()
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves) == (
        -2,
        30_002,
        2,
        2,
    )
    assert root.saved_chars == 20_000 * 3 + 29_999 * 4 and trie.nodes.count() == 20_002
    assert trie.endings.selectExpr("max(size(ended))", "sum(size(ended))").first() == (
        1_000,
        30_002,
    )


def test_merging_skewed_node_shuffles_totals_but_not_ids(spark, monkeypatch):
    original_merge = prefix_trie._counted_once
    merge_inputs = []
    monkeypatch.setattr(
        prefix_trie,
        "_counted_once",
        lambda df: merge_inputs.append(df.toArrow()) or original_merge(df),
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'hi' AS text"
    )
    trie = build_trie(duplicates_df, turns_per_shard=5_000)
    assert summarize_trie(trie)[0, 1] == (
        0,
        50_000,
        0,
        1,
        2 * 49_999,
        list(range(50_000)),
    )
    assert merge_inputs[0].nbytes < 10_000
