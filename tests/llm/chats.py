"""Builders for small synthetic conversation tables, and a brute-force reference prefix trie."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

Chats = dict[int, list[tuple[str, str]]]


def make_turns_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_turns_table(rows)).repartition(3)


def flatten_chats(chats: Chats) -> list[tuple]:
    return [
        (conv_id, 2 * i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]


def build_reference_trie(chats: Chats) -> dict[tuple[int, int], tuple]:
    """Build the prefix trie by brute force, keying each node by (minimum conv_id, depth).

    Each value holds the parent's minimum conv_id, the conversation, child and leaf counts, the characters
    saved by prefix sharing in the subtree, and the IDs of the conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = {
        node: [other for other in ids_by_prefix if other and other[:-1] == node]
        for node in ids_by_prefix
    }
    trie = {}
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        trie[conv_ids[0], len(node)] = (
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            [conv_id for conv_id in conv_ids if len(chats[conv_id]) == len(node)],
        )
    return trie
