"""Prefix trie over conversation turns, used to measure the savings from prefix caching or tree-packed training.

Text is never shuffled: each turn is reduced to a digest and a length. Conversations are range-partitioned and sorted by
that sequence, so those sharing a prefix are contiguous, and are then split into shards of bounded size. Each shard
dictionary-encodes its turns, builds a ternary search tree over their ids, and aggregates it in one traversal. Only
boundary nodes, those on the path of a shard's first or last conversation, can span shards and need merging afterwards.
This avoids skew: a very common prefix or a heavily duplicated conversation is spread across many shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import lengths_to_offsets, flatten_bytes
from riskloom.llm.corpus import sanitize_text
from riskloom.llm.storage import materialize
from riskloom.llm.ternary import ROOT, TernarySearchTree

TURNS_PER_SHARD = 2**17

# Each path step encodes one turn: the first half of its SHA-256 digest, then its text length in code points.
_DIGEST_BYTES, _LENGTH_BYTES = 16, 4
_STEP_BYTES = _DIGEST_BYTES + _LENGTH_BYTES
_AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_chars", *_AGGREGATE_COLUMNS)
# One shard's partial result for a node. Only boundary nodes have a `key`, which is used to merge them across shards.
_PARTIAL_NODE_SCHEMA = ", ".join(
    [
        "shard long, key binary, parent_key binary",
        *(f"{name} long" for name in _NODE_COLUMNS),
        "ended array<long>",
    ]
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct turn prefix, identified by `depth` and the smallest `conv_id` with that prefix.

    `nodes` also has `parent_conv_id` (null at the root), `n_chars` (code points in the last turn's text), `n_convs`
    (conversations with the prefix), `n_children`, and two subtree aggregates: `n_leaves` and `saved_chars`, the
    characters saved by processing each turn once rather than once per conversation.

    In `endings`, `ended` lists the ids of the conversations that end at a node, in ascending order. A long list is
    split across several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    turns_per_shard: int = TURNS_PER_SHARD,
) -> PrefixTrie:
    """Build the trie of `turns` (conv_id, turn, role, text), including any ids in `conversations` that have no turns.

    Turns are compared by role and full text using 128 bits of SHA-256; a null role or text is treated as empty.
    A null `turn` sorts first, ties are broken by digest, and duplicate rows count as repeated turns. Rows with a null
    `conv_id` are dropped and other columns are ignored. With no conversations the trie has no nodes, not even a root.
    Each conversation is held in a single record of 20 bytes per turn, regardless of its depth.
    """

    def build_shard_tries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, shard in enumerate(
            _rebatch_into_shards(batches, turns_per_shard),
            TaskContext.get().partitionId() << 32,
        ):
            yield _ShardTrie(shard).parts(shard_id)

    sorted_paths = (
        _encode_paths(turns, conversations)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    partial_nodes = materialize(
        sorted_paths.mapInArrow(build_shard_tries, _PARTIAL_NODE_SCHEMA)
    )
    interior = partial_nodes.filter("key IS NULL")
    raw_boundary = partial_nodes.filter("key IS NOT NULL")
    # All partial rows of a node are shuffled to one task. Drop their id lists first, since duplicates can fill many.
    boundary = materialize(_counted_once(raw_boundary.drop("ended")))
    boundary_endings = raw_boundary.select("shard", "key", "ended").join(
        boundary, ["shard", "key"]
    )

    sums = (F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS)
    merged = boundary.groupBy("conv_id", "depth", "n_chars", "parent_key").agg(
        F.min("shard").alias("shard"), *sums
    )
    nodes = interior.unionByName(merged, allowMissingColumns=True)
    # Include the shard in the join key when resolving parent ids, so the root's children do not all land in one task.
    parent_ids = boundary.selectExpr(
        "shard", "key AS parent_key", "conv_id AS parent_conv_id"
    )
    resolved = nodes.drop("parent_conv_id").join(parent_ids, ["shard", "parent_key"])
    return PrefixTrie(
        nodes.filter("parent_key IS NULL")
        .select(*_NODE_COLUMNS)
        .union(resolved.select(*_NODE_COLUMNS)),
        interior.unionByName(boundary_endings)
        .filter("size(ended) > 0")
        .select("conv_id", "depth", "ended"),
    )


def _encode_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Encode each conversation's ordered turns as one binary `path`. A prefix sorts before any path that extends it."""
    role = sanitize_text("role")
    text = sanitize_text()
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256).substr(
        1, 2 * _DIGEST_BYTES
    )
    step = F.unhex(
        F.concat(digest, F.lpad(F.hex(F.length(text)), 2 * _LENGTH_BYTES, "0"))
    )
    steps = turns.select(conv_id, F.struct("turn", step.alias("step")).alias("placed"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    sorted_steps = F.sort_array(F.collect_list("placed"))["step"]
    path = F.unhex(F.array_join(F.transform(sorted_steps, lambda x: F.hex(x)), ""))
    return (
        steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))
    )


def _rebatch_into_shards(
    batches: Iterator[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch into shards, each ending with the conversation that reaches the turn limit. An empty one counts as 1."""
    buffered, capacity = [], turns_per_shard
    for batch in batches:
        while len(batch):
            cumulative_turns = np.cumsum(
                np.maximum(pc.binary_length(batch["path"]).to_numpy() // _STEP_BYTES, 1)
            )
            n_rows = min(
                int(np.searchsorted(cumulative_turns, capacity)) + 1, len(batch)
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            capacity = capacity - cumulative_turns[n_rows - 1]
            if capacity <= 0:
                yield pa.concat_batches(buffered)
                buffered, capacity = [], turns_per_shard
    if buffered:
        yield pa.concat_batches(buffered)


class _ShardTrie:
    """The trie of one shard's sorted conversations, with shard-local aggregates."""

    def __init__(self, shard: pa.RecordBatch):
        self.conv_ids = shard["conv_id"].to_numpy()
        encoded_paths = shard["path"].dictionary_encode()
        steps, offsets = flatten_bytes(encoded_paths.dictionary)
        # The dictionary is sorted, so the id sequences have the same sort order as their paths.
        self.dictionary, turn_ids = np.unique(
            steps.view(f"V{_STEP_BYTES}"), return_inverse=True
        )
        turn_ids, offsets = turn_ids.tolist(), (offsets // _STEP_BYTES).tolist()
        self.tree = TernarySearchTree(
            [turn_ids[start:stop] for start, stop in zip(offsets, offsets[1:])]
        )
        self.last_nodes = np.array(self.tree.ends)[encoded_paths.indices.to_numpy()]
        lengths = self.dictionary.view(f"V{_DIGEST_BYTES}, >i{_LENGTH_BYTES}")["f1"]
        self.n_chars = np.append(lengths, 0).astype(np.int64)[self.tree.symbol]
        self.n_ended = np.bincount(self.last_nodes, minlength=len(self.tree))
        self._traverse()

    def parts(self, shard: int) -> pa.RecordBatch:
        keys = [None] * len(self.tree)
        for node, key in (
            *self._keys_down_to(self.tree.ends[0]),
            *self._keys_down_to(self.tree.ends[-1]),
        ):
            keys[node] = key
        keys = pa.array(keys, pa.binary())
        min_conv_ids = pa.array(self.smallest)
        parents = pa.array(self.parents, "int64")
        ids_by_last_node = self.conv_ids[np.argsort(self.last_nodes, kind="stable")]
        return pa.record_batch(
            {
                "shard": np.full(len(self.tree), shard),
                "key": keys,
                "parent_key": keys.take(parents),
                "conv_id": min_conv_ids,
                "depth": self.depths,
                "parent_conv_id": min_conv_ids.take(parents),
                "n_chars": self.n_chars,
                **dict(zip(_AGGREGATE_COLUMNS, self.totals)),
                "ended": pa.ListArray.from_arrays(
                    lengths_to_offsets(self.n_ended).astype(np.int32), ids_by_last_node
                ),
            }
        )

    def _traverse(self) -> None:
        """Assign parents and depths top-down, then aggregate subtree totals bottom-up."""
        size = len(self.tree)
        edges = list(self.tree.walk())
        self.parents, self.depths = [None] * size, [0] * size
        for node, parent in edges:
            self.parents[node], self.depths[node] = parent, self.depths[parent] + 1

        min_conv_ids = np.full(size, np.iinfo(np.int64).max)
        np.minimum.at(min_conv_ids, self.last_nodes, self.conv_ids)
        min_conv_ids = min_conv_ids.tolist()
        n_chars = self.n_chars.tolist()
        n_convs = self.n_ended.tolist()
        n_children = [0] * size
        n_leaves = [0] * size
        saved_chars = [0] * size
        for node, parent in reversed(edges):
            n_leaves[node] = n_leaves[node] or 1
            saved_chars[node] += (n_convs[node] - 1) * n_chars[node]
            n_convs[parent] += n_convs[node]
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            saved_chars[parent] += saved_chars[node]
            min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[node])
        n_leaves[ROOT] = n_leaves[ROOT] or 1
        self.smallest, self.totals = min_conv_ids, (
            n_convs,
            n_children,
            n_leaves,
            saved_chars,
        )

    def _keys_down_to(self, last_node: int) -> Iterator[tuple[int, bytes]]:
        """Yield each node from the root to `last_node` with its full-prefix digest, which is the same in every shard."""
        path = [last_node]
        while path[-1] != ROOT:
            path.append(self.parents[path[-1]])
        prefix_hash = sha256()
        for node in reversed(path):
            if node != ROOT:
                prefix_hash.update(self.dictionary[self.tree.symbol[node]].tobytes())
            yield node, prefix_hash.digest()


def _counted_once(boundary: DataFrame) -> DataFrame:
    """Assign partial boundary nodes their global `conv_id` and adjust their aggregates to sum correctly across shards.

    Only the first shard containing a node counts it as a child and excludes one copy of its text from `saved_chars`.
    The last shard determines whether it is a leaf, because conversations ending at a node sort before longer ones.
    """
    node_window = Window.partitionBy("key")
    shard_window = Window.partitionBy("shard")
    flagged = boundary.withColumns(
        {
            "conv_id": F.min("conv_id").over(node_window),
            "resumed": F.col("shard") > F.min("shard").over(node_window),
            "goes_on": F.col("shard") < F.max("shard").over(node_window),
        }
    )
    # The nodes shared with an earlier shard lie on a single path from the root, as do those shared with a later shard.
    in_earlier_shard = F.col("resumed")
    in_later_shard = F.col("goes_on")
    has_counted_child = in_earlier_shard & (
        F.col("depth")
        < F.max(F.when(in_earlier_shard, F.col("depth"))).over(shard_window)
    )
    already_counted_chars = F.sum(F.when(in_earlier_shard, F.col("n_chars"))).over(
        shard_window.orderBy(F.desc("depth"))
    )
    has_deferred_leaf = in_later_shard & F.bool_or(
        in_later_shard & (F.col("n_children") == 0)
    ).over(shard_window)
    corrected = {
        "n_children": F.col("n_children") - has_counted_child.cast("long"),
        "n_leaves": F.col("n_leaves") - has_deferred_leaf.cast("long"),
        "saved_chars": F.col("saved_chars")
        + F.when(in_earlier_shard, already_counted_chars).otherwise(0),
    }
    return flagged.withColumns(corrected).drop("resumed", "goes_on")
