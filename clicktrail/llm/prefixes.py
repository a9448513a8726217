"""A trie of the beginnings that conversations share.

A node is a sequence of first turns, and its members are the conversations that
start with it.  The trie shows what a prefix cache would save: the words of a
node's last turn are read once instead of once for each member.

Conversations are sorted by their turns and cut into shards.  Each shard holds,
for every position and turn, the bitset of its conversations that have that
turn there.  From the root on, a node's bitset is intersected with the postings
of the next position, which gives its children; the number of bits is that of
their members.  As conversations are sorted, only the nodes on a shard's first and
last path can go on in another shard.  Those few are merged, all others are done.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from .common import stored

#: Conversations in a shard at most.
SHARD = 4096


class Node(NamedTuple):
    parent: int  # place in the shard's list of nodes; -1 for the root
    depth: int
    members: int  # bitset
    words: int  # of the last turn


def turn_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id, keys, words``: for each conversation the hashes and the numbers of words of its turns, in order.

    Turns are ordered by ``turn``, missing ones first, and ties by role and
    text; a missing role or text is empty.  ``ids`` may name further
    conversations, which have no turns unless ``turns`` has some of theirs.
    Rows without a ``conv_id`` belong to no conversation and are left out.  Of
    each turn a task keeps 40 bytes, never its text.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = said.where("conv_id is not null").select("conv_id", F.row_number().over(order).alias("at"), "role", "text")
    key = F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    found = numbered.select("conv_id", F.struct("at", key.alias("key"), words.alias("words")).alias("turn"))
    if ids is not None:
        found = found.union(ids.where("conv_id is not null").select("conv_id", F.lit(None).cast(found.schema["turn"].dataType)).distinct())
    path = found.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("path"))
    return path.select("conv_id", F.col("path.key").alias("keys"), F.col("path.words").alias("words"))


def shard_nodes(keys: list[list[bytes]], words: list[list[int]]) -> tuple[list[Node], dict[int, int]]:
    """The trie of a shard's conversations, parents before children, and for each length the bitset of those that have it."""
    postings: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ends: defaultdict[int, int] = defaultdict(int)
    for i, path in enumerate(keys):
        ends[len(path)] |= 1 << i
        for at, turn in enumerate(path):
            postings[at, turn] |= 1 << i
    nodes, waiting = [], [Node(-1, 0, (1 << len(keys)) - 1, 0)]
    while waiting:
        node = waiting.pop()
        at, rest = len(nodes), node.members & ~ends.get(node.depth, 0)
        nodes.append(node)
        while rest:
            first = (rest & -rest).bit_length() - 1
            child = rest & postings[node.depth, keys[first][node.depth]]
            waiting.append(Node(at, node.depth + 1, child, words[first][node.depth]))
            rest ^= child
    return nodes, ends


SHARD_SCHEMA = (
    "shard long, node binary, above binary, on_first boolean, on_last boolean, words long, ends binary,"
    " conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def picked(ids: np.ndarray, bits: int) -> np.ndarray:
    """The ids whose bits are set, ascending."""
    if bits.bit_count() < 2:
        return ids[bits.bit_length() - 1 : bits.bit_length()] if bits else ids[:0]
    flags = np.frombuffer(bits.to_bytes((len(ids) + 7) // 8, "little"), np.uint8)
    return np.sort(ids[np.flatnonzero(np.unpackbits(flags, bitorder="little"))])


def describe_shard(shard: int, ids: np.ndarray, keys: list[list[bytes]], words: list[list[int]]) -> list[tuple]:
    """Rows of ``SHARD_SCHEMA`` for all nodes of a shard.

    Nodes on the first and last path have a key, ``node``, by which the shards'
    shares are merged, and the ids of the conversations that end there.  Their
    children name them as ``above`` and learn their smallest member later.
    """
    nodes, ends = shard_nodes(keys, words)
    members = [node.members.bit_count() for node in nodes]
    children, leaves = [0] * len(nodes), [0] * len(nodes)
    saved = [(n - 1) * node.words for n, node in zip(members, nodes, strict=True)]
    for i in range(len(nodes) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        if (parent := nodes[i].parent) >= 0:
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]

    last, names, smallest, rows = len(keys) - 1, {}, [], []
    for i, (parent, depth, bits, own) in enumerate(nodes):
        on_first, on_last = bool(bits & 1), bool(bits >> last)
        ended, above = picked(ids, bits & ends.get(depth, 0)), names.get(parent)
        smallest.append(int(picked(ids, bits)[0]))
        listed = digest = None
        if on_first or on_last:
            names[i] = hashlib.sha256(above + keys[0 if on_first else last][depth - 1]).digest() if depth else b""
            listed = ended.astype("<i8").tobytes()
        else:
            digest = hashlib.sha256(",".join(map(str, ended.tolist())).encode()).hexdigest()
        known = smallest[parent] if above is None and depth else None
        shares = members[i], children[i], leaves[i], saved[i]
        rows.append((shard, names.get(i), above, on_first, on_last, own, listed, smallest[i], depth, known, *shares, digest))
    return rows


def shard_rows(paths: DataFrame) -> DataFrame:
    """The nodes of all shards, as a stored table of ``SHARD_SCHEMA``; shards are numbered in the order of their paths."""
    schema = paths.sparkSession.createDataFrame([], SHARD_SCHEMA).schema
    names, kinds = schema.names, to_arrow_schema(schema)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), SHARD):
                part = batch.slice(at, SHARD)
                rows = describe_shard(shard, part.column(0).to_numpy(), part.column(1).to_pylist(), part.column(2).to_pylist())
                columns = [pa.array(column, kind.type) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
                shard += 1

    ordered = paths.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    return stored(ordered.select(F.col("conv_id").cast("long"), "keys", "words").mapInArrow(described, schema))


def end_digests(shares: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for the merged nodes where conversations end.

    Their ids ascend from shard to shard, so they are hashed as they come; a
    task holds those of one batch, however many conversations are alike.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def told(node: bytes, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = ",".join(map(str, np.frombuffer(ids, "<i8").tolist()))
                if key == node:
                    state.update(f",{text}".encode())
                    continue
                if state is not None:
                    yield told(node, state)
                node, state = key, hashlib.sha256(text.encode())
        if state is not None:
            yield told(node, state)

    ended = shares.where(F.octet_length("ends") > 0).repartition("node").sortWithinPartitions("node", "shard")
    return ended.select("node", "ends").mapInArrow(hashed, "node binary, ends_sha256 string")


def merge_shares(shares: DataFrame) -> DataFrame:
    """One row for each node that several shards may hold, from their shares (``SHARD_SCHEMA``).

    Members add up.  What is counted once for each different node, however,
    was counted again in each further shard that holds it.  Such nodes are the
    beginning of that shard's first path, down to the depth ``again``.  And the
    end of a shard's last path is no leaf of its own if a later shard has it too.
    """
    spans = shares.groupBy("node").agg(F.min("shard").alias("from"), F.max("shard").alias("to"))
    seen = shares.join(spans, "node")
    shard = Window.partitionBy("shard")
    again = F.max(F.when(F.col("on_first") & (F.col("from") < F.col("shard")), F.col("depth"))).over(shard)
    goes_on = F.max_by("to", F.when(F.col("on_last"), F.col("depth"))).over(shard) > F.col("shard")
    seen = seen.withColumns({"again": F.coalesce(again, F.lit(-1)), "goes_on": goes_on})
    repeated = F.col("on_first") & (F.col("depth") <= F.col("again"))
    below = shard.orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    words = F.when(repeated, F.sum(F.when(repeated, F.col("words"))).over(below)).otherwise(0)
    return (
        seen.withColumn("words", words).groupBy("node").agg(
            F.first("above").alias("above"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
            F.sum(F.col("n_children") - (F.col("on_first") & (F.col("depth") < F.col("again"))).cast("long")).alias("n_children"),
            F.sum(F.col("n_leaves") - (F.col("on_last") & F.col("goes_on")).cast("long")).alias("n_leaves"),
            F.sum(F.col("saved_tokens") + F.col("words")).alias("saved_tokens"),
        )
    )


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations; see :func:`turn_paths` for what makes one.

    * ``conv_id, depth``: the node's smallest member and its number of turns, which name it
    * ``parent_conv_id``: the smallest member of its parent; null for the root
    * ``n_convs, n_children, n_leaves``: its members, its children, and the childless nodes from it on
    * ``saved_tokens``: the words that its members need not read again, from it on
    * ``ends_sha256``: a hash of the ids, ascending and comma-joined, of the members without further turns

    Without conversations there is no node.
    """
    nodes = shard_rows(turn_paths(turns, ids))
    shares = nodes.where("node is not null")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    digest = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    merged = stored(merge_shares(shares).join(end_digests(shares), "node", "left").withColumn("ends_sha256", digest))
    parents = merged.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    done = nodes.where("node is null")
    return (
        done.where("above is null").select(columns)
        .union(done.where("above is not null").drop("parent_conv_id").join(parents, "above").select(columns))
        .union(merged.join(parents, "above", "left").select(columns))
    )
