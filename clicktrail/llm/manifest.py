"""A signed-off list of a dataset's documents as one Merkle tree, and checks of copies against it.

Each document is a leaf: a hash over its fields.  The leaves of a language are
ordered by ``doc_id``, and every ``FANOUT`` neighbours become one parent, the
hash of their hashes, until one node is left.  The languages' nodes are joined
to the root in the same way.  Whoever holds the root can check one document with
the hashes beside its way up, its proof, and needs no other document.

A level is built by conditional aggregates: they spread the children of each
parent over ``FANOUT`` columns.  All columns together give the parent's hash, and
all but its own are a child's siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import numbered, stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The hashes to the left and right of a node, one pair for each level up to the root.
PROOF = "array<struct<left:string,right:string>>"


def sha256(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(**changed: Column) -> Column:
    """The hash of a document's fields, each with its length in bytes before it; ``-`` stands for a missing one."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return sha256(*map(field, FIELDS))


def slots(level: DataFrame, *columns: str) -> DataFrame:
    """One row for each parent (``tree, at, n``) with a column for each child: ``s0``, ``s1`` and so on."""
    parent = F.floor(F.col("at") / FANOUT).cast("long")
    children = [F.max(F.when(F.col("at") % FANOUT == i, F.struct(*columns))).alias(f"s{i}") for i in range(FANOUT)]
    count = F.ceil(F.max("n") / FANOUT).cast("long").alias("n")
    return level.groupBy("tree", parent.alias("at")).agg(count, *children)


def joined(slot_numbers: range) -> Column:
    return F.concat_ws("", *(F.col(f"s{i}.hash") for i in slot_numbers))


def beside(slot: int) -> Column:
    """A proof of one level: the hashes left and right of a slot."""
    return F.array(F.struct(joined(range(slot)).alias("left"), joined(range(slot + 1, FANOUT)).alias("right")))


def grow(leaves: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The top node of each tree (``tree, hash``), and the levels of parents, lowest first.

    ``leaves`` has ``tree, at, n, hash`` and any other columns.  A tree of one
    leaf has that leaf as its top and takes part in no level.
    """
    levels: list[DataFrame] = []
    nodes, tops = leaves, leaves.where("n = 1").select("tree", "hash")
    while not (split := nodes.where("n > 1")).isEmpty():
        columns = [c for c in nodes.columns if c not in ("tree", "at", "n")]
        levels.append(stored(slots(split, *columns).withColumn("hash", sha256(joined(range(FANOUT))))))
        nodes = levels[-1].select("tree", "at", "n", "hash")
        tops = tops.union(nodes.where("n = 1").select("tree", "hash"))
    return tops, levels


def descend(tops: DataFrame, leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Each leaf's own columns, the columns of its tree's top, and its ``proof``.

    ``tops`` has ``tree``, the ``proof`` from there on, and any other columns.
    """
    own = [c for c in leaves.columns if c not in ("tree", "at", "n")]
    told = [c for c in tops.columns if c not in ("tree", "proof")]
    found = leaves.where("n = 1").join(tops, "tree").select(*own, *told, "proof")
    known = tops.withColumn("at", F.lit(0).cast("long")).limit(0)
    for depth in reversed(range(len(levels))):
        level = levels[depth]
        known = known.unionByName(level.where("n = 1").select("tree", "at").join(tops, "tree"))
        child = [F.struct(F.lit(i).alias("slot"), F.col(f"s{i}").alias("node"), F.concat(beside(i), "proof").alias("proof")) for i in range(FANOUT)]
        spread = level.join(known, ["tree", "at"]).select("tree", "at", *told, F.explode(F.array(*child)).alias("child")).where("child.node is not null")
        if depth:
            known = spread.select("tree", (F.col("at") * FANOUT + F.col("child.slot")).alias("at"), *told, "child.proof")
        else:
            found = found.union(spread.select(*(F.col(f"child.node.{c}") for c in own), *told, "child.proof"))
    return found


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` for every row of ``docs``.

    ``subroot`` is the top node of the document's language, ``proof`` the hashes
    beside its way up to ``root`` (see ``PROOF``).  ``received`` may name a column
    with the texts of a copy of the dataset: their leaves are added as
    ``received``, for :func:`folded`.

    Missing values have a hash of their own.  A missing language is the first,
    and rows without a ``doc_id`` are the first of theirs; rows that share one
    are ordered by their hashes.  An empty table has no rows and no root.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id", leaf_hash().alias("hash"),
        *([leaf_hash(text=F.col(received)).alias("received")] if received else []),
    )
    leaves = numbered(stored(leaves), "doc_id", "hash")
    tops, levels = grow(leaves)
    subroots = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "hash"), "language")
    root, upper = grow(subroots)
    root = root.select("tree", F.col("hash").alias("root"), F.array().cast(PROOF).alias("proof"))
    tops = stored(descend(root, subroots, upper).select(F.col("language").alias("tree"), F.col("hash").alias("subroot"), "root", "proof"))
    return descend(tops, leaves, levels).withColumnRenamed("hash", "leaf")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf gives with the hashes of a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: sha256(beside.left, node, beside.right))


def check_copies(docs: DataFrame, received: str) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``verified`` tells whether the text in the column ``received`` is the one
    that the manifest was made of: folded with the proof, it gives the root.
    """
    found = manifest(docs, received).withColumn("folded_root", folded("received", "proof"))
    beside = F.array_join(F.transform("proof", lambda x: F.concat(x.left, x.right)), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", sha256(beside).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
