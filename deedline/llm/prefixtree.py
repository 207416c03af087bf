"""The prefix tree of conversations: the openings that they share, and what sharing saves.

Every distinct sequence of first turns is a node; the root is the empty sequence. A node's
key is 128 bits of hash of its turns, each taken with its place, so that the key of every
opening of a conversation comes from one running exclusive or.

Totals over subtrees are summed in bands of ``band`` depths. A node hands its values only
to its ancestors in its own band. The top nodes of the bands form a tree of their own,
``band`` times less deep, which is summed in the same way; each top node then hands its
finished total to its parent, in the band above. So no node is repeated more than ``band``
times at a level, and the number of levels grows with the logarithm of the depth.

Odd input: a null role or text counts as empty. Turns are ordered by ``turn``, null first,
then by role and text; repeated rows are turns of their own. Turns without a ``conv_id``
belong to no conversation and are left out. An empty table has no nodes. Other columns are
not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedline.llm.stored import stored

#: Conversation ids that are joined to one text before it is hashed.
BLOCK = 65_536


def conversation_steps(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The path of each conversation through the tree: one row per opening, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``. Conversations without any turn are known
    only from ``conversations`` (``conv_id``). Output: ``conv_id``, ``depth``, ``node`` (the
    key), ``n_bytes`` of the last text and ``ends``, true where the conversation has no
    further turn.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select("*", F.row_number().over(order).alias("depth"), F.lead(F.lit(1)).over(order).isNull().alias("ends"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far).alias(n) for seed, n in ((1, "a"), (2, "b"))]
    steps = stored(placed.select("conv_id", "depth", F.struct(*key).alias("node"), F.octet_length("text").cast("long").alias("n_bytes"), "ends"), "conversation-steps")
    ids = steps.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("ends")))
    zero = F.lit(0).cast("long")
    root = ids.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    return steps.unionByName(root.select("conv_id", F.lit(0).alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("node"), zero.alias("n_bytes"), "ends"))


def tree_nodes(steps: DataFrame, band: int = 32) -> DataFrame:
    """One row per node of the tree that :func:`conversation_steps` describes.

    Output: ``node`` and ``parent`` (keys; the root's parent is null), ``depth``, ``conv_id``
    and ``parent_conv_id`` (the smallest conversation of either), ``n_convs`` that begin this
    way, ``n_children``, ``n_leaves`` (childless nodes in the subtree) and ``saved_bytes``:
    the text of the subtree's turns that need not be read again for further conversations.
    """
    own = stored(
        _places(
            steps, band, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
            F.min("ends").cast("long").alias("n_leaves"), ((F.count("*") - 1) * F.first("n_bytes")).alias("saved_bytes"),
        ),
        "conversation-nodes",
    )
    height = own.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(own, steps.select("conv_id", "depth", "node"), height, band)
    children = own.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = own.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = own.select("node", "parent", "depth", "conv_id", "n_convs").join(totals, "node").join(children, "node", "left").join(parents, "parent", "left")
    return nodes.select(
        "node", "parent", F.col("depth").cast("long").alias("depth"), "conv_id", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_bytes",
    )


def _places(steps: DataFrame, band: int, *more: Column) -> DataFrame:
    """Per node: its ``parent`` and the ``path`` to it from the top of its band."""
    order = Window.partitionBy("conv_id").orderBy("depth")
    last = F.collect_list("node").over(order.rowsBetween(1 - band, 0))
    inside = F.col("depth") % band + 1
    placed = steps.select("*", F.lag("node").over(order).alias("parent"), F.slice(last, -inside, inside).alias("path"))
    return placed.groupBy("node").agg(F.first("parent").alias("parent"), F.first("path").alias("path"), *more)


def _subtree_totals(own: DataFrame, steps: DataFrame, height: int, band: int) -> DataFrame:
    """``n_leaves`` and ``saved_bytes`` of every node, summed over its subtree."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_bytes")]
    own = own.select("node", "parent", "path", "n_leaves", "saved_bytes")
    if height >= band:
        tops = steps.where(F.col("depth") % band == 0).withColumn("depth", F.floor(F.col("depth") / band).cast("int"))
        held = own.groupBy(F.get("path", F.lit(0)).alias("node")).agg(*sums)
        above = stored(_places(tops, band).join(held, "node"), "conversation-bands")
        done = _subtree_totals(above, tops, height // band, band)
        handed = done.join(own.where("parent is not null").select("node", "parent"), "node").select(F.col("parent").alias("node"), "n_leaves", "saved_bytes")
        paths = own.select("node", "path")
        own = own.select("path", "n_leaves", "saved_bytes").unionByName(
            handed.groupBy("node").agg(*sums).join(paths, "node").select("path", "n_leaves", "saved_bytes")
        )
    return own.select(F.explode("path").alias("node"), "n_leaves", "saved_bytes").groupBy("node").agg(*sums)


def end_digests(steps: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 (``ends_sha256``) of the ids of the conversations that end there.

    The ids are in ascending order with commas between them. They are joined in blocks, each
    of a bounded range of ids, and the blocks of a node pass one after another through its
    hash, so no node's list is ever held whole.
    """
    ends = steps.where("ends").groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    blocks = ends.select("node.a", "node.b", "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    hashed = blocks.repartition("a", "b").sortWithinPartitions("a", "b", "block").select("a", "b", "ids").mapInArrow(_hash_blocks, "a long, b long, ends_sha256 string")
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, node, digest = ["a", "b", "ends_sha256"], None, None
    for batch in batches:
        out = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names)
