"""A prefix tree of conversations, to see what caching their common beginnings saves.

A node stands for the first turns that some conversations share.  Nodes are
known by two 64-bit hashes over their turns, so the tree is built by grouping
alone.  Totals over subtrees go by bands of ``BAND`` turns: a node adds its
values to its ancestors within its band only, and the sums of whole bands then
reach the bands above by doubling steps.  So neither the copies of a node nor
the number of rounds grows with the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.ordering import numbered
from dnsstats.llm.tables import matched, saved
from dnsstats.sources._shipping import ship_library

BAND = 16
PIECE = 4096  # ids joined to one text before they are hashed
TOTALS = ["n_leaves", "saved_tokens"]


def _node(depth, first, second) -> Column:
    """A node's key: its depth and the hashes over its turns."""
    return F.struct(*[F.lit(part).cast("long").alias(name) for name, part in (("depth", depth), ("h1", first), ("h2", second))])


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn's ``node``, its ``parent`` and ``path``, the nodes from the top of its band down to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Two hashes that differ from the first letter on, so that no two texts share both by chance.
    said = turns.select(
        "conv_id", "turn", F.octet_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("t1"), F.xxhash64(F.lit("second"), text, role).alias("t2"),
    )
    own = {f"h{i}": F.xxhash64("place", f"t{i}") for i in (1, 2)}
    rows = numbered(said, "conv_id", ["turn", "t1", "t2"], own)
    node = _node(F.col("place") + 1, F.col("h1"), F.col("h2"))
    parent = _node(F.col("place"), *[F.col(h).bitwiseXOR(value) for h, value in own.items()])
    row = F.struct("place", node.alias("node"), parent.alias("parent"), "size", (F.col("place") + 1 == F.col("group_size")).alias("ends"))
    bands = rows.groupBy("conv_id", F.floor(F.col("place") / BAND)).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    each = bands.select("conv_id", "rows", F.posexplode("rows").alias("i", "row"))
    return each.select("conv_id", "row.*", F.slice("rows.node", F.lit(1), F.col("i") + 1).alias("path"), F.col("rows")[0]["parent"].alias("above"))


def _ends_digest(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas.

    The ids of a node are joined to pieces in many tasks; only the pieces pass
    through one, which hashes them one after another.
    """
    ids = numbered(ends, "node", ["conv_id"])
    part = F.floor(F.col("place") / PIECE).alias("part")
    text = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ids.groupBy("node", part).agg(text.alias("text"))
    flat = pieces.select("node.*", "part", "text")
    ship_library()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = running = None
        for batch in batches:
            done = []
            for depth, h1, h2, _, piece in zip(*[c.to_pylist() for c in batch.columns]):
                if (depth, h1, h2) == node:
                    running.update(b"," + piece.encode())
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = (depth, h1, h2), hashlib.sha256(piece.encode())
            yield _digest_batch(done)
        if node is not None:
            yield _digest_batch([(*node, running.hexdigest())])

    keys = ["depth", "h1", "h2"]
    hashed = flat.repartition(*keys).sortWithinPartitions(*keys, "part").mapInArrow(digests, "depth long, h1 long, h2 long, digest string")
    return hashed.select(F.struct(*keys).alias("node"), F.col("digest").alias("ends_sha256"))


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), (), ()]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["depth", "h1", "h2", "digest"])


def _sums(columns=TOTALS) -> list[Column]:
    return [F.sum(c).alias(c) for c in columns]


def _subtree_totals(nodes: DataFrame) -> DataFrame:
    """``node`` with the sums of ``TOTALS`` over its subtree; ``nodes`` also has ``path`` and ``above``.

    The root counts as a band of its own.  A *joint* is a node that bands hang
    from: the root, or a last node of a band.
    """
    def spread(rows: DataFrame) -> DataFrame:
        """Rows added up at each node of their path."""
        return rows.select(F.explode("path").alias("node"), *TOTALS).groupBy("node").agg(*_sums())

    within = saved(spread(nodes), "band-totals")
    tops = nodes.where(F.size("path") == 1).select("node", "parent")
    joints = within.join(tops, "node").groupBy(F.col("parent").alias("node")).agg(*_sums())
    # Each joint's totals first cover the bands right below it, then twice as many bands with every step.
    joints = saved(joints.join(nodes.select("node", "path", "above"), "node"), "joints")
    while not joints.where("above is not null").isEmpty():
        below = joints.where("above is not null").groupBy(F.col("above").alias("node")).agg(*_sums([*TOTALS]))
        below = below.withColumnsRenamed({c: f"more_{c}" for c in TOTALS})
        farther = joints.select(F.col("node").alias("above"), F.col("above").alias("next"))
        more = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in TOTALS]
        joints = saved(joints.join(below, "node", "left").join(farther, "above", "left").select("node", *more, "path", F.col("next").alias("above")), "joints")
    return within.unionByName(spread(joints)).groupBy("node").agg(*_sums())


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The distinct beginnings of conversations, one row per node.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists every
    ``conv_id`` once, also those without turns.  Turns are ordered by ``turn``,
    null first, equal ones by content; a null role or text is empty.  Returns
    the smallest ``conv_id`` that begins so, the ``depth`` in turns, the
    parent's ``conv_id`` (null for the root), ``n_convs`` that begin so,
    ``n_children``, and over the subtree ``n_leaves`` and ``saved_tokens``, the
    bytes that need not be read again; ``ends_sha256`` covers the ids of
    conversations that end here.  No conversations give no rows.
    """
    root = _node(0, 0, 0)
    paths = saved(_paths(turns), "paths")
    starts = conversations.select("conv_id", F.lit(0).cast("long").alias("size"), root.alias("node"))
    tops = starts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    tops = tops.withColumns({"size": F.lit(0).cast("long"), "parent": F.lit(None), "above": F.lit(None), "path": F.array("node")})
    shared = [F.first(c).alias(c) for c in ("size", "parent", "above", "path")]
    nodes = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *shared).unionByName(tops)
    nodes = saved(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size")}
    nodes = saved(nodes.withColumns(own), "nodes")

    silent = starts.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select("conv_id", "node")
    ends = _ends_digest(paths.where("ends").select("conv_id", "node").unionByName(silent))
    whole = nodes.drop(*TOTALS).join(_subtree_totals(nodes), "node").join(ends, "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return saved(whole, "nodes").join(parents, "parent", "left").select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
