"""A Merkle tree over a dataset, and a new version of it for every changed row.

Rows are leaves.  Each source is a tree of its own: every ``FAN`` consecutive
nodes, in order, are hashed into their parent until one node is left.  The
sources' last nodes are the leaves of an upper tree, whose last node stands
for the dataset.

Trees are persistent: a changed leaf doesn't alter one but makes a version
that copies the leaf's ancestors and shares all other nodes.  Work goes by
aligned blocks of ``BLOCK`` leaves, whose ``LEVELS`` levels are built in one
place.  Block after block the levels above follow, and what a version shares of
these is sent down to the blocks once, not per leaf.

Digests are lower-case hexadecimal SHA-256 and are hashed as such text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsstats.llm.ordering import numbered
from dnsstats.llm.tables import matched, saved

FAN, LEVELS = 16, 3
BLOCK = FAN**LEVELS
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*fields) -> Column:
    """The digest of a row: of each field its length in bytes, a colon and the value, or ``-`` if null."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in fields]
    written = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(w, F.lit("-")) for w in written]), 256)


def _joined(nodes, start, length) -> Column:
    return F.array_join(F.slice(nodes, start, length), "")


def _parents(nodes: str) -> Column:
    groups = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(groups, lambda i: F.sha2(_joined(F.col(nodes), i * FAN + 1, F.lit(FAN)), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``tree, place, group_size, node`` with all their levels; ``rows`` keeps the other columns.

    A level that has one node in the whole tree is the last, so later ones repeat it.
    """
    row = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place", "group_size")])
    block = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", "group_size", block).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    blocks = blocks.withColumn("level_0", F.col("rows.node"))
    for level in range(LEVELS):
        below = f"level_{level}"
        more = F.when(F.col("group_size") > FAN**level, _parents(below)).otherwise(F.col(below))
        blocks = blocks.withColumn(f"level_{level + 1}", more)
    return saved(blocks, "tree-blocks")


def _steps(at: Column) -> Column:
    """What is hashed before and after the node on the way up from place ``at`` of a block, level by level."""
    steps = []
    for level in range(LEVELS):
        nodes = F.col(f"level_{level}")
        own = F.floor(at / FAN**level).cast("int")
        within = own % FAN
        beside = F.struct(
            _joined(nodes, own - within + 1, within).alias("before"), _joined(nodes, own + 2, FAN - 1 - within).alias("after")
        )
        steps.append(F.when(F.col("group_size") > FAN**level, F.array(beside)).otherwise(F.array().cast(STEPS)))
    return F.concat(*steps)


def _proved(leaves: DataFrame, order: list[str], above=None) -> DataFrame:
    """``leaves`` (``tree, node`` and more) with ``top``, their tree's last node, and the ``steps`` up to it.

    ``above``, given the tops, returns what lies over each tree: ``tree,
    upper_steps`` and more columns for its leaves.
    """
    nodes = numbered(leaves, "tree", order)
    largest = nodes.agg(F.max("group_size")).first()[0] or 1
    rounds = [_blocks(nodes)]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        size = F.ceil(F.col("group_size") / BLOCK)
        upper = rounds[-1].select("tree", F.col("block").alias("place"), size.alias("group_size"), F.col(f"level_{LEVELS}")[0].alias("node"))
        rounds.append(_blocks(upper))
    tops = rounds[-1].select("tree", F.col(f"level_{LEVELS}")[0].alias("top"))
    over = above(tops) if above else tops.withColumn("upper_steps", F.array().cast(STEPS))
    over, keys = over.withColumn("block", F.lit(0).cast("bigint")), ["tree", "block"]
    kept = [c for c in over.columns if c not in (*keys, "upper_steps")]
    for blocks in reversed(rounds):
        inside = matched(blocks, over, keys).select("*", F.explode("rows").alias("row"))
        steps = F.concat(_steps((F.col("row.place") % BLOCK).cast("int")), "upper_steps")
        if blocks is rounds[0]:
            return inside.select("tree", "row.*", *kept, steps.alias("steps"))
        over = saved(inside.select("tree", F.col("row.place").alias("block"), *kept, steps.alias("upper_steps")), "upper-steps")


def versions(leaves: DataFrame, source: str = "source", order: str = "doc_id") -> DataFrame:
    """One version of the tree for each row of ``leaves``.

    ``leaf`` is the digest of the row as recorded and ``presented`` that of the
    row as found now.  Returns ``leaves`` with ``subroot`` and ``root`` of the
    recorded tree, ``steps``, the shared nodes beside the row's way up
    (``before`` and ``after`` it, level by level), and ``copied``, the nodes of
    the version from the presented leaf to its root.  The row is as recorded if
    that root is ``root``.

    Sources are ordered by their UTF-8 bytes, null first and a source of its
    own; rows by ``order``, null first, equal ones by their digest.  An empty
    table gives no rows.
    """
    row = F.struct(*[F.col(c) for c in leaves.columns]).alias("kept")
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    given = leaves.select(tree.alias("tree"), F.col("leaf").alias("node"), F.col(order).alias("key"), row)

    def dataset(tops: DataFrame) -> DataFrame:
        sources = tops.select(F.lit("").alias("tree"), F.col("top").alias("node"), F.col("tree").alias("key"))
        return _proved(sources, ["key"]).select(
            F.col("key").alias("tree"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("steps").alias("upper_steps")
        )

    def up(path, step):
        return F.concat(path, F.array(F.sha2(F.concat(step["before"], F.element_at(path, -1), step["after"]), 256)))

    proved = _proved(given, ["key", "node"], above=dataset)
    copied = F.aggregate("steps", F.array(F.col("kept.presented")), up)
    return proved.select("kept.*", "subroot", "root", "steps", copied.alias("copied"))


def tamper_report(docs: DataFrame, found: Column) -> DataFrame:
    """The dataset's tree over ``documents`` and whether each row's text, now ``found``, is the recorded one.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` (over the shared
    nodes beside the row's way up), ``folded_root`` (of the row's version) and
    ``verified``.
    """
    others = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*others, "text").alias("leaf"), leaf_digest(*others, found).alias("presented")
    )
    shared = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.element_at("copied", -1)
    return versions(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(shared, 256).alias("proof_sha256"), folded.alias("folded_root"),
        (folded == F.col("root")).alias("verified"),
    )
