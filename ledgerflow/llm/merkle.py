"""A Merkle manifest of a table: a hash tree over its rows, with a proof for each.

Rows of one group are the leaves of one tree, in order; the trees' roots, in order
of their groups, are the leaves of one more tree.  Leaves lie in blocks of
consecutive ones, and a block hashes its own subtree.  Above the blocks the tree
grows by a butterfly exchange: in each round a block swaps its subtree's root with
the blocks at the same place of the neighbouring subtrees, so that all of them
compute the parent, each for itself.  A block thus holds its own way up to the
root after the last round, and nothing has to be handed down again.

A node is the hash of its children's hashes, as lowercase hex text, one after the
other.  On each level ``fanout`` consecutive nodes have one parent; the last ones
of a level may be fewer.  A tree is complete once one node is left.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import materialise

BLOCK_LEVELS = 12  # of the tree of a block, for a fanout of two
# Siblings of one level, left and right of a node, one after the other.
_PATH = "array<struct<left: string, right: string>>"


def digest(*values: Column) -> Column:
    """The hash of some columns of a row: ``-`` for a null, otherwise the number of
    bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _positions(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``place``, from 0 within each tree, and the tree's ``size``.

    Rows are dealt to sorted ranges and written; counts per range then give each
    range its first place, so no task ranks a whole tree.
    """
    keys = ["tree", *order]
    partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialise(leaves.repartitionByRange(partitions, *keys).withColumn("part", F.spark_partition_id()), "merkle-leaves")
    counts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"), F.sum("n").over(whole).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    return ranged.withColumn("place", within - 1).join(counts, ["tree", "part"]).withColumn("place", F.col("place") + F.col("first")).drop("part", "first")


def _levels(hashes: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The nodes of a subtree, level by level: up to one node, or so many levels."""
    found = [hashes]
    while len(found[-1]) > 1 if levels is None else len(found) <= levels:
        last = found[-1]
        found.append([sha256("".join(last[i : i + fanout]).encode()).hexdigest() for i in range(0, len(last), fanout)])
    return found


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["node"]), "")


def _exchange(blocks: DataFrame, fanout: int, rounds: int) -> DataFrame:
    """``blocks`` (tree, block, blocks, root) with the tree's root in ``root`` and
    the ``path`` from the block's root up to it.

    Before round ``r`` a block knows the root of the ``reach`` consecutive blocks
    around it.  It meets those blocks that have its place within their own reach.
    The last reach of a tree may have fewer blocks; these then also stand in for the
    places it lacks.
    """
    state = blocks.withColumn("path", F.array().cast(_PATH))
    for r in range(rounds):
        reach = fanout**r
        at, mine = F.floor(F.col("block") / reach), F.col("block") % reach
        last = F.floor((F.col("blocks") - 1) / reach)
        short = (at == last) & (F.col("blocks") > reach)
        step = F.when(short, F.col("blocks") - last * reach).otherwise(F.lit(reach))
        dealt = state.withColumn("met", F.explode(F.sequence(mine, F.lit(reach - 1).cast("bigint"), step.cast("bigint"))))
        group = Window.partitionBy("tree", F.floor(F.col("block") / (reach * fanout)), "met")
        sibling = F.struct(at.alias("at"), F.col("root").alias("node"))
        dealt = dealt.withColumn("nodes", F.array_sort(F.collect_list(sibling).over(group))).where(F.col("met") == mine)

        left, right = _joined(F.filter("nodes", lambda n: n["at"] < at)), _joined(F.filter("nodes", lambda n: n["at"] > at))
        grows = F.col("blocks") > reach
        state = dealt.select(
            "tree", "block", "blocks",
            F.when(grows, F.sha2(F.concat(left, "root", right), 256)).otherwise(F.col("root")).alias("root"),
            F.when(grows, F.concat("path", F.array(F.struct(left.alias("left"), right.alias("right"))))).otherwise(F.col("path")).alias("path"),
        )
    return state


def _build(leaves: DataFrame, order: list[str], fanout: int) -> tuple[DataFrame, DataFrame, int]:
    """Leaves with their place and block, blocks with their way to the tree's root,
    and the number of levels that a block of a larger tree has."""
    levels = 1
    while fanout ** (levels + 1) <= 2**BLOCK_LEVELS:
        levels += 1
    size = fanout**levels
    placed = _positions(leaves, order).withColumn("block", F.floor(F.col("place") / size)).withColumn("blocks", F.ceil(F.col("size") / size))

    def root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        top = _levels(block["leaf"].to_pylist(), fanout, levels if block["blocks"][0].as_py() > 1 else None)[-1]
        return pa.table({"tree": block["tree"][:1], "block": block["block"][:1], "blocks": block["blocks"][:1], "root": top})

    columns = placed.select("tree", "block", "blocks", "place", "leaf")
    roots = materialise(columns.groupBy("tree", "block").applyInArrow(root, "tree string, block long, blocks long, root string"), "merkle-blocks")
    largest, rounds = roots.agg(F.max("blocks")).first()[0] or 1, 0
    while fanout**rounds < largest:
        rounds += 1
    return placed, _exchange(roots, fanout, rounds), levels


def manifest(rows: DataFrame, hashed: list[str], group: str, order: list[str], received: list[str] | None = None, fanout: int = 2) -> DataFrame:
    """``rows`` with their ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    A leaf is the :func:`digest` of the columns ``hashed``.  Rows of one ``group`` (a
    text column; null is a group, and comes first) are ordered by ``order``, null
    first, and then by leaf.  ``proof`` joins the siblings' hashes level by level, left
    to right, up to the root.  ``folded_root`` is the root that the columns
    ``received`` give with these siblings: it equals ``root`` if they hold what
    ``hashed`` held.  Of ``rows`` the columns ``hashed`` are left out, except for the
    group and the order.
    """
    names = [c for c in rows.columns if c in (group, *order) or c not in (*hashed, *(received or []))]
    inner = {c: f"c{i}" for i, c in enumerate(names)}
    leaf = digest(*[F.col(f"`{c}`") for c in hashed])
    again = digest(*[F.col(f"`{c}`") for c in received]) if received else leaf
    leaves = rows.select(
        *[F.col(f"`{c}`").alias(i) for c, i in inner.items()], leaf.alias("leaf"), again.alias("claimed"),
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`")), F.lit("-")).alias("tree"),  # null before every text
    )
    placed, blocks, levels = _build(leaves, [*[inner[c] for c in order], "leaf"], fanout)
    blocks = materialise(blocks, "merkle-paths")
    # The roots of all groups are the leaves of one more tree.
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("leaf"))
    upper = _paths(*_build(tops, ["group"], fanout), fanout).select(F.col("group").alias("tree"), F.col("root").alias("top"), F.col("path").alias("rest"))
    ways = blocks.join(upper, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "rest").alias("path"))
    found = _proofs(placed, ways, levels, fanout, [*inner.values(), "leaf"])
    return found.select(*[F.col(i).alias(c) for c, i in inner.items()], "leaf", "subroot", "root", "proof", "folded_root")


def _siblings(block: pa.Table, levels: int, fanout: int) -> list[list[tuple[str, str]]]:
    """For each leaf of a sorted block its siblings up to the block's root."""
    nodes = _levels(block["leaf"].to_pylist(), fanout, levels if block["blocks"][0].as_py() > 1 else None)
    found = []
    for i in range(len(nodes[0])):
        path = []
        for level in nodes[:-1]:
            start = i // fanout * fanout
            path.append(("".join(level[start:i]), "".join(level[i + 1 : start + fanout])))
            i //= fanout
        found.append(path)
    return found


def _paths(placed: DataFrame, blocks: DataFrame, levels: int, fanout: int) -> DataFrame:
    """``placed`` leaves with the tree's root and their whole ``path`` to it."""
    def add(block: pa.Table, way: pa.Table) -> pa.Table:
        block, above = block.sort_by("place"), [(s["left"], s["right"]) for s in way["path"][0].as_py()]
        paths = [[{"left": a, "right": b} for a, b in path + above] for path in _siblings(block, levels, fanout)]
        return pa.table({"group": block["group"], "root": way["root"].take([0] * len(block)), "path": pa.array(paths, way.schema.field("path").type)})

    keys = ["tree", "block"]
    return placed.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(add, f"group string, root string, path {_PATH}")


def _proofs(placed: DataFrame, ways: DataFrame, levels: int, fanout: int, kept: list[str]) -> DataFrame:
    """The columns ``kept`` of each leaf, the roots, its proof and the folded root."""
    def add(block: pa.Table, way: pa.Table) -> pa.Table:
        block, above = block.sort_by("place"), [(s["left"], s["right"]) for s in way["path"][0].as_py()]
        proofs, folded = [], []
        for claimed, path in zip(block["claimed"].to_pylist(), _siblings(block, levels, fanout), strict=True):
            path += above
            for left, right in path:
                claimed = sha256(f"{left}{claimed}{right}".encode()).hexdigest()
            folded.append(claimed)
            proofs.append("".join(left + right for left, right in path))
        same = [0] * len(block)
        columns = {c: block[c] for c in kept} | {"subroot": way["subroot"].take(same), "root": way["root"].take(same)}
        return pa.table(columns | {"proof": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    keys = ["tree", "block"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*kept).schema.fields)
    schema = f"{types}, subroot string, root string, proof string, folded_root string"
    return placed.groupBy(*keys).cogroup(ways.groupBy(*keys)).applyInArrow(add, schema)
